"""Geospatial analysis of damage reports: coordinates, nearby airports, zones and hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.operators import spatial
from hangarlake.plans import sql_terms as sql
from hangarlake.plans.feeds import read_reports
from hangarlake.sources.tables import read_table

_POINTS_CTE = f"{sql.REPORTS}, points as (select report_id, lat, lon from reports where {sql.IS_VALID_POINT})"
_DISTANCES_CTE = f"""{_POINTS_CTE}, distances as (
    select report_id, airport_code, city, {sql.distance_km("points", "sites")} as distance_km,
        (row_number() over (partition by report_id order by distance_km, airport_code))::int as nearness
    from points, (from airports where {sql.IS_VALID_POINT}) sites)"""


def geo_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's location and coordinates, with the coordinates' validation status."""
    locations = read_reports(
        spark, data_dir, "airport_code", "site_label", "lat", "lon"
    )
    return locations.withColumn("point_status", spatial.point_status())


GEO_EXTRACT_SQL = f"""with {sql.REPORTS}
select report_id, airport_code, site_label, lat, lon,
    case when lat is null or lon is null then 'missing' when {sql.IS_VALID_POINT} then 'valid' else 'out_of_range' end
    as point_status
from reports"""


def geo_nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airport nearest to each report's coordinates and flag whether it matches the reported airport."""
    points = read_reports(spark, data_dir, "airport_code", "lat", "lon")
    return spatial.with_nearest_site(
        points, read_table(spark, data_dir, "airports"), ["airport_code", "city"]
    ).select(
        "report_id",
        F.col("nearest.airport_code").alias("nearest_code"),
        "nearest.city",
        "nearest.distance_km",
        (F.col("nearest.airport_code") == F.col("airport_code")).alias("agrees"),
    )


GEO_NEAREST_AIRPORT_SQL = f"""with {_DISTANCES_CTE}
select report_id, nearest.airport_code as nearest_code, city, distance_km,
    nearest.airport_code = reports.airport_code as agrees
from reports left join (from distances where nearness = 1) nearest using (report_id)"""


def geo_radius_context(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Find all airports within ``radius_km`` of each report's coordinates, ranked nearest first."""
    points = read_reports(spark, data_dir, "lat", "lon")
    airports = read_table(spark, data_dir, "airports")
    return spatial.find_sites_within_radius(
        points, "report_id", airports, "airport_code", radius_km
    )


GEO_RADIUS_CONTEXT_SQL = f"with {_DISTANCES_CTE} select * exclude (city) from distances where distance_km <= 50"


def geo_zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report with every zone, such as an airfield or a wetland, that contains its coordinates."""
    points = read_reports(spark, data_dir, "lat", "lon")
    return spatial.with_containing_zones(
        points, read_table(spark, data_dir, "geo_zones")
    ).drop("lat", "lon")


GEO_ZONE_ENRICH_SQL = f"""with {_POINTS_CTE},
edges as (
    select zone_id, unnest(boundary) as a, unnest(boundary[2:] || boundary[:1]) as b from geo_zones
    where len(boundary) >= 3 and len(list_filter(boundary, lambda c: c.lat is null or c.lon is null)) = 0),
inside as (
    select report_id, zone_id
    from points join edges on lat >= least(a.lat, b.lat) and lat < greatest(a.lat, b.lat)
    where lon < a.lon + (b.lon - a.lon) * (lat - a.lat) / (b.lat - a.lat)
    group by all having count(*) % 2 = 1)
select report_id, zone_id, zone_name, zone_kind
from reports left join inside using (report_id) left join geo_zones using (zone_id)"""


def damage_hotspot_clusters(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 64
) -> DataFrame:
    """Cluster report coordinates into hotspots: connected components of adjacent non-empty grid cells."""
    clusters = spatial.cluster_by_grid(
        read_reports(spark, data_dir, "lat", "lon"), "report_id", cells_per_degree
    )
    return clusters.withColumnRenamed("cluster_points", "cluster_reports")


DAMAGE_HOTSPOT_CLUSTERS_SQL = f"""with recursive {_POINTS_CTE},
placed as (select report_id, floor(lat * 64)::int as cell_y, floor(lon * 64)::int as cell_x from points),
cells as (select cell_y, cell_x, min(report_id) as first_id, count(*) as report_rows from placed group by all),
touching as (
    select a.first_id as here, b.first_id as there
    from cells a join cells b
    on b.cell_y between a.cell_y - 1 and a.cell_y + 1 and b.cell_x between a.cell_x - 1 and a.cell_x + 1),
reached as (
    select first_id as start, first_id as here from cells
    union select start, there from reached join touching using (here)),
clusters as (
    select start, min(first_id) as cluster_id, sum(report_rows)::bigint as cluster_reports, count(*) as cluster_cells
    from reached join cells on here = first_id group by all)
select report_id, cell_y, cell_x, cluster_id, cluster_reports, cluster_cells
from placed join cells using (cell_y, cell_x) join clusters on start = first_id"""
