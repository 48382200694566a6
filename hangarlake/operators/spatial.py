"""Exact spatial joins, implemented as equi-joins on grid cells.

Points and sites are rows with ``lat`` and ``lon``. Sites and zones are replicated to every cell in
which they could match, so each point joins only on its own cell and is never replicated.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarlake.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_valid_point,
    ring_contains,
    unit_vector,
)
from hangarlake.operators.graphs import connected_components
from hangarlake.operators.joins import lookup
from hangarlake.sources.scratch import materialize

_CELL_COLUMNS = ("cell_y", "cell_x")
_CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")
_ZONE_CELL_DEGREES = (0.0625, 0.25, 1.0, 4.0, 16.0, 64.0, 512.0)
_MAX_MEAN_COPIES_PER_ZONE = 16
_TILE_BITS = 8
_MARGIN_KM = 0.001


def point_status() -> Column:
    """Classify a point's coordinates as ``missing``, ``out_of_range`` or ``valid``."""
    is_missing = F.isnull("lat") | F.isnull("lon")
    return (
        F.when(is_missing, "missing")
        .when(is_valid_point(), "valid")
        .otherwise("out_of_range")
    )


def find_sites_within_radius(
    points: DataFrame, point_id: str, sites: DataFrame, site_id: str, radius_km: float
) -> DataFrame:
    """Return every site within ``radius_km`` of each point, with ``distance_km`` and its distance rank, ``nearness``.

    The unit sphere is indexed by a 3D grid of cubes as wide as the search diameter, so a site is
    replicated to at most eight cubes at any latitude.
    """
    chord_radius = 2 * math.sin(
        min((radius_km + _MARGIN_KM) / EARTH_RADIUS_KM, math.pi) / 2
    )

    def cube_index(coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * chord_radius))

    indexed_sites = _valid_sites(sites, site_id)
    for name, axis in zip(_CUBE_COLUMNS, unit_vector("site_lat", "site_lon")):
        indexed_sites = indexed_sites.withColumn(
            name,
            F.explode(
                F.sequence(
                    cube_index(axis - chord_radius), cube_index(axis + chord_radius)
                )
            ),
        )
    indexed_points = points.filter(is_valid_point()).select(
        point_id,
        "lat",
        "lon",
        *[
            cube_index(axis).alias(name)
            for name, axis in zip(_CUBE_COLUMNS, unit_vector("lat", "lon"))
        ],
    )
    distance = distance_km(*map(F.col, ("lat", "lon", "site_lat", "site_lon")))
    return (
        lookup(indexed_points, indexed_sites, _CUBE_COLUMNS, "inner")
        .select(point_id, site_id, distance.alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
        .withColumn(
            "nearness",
            F.row_number().over(
                Window.partitionBy(point_id).orderBy("distance_km", site_id)
            ),
        )
    )


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_columns: Sequence[str],
    refinements: Sequence[int] = (12, 5),
) -> DataFrame:
    """Add a ``nearest`` struct with ``distance_km`` and the ``site_columns`` of the nearest site, at any distance.

    Ties are broken by the lowest value of the first site column. The nearest-neighbour candidates for
    every cell of the globe are precomputed from the sites alone. Starting from hemispheres, each factor
    in ``refinements`` subdivides the cell sides; add another factor for very dense sites.
    """
    lat, lon = F.col("lat"), F.col("lon")
    candidates = _valid_sites(sites, *site_columns).select(
        "*", F.lit(0).alias("cell_y"), F.explode(F.lit([0, 1])).alias("cell_x")
    )
    cell_degrees = 180.0
    for subdivisions in refinements:
        cell_degrees /= subdivisions
        candidates = _refine_candidates(candidates, subdivisions, cell_degrees)
    candidate = F.struct(*site_columns, "site_lat", "site_lon")
    sites_by_cell = candidates.groupBy(*_CELL_COLUMNS).agg(
        F.collect_list(candidate).alias("sites")
    )

    def with_distance(site: Column) -> Column:
        distance = distance_km(lat, lon, site.site_lat, site.site_lon)
        return F.struct(
            distance.alias("distance_km"),
            *[site[name].alias(name) for name in site_columns],
        )

    nearest = F.array_min(F.transform("sites", with_distance))
    return lookup(
        _with_cell(points, cell_degrees), sites_by_cell, _CELL_COLUMNS
    ).select(*points.columns, nearest.alias("nearest"))


def with_containing_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join each point to every zone whose ``boundary`` contains it (point-in-polygon join).

    Uses the finest grid that keeps polygon replication within the limit, so large zones get large cells.
    """
    lat, lon = F.col("lat"), F.col("lon")
    is_valid_ring = (F.size("boundary") >= 3) & F.forall(
        "boundary", lambda c: c.lat.isNotNull() & c.lon.isNotNull()
    )
    bboxes = zones.filter(is_valid_ring).withColumns(
        {
            "south": F.array_min("boundary.lat"),
            "north": F.array_max("boundary.lat"),
            "west": F.array_min("boundary.lon"),
            "east": F.array_max("boundary.lon"),
        }
    )
    cell_degrees = _choose_zone_cell_degrees(bboxes)
    for name, (first, last) in zip(
        ("zone_y", "zone_x"), _bbox_cell_ranges(cell_degrees)
    ):
        bboxes = bboxes.withColumn(name, F.explode(F.sequence(first, last)))
    in_cell = (F.col("cell_y") == F.col("zone_y")) & (
        F.col("cell_x") == F.col("zone_x")
    )
    in_bbox = lat.between(F.col("south"), F.col("north")) & lon.between(
        F.col("west"), F.col("east")
    )
    join_condition = in_cell & in_bbox & ring_contains(F.col("boundary"), lat, lon)
    joined = _with_cell(points, cell_degrees).join(bboxes, join_condition, "left")
    return joined.select(*points.columns, *zones.drop("boundary").columns)


def cluster_by_grid(
    points: DataFrame, point_id: str, cells_per_degree: int
) -> DataFrame:
    """Group valid points into clusters of adjacent grid cells, each identified by its smallest point id.

    Points are aggregated by cell first, so dense cells cost no more to cluster than sparse ones.
    """
    cell_indexes = [
        F.expr(f"int(floor({axis} * {cells_per_degree})) as {name}")
        for axis, name in zip(("lat", "lon"), _CELL_COLUMNS)
    ]
    indexed_points = materialize(
        points.filter(is_valid_point()).select(point_id, *cell_indexes)
    )
    grid_row = F.col("cell_y").cast("long") + 90 * cells_per_degree
    grid_col = F.col("cell_x") + 180 * cells_per_degree
    # Pad with one column so that the last cell of a row is not adjacent to the first cell of the next.
    row_length = 360 * cells_per_degree + 2
    indexed_points = indexed_points.withColumn("node", grid_row * row_length + grid_col)
    cells = indexed_points.groupBy("node", *_CELL_COLUMNS).agg(
        F.min(point_id).alias("first_id"), F.count("*").alias("points")
    )

    neighbour_offsets = [
        dy * row_length + dx
        for dy, dx in itertools.product((-1, 0, 1), repeat=2)
        if (dy, dx) > (0, 0)
    ]
    edges = (
        cells.withColumn("step", F.explode(F.lit(neighbour_offsets)))
        .select(
            F.col("node").alias("a"),
            (F.col("node") + F.col("step")).alias("b"),
            F.shiftright(grid_row, _TILE_BITS).alias("tile_y"),
            F.shiftright(grid_col, _TILE_BITS).alias("tile_x"),
        )
        .join(cells.select(F.col("node").alias("b")), "b", "left_semi")
    )
    labelled = cells.drop(*_CELL_COLUMNS).join(
        connected_components(edges), "node", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = labelled.groupBy("component").agg(
        F.min("first_id").alias("cluster_id"),
        F.sum("points").alias("cluster_points"),
        F.count("*").alias("cluster_cells"),
    )
    cell_clusters = lookup(labelled, clusters, ["component"], "inner")
    return lookup(indexed_points, cell_clusters, ["node"], "inner").select(
        point_id, *_CELL_COLUMNS, "cluster_id", "cluster_points", "cluster_cells"
    )


def _valid_sites(sites: DataFrame, *columns: str) -> DataFrame:
    valid_sites = sites.filter(is_valid_point())
    return valid_sites.select(
        *columns, F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon")
    )


def _cell_index(coordinate: str, limit: int, cell_degrees: float) -> Column:
    """Return the cell index on an axis from ``-limit`` to ``limit``, clamped to the first and last cells."""
    max_index = math.ceil(2 * limit / cell_degrees - 1e-9) - 1
    return F.expr(
        f"floor(least(greatest(({coordinate} + {limit}) / {cell_degrees}D, 0), {max_index}))"
    )


def _with_cell(points: DataFrame, cell_degrees: float) -> DataFrame:
    indexes = _cell_index("lat", 90, cell_degrees), _cell_index(
        "lon", 180, cell_degrees
    )
    return points.withColumns(
        {
            name: F.when(is_valid_point(), index)
            for name, index in zip(_CELL_COLUMNS, indexes)
        }
    )


def _refine_candidates(
    candidates: DataFrame, subdivisions: int, cell_degrees: float
) -> DataFrame:
    """Subdivide every cell and keep the sites that could still be nearest to a point in each subcell.

    Such a site is at most one cell diagonal further from the subcell's centre than the closest site is.
    """
    for name in _CELL_COLUMNS:
        first_subcell = F.col(name).cast("long") * subdivisions
        candidates = candidates.withColumn(
            name, F.explode(F.sequence(first_subcell, first_subcell + subdivisions - 1))
        )
    centre = (F.col("cell_y") + 0.5) * cell_degrees - 90, (
        F.col("cell_x") + 0.5
    ) * cell_degrees - 180
    distances = candidates.withColumn(
        "from_centre", distance_km(*centre, F.col("site_lat"), F.col("site_lon"))
    )
    distances = distances.withColumn(
        "closest", F.min("from_centre").over(Window.partitionBy(*_CELL_COLUMNS))
    )
    diagonal_km = (
        EARTH_RADIUS_KM * math.radians(cell_degrees) * math.sqrt(2) + _MARGIN_KM
    )
    is_candidate = F.col("from_centre") <= F.col("closest") + diagonal_km
    return distances.filter(is_candidate).drop("from_centre", "closest")


def _bbox_cell_ranges(cell_degrees: float) -> list[tuple[Column, Column]]:
    bounds = (("south", "north", 90), ("west", "east", 180))
    return [
        (_cell_index(low, limit, cell_degrees), _cell_index(high, limit, cell_degrees))
        for low, high, limit in bounds
    ]


def _choose_zone_cell_degrees(bboxes: DataFrame) -> float:
    def mean_replication_factor(cell_degrees: float) -> Column:
        (south, north), (west, east) = _bbox_cell_ranges(cell_degrees)
        vertex_count = F.size("boundary").cast("double")
        return F.sum(vertex_count * (north - south + 1) * (east - west + 1)) / F.sum(
            vertex_count
        )

    factors = bboxes.agg(*map(mean_replication_factor, _ZONE_CELL_DEGREES)).first()
    return next(
        cell_degrees
        for cell_degrees, factor in zip(_ZONE_CELL_DEGREES, factors)
        if (factor or 0) <= _MAX_MEAN_COPIES_PER_ZONE
    )
