import json
import math
import random

import pytest

from hangarlake.operators.spatial import cluster_by_grid
from hangarlake.plans import geo
from tests.comparison import assert_matches_sql
from tests.lakes import at, create_df, rows_of, write_lake

POINTS_SCHEMA = "id string, lat double, lon double"


@pytest.fixture(scope="module")
def scattered_lake(spark, tmp_path_factory) -> str:
    """Generate reports, airports and star-shaped zones worldwide, concentrated at the poles and the antimeridian."""
    rng = random.Random(3)

    def sample_point() -> tuple[float, float]:
        lat = rng.choice([-1, 1]) * rng.choice(
            [rng.uniform(0, 90), rng.uniform(88, 90)]
        )
        return lat, rng.choice([-1, 1]) * rng.choice(
            [rng.uniform(0, 180), rng.uniform(179, 180)]
        )

    def make_report(doc_id: int) -> tuple:
        site = {"coordinates": dict(zip(("lat", "lon"), sample_point()))}
        payload = json.dumps({"report_id": f"R{doc_id}", "location": {"site": site}})
        return doc_id, "feed.json", at("2019-01-01"), payload

    def make_star_polygon() -> list[dict]:
        (lat, lon), max_radius = sample_point(), rng.choice([0.5, 5, 60])
        polar_coords = [
            (max_radius * rng.random(), vertex * math.tau / 12) for vertex in range(12)
        ]
        return [
            {
                "lat": lat + radius * math.sin(angle),
                "lon": lon + radius * math.cos(angle),
            }
            for radius, angle in polar_coords
        ]

    return write_lake(
        tmp_path_factory.mktemp("scattered"),
        report_docs=[make_report(n) for n in range(2000)],
        airports=[(f"A{n}", None, None, None, *sample_point()) for n in range(150)],
        geo_zones=[(n, "star", "wetland", make_star_polygon()) for n in range(60)],
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            geo.geo_nearest_airport, geo.GEO_NEAREST_AIRPORT_SQL, id="nearest"
        ),
        pytest.param(geo.geo_radius_context, geo.GEO_RADIUS_CONTEXT_SQL, id="radius"),
        pytest.param(geo.geo_zone_enrich, geo.GEO_ZONE_ENRICH_SQL, id="zones"),
        pytest.param(
            geo.damage_hotspot_clusters, geo.DAMAGE_HOTSPOT_CLUSTERS_SQL, id="clusters"
        ),
    ],
)
def test_grid_indexed_queries_match_brute_force(
    spark, scattered_lake, query, statement
):
    assert_matches_sql(query(spark, scattered_lake), statement, scattered_lake)


def test_radius_over_half_earth_circumference_matches_every_airport_once(
    spark, scattered_lake
):
    assert (
        geo.geo_radius_context(spark, scattered_lake, radius_km=30_000).count()
        == 2000 * 150
    )


def test_clusters_merge_across_tiles_but_not_across_antimeridian(spark):
    zigzag_points = [
        (f"P{abs(x):05d}{x > 0}", (abs(x % 600 - 300) - 150) / 64, x / 64)
        for x in range(-6000, 6000)
    ]
    antimeridian_points = [
        ("east", 50.0, 180.0),
        ("west", 50.0, -180.0),
        ("west and north", 50 + 1 / 64, -180.0),
    ]
    clusters_df = cluster_by_grid(
        create_df(spark, zigzag_points + antimeridian_points, POINTS_SCHEMA), "id", 64
    )
    assert rows_of(
        clusters_df.select("cluster_id", "cluster_points", "cluster_cells").distinct()
    ) == [
        ("P00000False", 12_000, 12_000),
        ("east", 1, 1),
        ("west", 2, 2),
    ]
