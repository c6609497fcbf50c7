"""Compare spatial queries with all-pairs SQL at locations that are edge cases for grid indexes."""

import random

import pytest
from pyspark.sql import functions as F

from tests.grids import Grid, make_location, make_snapshot, make_trip
from tests.helpers import assert_matches_sql, collect_sorted_rows
from voltloom.operators.components import connected_components
from voltloom.queries.index import QUERIES
from voltloom.queries.sql import statement

# Each entry: latitude, longitude, their spreads in degrees, and the transformer count.
DISTRICTS = [
    (0.0, 0.0, 0.06, 0.06, 150),
    (-45.0, 180.0, 0.04, 0.06, 80),
    (80.0, -60.0, 0.03, 0.2, 50),
    (90.0, 0.0, 0.03, 180.0, 40),
    (-89.98, 0.0, 0.02, 180.0, 40),
    (6.5, 3.4, 0.0006, 0.0006, 120),
    (6.5, 3.41, 0.0, 0.0, 120),
]


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory):
    rng, grid = random.Random(0), Grid()
    ids = iter(rng.sample(range(10**6), 1000))
    for base_lat, base_lon, lat_spread, lon_spread, count in DISTRICTS:
        for _ in range(count):
            transformer = next(ids)
            latitude = round(base_lat + rng.uniform(-lat_spread, lat_spread), 4)
            longitude = round(
                (base_lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180, 4
            )
            if rng.random() < 0.95:
                grid.locations.append(
                    make_location(transformer, latitude=latitude, longitude=longitude)
                )
            grid.snapshots.append(
                make_snapshot(transformer, 0, load=rng.randrange(40, 170, 5))
            )
            for _ in range(rng.choice([1, 4, 4, 4])):
                grid.events.append(
                    make_trip("t", transformer, rng.randrange(0, 2400, 20))
                )
    return grid.land(tmp_path_factory.mktemp("scattered"))


@pytest.mark.parametrize(
    "name", ["outage_hotspots", "outage_incidents", "nearest_spare_capacity"]
)
def test_query_matches_sql_at_poles_antimeridian_and_dense_clusters(
    spark, scattered, name
):
    assert (
        assert_matches_sql(QUERIES[name](spark, scattered), scattered, statement(name))
        > 300
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = spark.range(1, 3000).selectExpr("id AS a", "id - 1 AS b")
    star = spark.range(10_001, 10_500).selectExpr("10000L AS a", "id AS b")
    self_loop = spark.range(-1, 0).selectExpr("id AS a", "id AS b")

    components_df = connected_components(chain.union(star).union(star).union(self_loop))

    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert collect_sorted_rows(summary_df.drop("component")) == [
        (0, 2999, 3000),
        (10_000, 10_499, 500),
    ]
