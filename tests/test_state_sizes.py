"""Tests that a larger backlog increases the number of state partitions rather than their size."""

from pathlib import Path

import pytest

from tests.grids import Grid, make_reading
from tests.helpers import collect_sorted_rows
from voltloom.operators import skew
from voltloom.plans.definitions import LandingView
from voltloom.queries import live
from voltloom.streaming.watermarked import DISTINCT_READINGS

TASK_ROWS = 5


@pytest.fixture
def meters(spark, monkeypatch):
    """Return enough meter IDs for two tasks per core, assuming one reading per meter."""
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)
    return range(2 * max(spark.sparkContext.defaultParallelism, 4) * TASK_ROWS)


def test_deduplication_state_partition_count_is_set_by_initial_backlog(
    spark, meters, landing_dir, warehouse, monkeypatch
):
    def land_and_deduplicate(*meter_ids):
        Grid([make_reading(meter, 1, 0) for meter in meter_ids]).land(landing_dir)
        return collect_sorted_rows(
            live.stream_dedupe_readings(spark, landing_dir, warehouse.root), "meter_id"
        )

    original_conf = spark.conf.getAll
    state_dir = Path(warehouse.progress_path(DISTINCT_READINGS), "state")

    assert land_and_deduplicate(*meters) == [(meter,) for meter in meters]
    assert len(list(state_dir.glob("0/*/SSTs"))) * TASK_ROWS >= 0.75 * len(meters)
    assert len(list(state_dir.glob("0/[0-9]*"))) * TASK_ROWS >= len(meters)

    monkeypatch.setattr(
        LandingView, "read", lambda *_: pytest.fail("History was counted again")
    )
    assert land_and_deduplicate(-1, *meters) == [(meter,) for meter in (-1, *meters)]
    assert spark.conf.getAll == original_conf
