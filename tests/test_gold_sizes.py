"""Gold table builds must scale task count, not task size, as the fact tables grow."""

import pytest

from tests.grids import Grid, make_reading
from tests.helpers import collect_sorted_rows, settings
from voltloom.operators import skew
from voltloom.plans import publishing
from voltloom.queries import layers
from voltloom.sources import catalog, splits
from voltloom.sources.warehouse import Warehouse

TASK_ROWS, DAY = 5, 86_400


@pytest.fixture
def meters(spark, landing_dir, monkeypatch):
    """Land one reading per meter, enough for two tasks per core, and return the meter IDs."""
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)
    meter_ids = range(2 * max(spark.sparkContext.defaultParallelism, 4) * TASK_ROWS)
    Grid([make_reading(meter_id, meter_id, 0) for meter_id in meter_ids]).land(
        landing_dir
    )
    return meter_ids


@pytest.fixture
def tasks(spark, monkeypatch):
    """Record the DataFrame partition count for each rebuilt table."""
    partition_counts = {}
    original_replace = Warehouse.replace

    def replace_spy(warehouse, table, df):
        partition_counts[table] = df.rdd.getNumPartitions()
        original_replace(warehouse, table, df)

    monkeypatch.setattr(Warehouse, "replace", replace_spy)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield partition_counts


@pytest.mark.parametrize(("wanted", "used"), [(3, "7"), (30, "30")])
def test_small_task_session_caps_partition_size_without_reducing_partition_count(
    spark, wanted, used
):
    size_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]

    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        session = splits.create_small_task_session(spark, wanted)

    assert session.conf.get("spark.sql.shuffle.partitions") == used
    assert [session.conf.get(key) for key in size_keys] == [str(splits.SPLIT_BYTES)] * 2


def test_update_task_count_scales_with_fact_rows(
    spark, landing_dir, warehouse, meters, tasks
):
    original_conf = spark.conf.getAll

    layers.medallion_run(spark, landing_dir, warehouse.root)
    Grid([make_reading(0, 0, 30, arrived=DAY)]).land(landing_dir)
    layers.medallion_run(spark, landing_dir, warehouse.root)

    for table in (catalog.BILLING_SUMMARY, catalog.AREA_DEMAND):
        assert tasks[table] * TASK_ROWS >= len(meters)
    bills = collect_sorted_rows(
        spark.table("billing_summary"), "meter_id", "reading_count"
    )
    assert bills == [(0, 2), *((meter_id, 1) for meter_id in meters[1:])]
    assert spark.conf.getAll == original_conf


def test_publish_task_count_scales_with_fact_rows(
    spark, landing_dir, warehouse, meters, tasks
):
    data_dictionary = layers.publish_catalog(spark, landing_dir, warehouse.root)
    meter_id_stats = data_dictionary.where(
        "table_name = 'billing_summary' AND column_name = 'meter_id'"
    )
    counts = collect_sorted_rows(meter_id_stats, "row_count", "null_count")
    for layer in publishing.LAYERS:
        spark.sql(f"DROP DATABASE {layer} CASCADE")

    assert tasks[catalog.BILLING_SUMMARY] * TASK_ROWS >= len(meters)
    assert counts == [(len(meters), 0)]
