"""A large unsplittable input file must not be sorted and written by a single task."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.grids import Grid, make_reading
from tests.helpers import assert_same_rows, data_files, settings
from voltloom.plans import validation
from voltloom.queries import by_name, layers, quality
from voltloom.sources import catalog, splits
from voltloom.sources.landing import Landing

METERS = 2000
READINGS = METERS + 2


@pytest.fixture
def delivery(landing_dir, monkeypatch):
    """Land one single-day row group larger than the split size, with a duplicate and a null key."""
    Grid([make_reading(meter_id, 1, 0) for meter_id in [*range(METERS), 0, None]]).land(
        landing_dir
    )
    monkeypatch.setattr(splits, "SPLIT_BYTES", 8192)
    return landing_dir


@pytest.fixture
def small_tasks(spark):
    size_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    with settings(spark, {f"spark.sql.adaptive.{key}": "1k" for key in size_keys}):
        yield


def assert_balanced_output_files(warehouse, table, row_count):
    rows_per_file = [
        pq.read_metadata(path).num_rows for path, _ in data_files(warehouse.path(table))
    ]
    assert sum(rows_per_file) == row_count
    assert max(rows_per_file) < 0.6 * row_count


def test_publish_catalog_repartitions_large_file(
    spark, delivery, small_tasks, warehouse, monkeypatch
):
    monkeypatch.setattr(layers.publishing, "publish", lambda warehouse: None)
    monkeypatch.setattr(layers.publishing, "data_dictionary", lambda session: None)

    layers.publish_catalog(spark, delivery, warehouse.root)

    assert_balanced_output_files(warehouse, catalog.BRONZE_METERS, READINGS)
    raw_df = Landing(spark, delivery).read(catalog.METER_READINGS)
    assert_same_rows(warehouse.read(catalog.BRONZE_METERS), raw_df)


def test_validate_readings_repartitions_large_file(
    spark, delivery, small_tasks, warehouse
):
    rejected_count = quality.validate_readings(spark, delivery, warehouse.root).count()

    assert_balanced_output_files(
        warehouse, validation.CLEAN_READINGS, READINGS - rejected_count
    )


def test_stream_append_sink_repartitions_large_file(
    spark, delivery, small_tasks, warehouse
):
    by_name.stream_append_sink(spark, delivery, warehouse.root, "bronze_meters")

    assert_balanced_output_files(
        warehouse, replace(catalog.BRONZE_METERS, layer="mirror"), READINGS
    )


def test_small_partitions_are_coalesced_into_one_file(spark, delivery, warehouse):
    assert layers.ingest_meters(spark, delivery, warehouse.root).count() == READINGS
    assert len(data_files(warehouse.path(catalog.BRONZE_METERS))) == 1
