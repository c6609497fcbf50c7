"""Tests that streams read a backlog in small input splits, even when few cores are available."""

import pytest

from tests.grids import Grid, make_reading
from tests.helpers import data_files, collect_sorted_rows, settings
from voltloom.plans import live_jobs, validation
from voltloom.plans.definitions import open_tables
from voltloom.queries import layers, quality
from voltloom.sources import catalog, splits
from voltloom.streaming.sinks import await_streams

FILES = 7
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def backlog(spark, landing_dir, monkeypatch):
    """Land files that each count as a full split but that the session would read in one task."""
    for meter in range(FILES):
        Grid([make_reading(meter, 1, 0)] * 2).land(landing_dir)
    monkeypatch.setattr(splits, "SPLIT_BYTES", 4 * 2**20)
    single_task_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "4m",
    }
    with settings(spark, single_task_conf):
        yield landing_dir


def assert_one_file_per_split(warehouse, *tables):
    for table in tables:
        assert len(data_files(warehouse.path(table))) == FILES
        assert warehouse.read(table).count() == 2 * FILES


@pytest.mark.parametrize(
    ("own", "used"), [("1GB", splits.SPLIT_BYTES), ("2m", 2**21), ("99", 99)]
)
def test_reader_session_inherits_caller_config_without_modifying_it(spark, own, used):
    def load(reader_session):
        values = [
            reader_session.conf.get(key)
            for key in (MAX_PARTITION_BYTES_KEY, "spark.sql.session.timeZone")
        ]
        return reader_session.sql("SELECT ? AS split, ? AS zone", values)

    with settings(spark, {MAX_PARTITION_BYTES_KEY: own}):
        result = splits.read_in_small_splits(spark, load)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own

    assert result.sparkSession is spark
    assert collect_sorted_rows(result) == [
        (str(used), spark.conf.get("spark.sql.session.timeZone"))
    ]


def test_conform_meters_writes_one_file_per_split(spark, backlog, warehouse):
    layers.conform_meters(spark, backlog, warehouse.root)

    assert_one_file_per_split(warehouse, catalog.FACT_METERS)


def test_medallion_run_writes_one_file_per_split(spark, backlog, warehouse):
    layers.medallion_run(spark, backlog, warehouse.root)

    assert_one_file_per_split(warehouse, catalog.BRONZE_METERS, catalog.FACT_METERS)


def test_publish_catalog_writes_one_file_per_split(
    spark, backlog, warehouse, monkeypatch
):
    published = []
    monkeypatch.setattr(layers.publishing, "publish", published.append)
    monkeypatch.setattr(layers.publishing, "data_dictionary", lambda session: None)

    layers.publish_catalog(spark, backlog, warehouse.root)

    assert published == [warehouse]
    assert_one_file_per_split(warehouse, catalog.BRONZE_METERS, catalog.FACT_METERS)


def test_ingest_meters_writes_one_file_per_split(spark, backlog, warehouse):
    layers.ingest_meters(spark, backlog, warehouse.root)

    assert_one_file_per_split(warehouse, catalog.BRONZE_METERS)


def test_deduplication_runs_one_task_per_split(spark, backlog, warehouse):
    job = live_jobs.DISTINCT_READINGS
    tracker = spark.sparkContext.statusTracker()

    await_streams([query := job.start(open_tables(spark, backlog), warehouse, None)])

    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    task_counts = {
        tracker.getStageInfo(stage_id).numTasks
        for info in job_infos
        for stage_id in info.stageIds
    }
    assert len(data_files(f"{backlog}/meter_readings.parquet")) in task_counts
    assert collect_sorted_rows(job.read(warehouse), "meter_id") == [
        (meter,) for meter in range(FILES)
    ]


def test_validate_readings_writes_one_file_per_split(spark, backlog, warehouse):
    quality.validate_readings(spark, backlog, warehouse.root)

    assert_one_file_per_split(warehouse, validation.CLEAN_READINGS)
