"""Tests for landing logs, warehouse tables, upserts and the shared scratch directory."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tests.grids import Grid, at, create_table_df, make_reading, make_snapshot
from tests.helpers import assert_same_rows, data_files, collect_sorted_rows
from voltloom.sources import scratch
from voltloom.sources.catalog import (
    BRONZE_METERS,
    BRONZE_TRANSFORMERS,
    GRID_EVENTS,
    METER_READINGS,
    TARIFFS,
    TRANSFORMER_SNAPSHOTS,
    Table,
)
from voltloom.sources.formats import FORMATS
from voltloom.sources.landing import Landing
from voltloom.sources.schema_checks import SchemaMismatch
from voltloom.sources.upsert import UpsertTable
from voltloom.sources.warehouse import Warehouse
from voltloom.streaming.sinks import append_to, await_streams

PARTITIONED_COUNTS = Table(
    "live", "counts", "id int, n bigint, day date", partitioned_by=("day",)
)
UNPARTITIONED_COUNTS = Table("gold", "counts", PARTITIONED_COUNTS.columns)
MONDAY = date(2026, 3, 30)
TUESDAY = date(2026, 3, 31)


@pytest.mark.parametrize("file_format", FORMATS, ids=lambda fmt: fmt.name)
def test_landed_rows_round_trip_through_batch_and_streaming_reads(
    spark, tmp_path, warehouse, file_format
):
    landing = Landing(spark, str(tmp_path / "landing"), file_format)
    statuses = [None, "", " offline ", 'fault, "relay"\nsee \\log', "défaut"]
    rows = [
        make_snapshot(2**63 - 1, 0.000001, 0.1, status=status) for status in statuses
    ] * 2
    rows.append(make_snapshot(None, None, None, None, None))
    source = TRANSFORMER_SNAPSHOTS
    target = BRONZE_TRANSFORMERS

    landing.append(source, create_table_df(spark, source, rows[:1]))
    initial_files = set(Path(landing.root).rglob("part-*"))
    landing.deliver({source: create_table_df(spark, source, rows[1:])})
    await_streams(
        [append_to(warehouse, target, Landing(spark, landing.root).stream(source))]
    )

    assert initial_files < set(Path(landing.root).rglob("part-*"))
    assert_same_rows(landing.read(source), create_table_df(spark, source, rows))
    assert_same_rows(warehouse.read(target), create_table_df(spark, source, rows))


def test_handwritten_files_are_parsed_strictly_in_utc(spark, tmp_path):
    header = "service_band,tariff_price_per_kwh,effective_from,notes"
    (tmp_path / "tariffs.csv").write_text(f"{header}\nA,209.5,2025-07-01,\n")
    (tmp_path / "grid_events.json").write_text('{"event_time": "2026-03-31 12:00:00"}')
    (tmp_path / "meter_readings.json").write_text('{"meter_id": "one"}')
    landing = Landing(spark, str(tmp_path))

    assert collect_sorted_rows(landing.read(TARIFFS)) == [
        ("A", 209.5, "2025-07-01", None)
    ]
    assert collect_sorted_rows(landing.read(GRID_EVENTS), "event_time") == [(at(0),)]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        landing.read(METER_READINGS).collect()


def test_rejects_input_in_multiple_formats(spark, landing_dir):
    Path(landing_dir, "meter_readings.json").write_text("{}")

    with pytest.raises(SchemaMismatch, match="more than one format"):
        Landing(spark, landing_dir).read(METER_READINGS)


def test_empty_append_writes_no_files(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))

    assert not landing.append(
        METER_READINGS, create_table_df(spark, METER_READINGS, [])
    )
    assert not list(tmp_path.iterdir())


def test_empty_landing_log_can_be_streamed(spark, tmp_path, warehouse):
    landing = Landing(spark, str(tmp_path / "landing"))
    landing.create(METER_READINGS)

    await_streams([append_to(warehouse, BRONZE_METERS, landing.stream(METER_READINGS))])

    assert warehouse.read(BRONZE_METERS).isEmpty()


def test_stream_ingests_new_file_with_old_modification_time(
    spark, landing_dir, warehouse
):
    stream = Landing(spark, Grid([make_reading(1, 1, 0)]).land(landing_dir)).stream(
        METER_READINGS
    )
    await_streams([append_to(warehouse, BRONZE_METERS, stream)])
    initial_files = data_files(landing_dir)
    ((new_file, _),) = (
        data_files(Grid([make_reading(2, 1, 0)]).land(landing_dir)) - initial_files
    )
    os.utime(new_file, (1, 1))

    await_streams([append_to(warehouse, BRONZE_METERS, stream)])

    assert collect_sorted_rows(warehouse.read(BRONZE_METERS), "meter_id") == [
        (1,),
        (2,),
    ]


def test_rejects_input_with_schema_mismatch(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    invalid_df = create_table_df(spark, METER_READINGS, [make_reading(1, 1, 0)]).drop(
        "power_kw"
    )
    invalid_df = invalid_df.withColumn("meter_id", F.lit("one"))

    with pytest.raises(
        SchemaMismatch, match="meter_id is string, not bigint; power_kw is missing"
    ):
        landing.append(METER_READINGS, invalid_df)
    invalid_df.write.parquet(f"{landing.root}/meter_readings.parquet")
    with pytest.raises(SchemaMismatch):
        landing.stream(METER_READINGS)


def test_int_ids_and_ntz_timestamps_are_read_as_declared_types(
    spark, tmp_path, warehouse
):
    expected_df = create_table_df(spark, METER_READINGS, [make_reading(1, 1, 0)])
    noon_ntz = F.expr("TIMESTAMP_NTZ '2026-03-31 12:00:00'")
    input_df = expected_df.withColumns({"meter_id": F.lit(1), "event_time": noon_ntz})
    input_df.write.parquet(str(tmp_path / "meter_readings.parquet"))

    stream = Landing(spark, str(tmp_path)).stream(METER_READINGS)
    await_streams([append_to(warehouse, BRONZE_METERS, stream)])

    assert_same_rows(warehouse.read(BRONZE_METERS), expected_df)


def test_type_mismatch_in_later_file_fails_micro_batch(spark, landing_dir, warehouse):
    landing = Landing(spark, Grid([make_reading(1, 1, 0)]).land(landing_dir))
    stream = landing.stream(METER_READINGS)
    await_streams([append_to(warehouse, BRONZE_METERS, stream)])
    invalid_df = create_table_df(
        spark, METER_READINGS, [make_reading(2, 1, 0)]
    ).withColumn("voltage_v", F.lit("high"))
    invalid_df.write.parquet(f"{landing.root}/meter_readings.parquet", mode="append")

    with pytest.raises(StreamingQueryException, match="voltage_v"):
        await_streams([append_to(warehouse, BRONZE_METERS, stream)])

    assert collect_sorted_rows(warehouse.read(BRONZE_METERS), "meter_id") == [(1,)]


def make_counts_df(spark, *rows):
    return spark.createDataFrame(list(rows), PARTITIONED_COUNTS.schema)


def add_up(stored, new):
    return stored.unionByName(new).groupBy("id", "day").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_COUNTS, PARTITIONED_COUNTS], ids=["whole", "by_day"]
)
def test_replace_overwrites_all_existing_rows(spark, warehouse, table):
    for rows in ([(1, 1, MONDAY)], [(2, 2, TUESDAY)], [], [(3, 3, MONDAY)]):
        warehouse.replace(table, make_counts_df(spark, *rows))

        assert collect_sorted_rows(warehouse.read(table)) == rows


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    original_df = make_counts_df(spark, (1, 1, MONDAY))
    warehouse.replace(UNPARTITIONED_COUNTS, original_df)

    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace(
            UNPARTITIONED_COUNTS,
            original_df.withColumn("n", F.raise_error("lost").cast("long")),
        )

    assert_same_rows(warehouse.read(UNPARTITIONED_COUNTS), original_df)


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = UpsertTable(warehouse, PARTITIONED_COUNTS)
    table.upsert(
        "a",
        make_counts_df(spark, (1, 1, MONDAY), (2, 2, TUESDAY), (3, 3, TUESDAY)),
        ["id"],
    )
    monday_partition = f"{warehouse.path(PARTITIONED_COUNTS)}/day={MONDAY}"
    files_before = data_files(monday_partition)

    table.upsert("b", make_counts_df(spark, (3, 30, TUESDAY), (4, 4, TUESDAY)), ["id"])
    table.upsert("c", make_counts_df(spark), ["id"])

    assert collect_sorted_rows(table.read(), "id", "n") == [
        (1, 1),
        (2, 2),
        (3, 30),
        (4, 4),
    ]
    assert files_before and data_files(monday_partition) == files_before
    assert not data_files(warehouse.progress_path(PARTITIONED_COUNTS))


def test_merge_is_idempotent_for_any_update_id(spark, warehouse):
    table = UpsertTable(warehouse, PARTITIONED_COUNTS)
    for update_id in [
        "_first",
        "_first",
        "2026-03-30 12:00/*",
        "2026-03-30 12:00/*",
        "_first",
    ]:
        table.merge(update_id, make_counts_df(spark, (1, 1, MONDAY)), add_up)

    assert collect_sorted_rows(table.read(), "n") == [(2,)]


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    table = UpsertTable(warehouse, PARTITIONED_COUNTS)
    table.merge("a", make_counts_df(spark, (1, 1, MONDAY)), add_up)

    def failing_merge(stored, new):
        return add_up(stored, new).withColumn("n", F.raise_error("lost").cast("long"))

    with pytest.raises(PySparkException, match="lost"):
        table.merge("b", make_counts_df(spark, (1, 1, MONDAY)), failing_merge)
    assert collect_sorted_rows(table.read(), "n") == [(1,)]
    table.merge("b", make_counts_df(spark, (1, 1, MONDAY)), add_up)
    assert collect_sorted_rows(table.read(), "n") == [(2,)]


@pytest.mark.parametrize("retries", [["b", "c"], ["c", "b"]])
def test_updates_apply_exactly_once_after_crash_between_partition_swaps(
    spark, warehouse, monkeypatch, retries
):
    table = UpsertTable(warehouse, PARTITIONED_COUNTS)
    both_days_df = make_counts_df(spark, (1, 1, MONDAY), (2, 1, TUESDAY))
    table.merge("a", both_days_df, add_up)

    def crash_after_first_partition(self, target, df):
        self.initialise(target, df.where(F.col("day") == MONDAY))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_partitions", crash_after_first_partition)
        table.merge("b", both_days_df, add_up)
    for update_id in retries:
        table.merge(update_id, both_days_df, add_up)

    assert collect_sorted_rows(table.read(), "id", "n") == [(1, 3), (2, 3)]


def test_checkpoints_use_shared_scratch_directory(spark):
    scratch.checkpointed(spark.range(3))

    assert (
        Path(scratch.get_scratch_root(spark)).name
        in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_with_many_tasks_writes_one_file_per_small_partition(spark, warehouse):
    day = F.date_add(F.lit(MONDAY), (F.col("id") % 5).cast("int")).alias("day")
    df = spark.range(0, 200, 1, 8).select(
        F.col("id").cast("int"), F.col("id").alias("n"), day
    )

    warehouse.replace(PARTITIONED_COUNTS, df)

    assert len(list(Path(warehouse.path(PARTITIONED_COUNTS)).rglob("part-*"))) == 5
    assert_same_rows(warehouse.read(PARTITIONED_COUNTS), df)
