"""Tests that shuffle partition counts scale with input rows so that task sizes stay bounded."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, collect_sorted_rows
from voltloom.operators import health, meter_faults, outages, series, skew, topology

METERS, TICKS, TASK_ROWS = 50, 1000, 2500


@pytest.fixture
def readings(spark, monkeypatch):
    """Synthetic readings sized for 20 tasks. Each meter misses tick 7 and sags at tick 9."""
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)
    ticks_df = spark.range(METERS * TICKS).selectExpr(
        f"id div {TICKS} meter", f"id % {TICKS} tick"
    )
    return ticks_df.where("tick != 7").selectExpr(
        "meter AS meter_id",
        "1L AS transformer_id",
        "timestamp_seconds(30 * tick) AS event_time",
        "if(tick = 9, 200D, 230D) AS voltage_v",
        "2.4D AS power_kw",
    )


@pytest.fixture
def snapshots(readings):
    """One synthetic snapshot per reading. Each transformer is overloaded and offline at tick 9."""
    return readings.selectExpr(
        "meter_id AS transformer_id",
        "event_time",
        "event_time AS ingestion_time",
        "voltage_v < 220 AS is_offline",
        "if(voltage_v < 220, 120D, 50D) AS load_pct",
    )


def assert_sized_by_rows(df):
    partition_counts = map(
        int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    )
    assert METERS * TICKS <= max(partition_counts, default=0) * 1.5 * TASK_ROWS


def assert_every_shuffle_sized_by_rows(df):
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", get_physical_plan(df)
    )
    assert METERS * TICKS <= min(map(int, partition_counts)) * 1.5 * TASK_ROWS


def scale_event_times(readings, factor):
    return readings.withColumn(
        "event_time", F.timestamp_seconds(F.unix_seconds("event_time") * factor)
    )


@pytest.mark.parametrize("copies", [0, 50_000])
def test_group_by_event_time_bounds_partition_size(spark, readings, copies):
    duplicates_df = spark.range(copies).selectExpr(
        "0L AS meter_id", "timestamp_seconds(0) AS event_time"
    )
    counts_df = series.group_by_event_time(
        readings.select(duplicates_df.columns).union(duplicates_df), "meter_id"
    ).count()

    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            counts_df.groupBy(F.spark_partition_id()).count()
        )
    ]

    assert (
        sum(partition_sizes) == METERS * (TICKS - 1)
        and max(partition_sizes) < 2 * TASK_ROWS
    )


def test_transformer_history_partitions_scale_with_input(readings):
    history = topology.meter_transformer_history(readings)

    assert_sized_by_rows(history)
    assert (
        collect_sorted_rows(history, "is_current", "moment_count")
        == [(True, TICKS - 1)] * METERS
    )


def test_estimate_partitions_scale_with_input(readings):
    estimates = meter_faults.estimate_missing_readings(readings)

    assert_sized_by_rows(estimates)
    assert collect_sorted_rows(estimates, "estimated_power_kw") == [(2.4,)] * METERS


def test_gap_partitions_scale_with_input(readings):
    gaps = meter_faults.reading_gaps(readings, cadence=timedelta(seconds=20))

    assert_sized_by_rows(gaps)
    assert collect_sorted_rows(gaps, "gap_seconds") == [(60.0,)] * METERS


def test_topology_check_partitions_scale_with_input(readings):
    result = topology.topology_check(readings)

    assert_sized_by_rows(result)
    assert (
        collect_sorted_rows(result, "slot_count", "is_suspect")
        == [(TICKS - 1, False)] * METERS
    )


def test_excursion_partitions_scale_with_input(readings):
    excursions = meter_faults.voltage_excursions(readings)

    assert_sized_by_rows(excursions)
    assert (
        collect_sorted_rows(excursions, "kind", "extreme_voltage_v")
        == [("sag", 200.0)] * METERS
    )


def test_cross_block_estimate_partitions_scale_with_input(readings):
    estimates = meter_faults.estimate_missing_readings(
        scale_event_times(readings, 30),
        longest_gap=2 * series.BLOCK,
        cadence=series.BLOCK,
    )

    assert_every_shuffle_sized_by_rows(estimates)
    assert (
        collect_sorted_rows(estimates, "estimated_power_kw", "estimated_energy_kwh")
        == [(2.4, 0.6)] * METERS
    )


def test_cross_block_gap_partition_size_is_bounded(readings):
    gaps = meter_faults.reading_gaps(scale_event_times(readings, 30))

    partition_sizes = [
        size
        for _, size in collect_sorted_rows(gaps.groupBy(F.spark_partition_id()).count())
    ]

    assert (
        sum(partition_sizes) == METERS * (TICKS - 2)
        and max(partition_sizes) < 4 * TASK_ROWS
    )


@pytest.mark.parametrize(
    "operator", [topology.meter_transformer_history, meter_faults.stuck_meters]
)
def test_cross_block_run_partitions_scale_with_input(readings, operator):
    result = operator(
        scale_event_times(readings, 30).withColumn("current_a", F.lit(10.0))
    )

    assert_every_shuffle_sized_by_rows(result)
    assert collect_sorted_rows(result, "meter_id") == [
        (meter_id,) for meter_id in range(METERS)
    ]


def test_cross_block_transition_partitions_scale_with_input(snapshots):
    events = outages.status_transitions(scale_event_times(snapshots, 30))

    assert_every_shuffle_sized_by_rows(events)
    assert collect_sorted_rows(events, "event_type") == sorted(
        [(outages.TRIP,), (outages.RECLOSE,)] * METERS
    )


def test_cross_block_excursion_partitions_scale_with_input(readings):
    excursions = meter_faults.voltage_excursions(scale_event_times(readings, 30))

    assert_every_shuffle_sized_by_rows(excursions)
    assert (
        collect_sorted_rows(excursions, "kind", "extreme_voltage_v")
        == [("sag", 200.0)] * METERS
    )


def test_cross_block_overload_partitions_scale_with_input(snapshots):
    episodes = health.overload_episodes(scale_event_times(snapshots, 30))

    assert_every_shuffle_sized_by_rows(episodes)
    assert (
        collect_sorted_rows(episodes, "moment_count", "peak_load_pct")
        == [(1, 120.0)] * METERS
    )
