"""Tests for the physical plan properties that the jobs rely on to scale."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from tests.grids import (
    at,
    make_reading,
    make_silver_readings,
    make_silver_snapshots,
    make_snapshot,
)
from tests.helpers import assert_matches_sql, collect_sorted_rows, settings
from voltloom.operators import joins, meter_faults, time_joins
from voltloom.operators.readings import find_duplicate_readings
from voltloom.queries import bills, dashboard, interruptions, loading, metering
from voltloom.queries.index import QUERIES
from voltloom.queries.sql import statement

BATCH_MODULES = (bills, dashboard, interruptions, loading, metering)
REPORTS = [
    name for name, query in QUERIES.items() if inspect.getmodule(query) in BATCH_MODULES
]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        if isinstance(query, str):
            query = QUERIES[query](spark, str(data_root / "sf0.001"))
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_forced_broadcasts_and_cross_joins(
    spark, plan_of, name
):
    with settings(spark, NO_BROADCAST):
        assert not re.findall("Python|Pandas|Arrow|Cartesian|Broadcast", plan_of(name))


@pytest.mark.parametrize("name", ["billing_as_of_tariff", "transformer_scorecard"])
def test_results_match_sql_with_auto_broadcast_disabled(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")

    with settings(spark, NO_BROADCAST):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, statement(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "In(event_type, [breaker_reclose,breaker_trip])" in plan_of(
        "outages_by_time"
    )
    assert "IsNotNull(meter_id)" in plan_of("total_energy")
    assert (
        "ReadSchema: struct<meter_id:bigint,transformer_id:bigint,event_time:timestamp,"
        "energy_kwh_interval:double>"
    ) in plan_of("total_energy")


@pytest.mark.parametrize(
    "name",
    [
        "concurrent_outages",
        "estimate_missing_readings",
        "meter_offline_flags",
        "meter_transformer_history",
        "overload_episodes",
        "pair_outages",
        "reading_gaps",
        "status_transitions",
        "stuck_meters",
        "voltage_excursions",
    ],
)
def test_time_ordered_windows_are_partitioned_by_time_block(plan_of, name):
    windows = re.findall(r"Window \[.*\], \[(.*)\], \[(.*)\]", plan_of(name))

    partition_specs = [keys for keys, order in windows if "time#" in order]
    assert partition_specs and all(
        re.search("_block|_level", keys) for keys in partition_specs
    )


@pytest.mark.parametrize("name", ["top_consumers", "top_outage_transformers"])
def test_rankings_apply_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_voltages_are_aggregated_before_location_join(spark, plan_of):
    with settings(spark, NO_BROADCAST):
        join_subplan = plan_of("approx_voltage_quantiles").partition("SortMergeJoin")[2]

    assert re.search(
        r"HashAggregate\(keys=\[transformer_id.*partial_count", join_subplan
    )


def test_duplicate_detection_avoids_sorting_all_readings(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    readings_df = make_silver_readings(
        spark, [make_reading(1, 1, 0), make_reading(1, 2, 0), make_reading(1, 1, 30)]
    )

    with settings(spark, NO_BROADCAST):
        duplicates_df = find_duplicate_readings(readings_df)
        assert "ShuffledHashJoin" in plan_of(duplicates_df) and "Sort" not in plan_of(
            duplicates_df
        )

    assert collect_sorted_rows(duplicates_df, "transformer_id", "event_time") == [
        (1, at(0)),
        (2, at(0)),
    ]
    assert plan_of("duplicate_billing_impact").count("meter_readings.parquet") == 1


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_readings_are_prefiltered_before_joining_many_duplicate_keys(
    spark, plan_of, monkeypatch, words
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    readings_df = spark.range(20_000).selectExpr(
        "id % 7 AS meter_id", "timestamp_seconds(id) event_time"
    )
    resent_df = readings_df.where("unix_seconds(event_time) % 50 = 0")

    with settings(spark, NO_BROADCAST):
        duplicates_df = find_duplicate_readings(readings_df.union(resent_df))
        assert re.search(
            "(?s)ShuffledHashJoin.*Exchange.*BroadcastHashJoin", plan_of(duplicates_df)
        )

    assert collect_sorted_rows(duplicates_df) == sorted(
        collect_sorted_rows(resent_df) * 2
    )


def test_bloom_filter_has_few_false_positives(spark):
    df = spark.range(20_000)

    assert (
        400 <= joins._apply_bloom_filter(df, df.where("id % 50 = 0"), 100).count() < 800
    )


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 2), (50_000, 3)])
def test_deduplication_adds_a_shuffle_only_for_heavy_duplication(
    spark, plan_of, copies, shuffles
):
    event_time = (
        F.when(F.col("id") < copies, at(0)).otherwise(at(90)).alias("event_time")
    )
    readings_df = spark.range(copies + 1).select(
        F.least("id", F.lit(0)).alias("meter_id"), event_time
    )

    gaps_df = meter_faults.reading_gaps(readings_df)

    assert plan_of(gaps_df).count("Exchange") == shuffles
    assert collect_sorted_rows(gaps_df) == [(0, at(0), at(90), 90.0, 2)]


def test_nearest_join_spreads_duplicate_rows_across_partitions(spark):
    event_time = F.lit(at(0)).alias("event_time")
    duplicates_df = spark.range(400_000, numPartitions=32).select(
        F.lit(1).alias("transformer_id"), event_time
    )
    snapshots_df = make_silver_snapshots(spark, [make_snapshot(1, 5)]).select(
        "transformer_id", "event_time"
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }

    with settings(spark, shuffle_conf):
        matched_df = time_joins.with_nearest(
            duplicates_df, snapshots_df, ["transformer_id"], at(30) - at(0)
        )
        partition_counts_df = (
            matched_df.where("nearest IS NOT NULL")
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [size for (size,) in collect_sorted_rows(partition_counts_df, "count")]

    assert sum(sizes) == 400_000 and max(sizes) < 400_000 / 3


def test_aqe_splits_skewed_key_when_joining_back_an_aggregate(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "nullif(id % 3, 0) * id AS key"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }

    with settings(spark, NO_BROADCAST | skew_join_conf):
        joined_df = joins.lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        sizes = {size for *_, size in collect_sorted_rows(joined_df)}

        assert "skew=true" in plan_of(joined_df)
    assert max(sizes) == 20_000
