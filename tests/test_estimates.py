"""Check that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.grids import at, create_table_df, make_location
from tests.helpers import collect_sorted_rows, run_duckdb
from voltloom.operators import sketches
from voltloom.queries import metering, quality
from voltloom.queries.sql import statement
from voltloom.sources.catalog import DIM_LOCATIONS

READINGS_WITH_LOCATIONS_SQL = f"({statement('conform_meters')}) LEFT JOIN transformer_locations USING (transformer_id)"


def assert_quantiles(estimates, sorted_values, quantiles, rank_error):
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + rank_error) * len(sorted_values)
        assert upper_rank >= (quantile - rank_error) * len(sorted_values)
    assert list(estimates) == sorted(estimates)


def test_voltage_quantiles(spark, any_landing):
    expected = run_duckdb(
        any_landing,
        f"""SELECT area_name, event_time::DATE, count(*), list(voltage_v ORDER BY voltage_v)
        FROM {READINGS_WITH_LOCATIONS_SQL} WHERE voltage_v > 0 GROUP BY ALL""",
    )

    actual = collect_sorted_rows(metering.approx_voltage_quantiles(spark, any_landing))

    for row, (*group, voltages) in zip(
        actual, collect_sorted_rows(expected), strict=True
    ):
        assert list(row[:3]) == group
        assert_quantiles(row[3:], voltages, [0.05, 0.5, 0.95], 0.0005)


def test_ingestion_lag(spark, any_landing):
    expected = run_duckdb(
        any_landing,
        f"""SELECT feed, ingestion_time::DATE, count(*), max(delay), list(delay ORDER BY delay)
        FROM (
            SELECT *, (epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6 AS delay
            FROM ({statement("arrivals")})
        ) WHERE delay IS NOT NULL GROUP BY ALL""",
    )

    actual = collect_sorted_rows(quality.approx_ingestion_lag(spark, any_landing))

    for row, (*group, lags) in zip(actual, collect_sorted_rows(expected), strict=True):
        assert list(row[:4]) == group
        assert_quantiles(row[4:], lags, [0.5, 0.95, 0.99], 0.0001)


def test_active_meters(spark, any_landing):
    expected = run_duckdb(
        any_landing,
        f"""SELECT area_name, period, date_trunc(period, event_time)::DATE, count(*),
            count(DISTINCT meter_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM {READINGS_WITH_LOCATIONS_SQL}) GROUP BY ALL""",
    )

    actual = collect_sorted_rows(metering.approx_active_meters(spark, any_landing))

    for (*row, estimate), (*group, meter_count) in zip(
        actual, collect_sorted_rows(expected), strict=True
    ):
        assert row == group
        assert estimate == pytest.approx(meter_count, rel=0.03)


def test_high_cardinality_sketches_stay_small_and_ignore_duplicates_and_order(spark):
    readings = spark.range(200_000, numPartitions=1).select(
        F.col("id").alias("meter_id"),
        F.lit(1).alias("transformer_id"),
        F.lit(at(0)).alias("event_time"),
    )
    locations = create_table_df(spark, DIM_LOCATIONS, [make_location(1)])
    baseline_df = sketches.daily_meter_sketches(readings, locations)
    duplicated_df = sketches.daily_meter_sketches(
        readings.union(readings).repartition(5), locations
    )

    estimates = {
        estimate
        for sketch_df in (baseline_df, duplicated_df)
        for (estimate,) in collect_sorted_rows(
            sketches.approx_active_meters(sketch_df), "approx_meters"
        )
    }

    assert list(estimates) == [pytest.approx(200_000, rel=0.03)]
    assert len(baseline_df.first().meters) < 17_000
