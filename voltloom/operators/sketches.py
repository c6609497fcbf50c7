"""Approximate per-area metrics from bounded-size sketches and histograms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import utc_date
from voltloom.operators.billing import group_by_bill
from voltloom.operators.joins import with_location
from voltloom.sources.catalog import Table

DAILY_METER_SKETCHES = Table(
    "gold",
    "daily_meter_sketches",
    "area_name string, date date, reading_count bigint, meters binary",
    partitioned_by=("date",),
)

_VOLTAGE_QUANTILES = {"p05_v": 0.05, "p50_v": 0.5, "p95_v": 0.95}


def daily_meter_sketches(
    readings: DataFrame, locations: DataFrame, lg_k: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of reporting meters per area and UTC day.

    Each sketch has `2 ** lg_k` registers: by default at most 16 KB, with a 0.8% standard error.
    """
    return (
        with_location(group_by_bill(readings).count(), locations, "area_name")
        .groupBy("area_name", "date")
        .agg(
            F.sum("count").alias("reading_count"),
            F.hll_sketch_agg("meter_id", lg_k).alias("meters"),
        )
    )


def approx_active_meters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct meters per area by day, week (from Monday) and month from daily sketches."""
    periods = sketches.selectExpr(
        "*",
        """stack(3, 'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'))
        AS (period_type, period_start)""",
    )
    merged_sketch = F.hll_union_agg("meters")
    # An unmerged sketch's estimate depends on input order. Union the sketch with itself so that
    # the estimate depends only on the set of meters.
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return periods.groupBy("area_name", "period_type", "period_start").agg(
        F.sum("reading_count").alias("reading_count"), estimate.alias("approx_meters")
    )


def approx_voltage_quantiles(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute percentiles of positive voltages per area and UTC day from a histogram.

    Meters report hundredths of a volt, so a day has a few thousand bins regardless of the number of
    readings. Bins are pre-aggregated per transformer to avoid hot keys in the join.
    """
    bins = (
        readings.where(F.col("voltage_v") > 0)
        .groupBy("transformer_id", utc_date("event_time").alias("date"), "voltage_v")
        .count()
    )
    running_window = Window.partitionBy("area_name", "date").orderBy("voltage_v")
    day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantiles = (
        F.min(F.when(F.col("share") >= probability, F.col("voltage_v"))).alias(name)
        for name, probability in _VOLTAGE_QUANTILES.items()
    )
    return (
        with_location(bins, locations, "area_name")
        .groupBy("area_name", "date", "voltage_v")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "share",
            F.sum("count").over(running_window) / F.sum("count").over(day_window),
        )
        .groupBy("area_name", "date")
        .agg(F.sum("count").alias("reading_count"), *quantiles)
    )
