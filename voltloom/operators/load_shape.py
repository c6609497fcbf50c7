"""Load shape analysis over time and across transformers, for capacity sizing and loss detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    HOUR,
    READING_INTERVAL,
    period_index,
    period_start,
    utc_date,
)
from voltloom.functions.exact import to_fixed_point
from voltloom.operators.joins import lookup, with_location
from voltloom.operators.series import with_running_total

# Loads have two decimal places, so a block of this width has at most 10,000 distinct values.
_LOAD_BLOCK_KW = 100


def area_coincident_peak(health: DataFrame) -> DataFrame:
    """Compute the daily coincident peak demand and diversity factor for each area.

    The diversity factor is the sum of the individual transformer peaks divided by the area's peak.
    """
    loads = health.where(F.col("avg_load_kw").isNotNull()).withColumn(
        "date", utc_date("window_start")
    )
    peak_sort_key = F.struct(-F.col("demand_kw"), "window_start")
    coincident_peaks = (
        loads.groupBy("area_name", "date", "window_start")
        .agg(to_fixed_point("avg_load_kw").sum().alias("demand_kw"))
        .groupBy("area_name", "date")
        .agg(
            F.max("demand_kw").alias("coincident_peak_kw"),
            F.min(peak_sort_key)["window_start"].alias("peak_window_start"),
        )
    )
    noncoincident_peaks = (
        loads.groupBy("area_name", "date", "transformer_id")
        .agg(F.max("avg_load_kw").alias("avg_load_kw"))
        .groupBy("area_name", "date")
        .agg(
            F.count("*").alias("transformer_count"),
            to_fixed_point("avg_load_kw").sum().alias("sum_of_peaks_kw"),
        )
    )
    peak = F.col("coincident_peak_kw")
    return lookup(
        coincident_peaks, noncoincident_peaks, ["area_name", "date"]
    ).withColumn("diversity_factor", F.when(peak > 0, F.col("sum_of_peaks_kw") / peak))


def load_duration_curve(
    snapshots: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank load percentiles, peak load and load factor per transformer.

    Only online snapshots are included. The metrics come from a cumulative histogram, which avoids
    holding all of a transformer's load values in memory.
    """
    histogram = (
        snapshots.where(~F.col("is_offline") & F.col("load_kw").isNotNull())
        .groupBy("transformer_id", "load_kw")
        .count()
    )
    load, count = F.col("load_kw"), F.col("count")
    cumulative = with_running_total(
        histogram,
        ["transformer_id"],
        ["load_kw"],
        count,
        [F.floor(load / _LOAD_BLOCK_KW)],
    )
    snapshot_counts = histogram.groupBy("transformer_id").agg(
        F.sum(count).alias("snapshot_count")
    )

    def compute_percentile(percentile: int) -> Column:
        rank_reached = 100 * F.col("running_total") >= percentile * F.col(
            "snapshot_count"
        )
        return F.min(F.when(rank_reached, load)).alias(f"p{percentile}_kw")

    mean_load = (to_fixed_point("load_kw") * count).sum().to_double() / F.sum(count)
    return (
        lookup(cumulative, snapshot_counts, ["transformer_id"])
        .groupBy("transformer_id", "snapshot_count")
        .agg(
            *map(compute_percentile, percentiles),
            F.max(load).alias("peak_kw"),
            F.when(F.max(load) > 0, mean_load / F.max(load)).alias("load_factor"),
        )
    )


def hourly_load_profile(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute typical per-meter demand by service band and UTC hour, for weekdays and weekends.

    Each meter-hour with data is weighted equally, regardless of its number of readings.
    """
    power = to_fixed_point("power_kw")
    hourly_totals = (
        readings.where(F.col("power_kw").isNotNull())
        .groupBy(
            "meter_id", "transformer_id", period_start("event_time", HOUR).alias("hour")
        )
        .agg(F.sum(power.units).alias("power_units"), F.count("*").alias("power_count"))
    )
    meter_hours = (
        with_location(hourly_totals, locations, "service_band")
        .groupBy("service_band", "meter_id", "hour")
        .agg(
            (F.sum("power_units") / (F.sum("power_count") * 10**power.places)).alias(
                "kw"
            )
        )
    )
    return meter_hours.groupBy(
        "service_band",
        (F.weekday(utc_date("hour")) >= 5).alias("is_weekend"),
        F.pmod(period_index("hour", HOUR), F.lit(24)).cast("int").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("meter_hours"),
        F.count_distinct("meter_id").alias("meter_count"),
        F.avg("kw").alias("mean_kw"),
        F.max("kw").alias("max_kw"),
    )


def transformer_energy_balance(
    readings: DataFrame, snapshots: DataFrame, cadence: timedelta = READING_INTERVAL
) -> DataFrame:
    """Compare supplied and metered energy per transformer and UTC day.

    Only time slots (of length `cadence`) present in both inputs are compared. Each device is
    deduplicated to its maximum value per slot. Missing meters show up as losses.
    """
    slot = period_start("event_time", cadence).alias("slot")
    metered_by_slot = (
        readings.where(F.col("power_kw").isNotNull())
        .groupBy("transformer_id", slot, "meter_id")
        .agg(F.max("power_kw").alias("power_kw"))
        .groupBy("transformer_id", "slot")
        .agg(to_fixed_point("power_kw").sum().alias("power_kw"))
    )
    supplied_by_slot = (
        snapshots.where(F.col("load_kw").isNotNull())
        .groupBy("transformer_id", slot)
        .agg(F.max("load_kw").alias("load_kw"))
    )
    supplied_kw = to_fixed_point("load_kw").sum()
    metered_kw = to_fixed_point("power_kw").sum()
    power_totals = {
        "supplied_kwh": supplied_kw,
        "metered_kwh": metered_kw,
        "loss_kwh": supplied_kw - metered_kw,
    }
    loss_pct = F.when(
        F.col("supplied_kwh") > 0, 100 * F.col("loss_kwh") / F.col("supplied_kwh")
    )
    return (
        metered_by_slot.join(supplied_by_slot, ["transformer_id", "slot"])
        .groupBy("transformer_id", utc_date("slot").alias("date"))
        .agg(
            F.count("*").alias("slot_count"),
            *(
                (kw.to_double() / (HOUR / cadence)).alias(name)
                for name, kw in power_totals.items()
            ),
        )
        .withColumn("loss_pct", loss_pct)
    )
