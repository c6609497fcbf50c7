"""Aggregate meter readings into demand per transformer and time window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import WINDOW_DURATION, to_interval_string, period_start
from voltloom.functions.exact import (
    COLUMN_SCALES,
    FixedPoint,
    to_fixed_point,
    int_to_fixed_point,
)
from voltloom.operators.joins import with_location
from voltloom.sources.catalog import AREA_DEMAND


def meter_windows(
    readings: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute exact sums and counts per transformer, meter and epoch-aligned window.

    These partial aggregates are additive, so batch, streaming and incremental jobs all use them.
    Grouping by meter reduces skew from large transformers and allows meters to be counted later.
    """
    time_window = F.window("event_time", to_interval_string(window))
    return readings.groupBy("transformer_id", "meter_id", time_window).agg(
        F.sum(to_fixed_point("power_kw").units).alias("power_units"),
        F.sum(to_fixed_point("energy_kwh_interval").units).alias("energy_units"),
        F.sum(to_fixed_point("voltage_v").units).alias("voltage_units"),
        F.count(to_fixed_point("voltage_v").units).alias("voltage_count"),
        F.sum(to_fixed_point("power_factor").units).alias("factor_units"),
        F.count(to_fixed_point("power_factor").units).alias("factor_count"),
    )


def transformer_windows(meter_totals: DataFrame, meter_count: Column) -> DataFrame:
    """Roll up `meter_windows` rows into rounded metrics per transformer and window."""

    def sum_units(units_col: str, measure: str) -> FixedPoint:
        return FixedPoint(F.sum(units_col), COLUMN_SCALES[measure])

    avg_voltage = sum_units("voltage_units", "voltage_v").divide(
        int_to_fixed_point(F.sum("voltage_count")), 2
    )
    avg_power_factor = sum_units("factor_units", "power_factor").divide(
        int_to_fixed_point(F.sum("factor_count")), 3
    )
    metrics = {
        "total_load_kw": sum_units("power_units", "power_kw").round(2),
        "total_energy_kwh": sum_units("energy_units", "energy_kwh_interval").round(4),
        "active_meter_count": meter_count,
        "avg_voltage_v": avg_voltage,
        "avg_power_factor": avg_power_factor,
    }
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return (
        meter_totals.groupBy("transformer_id", "window")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("transformer_id", *bounds, *metrics)
    )


def meter_window_rollup(
    readings: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute load, energy, meter count, mean voltage and power factor per transformer and window.

    Also supports watermarked streams, since counting per-meter rows avoids a distinct aggregate.
    """
    return transformer_windows(meter_windows(readings, window), F.count("*"))


def max_capacity_per_transformer(snapshots: DataFrame) -> DataFrame:
    """Return the maximum capacity ever reported by each transformer."""
    return snapshots.groupBy("transformer_id").agg(
        F.max("capacity_kva").alias("capacity_kva")
    )


def with_headroom(windows: DataFrame, capacities: DataFrame) -> DataFrame:
    """Add load percentage and headroom from each window's rounded load and transformer capacity.

    Apparent load is load divided by power factor; a null or non-positive factor is treated as 1.
    """
    load = to_fixed_point("total_load_kw")
    power_factor = to_fixed_point("avg_power_factor")
    capacity = int_to_fixed_point(F.col("capacity_kva"))
    apparent_load = to_fixed_point("apparent_load_kva")
    safe_power_factor = power_factor.where(power_factor.units > 0).or_else(1)
    metrics = {
        "load_pct": (apparent_load * 100).divide(capacity, 2),
        "headroom_kva": capacity - apparent_load,
        "headroom_kw": (power_factor * capacity.units - load).round(2),
    }
    return (
        windows.withColumn(
            "apparent_load_kva", load.divide(safe_power_factor, 2).to_double()
        )
        .drop("capacity_kva")
        .join(
            capacities.select("transformer_id", "capacity_kva"),
            "transformer_id",
            "left",
        )
        .withColumns({name: metric.to_double() for name, metric in metrics.items()})
    )


def enrich_demand(
    windows: DataFrame, capacities: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add headroom and location columns to `transformer_windows` rows to produce area_demand.

    Existing area_demand rows can also be passed to refresh those columns.
    """
    headroom = with_headroom(windows, capacities)
    enriched = with_location(
        headroom, locations, "area_name", "service_band", "latitude", "longitude"
    )
    return enriched.select(AREA_DEMAND.schema.names)


def area_demand(
    readings: DataFrame,
    snapshots: DataFrame,
    locations: DataFrame,
    window: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Compute geo-tagged demand per transformer and window against its maximum reported capacity.

    total_load_kw sums the power of every reading, so in a full window it is about 30 times the
    physical load, which also distorts load_pct and the headroom columns. Use `mean_window_demand`
    for the physical load. Zero readings during outages lower the mean voltage, and their meters
    still count as active.
    """
    windows = meter_window_rollup(readings, window)
    return enrich_demand(windows, max_capacity_per_transformer(snapshots), locations)


def mean_window_demand(
    readings: DataFrame, snapshots: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Sum the meters' mean power per transformer and window, and compare it to the as-of capacity.

    Uses the latest positive capacity reported before the window ends, taking the larger on a tie.
    Both inputs are aggregated to one row per window before capacities are forward-filled.
    """
    window_start = period_start("event_time", window).alias("window_start")
    demand = (
        readings.where(F.col("power_kw").isNotNull())
        .groupBy("transformer_id", window_start, "meter_id")
        .agg(to_fixed_point("power_kw").mean().alias("meter_kw"))
        .groupBy("transformer_id", "window_start")
        .agg(F.count("*").alias("meter_count"), F.sum("meter_kw").alias("demand_kw"))
    )
    capacities = (
        snapshots.where(F.col("capacity_kva") > 0)
        .groupBy("transformer_id", window_start)
        .agg(
            F.max(F.struct("event_time", "capacity_kva"))["capacity_kva"].alias(
                "capacity_kva"
            )
        )
    )
    fill_window = Window.partitionBy("transformer_id").orderBy("window_start")
    return (
        demand.unionByName(capacities, allowMissingColumns=True)
        .withColumn(
            "capacity_kva", F.last("capacity_kva", ignorenulls=True).over(fill_window)
        )
        .where(F.col("meter_count").isNotNull())
        .withColumn("load_pct", 100 * F.col("demand_kw") / F.col("capacity_kva"))
    )
