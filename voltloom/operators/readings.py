"""Validation, deduplication and derived metrics for meter readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import READING_INTERVAL, utc_date
from voltloom.functions.electrical import (
    compute_energy_kwh,
    compute_power_kw,
    reactive_energy_ratio,
)
from voltloom.functions.exact import to_fixed_point
from voltloom.operators.joins import filter_by_keys
from voltloom.operators.rules import Rules
from voltloom.operators.series import group_by_event_time
from voltloom.operators.time_joins import with_nearest
from voltloom.sources.scratch import checkpointed

MAX_PLAUSIBLE_VOLTS = 300

# Plausibility checks for raw readings. Only the first two rules reject nulls.
PLAUSIBILITY_RULES: Rules = {
    "missing_key": "meter_id IS NOT NULL AND transformer_id IS NOT NULL AND event_time IS NOT NULL",
    "missing_measure": """voltage_v IS NOT NULL AND current_a IS NOT NULL
        AND power_kw IS NOT NULL AND energy_kwh_interval IS NOT NULL""",
    "voltage_range": f"voltage_v IS NULL OR voltage_v BETWEEN 0 AND {MAX_PLAUSIBLE_VOLTS}",
    "negative_flow": "least(current_a, power_kw, energy_kwh_interval, 0) >= 0",
    "power_factor_range": "power_factor IS NULL OR power_factor BETWEEN 0 AND 1",
    "future_time": "(event_time > ingestion_time) IS NOT TRUE",
}

USABLE_POWER_FACTOR = "power_factor > 0 AND power_factor <= 1"


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by meter and event time, with the original row count in `copy_count`.

    The latest ingested row is kept in full, so a resend corrects earlier versions. Ties are broken
    by the highest values.
    """
    precedence = F.struct(
        "ingestion_time",
        "energy_kwh_interval",
        "power_kw",
        "voltage_v",
        "current_a",
        "power_factor",
        "transformer_id",
    )
    return (
        readings.groupBy("meter_id", "event_time")
        .agg(F.max(precedence).alias("kept"), F.count("*").alias("copy_count"))
        .select(
            "meter_id",
            "kept.transformer_id",
            "event_time",
            "kept.voltage_v",
            "kept.current_a",
            "kept.power_kw",
            "kept.power_factor",
            "kept.energy_kwh_interval",
            "kept.ingestion_time",
            "copy_count",
        )
    )


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return all readings with a duplicated (meter_id, event_time) key, without sorting."""
    key_counts = group_by_event_time(readings, "meter_id").count()
    duplicate_keys = checkpointed(
        key_counts.where(F.col("count") > 1).select("meter_id", "event_time")
    )
    return filter_by_keys(readings, duplicate_keys)


def derive_power_energy(
    readings: DataFrame, cadence: timedelta = READING_INTERVAL
) -> DataFrame:
    """Derive power and energy from voltage and current and compare them with reported values."""
    power = compute_power_kw(to_fixed_point("voltage_v"), to_fixed_point("current_a"))
    energy = compute_energy_kwh(power, cadence)
    return readings.select(
        "meter_id",
        "event_time",
        power.alias("derived_power_kw"),
        energy.alias("derived_energy_kwh"),
        (F.col("power_kw") == power.to_double()).alias("power_matches"),
        (F.col("energy_kwh_interval") == energy.to_double()).alias("energy_matches"),
    )


def transformer_load(readings: DataFrame) -> DataFrame:
    """Compute each transformer's load per ingestion batch as the sum of its meters' power."""
    return readings.groupBy("transformer_id", "ingestion_time").agg(
        to_fixed_point("power_kw").sum().round(2).alias("load_kw"),
        F.count("*").alias("reading_count"),
    )


def meter_offline_flags(
    readings: DataFrame, snapshots: DataFrame, tolerance: timedelta = READING_INTERVAL
) -> DataFrame:
    """Flag each reading with the status of its transformer's nearest snapshot within `tolerance`.

    This distinguishes zero readings caused by an outage from those of an idle meter.
    """
    statuses = snapshots.groupBy("transformer_id", "event_time").agg(
        F.max("is_offline").alias("is_offline")
    )
    columns = ["meter_id", "transformer_id", "event_time", "power_kw"]
    return with_nearest(
        readings.select(columns), statuses, ["transformer_id"], tolerance
    ).select(
        *columns,
        F.col("nearest.event_time").alias("snapshot_time"),
        "nearest.is_offline",
    )


def reactive_energy(readings: DataFrame) -> DataFrame:
    """Compute active and reactive energy and effective power factor per meter and UTC month."""
    reactive_kvarh = F.col("energy_kwh_interval") * reactive_energy_ratio(
        F.col("power_factor")
    )
    return (
        readings.where(F.col("energy_kwh_interval") > 0)
        .where(USABLE_POWER_FACTOR)
        .groupBy(
            "meter_id", F.trunc(utc_date("event_time"), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("reading_count"),
            to_fixed_point("energy_kwh_interval").sum().alias("active_kwh"),
            F.sum(reactive_kvarh).alias("reactive_kvarh"),
        )
        .withColumn(
            "effective_power_factor",
            F.col("active_kwh") / F.hypot("active_kwh", "reactive_kvarh"),
        )
    )
