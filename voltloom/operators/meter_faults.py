"""Meter fault detection: reading gaps, silent meters, stuck values and voltage excursions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    MINUTE,
    SECOND,
    READING_INTERVAL,
    to_micros,
    micros_between,
    period_start,
)
from voltloom.functions.electrical import compute_energy_kwh
from voltloom.functions.exact import (
    FixedPoint,
    to_fixed_point,
    divide_truncated,
    divide_half_up,
)
from voltloom.operators.joins import lookup
from voltloom.operators.series import group_by_event_time, find_runs, with_next

NORMAL_VOLTS = (220, 240)


def reading_gaps(
    readings: DataFrame, cadence: timedelta = READING_INTERVAL
) -> DataFrame:
    """Find each meter's gaps longer than twice `cadence` and count the missed readings."""
    groups = group_by_event_time(readings, "meter_id")
    runs = find_runs(
        groups.count(), "meter_id", max_gap=2 * cadence, row_count=groups.row_count
    )
    gap_micros = micros_between("end_time", "next_start")
    return runs.where(F.col("next_start").isNotNull()).select(
        "meter_id",
        F.col("end_time").alias("gap_start"),
        F.col("next_start").alias("gap_end"),
        (gap_micros / to_micros(SECOND)).alias("gap_seconds"),
        (
            divide_truncated(gap_micros + to_micros(cadence / 2), to_micros(cadence))
            - 1
        ).alias("missed_readings"),
    )


def estimate_missing_readings(
    readings: DataFrame,
    longest_gap: timedelta = 15 * MINUTE,
    cadence: timedelta = READING_INTERVAL,
) -> DataFrame:
    """Linearly interpolate empty time slots between populated slots at most `longest_gap` apart.

    Each slot spans one `cadence` and uses the meter's maximum power in that interval.
    """
    power = to_fixed_point("power_kw")
    slotted_readings = readings.where(F.col("power_kw").isNotNull()).withColumn(
        "event_time", period_start("event_time", cadence)
    )
    slot_groups = group_by_event_time(slotted_readings, "meter_id")
    steps = divide_truncated(
        micros_between("event_time", "next.event_time"), to_micros(cadence)
    )
    gaps = with_next(
        slot_groups.agg(F.max(power.units).alias("power")),
        "meter_id",
        ["event_time", "power"],
        keep=steps.between(2, longest_gap // cadence),
        row_count=slot_groups.row_count,
    )
    step = F.col("step")
    weighted_sum = F.col("power") * (steps - step) + F.col("next.power") * step
    estimated_power = FixedPoint(divide_half_up(weighted_sum, steps), power.places)
    slot_start = F.timestamp_micros(
        F.unix_micros("event_time") + step * to_micros(cadence)
    )
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), steps - 1))).select(
        "meter_id",
        slot_start.alias("slot_start"),
        estimated_power.alias("estimated_power_kw"),
        compute_energy_kwh(estimated_power, cadence).alias("estimated_energy_kwh"),
    )


def silent_meters(
    readings: DataFrame, snapshots: DataFrame, max_silence: timedelta = 15 * MINUTE
) -> DataFrame:
    """Find meters whose last reading lags its transformer's last activity by over `max_silence`."""
    last_seen = readings.groupBy("meter_id", "transformer_id").agg(
        F.max("event_time").alias("event_time")
    )
    meters = (
        last_seen.groupBy("meter_id")
        .agg(F.max(F.struct("event_time", "transformer_id")).alias("last"))
        .selectExpr(
            "meter_id", "last.transformer_id", "last.event_time AS last_reading_time"
        )
    )
    transformers = (
        last_seen.drop("meter_id")
        .unionByName(snapshots.select("transformer_id", "event_time"))
        .groupBy("transformer_id")
        .agg(F.max("event_time").alias("transformer_last_seen"))
    )
    silence_micros = micros_between("last_reading_time", "transformer_last_seen")
    return (
        lookup(meters, transformers, ["transformer_id"])
        .where(silence_micros > to_micros(max_silence))
        .withColumn("silent_minutes", silence_micros / to_micros(MINUTE))
    )


def stuck_meters(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find runs of at least `min_readings` with the same non-zero voltage and the same current.

    Readings are deduplicated per meter and timestamp by highest voltage, then highest current.
    """
    value_columns = ["voltage_v", "current_a"]
    valid_readings = readings.where("voltage_v IS NOT NULL AND current_a IS NOT NULL")
    groups = group_by_event_time(valid_readings, "meter_id")
    points = groups.agg(F.max(F.struct(*value_columns)).alias("kept")).select(
        "*", "kept.*"
    )
    is_stuck = (F.col("moment_count") >= min_readings) & (F.col("voltage_v") != 0)
    return find_runs(
        points, "meter_id", value_columns, keep=is_stuck, row_count=groups.row_count
    ).select(
        "meter_id",
        "start_time",
        "end_time",
        F.col("moment_count").alias("reading_count"),
        *value_columns
    )


def voltage_excursions(
    readings: DataFrame,
    normal_volts: tuple[float, float] = NORMAL_VOLTS,
    max_gap: timedelta = 3 * READING_INTERVAL,
) -> DataFrame:
    """Find each meter's sags below and swells above `normal_volts`, with their extreme voltages.

    Readings are deduplicated per meter and timestamp by highest voltage. Zero voltage indicates an
    outage and does not count as a sag.
    """
    min_volts, max_volts = normal_volts
    volts = F.max("voltage_v")
    is_sag = (volts > 0) & (volts < min_volts)
    is_swell = volts > max_volts
    groups = group_by_event_time(
        readings.where(F.col("voltage_v").isNotNull()), "meter_id"
    )
    points = groups.agg(
        F.when(is_sag, "sag").when(is_swell, "swell").alias("kind"),
        F.when(is_sag, volts).alias("sag_volts"),
        F.when(is_swell, volts).alias("swell_volts"),
    )
    excursions = find_runs(
        points,
        "meter_id",
        ["kind"],
        max_gap=max_gap,
        measures={"sag_volts": F.min, "swell_volts": F.max},
        keep=F.col("kind").isNotNull(),
        row_count=groups.row_count,
    )
    return excursions.select(
        "meter_id",
        "kind",
        "start_time",
        "end_time",
        "moment_count",
        F.coalesce("sag_volts", "swell_volts").alias("extreme_voltage_v"),
    )
