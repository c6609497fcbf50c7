"""Meter-to-transformer mapping: default assignment, history and voltage-based validation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import READING_INTERVAL, period_index
from voltloom.functions.exact import to_fixed_point
from voltloom.operators.readings import MAX_PLAUSIBLE_VOLTS
from voltloom.operators.series import group_by_event_time, find_runs, with_running_total
from voltloom.operators.skew import group_within_partition


def round_robin_number(meter_id: Column, transformer_count: Column) -> Column:
    """Assign meters 1, 2, 3, ... to transformers 1 to n round-robin; return null if n is 0."""
    count = F.nullifzero(transformer_count)
    return F.coalesce(F.nullifzero(F.pmod(meter_id, count)), count)


def assign_transformer(raw_readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each meter's default transformer and its count of readings with no transformer_id.

    Transformers in `locations` are numbered by ascending id, 16 bits of the id at a time, so that
    no task sorts more than 65,536 rows regardless of the id distribution.
    """
    prefixes = [F.shiftright("transformer_id", bits) for bits in (48, 32, 16)]
    numbered = with_running_total(
        locations.select("transformer_id"), [], ["transformer_id"], F.lit(1), prefixes
    ).selectExpr(
        "running_total AS transformer_no", "transformer_id AS default_transformer_id"
    )
    transformer_count = locations.agg(F.count("*")).scalar()
    return (
        raw_readings.where(F.col("meter_id").isNotNull())
        .groupBy("meter_id")
        .agg(F.count_if(F.col("transformer_id").isNull()).alias("unassigned_readings"))
        .withColumn(
            "transformer_no", round_robin_number(F.col("meter_id"), transformer_count)
        )
        .join(numbered, "transformer_no", "left")
        .select(
            "meter_id",
            "transformer_no",
            "default_transformer_id",
            "unassigned_readings",
        )
    )


def meter_transformer_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each meter's reported transformer, with no overlaps or gaps.

    If readings with the same event_time conflict, the highest transformer_id is used.
    """
    groups = group_by_event_time(readings, "meter_id")
    assignments = groups.agg(F.max("transformer_id").alias("transformer_id"))
    return find_runs(
        assignments, "meter_id", ["transformer_id"], row_count=groups.row_count
    ).select(
        "meter_id",
        "transformer_id",
        F.col("start_time").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("next_start").isNull().alias("is_current"),
        "moment_count",
    )


def topology_check(
    readings: DataFrame,
    min_slots: int = 30,
    min_correlation: float = 0.5,
    cadence: timedelta = READING_INTERVAL,
) -> DataFrame:
    """Correlate each meter's voltage with the mean of the other meters on its transformer.

    Meters on one transformer see the same fluctuations, so a low correlation suggests an incorrect
    mapping. The peer mean is derived from the slot total minus the meter's own value, which avoids
    a self-join. The correlation is null if either series is constant.
    """
    slot_window = Window.partitionBy("transformer_id", "slot")
    peer_count = F.count("*").over(slot_window) - 1
    valid_readings = readings.where(
        (F.col("voltage_v") > 0) & (F.col("voltage_v") <= MAX_PLAUSIBLE_VOLTS)
    )
    with_slot = valid_readings.withColumn("slot", period_index("event_time", cadence))
    slot_voltages = (
        group_within_partition(with_slot, ["transformer_id", "slot"], "meter_id")
        .agg(F.max(to_fixed_point("voltage_v").units).alias("own"))
        .withColumn(
            "peer",
            F.try_divide(F.sum("own").over(slot_window) - F.col("own"), peer_count),
        )
        .where(F.col("peer").isNotNull())
    )
    both_vary = (F.min("own") < F.max("own")) & (F.min("peer") < F.max("peer"))
    pearson = F.try_divide(
        F.covar_pop("own", "peer"), F.stddev_pop("own") * F.stddev_pop("peer")
    )
    return (
        slot_voltages.groupBy("meter_id", "transformer_id")
        .agg(
            F.count("*").alias("slot_count"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .where(F.col("slot_count") >= min_slots)
        .withColumn(
            "is_suspect",
            F.coalesce(F.col("correlation") < min_correlation, F.lit(False)),
        )
    )
