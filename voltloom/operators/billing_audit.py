"""Audit the impact of duplicate readings, late data and missing reference data on daily bills."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    DAY,
    ALLOWED_LATENESS,
    period_start,
    shift_timestamp,
)
from voltloom.functions.exact import COLUMN_SCALES, FixedPoint, to_fixed_point
from voltloom.operators.billing import (
    BILL_KEY,
    sum_billed_energy,
    group_by_bill,
    compute_cost,
    priced_locations,
    with_latest_price,
)
from voltloom.operators.demand import max_capacity_per_transformer
from voltloom.operators.readings import dedupe_readings, find_duplicate_readings
from voltloom.sources.scratch import checkpointed


def duplicate_billing_impact(
    readings: DataFrame, locations: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return the bills that include duplicate readings, with the amount overbilled.

    Null energy counts as zero, as does a bill whose readings were all resent under another
    transformer. Duplicates are rare, so their keys are found first and only those rows are sorted.
    """
    duplicates = checkpointed(find_duplicate_readings(readings))

    def aggregate_by_bill(df: DataFrame, prefix: str) -> DataFrame:
        energy = to_fixed_point("energy_kwh_interval").sum().or_else(0).units
        return group_by_bill(df).agg(
            F.count("*").alias(f"{prefix}_rows"), energy.alias(f"{prefix}_units")
        )

    def round_to_bill_scale(units: Column) -> Column:
        return (
            FixedPoint(units, COLUMN_SCALES["energy_kwh_interval"])
            .round(COLUMN_SCALES["total_kwh"])
            .units
        )

    surplus_units = F.col("copy_units") - F.zeroifnull("kept_units")
    affected_bills = (
        aggregate_by_bill(duplicates, "copy")
        .join(aggregate_by_bill(dedupe_readings(duplicates), "kept"), BILL_KEY, "left")
        .withColumn("surplus_readings", F.col("copy_rows") - F.zeroifnull("kept_rows"))
        .where(F.col("surplus_readings") > 0)
        .join(aggregate_by_bill(readings, "all"), BILL_KEY)
        .withColumn("billed", round_to_bill_scale(F.col("all_units")))
        .withColumn("kept", round_to_bill_scale(F.col("all_units") - surplus_units))
    )
    billed_kwh = _energy_or_zero("billed")
    deduplicated_kwh = _energy_or_zero("kept")
    return with_latest_price(affected_bills, locations, tariffs).select(
        *BILL_KEY,
        "surplus_readings",
        billed_kwh.alias("billed_kwh"),
        deduplicated_kwh.alias("deduplicated_kwh"),
        (compute_cost(billed_kwh) - compute_cost(deduplicated_kwh)).alias(
            "overbilled_naira"
        ),
    )


def late_billing_adjustments(
    readings: DataFrame,
    locations: DataFrame,
    tariffs: DataFrame,
    grace_period: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute adjustments for readings ingested `grace_period` or more after their UTC day ends."""
    is_late = F.col("ingestion_time") >= shift_timestamp(
        period_start("event_time", DAY), DAY + grace_period
    )
    energy = to_fixed_point("energy_kwh_interval")
    restated_bills = (
        group_by_bill(readings)
        .agg(
            F.count_if(is_late).alias("late_readings"),
            sum_billed_energy(energy.where(~is_late)).units.alias("at_close"),
            sum_billed_energy(energy).units.alias("final"),
        )
        .where(F.col("late_readings") > 0)
    )
    kwh_at_close = _energy_or_zero("at_close")
    final_kwh = _energy_or_zero("final")
    return with_latest_price(restated_bills, locations, tariffs).select(
        *BILL_KEY,
        "late_readings",
        kwh_at_close.alias("kwh_at_close"),
        final_kwh.alias("final_kwh"),
        (compute_cost(final_kwh) - compute_cost(kwh_at_close)).alias(
            "adjustment_naira"
        ),
    )


def unmatched_transformers(
    readings: DataFrame, snapshots: DataFrame, locations: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return metered transformers missing a location, capacity or price, with unpriced energy."""
    reading_totals = readings.groupBy("transformer_id").agg(
        F.count_distinct("meter_id").alias("meter_count"),
        F.count("*").alias("reading_count"),
        to_fixed_point("energy_kwh_interval").sum().or_else(0).alias("energy_kwh"),
    )
    location_prices = priced_locations(locations, tariffs).withColumn(
        "listed", F.lit(True)
    )
    has_price = F.col("tariff_price_per_kwh").isNotNull()
    return (
        reading_totals.join(location_prices, "transformer_id", "left")
        .join(max_capacity_per_transformer(snapshots), "transformer_id", "left")
        .select(
            "transformer_id",
            F.col("listed").isNotNull().alias("has_location"),
            (F.zeroifnull("capacity_kva") > 0).alias("has_capacity"),
            has_price.alias("has_price"),
            "meter_count",
            "reading_count",
            F.when(has_price, 0.0).otherwise(F.col("energy_kwh")).alias("unpriced_kwh"),
        )
        .where("NOT (has_location AND has_capacity AND has_price)")
    )


def _energy_or_zero(units_col: str) -> FixedPoint:
    return FixedPoint(F.col(units_col), COLUMN_SCALES["total_kwh"]).or_else(0)
