"""Statements, revenue reports and audits of the daily bills."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.operators import billing, billing_audit, revenue
from voltloom.plans.definitions import read_tables
from voltloom.sources.catalog import (
    BILLING_BY_AREA,
    BILLING_SUMMARY,
    DIM_TARIFFS,
    DIMENSIONS,
    FACT_METERS,
    FACT_TRANSFORMERS,
)


def daily_meter_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unpriced energy, mean power and mean power factor by meter, transformer and day."""
    return billing.daily_meter_energy(*read_tables(spark, data_dir, FACT_METERS))


def latest_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tariff and the transformer count for each service band."""
    return billing.band_prices(*read_tables(spark, data_dir, *DIMENSIONS))


def billing_as_of_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter-day's cost at its point-in-time tariff with the latest-tariff estimate."""
    return billing.billing_as_of_tariff(
        *read_tables(spark, data_dir, BILLING_SUMMARY, DIM_TARIFFS)
    )


def monthly_meter_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's monthly energy, cost and peak consumption day."""
    return revenue.monthly_meter_statement(
        *read_tables(spark, data_dir, BILLING_SUMMARY)
    )


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten consumers per area, with their share of the area's energy."""
    return revenue.top_consumers(*read_tables(spark, data_dir, BILLING_SUMMARY))


def billing_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with subtotals by area, by service band and overall."""
    return revenue.billing_subtotals(*read_tables(spark, data_dir, BILLING_SUMMARY))


def area_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cost per area with its month-to-date total, seven-day total and daily change."""
    return revenue.area_cost_trend(*read_tables(spark, data_dir, BILLING_BY_AREA))


def area_period_cost(
    spark: SparkSession, data_dir: str, area: str = "Velmora"
) -> DataFrame:
    """Return the monthly energy cost for `area`, which need not be an exact name match."""
    return revenue.area_period_cost(
        *read_tables(spark, data_dir, BILLING_BY_AREA), area
    )


def duplicate_billing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bills that include duplicate readings, with the resulting overcharge."""
    inputs = read_tables(spark, data_dir, FACT_METERS, *DIMENSIONS)
    return billing_audit.duplicate_billing_impact(*inputs)


def late_billing_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bill adjustments for readings that arrived after the billing day closed."""
    inputs = read_tables(spark, data_dir, FACT_METERS, *DIMENSIONS)
    return billing_audit.late_billing_adjustments(*inputs)


def unmatched_transformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transformers missing a location, rating or price, and the energy billed at zero."""
    inputs = read_tables(spark, data_dir, FACT_METERS, FACT_TRANSFORMERS, *DIMENSIONS)
    return billing_audit.unmatched_transformers(*inputs)
