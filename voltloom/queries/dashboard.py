"""Dashboard datasets over the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.operators import dashboards
from voltloom.operators.outages import outage_starts
from voltloom.plans.definitions import read_tables
from voltloom.sources.catalog import (
    AREA_DEMAND,
    BILLING_BY_AREA,
    BILLING_SUMMARY,
    DIM_LOCATIONS,
    FACT_GRID_EVENTS,
    OUTAGE_LOG,
    TRANSFORMER_HEALTH,
)


def demand_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand, load percentage and coordinates per transformer, highest demand first."""
    return dashboards.DEMAND_MAP.over(*read_tables(spark, data_dir, AREA_DEMAND))


def outage_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outage count, mean duration and downtime per area and band, most outages first."""
    return dashboards.OUTAGE_FREQUENCY.over(*read_tables(spark, data_dir, OUTAGE_LOG))


def outage_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and maximum outage duration per area and band, highest mean first."""
    return dashboards.OUTAGE_DURATION.over(*read_tables(spark, data_dir, OUTAGE_LOG))


def total_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total billed energy."""
    return dashboards.TOTAL_ENERGY.over(*read_tables(spark, data_dir, BILLING_BY_AREA))


def energy_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total energy and cost per area, highest cost first."""
    return dashboards.ENERGY_BY_AREA.over(
        *read_tables(spark, data_dir, BILLING_BY_AREA)
    )


def current_load_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transformer's load and coordinates from its latest demand window."""
    return dashboards.current_load_map(*read_tables(spark, data_dir, AREA_DEMAND))


def outage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily outage count and mean duration per area."""
    return dashboards.outage_trend(*read_tables(spark, data_dir, OUTAGE_LOG))


def uptime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly uptime percentage per transformer."""
    return dashboards.uptime_trend(*read_tables(spark, data_dir, TRANSFORMER_HEALTH))


def top_outage_transformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five transformers by outage count for each week."""
    starts = outage_starts(
        *read_tables(spark, data_dir, FACT_GRID_EVENTS, DIM_LOCATIONS)
    )
    return dashboards.top_outage_transformers(starts)


def transformer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine demand, health, outage and billing metrics into one row per transformer and day."""
    gold_tables = (AREA_DEMAND, TRANSFORMER_HEALTH, OUTAGE_LOG, BILLING_SUMMARY)
    return dashboards.transformer_scorecard(*read_tables(spark, data_dir, *gold_tables))
