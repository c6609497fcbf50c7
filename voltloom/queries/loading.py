"""Transformer and area load queries for network operations and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.operators import demand, health, load_shape, readings, spare_capacity
from voltloom.plans.definitions import read_tables
from voltloom.sources.catalog import (
    DIM_LOCATIONS,
    FACT_METERS,
    FACT_TRANSFORMERS,
    TRANSFORMER_HEALTH,
)


def meter_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up load, energy, meters, voltage and power factor per transformer and 15 minutes."""
    return demand.meter_window_rollup(*read_tables(spark, data_dir, FACT_METERS))


def transformer_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rated capacity reported by each transformer."""
    return demand.max_capacity_per_transformer(
        *read_tables(spark, data_dir, FACT_TRANSFORMERS)
    )


def transformer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transformer's load per ingestion batch as the sum of its meters' power."""
    return readings.transformer_load(*read_tables(spark, data_dir, FACT_METERS))


def mean_window_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transformer's mean 15-minute demand with its point-in-time rated capacity."""
    return demand.mean_window_demand(
        *read_tables(spark, data_dir, FACT_METERS, FACT_TRANSFORMERS)
    )


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a transformer's load exceeded its rated capacity."""
    return health.overload_episodes(*read_tables(spark, data_dir, FACT_TRANSFORMERS))


def area_coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's daily peak demand, peak time and coincidence of transformer peaks."""
    return load_shape.area_coincident_peak(
        *read_tables(spark, data_dir, TRANSFORMER_HEALTH)
    )


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact load percentiles and the load factor for each transformer."""
    return load_shape.load_duration_curve(
        *read_tables(spark, data_dir, FACT_TRANSFORMERS)
    )


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical hourly meter demand by service band, for weekdays and weekends."""
    return load_shape.hourly_load_profile(
        *read_tables(spark, data_dir, FACT_METERS, DIM_LOCATIONS)
    )


def transformer_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily supplied and metered energy per transformer to detect losses and theft."""
    inputs = read_tables(spark, data_dir, FACT_METERS, FACT_TRANSFORMERS)
    return load_shape.transformer_energy_balance(*inputs)


def nearest_spare_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest neighbours able to take each overloaded transformer's excess load."""
    inputs = read_tables(spark, data_dir, FACT_TRANSFORMERS, DIM_LOCATIONS)
    return spare_capacity.nearest_spare_capacity(*inputs)
