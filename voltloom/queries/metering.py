"""Queries for meter readings, meter faults and meter-to-transformer topology."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.operators import meter_faults, readings, sketches, topology
from voltloom.plans.definitions import read_tables
from voltloom.sources.catalog import (
    BRONZE_METERS,
    DIM_LOCATIONS,
    FACT_METERS,
    FACT_TRANSFORMERS,
)
from voltloom.sources.warehouse import Warehouse


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by meter and timestamp, keeping the most recently received record."""
    return readings.dedupe_readings(*read_tables(spark, data_dir, FACT_METERS))


def derive_power_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive power and energy from voltage and current, and compare with the reported values."""
    return readings.derive_power_energy(*read_tables(spark, data_dir, FACT_METERS))


def meter_offline_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each reading's transformer was offline at the time of the reading."""
    inputs = read_tables(spark, data_dir, FACT_METERS, FACT_TRANSFORMERS)
    return readings.meter_offline_flags(*inputs)


def reactive_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reactive energy and effective power factor per meter."""
    return readings.reactive_energy(*read_tables(spark, data_dir, FACT_METERS))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each meter's time series and count the missing readings per gap."""
    return meter_faults.reading_gaps(*read_tables(spark, data_dir, FACT_METERS))


def estimate_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute power and energy for short gaps so that they can be billed."""
    return meter_faults.estimate_missing_readings(
        *read_tables(spark, data_dir, FACT_METERS)
    )


def silent_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that stopped reporting while their transformer kept sending data."""
    return meter_faults.silent_meters(
        *read_tables(spark, data_dir, FACT_METERS, FACT_TRANSFORMERS)
    )


def stuck_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that repeatedly report the same voltage and current."""
    return meter_faults.stuck_meters(*read_tables(spark, data_dir, FACT_METERS))


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voltage sags (below 220 V) and swells (above 240 V) for each meter."""
    return meter_faults.voltage_excursions(*read_tables(spark, data_dir, FACT_METERS))


def assign_transformer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each meter a default transformer in round-robin order."""
    return topology.assign_transformer(
        *read_tables(spark, data_dir, BRONZE_METERS, DIM_LOCATIONS)
    )


def meter_transformer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each meter's reported transformer as validity intervals."""
    return topology.meter_transformer_history(
        *read_tables(spark, data_dir, FACT_METERS)
    )


def topology_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters whose voltage does not correlate with others on their reported transformer."""
    return topology.topology_check(*read_tables(spark, data_dir, FACT_METERS))


def approx_active_meters(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct meters per area by day, week and month."""
    warehouse = Warehouse.at(spark, storage_dir)
    daily_sketches = sketches.daily_meter_sketches(
        *read_tables(spark, data_dir, FACT_METERS, DIM_LOCATIONS)
    )
    warehouse.replace(sketches.DAILY_METER_SKETCHES, daily_sketches)
    return sketches.approx_active_meters(warehouse.read(sketches.DAILY_METER_SKETCHES))


def approx_voltage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of supply voltage per area and day."""
    inputs = read_tables(spark, data_dir, FACT_METERS, DIM_LOCATIONS)
    return sketches.approx_voltage_quantiles(*inputs)
