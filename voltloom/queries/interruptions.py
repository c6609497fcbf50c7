"""Queries for outage timing, cost, clustering and event data quality."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.operators import clusters, health, outages, reliability
from voltloom.plans.definitions import read_tables
from voltloom.sources.catalog import (
    DIM_LOCATIONS,
    DIMENSIONS,
    FACT_GRID_EVENTS,
    FACT_METERS,
    FACT_TRANSFORMERS,
)


def pair_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each transformer's nth trip with its nth reclose, without joining locations."""
    return outages.pair_outages(*read_tables(spark, data_dir, FACT_GRID_EVENTS))


def outages_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each trip with the next reclose, unaffected by other missing or duplicate events."""
    return outages.outages_by_time(*read_tables(spark, data_dir, FACT_GRID_EVENTS))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive trip and reclose events, in the landing schema, from transformer status changes."""
    return outages.status_transitions(*read_tables(spark, data_dir, FACT_TRANSFORMERS))


def breaker_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit missing, duplicate and unknown breaker events and affected log rows per transformer."""
    return reliability.breaker_event_audit(
        *read_tables(spark, data_dir, FACT_GRID_EVENTS)
    )


def outage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips recorded in either the breaker log or the transformer status, but not both."""
    inputs = read_tables(spark, data_dir, FACT_GRID_EVENTS, FACT_TRANSFORMERS)
    return reliability.outage_reconciliation(*inputs)


def reliability_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer-weighted reliability indices per area and month."""
    inputs = read_tables(spark, data_dir, FACT_METERS, FACT_GRID_EVENTS, DIM_LOCATIONS)
    return reliability.reliability_indices(*inputs)


def energy_not_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the energy and revenue lost in each outage from the load just before it."""
    inputs = read_tables(
        spark, data_dir, FACT_GRID_EVENTS, FACT_TRANSFORMERS, *DIMENSIONS
    )
    return reliability.energy_not_served(*inputs)


def concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent transformer outages per area and day."""
    inputs = read_tables(spark, data_dir, FACT_GRID_EVENTS, DIM_LOCATIONS)
    return reliability.concurrent_outages(*inputs)


def band_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily supply availability per service band, counting only observed time."""
    return health.band_availability(
        *read_tables(spark, data_dir, FACT_TRANSFORMERS, DIM_LOCATIONS)
    )


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into incidents by transitively linking those close in time and location."""
    return clusters.outage_incidents(
        *read_tables(spark, data_dir, FACT_GRID_EVENTS, DIM_LOCATIONS)
    )


def outage_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring trip-prone transformers into maintenance hotspots."""
    return clusters.outage_hotspots(
        *read_tables(spark, data_dir, FACT_GRID_EVENTS, DIM_LOCATIONS)
    )
