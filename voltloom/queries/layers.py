"""Build the bronze, silver and gold tables, individually or as a full pipeline run."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.plans import medallion, publishing
from voltloom.plans.definitions import (
    EVENT_FEED,
    METER_FEED,
    TRANSFORMER_FEED,
    Feed,
    compute_table,
)
from voltloom.plans.medallion import Medallion
from voltloom.queries.by_name import refresh_table
from voltloom.sources import catalog
from voltloom.sources.landing import Landing
from voltloom.sources.warehouse import Warehouse
from voltloom.streaming.sinks import await_streams


def medallion_run(
    spark: SparkSession, landing_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Update all thirteen tables, quarantining invalid rows, and return row counts per table."""
    job = _create_job(spark, landing_dir, storage_dir)
    job.update()
    return medallion.inventory(job.warehouse).drop("total_kwh")


def publish_catalog(
    spark: SparkSession, landing_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Update and publish the thirteen tables; return the data dictionary from a new session."""
    job = _create_job(spark, landing_dir, storage_dir)
    job.update()
    publishing.publish(job.warehouse)
    return publishing.data_dictionary(spark.newSession())


def ingest_meters(
    spark: SparkSession, landing_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Stream new meter readings into bronze_meters, unchanged, and return that table."""
    return _ingest(_create_job(spark, landing_dir, storage_dir), METER_FEED)


def ingest_transformers(
    spark: SparkSession, landing_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Stream new snapshots into bronze_transformers, unchanged, and return that table."""
    return _ingest(_create_job(spark, landing_dir, storage_dir), TRANSFORMER_FEED)


def ingest_grid_events(
    spark: SparkSession, landing_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Stream new breaker events into bronze_grid_events, unchanged, and return that table."""
    return _ingest(_create_job(spark, landing_dir, storage_dir), EVENT_FEED)


def conform_meters(
    spark: SparkSession, landing_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Stream new readings through bronze into fact_meters, quarantining rows with null keys."""
    return _conform(_create_job(spark, landing_dir, storage_dir), METER_FEED)


def conform_transformers(
    spark: SparkSession, landing_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Stream new snapshots through bronze into fact_transformers, with load_pct and is_offline."""
    return _conform(_create_job(spark, landing_dir, storage_dir), TRANSFORMER_FEED)


def conform_grid_events(
    spark: SparkSession, landing_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Stream new events through bronze into fact_grid_events, flagging outage starts and ends."""
    return _conform(_create_job(spark, landing_dir, storage_dir), EVENT_FEED)


def dim_locations(
    spark: SparkSession, landing_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Publish each transformer's area, coordinates and service band."""
    return refresh_table(spark, landing_dir, storage_dir, catalog.DIM_LOCATIONS.name)


def dim_tariffs(
    spark: SparkSession, landing_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Publish the announced tariffs for each service band, with parsed effective dates."""
    return refresh_table(spark, landing_dir, storage_dir, catalog.DIM_TARIFFS.name)


def area_demand(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Publish geo-tagged 15-minute demand per transformer, with load percentage and headroom."""
    return refresh_table(spark, data_dir, storage_dir, catalog.AREA_DEMAND.name)


def transformer_health(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Publish load, offline minutes and uptime per transformer and 15-minute window."""
    return refresh_table(spark, data_dir, storage_dir, catalog.TRANSFORMER_HEALTH.name)


def billing_summary(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Publish each meter's daily energy and its cost at the band's latest tariff."""
    return refresh_table(spark, data_dir, storage_dir, catalog.BILLING_SUMMARY.name)


def billing_by_area(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Publish the daily bills and their rollup of energy, cost and meters by day, area and band."""
    warehouse = Warehouse.at(spark, storage_dir)
    billing_summary(spark, data_dir, warehouse.root)
    warehouse.replace(
        catalog.BILLING_BY_AREA, compute_table(catalog.BILLING_BY_AREA, warehouse.read)
    )
    return warehouse.read(catalog.BILLING_BY_AREA)


def outage_log(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Publish one row per breaker trip, paired by rank with a reclose, with its location."""
    return refresh_table(spark, data_dir, storage_dir, catalog.OUTAGE_LOG.name)


def _create_job(
    spark: SparkSession, landing_dir: str, storage_dir: str | None
) -> Medallion:
    return Medallion(
        Landing(spark, landing_dir), Warehouse.at(spark, storage_dir), set_aside=True
    )


def _ingest(job: Medallion, feed: Feed) -> DataFrame:
    await_streams([job.ingest(feed)])
    # A run only processes files present at startup, so run again to pick up any added since.
    await_streams([job.ingest(feed)])
    return job.warehouse.read(feed.bronze)


def _conform(job: Medallion, feed: Feed) -> DataFrame:
    job.take_to_silver(feed)
    return job.warehouse.read(feed.fact)
