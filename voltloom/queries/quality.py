"""Data quality checks on the raw feeds, before any rows are filtered out."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from voltloom.concurrency import run_concurrently
from voltloom.operators import feed_monitoring
from voltloom.operators.rules import RuleViolation
from voltloom.plans import validation
from voltloom.plans.daily_gate import DailyQualityGate
from voltloom.plans.definitions import FEEDS, Feed, open_tables
from voltloom.sources.catalog import BRONZE_METERS
from voltloom.sources.files import BATCH_BYTES
from voltloom.sources.warehouse import Warehouse
from voltloom.streaming.sinks import await_streams

logger = logging.getLogger(__name__)


def quality_gate(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Load the feeds day by day under the strict quality rules, and report each day's status."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, storage_dir)

    def load_feed(feed: Feed) -> DataFrame:
        gate = DailyQualityGate(warehouse, feed)
        try:
            gate.load(tables.read(feed.bronze))
        except RuleViolation as violation:
            logger.warning("%s", violation)
        return gate.report()

    return reduce(DataFrame.unionByName, run_concurrently(spark, load_feed, FEEDS))


def validate_readings(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Split new readings into clean and quarantine tables, and return the quarantine table."""
    warehouse = Warehouse.at(spark, storage_dir)
    tables = open_tables(spark, data_dir)
    raw_stream = tables.stream(BRONZE_METERS, BATCH_BYTES)
    large_files = tables.has_large_files(BRONZE_METERS)
    await_streams(
        validation.split_readings(warehouse, raw_stream, large_files=large_files)
    )
    return warehouse.read(validation.IMPLAUSIBLE_READINGS)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, missing keys, duplicates and lateness per feed and ingestion date."""
    return feed_monitoring.feed_quality_report(_read_raw_feeds(spark, data_dir))


def approx_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingestion lag percentiles per feed, for tuning the allowed lateness."""
    return feed_monitoring.approx_ingestion_lag(_read_raw_feeds(spark, data_dir))


def delivered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and event-time range of every batch that the feeds have delivered."""
    return feed_monitoring.summarize_batches(_read_raw_feeds(spark, data_dir))


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> feed_monitoring.Feeds:
    tables = open_tables(spark, data_dir)
    return {feed.log.name: tables.read(feed.bronze) for feed in FEEDS}
