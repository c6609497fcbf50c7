"""Streaming jobs that process all available data, then stop and return their target table.

Rerunning a job with the same `storage_dir` processes only the data added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from voltloom.plans import live_jobs
from voltloom.plans.definitions import open_tables
from voltloom.plans.live_jobs import LiveJob
from voltloom.sources.warehouse import Warehouse


def stream_meter_window_rollup(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Emit finalized 15-minute demand windows per transformer, using a 15-minute watermark."""
    return _run(live_jobs.METER_WINDOWS, spark, data_dir, storage_dir)


def stream_transformer_health(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Emit finalized 15-minute health windows per transformer, using a 15-minute watermark."""
    return _run(live_jobs.HEALTH_WINDOWS, spark, data_dir, storage_dir)


def stream_overload_alerts(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Alert when a transformer's mean load over a 15-minute sliding window exceeds its rating."""
    return _run(live_jobs.OVERLOADS, spark, data_dir, storage_dir)


def stream_dedupe_readings(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Deduplicate the meter stream, dropping readings resent within seven days."""
    return _run(live_jobs.DISTINCT_READINGS, spark, data_dir, storage_dir)


def stream_trip_bursts(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Detect flapping breakers: completed bursts of three or more trips on one transformer."""
    return _run(live_jobs.TRIP_BURSTS, spark, data_dir, storage_dir)


def stream_trip_impact(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Join the breaker and meter streams to find the meters that lost supply at each trip."""
    return _run(live_jobs.TRIP_IMPACT, spark, data_dir, storage_dir)


def stream_area_demand(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Incrementally update area_demand, recomputing only the results affected by new rows."""
    return _run(live_jobs.AREA_DEMAND, spark, data_dir, storage_dir)


def stream_billing_upsert(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Upsert daily meter bills from the reading stream, accepting arbitrarily late data."""
    return _run(live_jobs.BILLS, spark, data_dir, storage_dir)


def stream_transformer_state(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Track each transformer's latest load and status for the real-time map."""
    return _run(live_jobs.TRANSFORMERS, spark, data_dir, storage_dir)


def stream_outage_log(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """Maintain a live outage table: a trip opens an outage and the next breaker event closes it."""
    return _run(live_jobs.OUTAGES, spark, data_dir, storage_dir)


def _run(
    job: LiveJob, spark: SparkSession, data_dir: str, storage_dir: str | None
) -> DataFrame:
    return job.caught_up(open_tables(spark, data_dir), Warehouse.at(spark, storage_dir))
