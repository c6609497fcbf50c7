"""Volume, completeness and timeliness metrics for raw feeds, before any rows are filtered out."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    ALLOWED_LATENESS,
    SECOND,
    to_micros,
    micros_between,
    utc_date,
)
from voltloom.functions.quantiles import approx_quantiles
from voltloom.operators import rules

# Raw DataFrames keyed by feed name.
Feeds = Mapping[str, DataFrame]

NORMAL_LAG = 20 * SECOND

_KEY_COLUMNS = ("meter_id", "transformer_id", "event_id", "asset_id", "event_time")
_LAG_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def summarize_batches(feeds: Feeds) -> DataFrame:
    """Return the row count and event-time range of each ingestion batch in each feed."""
    return (
        _get_arrival_times(feeds)
        .groupBy("feed", "ingestion_time")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def feed_quality_report(
    feeds: Feeds,
    normal_lag: timedelta = NORMAL_LAG,
    allowed_lag: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Report row counts, missing keys, duplicates and lateness per feed and UTC ingestion date.

    A duplicate matches an earlier row in every column except ingestion_time, so resent_rows is the
    day's row count minus the number of distinct rows first ingested that day.
    """
    lag_micros = micros_between("event_time", "ingestion_time")
    daily_counts = (
        _get_arrival_times(feeds)
        .groupBy("feed", utc_date("ingestion_time").alias("ingestion_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("has_keys")).alias("missing_key_rows"),
            F.count_if(lag_micros > to_micros(normal_lag)).alias("late_rows"),
            F.count_if(lag_micros > to_micros(allowed_lag)).alias("very_late_rows"),
            F.count_if(lag_micros < 0).alias("early_rows"),
        )
    )
    first_arrival_counts = (
        _union_feeds({name: _get_first_arrival_dates(df) for name, df in feeds.items()})
        .groupBy("feed", "ingestion_date")
        .agg(F.count("*").alias("originals"))
    )
    return daily_counts.join(
        first_arrival_counts, ["feed", "ingestion_date"], "left"
    ).select(
        "feed",
        "ingestion_date",
        "row_count",
        "missing_key_rows",
        (F.col("row_count") - F.zeroifnull("originals")).alias("resent_rows"),
        "late_rows",
        "very_late_rows",
        "early_rows",
    )


def approx_ingestion_lag(feeds: Feeds, rank_error: float = 0.0001) -> DataFrame:
    """Estimate ingestion lag percentiles per feed and UTC day, to within `rank_error` in rank."""
    lag_seconds = micros_between("event_time", "ingestion_time") / to_micros(SECOND)
    return (
        _get_arrival_times(feeds)
        .where(F.col("event_time").isNotNull())
        .groupBy("feed", utc_date("ingestion_time").alias("ingestion_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.max(lag_seconds).alias("max_lag_seconds"),
            *approx_quantiles(lag_seconds, _LAG_QUANTILES, rank_error),
        )
    )


def _get_arrival_times(feeds: Feeds) -> DataFrame:
    def select_arrival_columns(df: DataFrame) -> DataFrame:
        key_rules = rules.not_null(
            *(name for name in _KEY_COLUMNS if name in df.columns)
        )
        return df.select(
            "event_time",
            "ingestion_time",
            rules.passes_all(key_rules).alias("has_keys"),
        )

    return _union_feeds(
        {name: select_arrival_columns(df) for name, df in feeds.items()}
    )


def _get_first_arrival_dates(df: DataFrame) -> DataFrame:
    first_arrival_date = utc_date(F.min("ingestion_time")).alias("ingestion_date")
    return (
        df.groupBy(df.drop("ingestion_time").columns)
        .agg(first_arrival_date)
        .select("ingestion_date")
    )


def _union_feeds(feeds: Feeds) -> DataFrame:
    tagged_feeds = (df.withColumn("feed", F.lit(name)) for name, df in feeds.items())
    return reduce(DataFrame.unionByName, tagged_feeds)
