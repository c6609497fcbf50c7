"""Helpers for time-based train/test splits, so models are evaluated on unseen future data."""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    HOUR,
    MINUTE,
    WINDOW_DURATION,
    to_micros,
    micros_between,
    period_start,
)

HOLDOUT = 72 * HOUR


def get_holdout_cutoff(df: DataFrame, time_col: str, holdout: timedelta) -> Column:
    """Return the maximum `time_col` minus `holdout` as a constant, or null if `df` is empty."""
    max_micros = df.agg(F.unix_micros(F.max(time_col))).first()[0]
    return F.timestamp_micros(F.lit(max_micros).cast("long") - to_micros(holdout))


def filter_completed_windows(
    df: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Keep rows in windows that ended by the latest ingestion time; later windows are partial."""
    max_ingestion_time = df.agg(F.max("ingestion_time")).scalar()
    return df.where(F.col("event_time") < period_start(max_ingestion_time, window))


def with_staleness(
    predictions: DataFrame, source_df: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Add minutes_behind, the lag of window_start behind the latest ingestion window in `source_df`.

    A transformer that stopped reporting gets a forecast for a past window, flagged as `is_stale`.
    """
    current_window_start = source_df.agg(
        period_start(F.max("ingestion_time"), window)
    ).scalar()
    lag_minutes = micros_between("window_start", current_window_start) / to_micros(
        MINUTE
    )
    predictions_with_lag = predictions.withColumn("minutes_behind", lag_minutes)
    return predictions_with_lag.withColumn("is_stale", F.col("minutes_behind") > 0)


def latest_per_transformer(examples: DataFrame, time_col: str) -> DataFrame:
    """Return the latest example for each transformer by `time_col`."""
    latest = F.max_by(F.struct("*"), time_col).alias("latest")
    return examples.groupBy("transformer_id").agg(latest).select("latest.*")


def vectorize_features(examples: DataFrame) -> DataFrame:
    """Convert the `features` array column to a Spark ML vector."""
    return examples.withColumn("features", array_to_vector(F.col("features")))
