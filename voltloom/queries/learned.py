"""Forecasts, risk scores, segments and anomaly scores from models trained on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.models import anomalies, segments
from voltloom.models import load_forecast as load_model
from voltloom.models import trip_risk as trip_model
from voltloom.models.holdout import with_staleness
from voltloom.plans.definitions import read_tables
from voltloom.sources.catalog import FACT_GRID_EVENTS, FACT_METERS, FACT_TRANSFORMERS


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-window load forecasts on the last 72 hours, training on earlier data."""
    return load_model.backtest(*read_tables(spark, data_dir, FACT_TRANSFORMERS))


def trip_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trip probability predictions on the last 72 hours, training on earlier data."""
    return trip_model.backtest(
        *read_tables(spark, data_dir, FACT_TRANSFORMERS, FACT_GRID_EVENTS)
    )


def next_window_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transformer's trip probability and load after its latest complete window."""
    snapshots, events = read_tables(
        spark, data_dir, FACT_TRANSFORMERS, FACT_GRID_EVENTS
    )
    risks = trip_model.look_ahead(snapshots, events).withColumnRenamed(
        "as_of", "window_start"
    )
    loads = load_model.predict_next_window(snapshots)
    return with_staleness(
        risks.join(loads, ["transformer_id", "window_start"], "left"), snapshots
    )


def meter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster meters into four consumer segments by load size, peakiness and power factor."""
    return segments.meter_segments(*read_tables(spark, data_dir, FACT_METERS))


def meter_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank meter-days for tamper or fault inspection against each meter's history and peers."""
    inputs = read_tables(spark, data_dir, FACT_METERS, FACT_TRANSFORMERS)
    return anomalies.meter_anomaly_scores(*inputs)
