"""Transformer load and uptime metrics computed from snapshots."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    HOUR,
    MINUTE,
    READING_INTERVAL,
    WINDOW_DURATION,
    to_interval_string,
    to_micros,
    period_start,
    utc_date,
)
from voltloom.functions.exact import to_fixed_point, int_to_fixed_point
from voltloom.operators.joins import with_location
from voltloom.operators.series import group_by_event_time, find_runs
from voltloom.sources.catalog import TRANSFORMER_HEALTH

RATED_LOAD_PCT = 100


def transformer_health(
    snapshots: DataFrame,
    locations: DataFrame,
    window: timedelta = WINDOW_DURATION,
    cadence: timedelta = READING_INTERVAL,
) -> DataFrame:
    """Compute mean and peak load, offline minutes and uptime per transformer and window.

    Each offline snapshot counts as one `cadence` of downtime, so missing snapshots count as uptime
    and duplicates can make uptime negative. `band_availability` has neither bias.
    """
    return located_health(health_windows(snapshots, window, cadence), locations)


def health_windows(
    snapshots: DataFrame,
    window: timedelta = WINDOW_DURATION,
    cadence: timedelta = READING_INTERVAL,
) -> DataFrame:
    """Compute `transformer_health` metrics without locations. Also supports watermarked streams."""
    micros_per_minute = to_micros(MINUTE)
    offline_minutes = (
        int_to_fixed_point(F.count_if("is_offline")) * to_micros(cadence)
    ).divide(micros_per_minute, 1)
    uptime_pct = (
        (int_to_fixed_point(to_micros(window)) - offline_minutes * micros_per_minute)
        * 100
    ).divide(to_micros(window), 2)
    windows = snapshots.groupBy(
        "transformer_id", F.window("event_time", to_interval_string(window))
    ).agg(
        *_mean_and_peak("load_pct"),
        *_mean_and_peak("load_kw"),
        offline_minutes.alias("offline_minutes"),
        uptime_pct.alias("uptime_pct"),
        F.count("*").alias("snapshot_count"),
    )
    return _with_window_bounds(windows)


def located_health(windows: DataFrame, locations: DataFrame) -> DataFrame:
    """Add location columns to `health_windows` rows to produce transformer_health.

    Existing transformer_health rows can also be passed to refresh those columns.
    """
    enriched = with_location(windows, locations, "area_name", "service_band")
    return enriched.select(TRANSFORMER_HEALTH.schema.names)


def overloaded_windows(
    snapshots: DataFrame,
    window: timedelta = WINDOW_DURATION,
    slide: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Return the sliding windows in which a transformer's mean load exceeds its rated capacity."""
    sliding_window = F.window(
        "event_time", to_interval_string(window), to_interval_string(slide)
    )
    windows = snapshots.groupBy("transformer_id", sliding_window).agg(
        *_mean_and_peak("load_pct"), F.count("*").alias("snapshot_count")
    )
    return _with_window_bounds(windows).where(F.col("avg_load_pct") > RATED_LOAD_PCT)


def overload_episodes(
    snapshots: DataFrame, max_gap: timedelta = 3 * READING_INTERVAL
) -> DataFrame:
    """Return the continuous periods in which a transformer exceeded its rated capacity.

    Snapshots with the same event time are deduplicated to their maximum load, and those with a
    null load_pct are ignored. A gap longer than `max_gap` between snapshots ends an episode.
    """
    is_overloaded = F.max("load_pct") > RATED_LOAD_PCT
    grouped = group_by_event_time(
        snapshots.where(F.col("load_pct").isNotNull()), "transformer_id"
    )
    samples = grouped.agg(
        is_overloaded.alias("overloaded"),
        F.when(is_overloaded, F.max("load_pct")).alias("peak_load_pct"),
    )
    episodes = find_runs(
        samples,
        "transformer_id",
        ["overloaded"],
        max_gap=max_gap,
        measures={"peak_load_pct": F.max},
        keep=F.col("overloaded"),
        row_count=grouped.row_count,
    )
    return episodes.select(
        "transformer_id",
        F.col("start_time").alias("episode_start"),
        F.col("end_time").alias("episode_end"),
        "moment_count",
        "peak_load_pct",
    )


def band_availability(
    snapshots: DataFrame, locations: DataFrame, cadence: timedelta = READING_INTERVAL
) -> DataFrame:
    """Compute supply availability as a percentage of observed time per service band and UTC day.

    Snapshots are bucketed into slots of length `cadence`. A slot is offline if any of its
    snapshots is offline. Slots without snapshots count as neither uptime nor downtime.
    """
    daily_slot_counts = (
        snapshots.groupBy(
            "transformer_id", period_start("event_time", cadence).alias("slot")
        )
        .agg(F.max("is_offline").alias("is_offline"))
        .groupBy("transformer_id", utc_date("slot").alias("date"))
        .agg(F.count("*").alias("observed"), F.count_if("is_offline").alias("offline"))
    )
    return (
        with_location(daily_slot_counts, locations, "service_band")
        .groupBy("service_band", "date")
        .agg(
            F.count("*").alias("transformer_count"),
            (F.sum("observed") / (HOUR / cadence)).alias("observed_hours"),
            (F.sum("offline") / (HOUR / cadence)).alias("offline_hours"),
            (100 * (1 - F.sum("offline") / F.sum("observed"))).alias(
                "availability_pct"
            ),
            F.min(100 * (1 - F.col("offline") / F.col("observed"))).alias(
                "worst_availability_pct"
            ),
        )
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each transformer.

    Ties on event_time are broken by the latest ingestion_time, then by the largest values.
    """
    order_cols = ("event_time", "ingestion_time", "load_kw", "capacity_kva", "status")
    latest = F.max(F.struct(*order_cols, "load_pct", "is_offline")).alias("newest")
    return (
        snapshots.groupBy("transformer_id")
        .agg(latest)
        .select("transformer_id", "newest.*")
    )


def _mean_and_peak(measure: str) -> tuple[Column, Column]:
    mean = to_fixed_point(measure).rounded_mean(2)
    return mean.alias(f"avg_{measure}"), F.max(measure).alias(f"peak_{measure}")


def _with_window_bounds(windows: DataFrame) -> DataFrame:
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    metric_cols = windows.drop("transformer_id", "window").columns
    return windows.select("transformer_id", *bounds, *metric_cols)
