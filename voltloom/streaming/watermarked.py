"""Streaming transformations of silver facts with append-only results and watermark-bounded state.

The watermark is the maximum event time minus the allowed lateness. A window is emitted once, when
the watermark passes its end, and rows that arrive for it afterwards are dropped.

Spark's initial watermark is the Unix epoch, which is also where a device clock starts after a
reset. To avoid immediately dropping those rows as late, event times are shifted forward by about
2,000 years for processing and restored in the output.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    DAY,
    ALLOWED_LATENESS,
    MINUTE,
    SECOND,
    WINDOW_DURATION,
    to_interval_string,
    to_micros,
    micros_between,
    period_index,
    overlapping_periods,
    shift_timestamp,
)
from voltloom.operators import demand, health
from voltloom.operators.conform import TRIP
from voltloom.sources.catalog import TRANSFORMER_HEALTH, Table

METER_WINDOWS = Table(
    "live",
    "closed_meter_windows",
    """transformer_id bigint, window_start timestamp, window_end timestamp, total_load_kw double,
    total_energy_kwh double, active_meter_count bigint, avg_voltage_v double,
    avg_power_factor double""",
)
HEALTH_WINDOWS = Table(
    "live",
    "closed_health_windows",
    f"{TRANSFORMER_HEALTH.columns}, batch bigint",
    partitioned_by=("batch",),
)
OVERLOAD_ALERTS = Table(
    "live",
    "overload_alerts",
    """transformer_id bigint, window_start timestamp, window_end timestamp, avg_load_pct double,
    peak_load_pct double, snapshot_count bigint""",
)
DISTINCT_READINGS = Table(
    "live",
    "distinct_readings",
    """meter_id bigint, transformer_id bigint, event_time timestamp, voltage_v double,
    current_a double, power_kw double, power_factor double, energy_kwh_interval double,
    batch bigint""",
    partitioned_by=("batch",),
)
TRIP_BURSTS = Table(
    "live",
    "trip_bursts",
    "transformer_id bigint, first_trip_time timestamp, last_trip_time timestamp, trip_count bigint",
)
TRIP_IMPACT = Table(
    "live",
    "trip_impact",
    "transformer_id bigint, trip_time timestamp, meter_id bigint, reading_time timestamp",
)

EVENT_TIME_OFFSET = 750_000 * DAY
# Spark tracks the watermark at millisecond precision and also drops rows exactly equal to it.
_WATERMARK_STEP = timedelta(milliseconds=1)
# Scale each microsecond to one watermark step. Limit the year range to avoid 64-bit overflow.
_TIME_SCALE_FACTOR = to_micros(_WATERMARK_STEP)
_SCALED_YEAR_RANGE = (1900, 2170)


def meter_windows(
    readings: DataFrame,
    window: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate demand per transformer and closed window, with the same metrics as area_demand."""
    windows = demand.meter_window_rollup(
        _with_shifted_watermark(readings, lateness, window), window
    )
    return _restore_timestamps(windows, window)


def aggregate_health_windows(
    snapshots: DataFrame,
    window: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute transformer_health metrics for each closed window, without location enrichment."""
    windows = health.health_windows(
        _with_shifted_watermark(snapshots, lateness, window), window
    )
    return _restore_timestamps(windows, window)


def overload_alerts(
    snapshots: DataFrame,
    window: timedelta = WINDOW_DURATION,
    slide: timedelta = 5 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Emit an alert for each closed sliding window whose mean load exceeds the rated capacity."""
    valid_snapshots = snapshots.where("load_kw IS NOT NULL AND capacity_kva > 0")
    alerts = health.overloaded_windows(
        _with_shifted_watermark(valid_snapshots, lateness, slide), window, slide
    )
    return _restore_timestamps(alerts, slide)


def deduplicate_readings(
    readings: DataFrame, retention: timedelta = 7 * DAY
) -> DataFrame:
    """Deduplicate readings that are resent within the `retention` period.

    Duplicates match on every column except ingestion_time, so corrected readings are kept.

    Run this in update mode. Unlike dropDuplicates, the aggregation combines duplicates map-side
    before they are shuffled to one task. A reading is new if it has appeared in only one batch.
    """
    # State keys are compared bytewise, so add zero to normalize -0.0 to 0.0.
    normalized_measures = {
        name: F.col(name) + 0.0 for name, dtype in readings.dtypes if dtype == "double"
    }
    payloads = readings.withColumns(normalized_measures).drop("ingestion_time")
    return _restore_timestamps(
        _with_shifted_watermark(payloads, retention + _WATERMARK_STEP)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(payloads.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .select(payloads.columns)
    )


def trip_bursts(
    events: DataFrame,
    max_gap: timedelta = 15 * MINUTE,
    min_trips: int = 3,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Detect flapping breakers: bursts of `min_trips` or more distinct trips up to `max_gap` apart.

    The first aggregation deduplicates resent trips. It buffers each trip until the watermark passes
    it, which happens before the trip's session window can close.

    Event time is scaled so that sessions close with microsecond precision. The watermark lags by
    more than `lateness` only while the latest trip falls outside the years 1900 to 2169.
    """
    scaled_time = _shift_and_scale_time("trip_time")
    gap_micros = micros_between(
        scaled_time, _shift_and_scale_time(shift_timestamp("trip_time", max_gap))
    )
    session_window = F.session_window(
        "clock", F.format_string("%s microseconds", gap_micros)
    )
    return (
        events.where(F.col("event_type") == TRIP)
        .select("transformer_id", F.col("event_time").alias("trip_time"))
        .withColumn("clock", scaled_time)
        .withWatermark("clock", to_interval_string(lateness * _TIME_SCALE_FACTOR))
        .groupBy("transformer_id", "trip_time", "clock")
        .count()
        .groupBy("transformer_id", session_window.alias("burst"))
        .agg(
            F.min("trip_time").alias("first_trip_time"),
            F.max("trip_time").alias("last_trip_time"),
            F.count("*").alias("trip_count"),
        )
        .where(F.col("trip_count") >= min_trips)
        .drop("burst")
    )


def trip_impact(
    events: DataFrame,
    readings: DataFrame,
    before: timedelta = 20 * SECOND,
    after: timedelta = 90 * SECOND,
    lateness: timedelta = ALLOWED_LATENESS,
    shards: int = 8,
) -> DataFrame:
    """Join each trip to its transformer's zero-voltage readings within the `before`/`after` range.

    The join key combines the transformer, a time bucket and a meter shard. Trips are rare, so they
    are replicated across buckets and shards. This reduces state skew for large transformers and
    limits the state rows scanned per input row. The time range condition lets Spark evict rows
    that can no longer match.
    """
    bucket_duration = before + after
    lateness = lateness + _WATERMARK_STEP
    trips = (
        _deduplicate_in_two_stages(_select_trips(events, lateness))
        .withColumn(
            "period",
            F.explode(overlapping_periods("trip_time", before, after, bucket_duration)),
        )
        .withColumn("shard", F.explode(F.lit(list(range(shards)))))
    )
    zero_voltage_readings = _deduplicate_in_two_stages(
        _with_shifted_watermark(
            readings.where(F.col("voltage_v") == 0), lateness
        ).select(
            "meter_id", "transformer_id", F.col("event_time").alias("reading_time")
        )
    )
    join_conditions = [
        F.col("trips.transformer_id") == F.col("dead.transformer_id"),
        F.col("period") == period_index("reading_time", bucket_duration),
        F.col("shard") == F.pmod(F.hash("meter_id"), F.lit(shards)),
        F.col("reading_time") >= F.col("trip_time") - F.lit(before),
        F.col("reading_time") <= F.col("trip_time") + F.lit(after),
    ]
    return _restore_timestamps(
        trips.alias("trips")
        .join(zero_voltage_readings.alias("dead"), join_conditions)
        .select("trips.transformer_id", "trip_time", "meter_id", "reading_time")
    )


def _with_shifted_watermark(
    df: DataFrame, lateness: timedelta, step: timedelta = DAY
) -> DataFrame:
    """Shift event_time forward by a multiple of `step` (keeps windows aligned) and watermark it."""
    shifted_df = df.withColumn(
        "event_time", shift_timestamp("event_time", EVENT_TIME_OFFSET // step * step)
    )
    return shifted_df.withWatermark("event_time", to_interval_string(lateness))


def _restore_timestamps(df: DataFrame, step: timedelta = DAY) -> DataFrame:
    timestamp_columns = (name for name, dtype in df.dtypes if dtype == "timestamp")
    return df.withColumns(
        {
            name: shift_timestamp(name, EVENT_TIME_OFFSET // step * -step)
            for name in timestamp_columns
        }
    )


def _shift_and_scale_time(timestamp: Column | str) -> Column:
    """Shift `timestamp` forward, scaling by `_TIME_SCALE_FACTOR` within `_SCALED_YEAR_RANGE`."""
    start, end = (
        F.lit(datetime(year, 1, 1, tzinfo=UTC)) for year in _SCALED_YEAR_RANGE
    )
    micros_in_range = micros_between(start, F.least(F.greatest(timestamp, start), end))
    return F.timestamp_micros(
        F.unix_micros(timestamp)
        + to_micros(EVENT_TIME_OFFSET)
        + (_TIME_SCALE_FACTOR - 1) * micros_in_range
    )


def _select_trips(events: DataFrame, lateness: timedelta) -> DataFrame:
    trips = _with_shifted_watermark(events.where(F.col("event_type") == TRIP), lateness)
    return trips.select("transformer_id", F.col("event_time").alias("trip_time"))


def _deduplicate_in_two_stages(df: DataFrame) -> DataFrame:
    """Deduplicate per input partition, then globally, so a hot key cannot overload one task."""
    partially_deduplicated_df = df.withColumn(
        "split", F.spark_partition_id()
    ).dropDuplicates()
    return partially_deduplicated_df.drop("split").dropDuplicates()
