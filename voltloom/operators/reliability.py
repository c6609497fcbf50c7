"""Outage impact on customers and revenue, and data-quality checks for the breaker log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    HOUR,
    READING_INTERVAL,
    WINDOW_DURATION,
    period_index,
    utc_date,
)
from voltloom.functions.exact import to_fixed_point
from voltloom.operators import outages
from voltloom.operators.billing import with_latest_price
from voltloom.operators.conform import TRIP
from voltloom.operators.joins import with_location
from voltloom.operators.series import with_running_total
from voltloom.operators.time_joins import trailing_sums, with_nearest
from voltloom.sources.scratch import checkpointed


def reliability_indices(
    readings: DataFrame,
    events: DataFrame,
    locations: DataFrame,
    momentary_minutes: float = 5,
) -> DataFrame:
    """Compute SAIFI, MAIFI, SAIDI and CAIDI per area and UTC month.

    A transformer's customers are the distinct meters that reported under it during the month. Each
    closed outage affects all of them, is attributed to the month it starts in, and is sustained if
    it lasts longer than `momentary_minutes`.
    """

    def truncate_to_month(time_column: str) -> Column:
        return F.trunc(utc_date(time_column), "month").alias("month_start")

    def average_per_customer(measure: str) -> Column:
        return F.sum(F.col("customers") * F.zeroifnull(measure)) / F.sum("customers")

    customer_counts = readings.groupBy(
        "transformer_id", truncate_to_month("event_time")
    ).agg(F.count_distinct("meter_id").alias("customers"))
    is_sustained = F.col("duration_minutes") > momentary_minutes
    interruptions = (
        outages.closed_outages(events)
        .groupBy("transformer_id", truncate_to_month("outage_start"))
        .agg(
            F.count_if(is_sustained).alias("sustained"),
            F.count_if(~is_sustained).alias("momentary"),
            to_fixed_point("duration_minutes")
            .where(is_sustained)
            .sum()
            .alias("sustained_minutes"),
        )
    )
    monthly_stats = customer_counts.join(
        interruptions, ["transformer_id", "month_start"], "left"
    )
    return (
        with_location(monthly_stats, locations, "area_name")
        .groupBy("area_name", "month_start")
        .agg(
            F.sum("customers").alias("customers_served"),
            average_per_customer("sustained").alias("saifi"),
            average_per_customer("momentary").alias("maifi"),
            average_per_customer("sustained_minutes").alias("saidi_minutes"),
        )
        .withColumn("caidi_minutes", F.try_divide("saidi_minutes", "saifi"))
    )


def energy_not_served(
    events: DataFrame,
    snapshots: DataFrame,
    locations: DataFrame,
    tariffs: DataFrame,
    lookback: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Estimate the energy and revenue lost per closed outage, assuming the prior load continued.

    The prior load is the mean load of online snapshots in the `lookback` window before the trip.
    """
    load = to_fixed_point("load_kw")
    online_loads = (
        snapshots.where(~F.col("is_offline") & F.col("load_kw").isNotNull())
        .groupBy("transformer_id", "event_time")
        .agg(F.sum(load.units).alias("load_units"), F.count("*").alias("load_count"))
    )
    trips = outages.closed_outages(events).select(
        "transformer_id", F.col("outage_start").alias("event_time"), "duration_minutes"
    )
    trips_with_load = trailing_sums(trips, online_loads, "transformer_id", lookback)
    prior_load = F.try_divide("load_units", F.col("load_count") * 10**load.places)
    unserved_kwh = prior_load * F.col("duration_minutes") / 60
    return with_latest_price(trips_with_load, locations, tariffs).select(
        "transformer_id",
        F.col("event_time").alias("outage_start"),
        "duration_minutes",
        prior_load.alias("prior_load_kw"),
        unserved_kwh.alias("unserved_kwh"),
        (unserved_kwh * F.zeroifnull("tariff_price_per_kwh")).alias(
            "lost_revenue_naira"
        ),
    )


def concurrent_outages(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute peak concurrent transformer outages per area and UTC day on which an outage starts.

    Uses a sweep line that adds one at each start and subtracts one at each end. An outage that
    ends exactly when another starts does not overlap it.
    """
    nonzero_outages = outages.closed_outages(events).where("outage_end > outage_start")
    deltas = (
        with_location(nonzero_outages, locations, "area_name")
        .selectExpr(
            "area_name", "stack(2, outage_start, 1, outage_end, -1) AS (time, change)"
        )
        .groupBy("area_name", "time")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    concurrent_counts = with_running_total(
        deltas, ["area_name"], ["time"], F.col("net"), [period_index("time", HOUR)]
    )
    peak_sort_key = F.struct(-F.col("running_total"), "time")
    return (
        concurrent_counts.where(F.col("starts") > 0)
        .groupBy("area_name", utc_date("time").alias("date"))
        .agg(
            F.sum("starts").alias("outages_started"),
            F.max("running_total").alias("peak_concurrent"),
            F.min(peak_sort_key)["time"].alias("peak_time"),
        )
    )


def breaker_event_audit(events: DataFrame) -> DataFrame:
    """Count missing, duplicate and unknown events and mispaired outage log rows per transformer."""
    events_with_next = checkpointed(
        outages.with_next_switching_event(outages.filter_switching_events(events))
    )
    is_trip = F.col("is_trip")
    next_is_trip = F.col("next.is_trip")
    event_counts = events_with_next.groupBy("transformer_id").agg(
        F.count_if(is_trip).alias("trip_count"),
        F.count_if(~is_trip).alias("reclose_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(is_trip & next_is_trip).alias("lost_recloses"),
        (F.count_if(~is_trip) - F.count_if(is_trip & ~next_is_trip)).alias(
            "lost_trips"
        ),
    )
    expected_ends = outages.extract_outages(events_with_next).selectExpr(
        "transformer_id", "outage_start", "outage_end AS true_end"
    )
    mispaired_counts = (
        outages.pair_outages(events)
        .join(expected_ends, ["transformer_id", "outage_start"])
        .groupBy("transformer_id")
        .agg(
            F.count_if(F.expr("outage_end IS DISTINCT FROM true_end")).alias(
                "mispaired_outages"
            )
        )
    )
    return (
        events.groupBy("transformer_id")
        .agg(F.count_if(F.col("event_direction") == "unknown").alias("other_rows"))
        .join(event_counts, "transformer_id", "left")
        .join(mispaired_counts, "transformer_id", "left")
        .fillna(0)
        .select(
            "transformer_id",
            "trip_count",
            "reclose_count",
            "repeated_rows",
            "other_rows",
            "lost_recloses",
            "lost_trips",
            "mispaired_outages",
        )
    )


def outage_reconciliation(
    events: DataFrame, snapshots: DataFrame, tolerance: timedelta = READING_INTERVAL
) -> DataFrame:
    """Find trips in the breaker log or snapshots with no match in the other within `tolerance`."""
    logged_trips = outages.distinct_trips(events).withColumn("is_logged", F.lit(True))
    snapshot_trips = (
        outages.status_transitions(snapshots)
        .where(F.col("event_type") == TRIP)
        .selectExpr("asset_id AS transformer_id", "event_time", "false AS is_logged")
    )
    trips = checkpointed(logged_trips.unionByName(snapshot_trips))
    match_candidates = trips.withColumn("is_logged", ~F.col("is_logged"))
    return (
        with_nearest(
            trips, match_candidates, ["transformer_id", "is_logged"], tolerance
        )
        .where(F.col("nearest").isNull())
        .select(
            "transformer_id",
            F.col("event_time").alias("trip_time"),
            F.when(F.col("is_logged"), "events")
            .otherwise("snapshots")
            .alias("seen_in"),
        )
    )
