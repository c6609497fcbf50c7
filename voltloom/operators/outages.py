"""Pair breaker events into outages by rank or time, and derive events from status snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import HOUR, period_index, whole_second_minutes
from voltloom.functions.exact import divide_truncated
from voltloom.operators import series
from voltloom.operators.conform import RECLOSE, TRIP
from voltloom.operators.joins import with_location
from voltloom.sources.catalog import OUTAGE_LOG

RANKS_PER_PAGE = 65_536


def distinct_trips(events: DataFrame) -> DataFrame:
    """Return the distinct (transformer_id, event_time) pairs of trip events."""
    trips = events.where(F.col("event_type") == TRIP)
    return trips.select("transformer_id", "event_time").distinct()


def outage_starts(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the transformer, start and area of each `outage_log` row without pairing events."""
    trips = events.where(F.col("event_type") == TRIP)
    starts = trips.select("transformer_id", F.col("event_time").alias("outage_start"))
    return with_location(starts, locations, "area_name")


def filter_switching_events(events: DataFrame) -> DataFrame:
    """Return trip and reclose events, including duplicates."""
    return events.where(F.col("event_type").isin(TRIP, RECLOSE)).select(
        "transformer_id", "is_trip", "event_time", "event_id"
    )


def pair_outages(events: DataFrame, ranks_per_page: int = RANKS_PER_PAGE) -> DataFrame:
    """Pair each transformer's nth trip with its nth reclose, ranked by time and then event id.

    Duplicates are counted, extra recloses are dropped and unmatched trips have a null end time. A
    missing event shifts all later pairs, so durations can be negative; `outages_by_time`
    avoids this.

    Duplicates are shuffled as a single row covering a range of ranks. The ranges are split into
    pages and repartitioned by page to avoid skew from hot keys or heavily duplicated events.
    """
    event_counts = series.with_running_total(
        filter_switching_events(events)
        .groupBy("transformer_id", "is_trip", "event_time", "event_id")
        .count(),
        keys=["transformer_id", "is_trip"],
        order=["event_time", "event_id"],
        amount=F.col("count"),
        blocks=[period_index("event_time", HOUR)],
    )
    first_rank = F.col("running_total") - F.col("count")
    last_rank = F.col("running_total") - 1
    pages = F.sequence(
        divide_truncated(first_rank, ranks_per_page),
        divide_truncated(last_rank, ranks_per_page),
    )
    page_start = F.col("page") * ranks_per_page
    ranks = F.sequence(
        F.greatest(first_rank, page_start),
        F.least(last_rank, page_start + ranks_per_page - 1),
    )
    event = F.struct("event_id", "event_time")
    pairs = (
        event_counts.withColumn("page", F.explode(pages))
        .repartition("transformer_id", "page")
        .withColumn("rank", F.explode(ranks))
        .groupBy("transformer_id", "page", "rank")
        .agg(
            F.max(F.when(F.col("is_trip"), event)).alias("trip"),
            F.max(F.when(~F.col("is_trip"), event)).alias("reclose"),
        )
    )
    return _pairs_to_outages(pairs.where(F.col("trip").isNotNull()))


def outage_log(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per trip, paired by rank with a reclose, with its duration and location."""
    location_columns = ("area_name", "service_band", "latitude", "longitude")
    return with_location(pair_outages(events), locations, *location_columns).select(
        OUTAGE_LOG.schema.names
    )


def with_next_switching_event(switching_events: DataFrame) -> DataFrame:
    """Deduplicate switching events and add the `next` event on the same transformer.

    Trips sort first on ties. Deduplication keeps the smallest event id and records the original
    row count in `copies`.
    """
    deduplicated = switching_events.groupBy(
        "transformer_id", "is_trip", "event_time"
    ).agg(F.min("event_id").alias("event_id"), F.count("*").alias("copies"))
    columns = ["event_id", "event_time", "is_trip"]
    events_with_block = series.with_time_block(deduplicated, HOUR)
    return series.with_next(
        events_with_block, "transformer_id", columns, ties=[F.desc("is_trip")]
    )


def extract_outages(events_with_next: DataFrame) -> DataFrame:
    """Return one outage per trip in the output of `with_next_switching_event`."""
    state = (
        F.when(F.col("next").isNull(), "open")
        .when(F.col("next.is_trip"), "reclose_lost")
        .otherwise("closed")
    )
    pairs = events_with_next.where("is_trip").withColumns(
        {
            "trip": F.struct("event_id", "event_time"),
            "reclose": F.when(~F.col("next.is_trip"), F.col("next")),
            "state": state,
        }
    )
    return _pairs_to_outages(pairs, "state")


def outages_by_time(events: DataFrame) -> DataFrame:
    """Pair each distinct trip with the reclose that immediately follows it.

    A bad event does not shift later pairs. The state is `closed` if the next event is a reclose,
    `reclose_lost` if it is another trip, or `open` if there is no next event.
    """
    return extract_outages(with_next_switching_event(filter_switching_events(events)))


def closed_outages(events: DataFrame) -> DataFrame:
    """Return the outages from `outages_by_time` that have an end time."""
    return outages_by_time(events).where(F.col("state") == "closed")


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Derive breaker events, in the landing schema, from transformer status changes.

    A transformer is assumed to start online and is offline at a timestamp if any snapshot at that
    time is offline. A reclose uses the time of the first online snapshot, since that is when the
    recovery is first observed.
    """
    groups = series.group_by_event_time(snapshots, "transformer_id")
    statuses = groups.agg(
        F.max("is_offline").alias("is_offline"),
        F.min("ingestion_time").alias("ingestion_time"),
    )
    transitions = series.find_runs(
        statuses,
        "transformer_id",
        ["is_offline"],
        measures={"ingestion_time": series.at_run_start},
        keep=F.col("is_offline") | F.col("previous_end").isNotNull(),
        row_count=groups.row_count,
    )
    event_id = F.concat_ws(
        "_", F.lit("EVT"), "transformer_id", F.unix_millis("start_time")
    )
    return transitions.select(
        event_id.alias("event_id"),
        F.lit("transformer").alias("asset_type"),
        F.col("transformer_id").alias("asset_id"),
        F.when(F.col("is_offline"), TRIP).otherwise(RECLOSE).alias("event_type"),
        F.col("start_time").alias("event_time"),
        "ingestion_time",
    )


def _pairs_to_outages(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    return pairs.select(
        F.col("trip.event_id").alias("trip_event_id"),
        F.col("reclose.event_id").alias("reclose_event_id"),
        "transformer_id",
        F.col("trip.event_time").alias("outage_start"),
        F.col("reclose.event_time").alias("outage_end"),
        whole_second_minutes("trip.event_time", "reclose.event_time").alias(
            "duration_minutes"
        ),
        *extra_columns,
    )
