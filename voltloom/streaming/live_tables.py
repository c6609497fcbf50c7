"""Live tables maintained by streaming upserts from silver facts. Late data is never dropped.

State is stored in the tables themselves, so memory does not grow with history, and a micro-batch
rewrites only the affected date and transformer bucket partitions. Dimensions are reloaded for
every micro-batch, since a refresh may have replaced them.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltloom.functions.clock import utc_date
from voltloom.functions.exact import FixedPoint, to_fixed_point
from voltloom.operators import billing, health, outages
from voltloom.operators.joins import with_location
from voltloom.sources.catalog import (
    DIM_LOCATIONS,
    DIMENSIONS,
    FACT_GRID_EVENTS,
    FACT_METERS,
    FACT_TRANSFORMERS,
    Table,
    TableSource,
)
from voltloom.sources.files import BATCH_BYTES
from voltloom.sources.scratch import checkpointed
from voltloom.sources.upsert import UpsertTable, transformer_bucket
from voltloom.sources.warehouse import Warehouse
from voltloom.streaming.sinks import apply_batch_updates

LIVE_BILLS = Table(
    "live",
    "live_bills",
    """meter_id bigint, transformer_id bigint, date date, reading_count bigint, total_kwh double,
    tariff_price_per_kwh double, estimated_cost_naira double, energy_units double, bucket int""",
    partitioned_by=("date", "bucket"),
)
LIVE_TRANSFORMERS = Table(
    "live",
    "live_transformers",
    """transformer_id bigint, area_name string, latitude double, longitude double,
    event_time timestamp, load_kw double, capacity_kva bigint, load_pct double, status string,
    is_offline boolean, ingestion_time timestamp, bucket int""",
    partitioned_by=("bucket",),
)
LIVE_OUTAGES = Table(
    "live",
    "live_outages",
    """trip_event_id string, reclose_event_id string, transformer_id bigint,
    outage_start timestamp, outage_end timestamp, duration_minutes double, state string,
    start_date date, bucket int""",
    partitioned_by=("start_date", "bucket"),
)
SWITCHING_CHAIN = Table(
    "live",
    "switching_chain",
    """transformer_id bigint, is_trip boolean, event_time timestamp, event_id string,
    next struct<event_id: string, event_time: timestamp, is_trip: boolean>, next_date date,
    bucket int""",
    partitioned_by=("next_date", "bucket"),
)


def keep_bills(
    source: TableSource, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain daily bills per meter, matching billing_summary while dimensions are unchanged.

    Unrounded energy is stored with each bill, so rounding errors do not accumulate across batches.
    A price or location change is applied to a day's bills when its next reading arrives.
    """
    bills_table = UpsertTable(warehouse, LIVE_BILLS)
    energy = to_fixed_point("energy_kwh_interval")
    unrounded_energy = FixedPoint(F.col("energy_units"), energy.places)

    def merge_bills(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        daily_totals_df = (
            existing_df.select(new_df.columns)
            .unionByName(new_df)
            .groupBy(*billing.BILL_KEY, "bucket")
            .agg(
                F.sum("reading_count").alias("reading_count"),
                F.sum("energy_units").alias("energy_units"),
                billing.sum_billed_energy(unrounded_energy).alias("total_kwh"),
            )
        )
        return billing.with_latest_price(
            daily_totals_df, *map(source.read, DIMENSIONS)
        ).withColumn(
            "estimated_cost_naira",
            billing.compute_cost(to_fixed_point("total_kwh")).to_double(),
        )

    def process_batch(update_id: str, batch_df: DataFrame) -> None:
        new_df = billing.group_by_bill(batch_df).agg(
            F.count("*").alias("reading_count"),
            F.sum(energy.units).alias("energy_units"),
        )
        bills_table.merge(
            update_id, new_df.withColumn("bucket", transformer_bucket()), merge_bills
        )

    # Spark cannot push column pruning through foreachBatch, so select the required columns here.
    readings_df = source.stream(FACT_METERS, BATCH_BYTES).select(
        "meter_id", "transformer_id", "event_time", "energy_kwh_interval"
    )
    return apply_batch_updates(warehouse, LIVE_BILLS, readings_df, process_batch, every)


def keep_transformer_state(
    source: TableSource, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each transformer's latest snapshot and location, regardless of arrival order."""
    state_table = UpsertTable(warehouse, LIVE_TRANSFORMERS)
    bucket_col = {"bucket": transformer_bucket()}

    def merge_snapshots(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        columns = FACT_TRANSFORMERS.schema.names
        latest_df = health.latest_snapshots(
            existing_df.select(columns).union(new_df.select(columns))
        )
        location_cols = ("area_name", "latitude", "longitude")
        return with_location(
            latest_df, source.read(DIM_LOCATIONS), *location_cols
        ).withColumns(bucket_col)

    def process_batch(update_id: str, batch_df: DataFrame) -> None:
        state_table.merge(
            update_id,
            health.latest_snapshots(batch_df).withColumns(bucket_col),
            merge_snapshots,
        )

    snapshots_df = source.stream(FACT_TRANSFORMERS, BATCH_BYTES)
    return apply_batch_updates(
        warehouse, LIVE_TRANSFORMERS, snapshots_df, process_batch, every
    )


def keep_outages(
    source: TableSource, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain an outage table equal to `outages_by_time` over all events received so far.

    An auxiliary chain table links each trip and reclose to the next event, partitioned by that
    next event's date. A new event can only change the link it falls within, so a batch relinks
    only its own transformers, each from its earliest new event, however long an outage was open.
    """
    outages_table = UpsertTable(warehouse, LIVE_OUTAGES)
    chain_table = UpsertTable(warehouse, SWITCHING_CHAIN)
    join_keys = ["transformer_id", "is_trip", "event_time"]

    def merge_links(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return existing_df.join(changes_df, join_keys, "left_anti").unionByName(
            changes_df.where("new").drop("new")
        )

    def process_batch(update_id: str, batch_df: DataFrame) -> None:
        if not chain_table.needs(update_id):
            return
        min_event_date = batch_df.agg(utc_date(F.min("event_time"))).first()[0]
        if min_event_date is None:
            return
        min_times_df = batch_df.groupBy("transformer_id").agg(
            F.min("event_time").alias("since")
        )
        old_links_df = checkpointed(
            chain_table.read()
            .where(F.col("next_date") >= min_event_date)
            .join(min_times_df, "transformer_id")
            .where("next IS NULL OR next.event_time >= since")
            .drop("since")
        )
        new_links_df = checkpointed(
            outages.with_next_switching_event(
                old_links_df.select(batch_df.columns).unionByName(batch_df)
            )
            .withColumn(
                "next_date", F.coalesce(utc_date("next.event_time"), F.lit(date.max))
            )
            .withColumn("bucket", transformer_bucket())
            .select(old_links_df.columns)
            .subtract(old_links_df)
        )
        changed_outages_df = outages.extract_outages(new_links_df).withColumns(
            {"start_date": utc_date("outage_start"), "bucket": transformer_bucket()}
        )
        # Commit the chain table last: until it is rewritten, a replay recomputes the same changes.
        outages_table.upsert(
            update_id, changed_outages_df, ["transformer_id", "outage_start"]
        )
        stale_links_df = old_links_df.join(
            new_links_df, join_keys, "left_semi"
        ).withColumn("new", F.lit(False))
        chain_table.merge(
            update_id,
            new_links_df.withColumn("new", F.lit(True)).unionByName(stale_links_df),
            merge_links,
        )

    switching_events_df = outages.filter_switching_events(
        source.stream(FACT_GRID_EVENTS, BATCH_BYTES)
    )
    return apply_batch_updates(
        warehouse, LIVE_OUTAGES, switching_events_df, process_batch, every
    )
