"""Incrementally update the demand table from new batches, without rereading historical readings."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltloom.concurrency import run_concurrently
from voltloom.functions.clock import utc_date
from voltloom.operators import demand
from voltloom.sources.catalog import (
    AREA_DEMAND,
    DIM_LOCATIONS,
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

DEMAND = Table(
    "live",
    "area_demand",
    f"{AREA_DEMAND.columns}, inserted_by string, restated_by string, date date, bucket int",
    partitioned_by=("date", "bucket"),
)
METER_SUMS = Table(
    "live",
    "meter_window_sums",
    """transformer_id bigint, meter_id bigint, window struct<start: timestamp, end: timestamp>,
    power_units double, energy_units double, voltage_units double, voltage_count bigint,
    factor_units double, factor_count bigint, date date, bucket int""",
    partitioned_by=("date", "bucket"),
)
CAPACITIES = Table(
    "live",
    "capacities",
    "transformer_id bigint, capacity_kva bigint, raised_by string, bucket int",
    partitioned_by=("bucket",),
)

SUMS_KEY = ["transformer_id", "meter_id", "window", "date", "bucket"]
WINDOW_KEY = ["transformer_id", "window_start"]

# A row counts as restated when any of these metrics changes.
HEADLINE_FIGURES = [
    "total_load_kw",
    "total_energy_kwh",
    "active_meter_count",
    "capacity_kva",
    "load_pct",
    "headroom_kva",
]


@dataclass(frozen=True)
class IncrementalDemand:
    """An area_demand table that matches a full rebuild over all batches applied to it.

    State tables hold the exact sums per meter and window (about 1/30 as many rows as the readings)
    and each transformer's maximum capacity. A batch reads and rewrites only the date and bucket
    partitions it affects. A window's location reflects the dimension as of the window's last write.
    """

    warehouse: Warehouse

    def apply(
        self,
        batch_id: str,
        readings: DataFrame,
        snapshots: DataFrame,
        locations: DataFrame,
    ) -> None:
        """Upsert the windows affected by a batch of silver rows. Idempotent per `batch_id`.

        A batch affects the windows that its readings fall in, however old, and every window of a
        transformer whose maximum capacity it increases.
        """
        table = UpsertTable(self.warehouse, DEMAND)
        if not table.needs(batch_id):
            return
        sums, capacities = (
            UpsertTable(self.warehouse, state_table)
            for state_table in (METER_SUMS, CAPACITIES)
        )
        new_sums = checkpointed(
            _with_partition_columns(demand.meter_windows(readings), "window.start")
        )
        steps = (
            lambda: sums.merge(batch_id, new_sums, _merge_sums),
            lambda: _upsert_capacities(capacities, batch_id, snapshots),
        )
        run_concurrently(self.warehouse.spark, lambda step: step(), steps)

        affected_sums = sums.read_around(new_sums).join(
            new_sums, ["transformer_id", "window"], "left_semi"
        )
        windows = demand.transformer_windows(affected_sums, F.count("*"))
        capacity_increases = capacities.read().where(F.col("raised_by") == batch_id)
        if not capacity_increases.isEmpty():
            stale_windows = table.read().join(
                capacity_increases, "transformer_id", "left_semi"
            )
            stale_windows = stale_windows.join(windows, WINDOW_KEY, "left_anti").select(
                windows.columns
            )
            windows = windows.unionByName(stale_windows)
        table.merge(
            batch_id,
            _with_partition_columns(
                demand.enrich_demand(windows, capacities.read(), locations),
                "window_start",
            ),
            lambda stored, updates: _upsert_rows(stored, updates, F.lit(batch_id)),
        )

    def follow(
        self, source: TableSource, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query that applies each micro-batch of new readings and snapshots."""
        readings = source.stream(FACT_METERS, BATCH_BYTES).drop(
            "current_a", "ingestion_time"
        )
        snapshots = source.stream(FACT_TRANSFORMERS, BATCH_BYTES)
        capacities = snapshots.select("transformer_id", "capacity_kva")
        combined = readings.unionByName(capacities, allowMissingColumns=True)

        def apply_batch(batch_id: str, batch: DataFrame) -> None:
            is_reading = F.col("meter_id").isNotNull()
            locations = source.read(DIM_LOCATIONS)
            self.apply(
                batch_id, batch.where(is_reading), batch.where(~is_reading), locations
            )

        return apply_batch_updates(
            self.warehouse, DEMAND, combined, apply_batch, trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the table with only the area_demand columns."""
        return (
            UpsertTable(self.warehouse, DEMAND).read().select(AREA_DEMAND.schema.names)
        )

    def changes(self, latest_batch_id: str) -> DataFrame:
        """Return every window's headline metrics with its change_type for the latest batch."""
        change_type = (
            F.when(F.col("inserted_by") == latest_batch_id, "inserted")
            .when(F.col("restated_by") == latest_batch_id, "updated")
            .otherwise("unchanged")
        )
        df = UpsertTable(self.warehouse, DEMAND).read()
        return df.select(
            *WINDOW_KEY, *HEADLINE_FIGURES, change_type.alias("change_type")
        )


def _with_partition_columns(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumns({"date": utc_date(time_col), "bucket": transformer_bucket()})


def _merge_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in new.columns if name not in SUMS_KEY)
    return stored.unionByName(new).groupBy(SUMS_KEY).agg(*totals)


def _upsert_capacities(
    capacities: UpsertTable, batch_id: str, snapshots: DataFrame
) -> None:
    """Upsert capacities that exceed their transformer's stored maximum, tagged with `batch_id`."""
    if not capacities.needs(batch_id):
        return
    batch_capacities = demand.max_capacity_per_transformer(
        snapshots.where(F.col("capacity_kva").isNotNull())
    )
    join_condition = F.expr(
        "a.transformer_id = b.transformer_id AND a.capacity_kva <= b.capacity_kva"
    )
    increases = batch_capacities.alias("a").join(
        capacities.read().alias("b"), join_condition, "left_anti"
    )
    increases = checkpointed(increases)
    if not increases.isEmpty():
        metadata_cols = {"raised_by": F.lit(batch_id), "bucket": transformer_bucket()}
        capacities.upsert(
            batch_id, increases.withColumns(metadata_cols), ["transformer_id"]
        )


def _upsert_rows(stored: DataFrame, updates: DataFrame, batch_id: Column) -> DataFrame:
    """Upsert `updates` into `stored`, recording which rows the batch inserts or restates."""
    metrics = F.struct(*HEADLINE_FIGURES)
    previous = stored.select(
        *WINDOW_KEY, "inserted_by", "restated_by", metrics.alias("before")
    )
    restated_by = F.when(F.col("before") != metrics, batch_id).otherwise(
        F.col("restated_by")
    )
    upserted = updates.join(previous, WINDOW_KEY, "left").withColumns(
        {"inserted_by": F.coalesce("inserted_by", batch_id), "restated_by": restated_by}
    )
    return stored.join(updates, WINDOW_KEY, "left_anti").unionByName(
        upserted.drop("before")
    )
