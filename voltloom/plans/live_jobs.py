"""Streaming jobs that maintain the live tables. Each can run once or continuously."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltloom.operators.health import located_health
from voltloom.plans.incremental_demand import DEMAND, IncrementalDemand
from voltloom.sources.catalog import (
    DIM_LOCATIONS,
    FACT_GRID_EVENTS,
    FACT_METERS,
    FACT_TRANSFORMERS,
    Table,
    TableSource,
)
from voltloom.sources.warehouse import Warehouse
from voltloom.streaming import live_tables, watermarked
from voltloom.streaming.sinks import (
    append_transformed_to,
    append_to,
    append_updates_to,
    await_streams,
    get_initial_backlog,
)


@dataclass(frozen=True)
class LiveJob:
    """A streaming job and its target table.

    `start(source, warehouse, every)` starts the streaming query. `bookkeeping` lists the internal
    columns that are dropped on read.
    """

    table: Table
    start: Callable[[TableSource, Warehouse, timedelta | None], StreamingQuery]
    bookkeeping: Sequence[str] = ()

    def caught_up(self, source: TableSource, warehouse: Warehouse) -> DataFrame:
        """Process all available source data and return the target table."""
        await_streams([self.start(source, warehouse, None)])
        return self.read(warehouse)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the target table without its internal columns."""
        return warehouse.read_or_empty(self.table).drop(
            "batch", "bucket", *self.bookkeeping
        )


def _make_append_job(
    table: Table, transform: Callable[..., DataFrame], *fact_tables: Table
) -> LiveJob:
    def start(
        source: TableSource, warehouse: Warehouse, every: timedelta | None
    ) -> StreamingQuery:
        return append_to(
            warehouse, table, transform(*map(source.stream, fact_tables)), every
        )

    return LiveJob(table, start)


def _start_health_stream(
    source: TableSource, warehouse: Warehouse, every: timedelta | None
) -> StreamingQuery:
    def enrich_with_locations(batch_df: DataFrame) -> DataFrame:
        return located_health(batch_df, source.read(DIM_LOCATIONS))

    windows = watermarked.aggregate_health_windows(source.stream(FACT_TRANSFORMERS))
    return append_transformed_to(
        warehouse, watermarked.HEALTH_WINDOWS, windows, enrich_with_locations, every
    )


def _start_dedupe_stream(
    source: TableSource, warehouse: Warehouse, every: timedelta | None
) -> StreamingQuery:
    """Start the stream that deduplicates meter readings.

    The first micro-batch processes the entire backlog, creating one state store row per reading.
    """
    table = watermarked.DISTINCT_READINGS
    deduplicated_df = watermarked.deduplicate_readings(source.stream(FACT_METERS))
    backlog = get_initial_backlog(
        warehouse, table, lambda: source.read(FACT_METERS).count()
    )
    return append_updates_to(warehouse, table, deduplicated_df, every, backlog)


def _start_demand_stream(
    source: TableSource, warehouse: Warehouse, every: timedelta | None
) -> StreamingQuery:
    return IncrementalDemand(warehouse).follow(source, every)


METER_WINDOWS = _make_append_job(
    watermarked.METER_WINDOWS, watermarked.meter_windows, FACT_METERS
)
HEALTH_WINDOWS = LiveJob(watermarked.HEALTH_WINDOWS, _start_health_stream)
OVERLOADS = _make_append_job(
    watermarked.OVERLOAD_ALERTS, watermarked.overload_alerts, FACT_TRANSFORMERS
)
DISTINCT_READINGS = LiveJob(watermarked.DISTINCT_READINGS, _start_dedupe_stream)
TRIP_BURSTS = _make_append_job(
    watermarked.TRIP_BURSTS, watermarked.trip_bursts, FACT_GRID_EVENTS
)
TRIP_IMPACT = _make_append_job(
    watermarked.TRIP_IMPACT, watermarked.trip_impact, FACT_GRID_EVENTS, FACT_METERS
)
AREA_DEMAND = LiveJob(
    DEMAND, _start_demand_stream, ["inserted_by", "restated_by", "date"]
)
BILLS = LiveJob(live_tables.LIVE_BILLS, live_tables.keep_bills, ["energy_units"])
TRANSFORMERS = LiveJob(
    live_tables.LIVE_TRANSFORMERS,
    live_tables.keep_transformer_state,
    ["ingestion_time"],
)
OUTAGES = LiveJob(live_tables.LIVE_OUTAGES, live_tables.keep_outages, ["start_date"])

JOBS_BY_NAME = {
    job.table.name: job
    for job in (
        *(
            METER_WINDOWS,
            HEALTH_WINDOWS,
            OVERLOADS,
            DISTINCT_READINGS,
            TRIP_BURSTS,
            TRIP_IMPACT,
        ),
        *(AREA_DEMAND, BILLS, TRANSFORMERS, OUTAGES),
    )
}
