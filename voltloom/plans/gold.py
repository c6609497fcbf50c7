"""Incrementally update the gold tables to match a full rebuild, rewriting only affected dates.

Two kinds of change affect gold. Event dates with new facts are recomputed from silver. A new
location, price or maximum capacity changes a transformer's profile, and the dates on which that
transformer has rows are restated from the stored gold rows, without reading silver.

Progress is saved last, so an interrupted update is simply rerun. Only a table that was being
restated from its own rows at the time may be inconsistent, and is fully rebuilt.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.concurrency import run_concurrently
from voltloom.operators import billing, demand, health, outages
from voltloom.operators.skew import exceeds_core_capacity, task_count
from voltloom.plans.arrivals import Arrivals, StatsByPartition, digest, is_in_dates
from voltloom.sources import files
from voltloom.sources.catalog import (
    AREA_DEMAND,
    BILLING_BY_AREA,
    BILLING_SUMMARY,
    DIMENSIONS,
    FACT_GRID_EVENTS,
    FACT_METERS,
    FACT_TRANSFORMERS,
    FACTS,
    GOLD,
    OUTAGE_LOG,
    TRANSFORMER_HEALTH,
    Table,
)
from voltloom.sources.scratch import checkpointed
from voltloom.sources.splits import create_small_task_session
from voltloom.sources.warehouse import Warehouse, select_stored_columns

# The number of rows from each fact table that have been processed into gold.
ProcessedVersions = dict[Table, int]

PROFILES = Table(
    "_progress",
    "transformer_profiles",
    """transformer_id bigint, area_name string, service_band string, latitude double,
    longitude double, tariff_price_per_kwh double, capacity_kva bigint""",
)


@dataclass(frozen=True)
class _DatePartitionedSpec:
    """A gold table whose aggregates for a date depend only on that date's rows in one fact table."""

    fact: Table
    figures: Callable[[DataFrame], DataFrame]
    complete: Callable[[DataFrame, DataFrame], DataFrame]


_DATE_PARTITIONED_SPECS = {
    BILLING_SUMMARY: _DatePartitionedSpec(
        FACT_METERS, billing.daily_meter_energy, billing.priced_bills
    ),
    AREA_DEMAND: _DatePartitionedSpec(
        FACT_METERS,
        demand.meter_window_rollup,
        lambda windows, profiles: demand.enrich_demand(windows, profiles, profiles),
    ),
    TRANSFORMER_HEALTH: _DatePartitionedSpec(
        FACT_TRANSFORMERS, health.health_windows, health.located_health
    ),
}
_INCREMENTAL_TABLES = (*_DATE_PARTITIONED_SPECS, OUTAGE_LOG)


@dataclass(frozen=True)
class _Progress:
    """The facts and dimension files processed into gold, and the tables that need a rebuild."""

    facts: dict[str, StatsByPartition] = field(default_factory=dict)
    dimensions: str = ""
    unsound: list[str] = field(
        default_factory=lambda: [table.name for table in _INCREMENTAL_TABLES]
    )


def update(warehouse: Warehouse) -> ProcessedVersions:
    """Sync the five gold tables with silver. Write nothing if silver is unchanged."""
    spark = warehouse.spark
    old_progress = _load_progress(warehouse)

    def load_arrivals(fact: Table) -> Arrivals:
        return Arrivals.of(
            warehouse.read_stored(fact), old_progress.facts.get(fact.name, {})
        )

    arrivals = dict(zip(FACTS, run_concurrently(spark, load_arrivals, FACTS)))
    pending_rows = max(
        state.row_count if old_progress.unsound else state.grown_row_count
        for state in arrivals.values()
    )
    if exceeds_core_capacity(spark, pending_rows):
        # A shuffle that follows a partial aggregate can only be sized through session config.
        warehouse = replace(
            warehouse,
            spark=create_small_task_session(spark, task_count(spark, pending_rows)),
        )
        arrivals = {
            fact: state.reopened(warehouse.read_stored(fact))
            for fact, state in arrivals.items()
        }
    dimensions = [warehouse.read(table) for table in DIMENSIONS]
    new_progress = _Progress(
        {fact.name: state.tally for fact, state in arrivals.items()},
        digest(path for df in dimensions for path in files.list_input_files(df)),
        unsound=[],
    )
    if new_progress != old_progress:
        old_profiles = (
            warehouse.read(PROFILES)
            if old_progress.facts
            else warehouse.empty(PROFILES)
        )
        profiles = _build_profiles(
            old_profiles, arrivals[FACT_TRANSFORMERS].recent(), *dimensions
        )
        updater = _IncrementalUpdate(
            warehouse,
            arrivals,
            old_profiles,
            checkpointed(profiles),
            old_progress.unsound,
        )
        updater.run(
            lambda tables: _save_progress(
                warehouse, replace(old_progress, unsound=tables)
            )
        )
        _save_progress(warehouse, new_progress)
    return {fact: state.row_count for fact, state in arrivals.items()}


@dataclass(frozen=True)
class _IncrementalUpdate:
    """A single gold update, given the current facts and the last `applied` and current profiles."""

    warehouse: Warehouse
    arrivals: dict[Table, Arrivals]
    applied: DataFrame
    profiles: DataFrame
    unsound: list[str]

    def run(self, mark_dirty: Callable[[list[str]], None]) -> None:
        """Restate the tables concurrently, first marking those a crash could corrupt as dirty."""
        spark = self.warehouse.spark
        stale_dates = dict(
            zip(
                _DATE_PARTITIONED_SPECS,
                run_concurrently(spark, self._outdated_dates, _DATE_PARTITIONED_SPECS),
            )
        )
        dirty_tables = [
            OUTAGE_LOG,
            *(table for table, dates in stale_dates.items() if dates),
        ]
        mark_dirty(sorted({*self.unsound, *(table.name for table in dirty_tables)}))

        def restate(table: Table) -> None:
            if table == OUTAGE_LOG:
                self._restate_outages()
            else:
                self._restate_dates(table, stale_dates[table])

        run_concurrently(spark, restate, _INCREMENTAL_TABLES)
        self.warehouse.replace(PROFILES, self.profiles)

    def _restate_dates(self, table: Table, stale_dates: set[str]) -> None:
        spec = _DATE_PARTITIONED_SPECS[table]
        warehouse = self.warehouse
        facts = self.arrivals[spec.fact]
        if table.name in self.unsound:
            write = warehouse.replace
            aggregates = spec.figures(facts.rows)
            date_filter = F.lit(True)
        elif facts.grown_dates or stale_dates:
            write = warehouse.replace_partitions
            aggregates = spec.figures(facts.on_grown_dates())
            aggregates = aggregates.union(
                self._stored(table, stale_dates).select(aggregates.columns)
            )
            date_filter = is_in_dates(F.col("date"), facts.grown_dates | stale_dates)
        else:
            return
        write(table, spec.complete(aggregates, self.profiles))
        if table == BILLING_SUMMARY:
            write(
                BILLING_BY_AREA,
                billing.billing_by_area(warehouse.read(table).where(date_filter)),
            )

    def _restate_outages(self) -> None:
        """Recompute the outages of affected transformers and rewrite the dates that differ.

        A single new event can change how all of its transformer's events are paired.
        """
        events = self.arrivals[FACT_GRID_EVENTS]
        warehouse = self.warehouse
        if OUTAGE_LOG.name in self.unsound:
            warehouse.replace(
                OUTAGE_LOG, outages.outage_log(events.rows, self.profiles)
            )
            return
        switched_ids = outages.filter_switching_events(events.recent()).select(
            "transformer_id"
        )
        affected_ids = checkpointed(
            switched_ids.union(self._reprofiled(OUTAGE_LOG)).distinct()
        )
        if affected_ids.isEmpty():
            return

        def join_affected(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return df.join(affected_ids, "transformer_id", how).select(df.columns)

        recomputed = checkpointed(
            outages.outage_log(join_affected(events.rows), self.profiles)
        )
        changed_rows = recomputed.exceptAll(join_affected(warehouse.read(OUTAGE_LOG)))
        if dates := _collect_dates(
            select_stored_columns(OUTAGE_LOG, changed_rows), OUTAGE_LOG
        ):
            recomputed = (
                select_stored_columns(OUTAGE_LOG, recomputed)
                .where(is_in_dates(F.col("day"), dates))
                .drop("day")
            )
            unaffected = join_affected(self._stored(OUTAGE_LOG, dates), "left_anti")
            warehouse.replace_partitions(OUTAGE_LOG, unaffected.union(recomputed))

    def _outdated_dates(self, table: Table) -> set[str]:
        """Return dates with no new facts that have rows for a transformer whose profile changed."""
        if table.name in self.unsound:
            return set()
        changed_ids = checkpointed(self._reprofiled(table))
        if changed_ids.isEmpty():
            return set()
        stale_rows = self.warehouse.read_stored(table).join(
            changed_ids, "transformer_id", "left_semi"
        )
        return (
            _collect_dates(stale_rows, table)
            - self.arrivals[_DATE_PARTITIONED_SPECS[table].fact].grown_dates
        )

    def _reprofiled(self, table: Table) -> DataFrame:
        """Return the ids of transformers whose profile changed in a column present in `table`."""
        shared_cols = [
            name for name in PROFILES.schema.names[1:] if name in table.schema.names
        ]
        joined = self.applied.alias("old").join(
            self.profiles.alias("new"), "transformer_id", "full"
        )
        is_unchanged = " AND ".join(
            f"old.{name} <=> new.{name}" for name in shared_cols
        )
        return joined.where(f"NOT ({is_unchanged})").select("transformer_id")

    def _stored(self, table: Table, dates: set[str]) -> DataFrame:
        return self.warehouse.read_folders(
            table, (f"{table.folders[0]}={date}" for date in dates)
        )


def _build_profiles(
    old_profiles: DataFrame,
    snapshots: DataFrame,
    locations: DataFrame,
    tariffs: DataFrame,
) -> DataFrame:
    capacity_cols = ["transformer_id", "capacity_kva"]
    capacities = demand.max_capacity_per_transformer(
        old_profiles.select(capacity_cols).union(snapshots.select(capacity_cols))
    )
    with_tariffs = locations.join(
        billing.latest_tariff(tariffs), "service_band", "left"
    )
    return with_tariffs.join(capacities, "transformer_id", "full").select(
        PROFILES.schema.names
    )


def _collect_dates(df: DataFrame, table: Table) -> set[str]:
    dates = (
        df.select(*table.folders)
        .distinct()
        .select(F.col(*table.folders).cast("string"))
    )
    return {date for (date,) in dates.collect()}


def _load_progress(warehouse: Warehouse) -> _Progress:
    """Load the saved progress.

    Return empty progress if the file is corrupt, a table is missing or facts are not streamed.
    """
    can_resume = all(map(warehouse.has, GOLD)) and all(
        map(warehouse.is_streamed, FACTS)
    )
    if not (can_resume and files.has_data(warehouse.spark, warehouse.path(PROFILES))):
        return _Progress()
    try:
        return _Progress(
            **json.loads(files.read_text(warehouse.spark, _progress_file(warehouse)))
        )
    except json.JSONDecodeError:
        return _Progress()


def _save_progress(warehouse: Warehouse, progress: _Progress) -> None:
    files.write_text(
        warehouse.spark, _progress_file(warehouse), json.dumps(asdict(progress))
    )


def _progress_file(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_progress/gold.json"
