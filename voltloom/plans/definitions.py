"""Define how each of the thirteen tables is derived from its upstream tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltloom.operators import billing, conform, demand, health, outages, rules
from voltloom.sources import catalog
from voltloom.sources.catalog import (
    BILLING_SUMMARY,
    DIM_LOCATIONS,
    DIM_TARIFFS,
    FACT_GRID_EVENTS,
    FACT_METERS,
    FACT_TRANSFORMERS,
    Table,
    TableSource,
)
from voltloom.sources.landing import Landing
from voltloom.sources.warehouse import Warehouse


@dataclass(frozen=True, eq=False)
class Feed:
    """A telemetry feed's pipeline from its landing log to its fact table."""

    log: Table
    bronze: Table
    fact: Table
    conform: Callable[[DataFrame], DataFrame]
    rules: rules.Rules

    @cached_property
    def rejected(self) -> Table:
        """The quarantine table of rejected fact rows and the rules they violate."""
        columns = f"{self.fact.columns}, broken_rules string"
        return Table("quarantine", f"rejected_{self.fact.name}", columns)

    def facts(self, raw: DataFrame) -> DataFrame:
        """Conform raw rows to the fact table schema and drop those that fail validation."""
        return rules.filter_valid(self.conform(raw), self.rules)


METER_FEED = Feed(
    catalog.METER_READINGS,
    catalog.BRONZE_METERS,
    FACT_METERS,
    conform.meters,
    rules.not_null("meter_id", "transformer_id", "event_time"),
)
TRANSFORMER_FEED = Feed(
    catalog.TRANSFORMER_SNAPSHOTS,
    catalog.BRONZE_TRANSFORMERS,
    FACT_TRANSFORMERS,
    conform.transformers,
    rules.not_null("transformer_id", "event_time"),
)
EVENT_FEED = Feed(
    catalog.GRID_EVENTS,
    catalog.BRONZE_GRID_EVENTS,
    FACT_GRID_EVENTS,
    conform.grid_events,
    rules.not_null("event_id", "transformer_id", "event_time"),
)
FEEDS = (METER_FEED, TRANSFORMER_FEED, EVENT_FEED)

# Tables that are fully recomputed, mapped to their operator and its input tables.
TABLE_BUILDERS: dict[Table, tuple[Callable[..., DataFrame], list[Table]]] = {
    DIM_LOCATIONS: (conform.locations, [catalog.TRANSFORMER_LOCATIONS]),
    DIM_TARIFFS: (conform.tariffs, [catalog.TARIFFS]),
    catalog.AREA_DEMAND: (
        demand.area_demand,
        [FACT_METERS, FACT_TRANSFORMERS, DIM_LOCATIONS],
    ),
    catalog.TRANSFORMER_HEALTH: (
        health.transformer_health,
        [FACT_TRANSFORMERS, DIM_LOCATIONS],
    ),
    BILLING_SUMMARY: (
        billing.billing_summary,
        [FACT_METERS, DIM_LOCATIONS, DIM_TARIFFS],
    ),
    catalog.BILLING_BY_AREA: (billing.billing_by_area, [BILLING_SUMMARY]),
    catalog.OUTAGE_LOG: (outages.outage_log, [FACT_GRID_EVENTS, DIM_LOCATIONS]),
}


def compute_table(table: Table, read: Callable[[Table], DataFrame]) -> DataFrame:
    """Compute a dimension or gold table from inputs loaded with `read`."""
    operator, inputs = TABLE_BUILDERS[table]
    return operator(*map(read, inputs))


@dataclass(frozen=True)
class LandingView:
    """The thirteen tables as lazy views over a landing zone, for use without a warehouse.

    Fact views exclude rows that fail validation.
    """

    landing: Landing

    def read(self, table: Table) -> DataFrame:
        """Return the rows that the table would contain after an update."""
        if table.layer == "landing":
            return self.landing.read(table)
        if table in TABLE_BUILDERS:
            return compute_table(table, self.read)
        return self._from_log(table, self.landing.read)

    def arrived_after(self, table: Table, cutoff: datetime) -> DataFrame:
        """Return the rows of a bronze or fact view with an ingestion_time after `cutoff`."""
        return self.read(table).where(F.col(catalog.INGESTION_TIME_COLUMN) > cutoff)

    def stream(self, table: Table, batch_bytes: int | None = None) -> DataFrame:
        """Stream the rows that incoming files would append to a bronze or fact table."""
        return self._from_log(table, lambda log: self.landing.stream(log, batch_bytes))

    def has_large_files(self, table: Table) -> bool:
        """Check a bronze or fact table's source log for files that may be too large for a task."""
        logs = (feed.log for feed in FEEDS if table in (feed.bronze, feed.fact))
        return any(map(self.landing.has_large_files, logs))

    @staticmethod
    def _from_log(table: Table, load: Callable[[Table], DataFrame]) -> DataFrame:
        (feed,) = (feed for feed in FEEDS if table in (feed.bronze, feed.fact))
        raw = load(feed.log)
        return raw if table == feed.bronze else feed.facts(raw)


def open_tables(spark: SparkSession, data_dir: str) -> TableSource:
    """Open `data_dir` as a warehouse if it is one, and otherwise as views over a landing zone."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(FACT_METERS):
        return warehouse
    return LandingView(Landing(spark, data_dir))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read `tables` from a warehouse or a landing zone."""
    return list(map(open_tables(spark, data_dir).read, tables))
