"""Names and declared schemas of the five inputs and the thirteen tables built from them."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition: layer, name, columns (as DDL) and partitioning.

    A table is partitioned either by the `partitioned_by` columns, or by a `day` column holding
    the UTC date of the timestamp column `filed_by`.
    """

    layer: str
    name: str
    columns: str
    partitioned_by: tuple[str, ...] = ()
    filed_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The declared schema. Parsing the DDL requires an active Spark session."""
        return StructType.fromDDL(self.columns)

    @property
    def stored_columns(self) -> str:
        """The DDL of the stored table, including the derived `day` partition column, if any."""
        return f"{self.columns}, day date" if self.filed_by else self.columns

    @property
    def folders(self) -> list[str]:
        """The names of the table's partition columns."""
        return ["day"] if self.filed_by else list(self.partitioned_by)


class TableSource(Protocol):
    """Interface for reading tables from a warehouse or from views over a landing zone."""

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents."""

    def arrived_after(self, table: Table, cutoff: datetime) -> DataFrame:
        """Return the rows of an append-only table with an ingestion_time after `cutoff`."""

    def stream(self, table: Table, batch_bytes: int | None = None) -> DataFrame:
        """Stream an append-only table in micro-batches of up to roughly `batch_bytes`."""

    def has_large_files(self, table: Table) -> bool:
        """Return whether the table's `stream` reads a file that may be too large for one task."""


METER_READINGS = Table(
    "landing",
    "meter_readings",
    """meter_id bigint, transformer_id bigint, event_time timestamp, voltage_v double,
    current_a double, power_kw double, power_factor double, energy_kwh_interval double,
    ingestion_time timestamp""",
)
TRANSFORMER_SNAPSHOTS = Table(
    "landing",
    "transformer_snapshots",
    """transformer_id bigint, event_time timestamp, load_kw double, capacity_kva bigint,
    status string, ingestion_time timestamp""",
)
GRID_EVENTS = Table(
    "landing",
    "grid_events",
    """event_id string, asset_type string, asset_id bigint, event_type string,
    event_time timestamp, ingestion_time timestamp""",
)
TRANSFORMER_LOCATIONS = Table(
    "landing",
    "transformer_locations",
    """transformer_id bigint, area_name string, latitude double, longitude double,
    service_band string""",
)
TARIFFS = Table(
    "landing",
    "tariffs",
    "service_band string, tariff_price_per_kwh double, effective_from string, notes string",
)
USER_QUESTIONS = Table(
    "landing",
    "user_questions",
    "question_id bigint, asked_at timestamp, question string",
)

# Partitioning by ingestion time keeps a batch in one partition, even with late-arriving rows.
INGESTION_TIME_COLUMN = "ingestion_time"

BRONZE_METERS = Table(
    "bronze", "bronze_meters", METER_READINGS.columns, filed_by=INGESTION_TIME_COLUMN
)
BRONZE_TRANSFORMERS = Table(
    "bronze",
    "bronze_transformers",
    TRANSFORMER_SNAPSHOTS.columns,
    filed_by=INGESTION_TIME_COLUMN,
)
BRONZE_GRID_EVENTS = Table(
    "bronze", "bronze_grid_events", GRID_EVENTS.columns, filed_by=INGESTION_TIME_COLUMN
)

FACT_METERS = Table(
    "silver",
    "fact_meters",
    """meter_id bigint, transformer_id bigint, voltage_v double, current_a double,
    power_kw double, power_factor double, energy_kwh_interval double, event_time timestamp,
    ingestion_time timestamp""",
    filed_by=INGESTION_TIME_COLUMN,
)
FACT_TRANSFORMERS = Table(
    "silver",
    "fact_transformers",
    """transformer_id bigint, capacity_kva bigint, load_kw double, load_pct double,
    status string, is_offline boolean, event_time timestamp, ingestion_time timestamp""",
    filed_by=INGESTION_TIME_COLUMN,
)
FACT_GRID_EVENTS = Table(
    "silver",
    "fact_grid_events",
    """event_id string, transformer_id bigint, asset_type string, event_type string,
    event_direction string, is_trip boolean, event_time timestamp, ingestion_time timestamp""",
    filed_by=INGESTION_TIME_COLUMN,
)
DIM_LOCATIONS = Table("silver", "dim_locations", TRANSFORMER_LOCATIONS.columns)
DIM_TARIFFS = Table(
    "silver",
    "dim_tariffs",
    "service_band string, tariff_price_per_kwh double, effective_from date, notes string",
)

AREA_DEMAND = Table(
    "gold",
    "area_demand",
    """transformer_id bigint, area_name string, service_band string, latitude double,
    longitude double, window_start timestamp, window_end timestamp, total_load_kw double,
    apparent_load_kva double, total_energy_kwh double, load_pct double, headroom_kva double,
    headroom_kw double, capacity_kva bigint, active_meter_count bigint, avg_voltage_v double,
    avg_power_factor double""",
    filed_by="window_start",
)
TRANSFORMER_HEALTH = Table(
    "gold",
    "transformer_health",
    """transformer_id bigint, area_name string, service_band string, window_start timestamp,
    window_end timestamp, avg_load_pct double, peak_load_pct double, avg_load_kw double,
    peak_load_kw double, offline_minutes double, uptime_pct double, snapshot_count bigint""",
    filed_by="window_start",
)
BILLING_SUMMARY = Table(
    "gold",
    "billing_summary",
    """meter_id bigint, transformer_id bigint, area_name string, service_band string, date date,
    total_kwh double, avg_power_kw double, avg_power_factor double, tariff_price_per_kwh double,
    estimated_cost_naira double, reading_count bigint""",
    partitioned_by=("date",),
)
BILLING_BY_AREA = Table(
    "gold",
    "billing_by_area",
    """date date, area_name string, service_band string, total_kwh double,
    total_cost_naira double, active_meters bigint""",
    partitioned_by=("date",),
)
OUTAGE_LOG = Table(
    "gold",
    "outage_log",
    """trip_event_id string, reclose_event_id string, transformer_id bigint, area_name string,
    service_band string, outage_start timestamp, outage_end timestamp, duration_minutes double,
    latitude double, longitude double""",
    filed_by="outage_start",
)

BRONZE = (BRONZE_METERS, BRONZE_TRANSFORMERS, BRONZE_GRID_EVENTS)
FACTS = (FACT_METERS, FACT_TRANSFORMERS, FACT_GRID_EVENTS)
DIMENSIONS = (DIM_LOCATIONS, DIM_TARIFFS)
GOLD = (AREA_DEMAND, TRANSFORMER_HEALTH, BILLING_SUMMARY, BILLING_BY_AREA, OUTAGE_LOG)
MEDALLION = BRONZE + FACTS + DIMENSIONS + GOLD


class UnknownTable(LookupError):
    """Raised when a requested table is not available from a source."""


def get_table_by_name(name: str, choices: tuple[Table, ...]) -> Table:
    """Return the table named `name` from `choices`, or raise UnknownTable."""
    tables = {table.name: table for table in choices}
    if name not in tables:
        raise UnknownTable(f"{name} is not one of {', '.join(tables)}")
    return tables[name]
