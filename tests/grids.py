"""Small grid datasets for tests. All rows are synthetic, including the deliberately invalid ones."""

import random
import uuid
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from voltloom.plans.definitions import EVENT_FEED, METER_FEED, TRANSFORMER_FEED
from voltloom.sources import catalog
from voltloom.sources.catalog import Table

BASE_TIME = datetime(2026, 3, 31, 12, tzinfo=UTC)


def at(value: float | str | None) -> datetime | None:
    """Convert an offset in seconds from BASE_TIME, or an ISO string in UTC, to a datetime."""
    if isinstance(value, str):
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return None if value is None else BASE_TIME + timedelta(seconds=value)


def make_reading(meter, transformer, event_time, arrived=None, **measures) -> dict:
    """Build a meter reading row, 2.4 kW by default. `measures` overrides the default values."""
    return {
        "meter_id": meter,
        "transformer_id": transformer,
        "voltage_v": 240.0,
        "current_a": 10.0,
        "power_kw": 2.4,
        "power_factor": 0.95,
        "energy_kwh_interval": 0.02,
        **_make_timestamps(event_time, arrived),
        **measures,
    }


def make_snapshot(
    transformer, event_time, load=50.0, capacity=100, status="online", arrived=None
) -> dict:
    """Build a transformer snapshot row."""
    values = {"load_kw": load, "capacity_kva": capacity, "status": status}
    return {
        "transformer_id": transformer,
        **values,
        **_make_timestamps(event_time, arrived),
    }


def make_event(event_id, transformer, event_time, event_type, arrived=None) -> dict:
    """Build a grid event row of the given type."""
    asset = {"asset_type": "transformer", "asset_id": transformer}
    return {
        "event_id": event_id,
        **asset,
        "event_type": event_type,
        **_make_timestamps(event_time, arrived),
    }


def make_trip(event_id, transformer, event_time, arrived=None) -> dict:
    """Build a breaker trip event row."""
    return make_event(event_id, transformer, event_time, "breaker_trip", arrived)


def make_reclose(event_id, transformer, event_time, arrived=None) -> dict:
    """Build a breaker reclose event row."""
    return make_event(event_id, transformer, event_time, "breaker_reclose", arrived)


def make_location(
    transformer, area="Harbour", band="A", latitude=0.0, longitude=0.0
) -> dict:
    """Build a transformer location row."""
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {
        "transformer_id": transformer,
        "area_name": area,
        "service_band": band,
        **coordinates,
    }


def make_tariff(band, price, effective_from="2025-01-01") -> dict:
    """Build a tariff row."""
    return {
        "service_band": band,
        "tariff_price_per_kwh": price,
        "effective_from": effective_from,
    }


@dataclass
class Grid:
    """Test rows for the five input tables."""

    readings: list[dict] = field(default_factory=list)
    snapshots: list[dict] = field(default_factory=list)
    events: list[dict] = field(default_factory=list)
    locations: list[dict] = field(default_factory=list)
    tariffs: list[dict] = field(default_factory=list)

    def land(self, landing_dir: Path | str) -> str:
        """Append the rows to `landing_dir` as one new file per input table, and return its path."""
        inputs = {
            catalog.METER_READINGS: self.readings,
            catalog.TRANSFORMER_SNAPSHOTS: self.snapshots,
            catalog.GRID_EVENTS: self.events,
            catalog.TRANSFORMER_LOCATIONS: self.locations,
            catalog.TARIFFS: self.tariffs,
        }
        for table, rows in inputs.items():
            table_dir = Path(landing_dir, f"{table.name}.parquet")
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                staging_path = table_dir / "_incoming"
                pq.write_table(_to_arrow_table(table, rows), staging_path)
                staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
        return str(landing_dir)

    def dealt(self, num_batches: int) -> list["Grid"]:
        """Split the feed rows round-robin into batches. The first gets all locations and tariffs."""
        feeds = (self.readings, self.snapshots, self.events)
        first, *rest = (
            Grid(*(rows[n::num_batches] for rows in feeds)) for n in range(num_batches)
        )
        return [replace(first, locations=self.locations, tariffs=self.tariffs), *rest]


def create_table_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def make_silver_readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Convert raw meter readings to silver fact rows."""
    return METER_FEED.facts(create_table_df(spark, METER_FEED.log, rows))


def make_silver_snapshots(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Convert raw transformer snapshots to silver fact rows."""
    return TRANSFORMER_FEED.facts(create_table_df(spark, TRANSFORMER_FEED.log, rows))


def make_silver_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Convert raw grid events to silver fact rows."""
    return EVENT_FEED.facts(create_table_df(spark, EVENT_FEED.log, rows))


def make_edge_case_grid(seed: int) -> Grid:
    """Generate a grid with ties, duplicates, nulls, extreme ids, rounding midpoints and boundaries.

    The data spans a month boundary, and a week boundary four days later.
    """
    rng = random.Random(seed)
    transformers = [-(2**63), -7, 0, 1, 2, 3, 65_536, 2**32, 2**40 + 1, 2**63 - 1]
    meters = [-(2**63), -1, 0, *range(1, 12), 2**63 - 1]
    statuses = ["online", "online", "offline", "OFFLINE", "", None]
    ticks = [start + 30 * n for start in (41_400, 473_400) for n in range(130)]

    def maybe_replace(value, *alternatives, probability=0.04):
        return rng.choice(alternatives) if rng.random() < probability else value

    def sample_times(tick):
        event_time = tick + maybe_replace(0, -15, 15, -1e-6, 1e-6, 0.5, probability=0.2)
        return maybe_replace(
            event_time, None, probability=0.002
        ), event_time + maybe_replace(20, -5, 20.5, 900, 901, 90_000)

    def inject_duplicates(rows, **corrections):
        for row in rng.sample(rows, len(rows) // 10):
            column = rng.choice(list(corrections))
            ingestion_time = row["ingestion_time"] + timedelta(
                days=rng.choice([0, 0, 1])
            )
            overrides = rng.choice([{}, {column: rng.choice(corrections[column])}])
            rows.append({**row, "ingestion_time": ingestion_time, **overrides})
        rng.shuffle(rows)

    grid = Grid()
    for index, meter in enumerate(meters):
        transformer_id, voltage, current, is_silent = (
            transformers[index % 5],
            230.0,
            5.0,
            False,
        )
        for tick in ticks[: rng.choice([100, 230, 260, 260])]:
            is_silent = rng.random() < (0.85 if is_silent else 0.04)
            transformer_id = maybe_replace(
                transformer_id, *transformers, 99, probability=0.005
            )
            voltage = maybe_replace(
                voltage,
                0.0,
                219.99,
                220.0,
                225.0,
                240.0,
                240.01,
                655.35,
                probability=0.1,
            )
            current = maybe_replace(current, -2.5, -0.0, 0.0, 0.02, 10.5)
            if not is_silent:
                measures = {
                    "voltage_v": maybe_replace(voltage, None, -1.0, 300.0),
                    "current_a": maybe_replace(current, None),
                    "power_kw": rng.choice(
                        [1.005, 0.005, 2.675, 1.15, -0.005, 0.0, None]
                    ),
                    "power_factor": maybe_replace(
                        rng.choice([0.95, 0.955]), 0.0, 1.0, 1.27, None
                    ),
                    "energy_kwh_interval": rng.choice(
                        [0.00005, 0.00958, -0.00015, 0.0, None]
                    ),
                }
                if meter == 11:
                    measures = dict.fromkeys(measures)
                ids = (
                    maybe_replace(key, None, probability=0.002)
                    for key in (meter, transformer_id)
                )
                grid.readings.append(
                    make_reading(*ids, *sample_times(tick), **measures)
                )
    grid.readings += [
        make_reading(50, 98, 0, power_factor=0.0),
        make_reading(51, 3, 0, power_factor=None),
    ]

    for index, transformer in enumerate(transformers[1:]):
        status, load = "online", 20.0
        capacity = [100, 100, 0, None, 8, -40, 500, 200, 100][index]
        for tick in ticks:
            status = maybe_replace(status, *statuses, probability=0.2)
            load = maybe_replace(
                load, 0.0, -3.01, 20.01, 100.0, 100.01, 150.0, probability=0.15
            )
            if rng.random() < 0.8:
                event_time, arrived = sample_times(tick)
                values = (
                    maybe_replace(load, None),
                    maybe_replace(capacity, 0, None, 50),
                    status,
                )
                key = maybe_replace(transformer, None, probability=0.002)
                grid.snapshots.append(make_snapshot(key, event_time, *values, arrived))

    for transformer in [*transformers, 97]:
        for tick in rng.choices(ticks, k=rng.choice([6, 20, 60])):
            event_type = maybe_replace(
                rng.choice(["breaker_trip", "breaker_reclose"]), "BREAKER_TRIP", None
            )
            event_id = maybe_replace(
                f"{rng.choice('EeÉ')}{rng.randrange(99)}", None, ""
            )
            event_time, arrived = sample_times(tick)
            grid.events.append(
                make_event(
                    event_id,
                    maybe_replace(transformer, None),
                    event_time,
                    event_type,
                    arrived,
                )
            )
    grid.events.append(make_event("door", 96, 0, "door_open"))

    inject_duplicates(
        grid.readings,
        power_kw=[None, 9.5],
        transformer_id=[1, 2],
        voltage_v=[0.0, 250.0],
    )
    inject_duplicates(
        grid.snapshots,
        status=["offline", None],
        load_kw=[None, 120.0],
        capacity_kva=[60],
    )
    inject_duplicates(
        grid.events, event_id=["A"], event_type=["breaker_trip", "breaker_reclose"]
    )

    areas = [
        "Velmora Quay",
        " velmora quay",
        "VELMORA",
        "Old Velmora",
        "Café",
        "Café",
        None,
    ]
    for transformer in [*transformers[:-1], 5000]:
        band = rng.choice(["A", "A", "B", "C", "D", "a", "Z", None])
        latitude = maybe_replace(
            rng.choice([-0.004, 0.0, 0.0049, 0.012]), None, probability=0.1
        )
        longitude = rng.choice([179.992, 179.999, -180.0, -179.996])
        grid.locations.append(
            make_location(transformer, rng.choice(areas), band, latitude, longitude)
        )
    grid.tariffs = [
        *(
            make_tariff("A", price, "2026-04-01")
            for price in (50.0, 150.0, 150.0, None)
        ),
        make_tariff("A", 99.99, "2020-02-29"),
        *(
            make_tariff("B", 1.0, date_str)
            for date_str in ("2026-02-30", " 2026-01-01", "2026-01-01\n", None)
        ),
        *(
            make_tariff("B", 2.0, date_str)
            for date_str in ("2026-1-1", "2026", "soon", "2026-01-01T00:00")
        ),
        make_tariff("C", 33.35, "2030-01-01"),
        make_tariff("D", 12.5, "2026-03-31"),
        make_tariff("D", None, "2026-04-05"),
    ]
    return grid


def _make_timestamps(event_time, arrived) -> dict:
    ingestion_time = at(event_time if arrived is None else arrived)
    return {"event_time": at(event_time), "ingestion_time": ingestion_time or BASE_TIME}


def _to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
