"""Test the five gold tables on a dataset small enough to verify by hand."""

import math
from dataclasses import replace
from datetime import date, timedelta

import pytest

from tests.grids import (
    Grid,
    at,
    make_event,
    make_location,
    make_reading,
    make_reclose,
    make_snapshot,
    make_tariff,
    make_trip,
)
from tests.helpers import collect_sorted_rows
from voltloom.operators import dashboards, demand, health, revenue
from voltloom.plans.definitions import open_tables
from voltloom.sources import catalog


def make_full_reading(meter_id, transformer_id, event_time, *measures):
    columns = (
        "voltage_v",
        "current_a",
        "power_kw",
        "power_factor",
        "energy_kwh_interval",
    )
    return make_reading(
        meter_id, transformer_id, event_time, **dict(zip(columns, measures))
    )


GRID = Grid(
    readings=[
        make_full_reading(1, 1, "2025-08-01 10:00:00", 230, 10, 2.3, 0.95, 0.01917),
        make_full_reading(6, 1, "2025-08-01 10:00:10", 240, 20, 4.8, 0.93, 0.04),
        make_full_reading(1, 1, "2025-08-01 10:14:59.999", 0, 0, 0, 0.97, 0),
        make_full_reading(1, 1, "2025-08-01 10:15:00", 220, 30, 6.6, 0.99, 0.055),
        make_full_reading(2, 2, "2025-08-01 23:59:59", 225, 8, 1.8, 0, 0.015),
        make_full_reading(2, 2, "2025-08-02 00:00:00", 225, 16, 3.6, 0.96, 0.03),
        make_full_reading(99, 9, "2025-08-01 10:00:00", 230, 12, 2.76, 0.92, 0.023),
    ],
    snapshots=[
        make_snapshot(1, "2025-08-01 10:00:00", 7.2, 500),
        make_snapshot(1, "2025-08-01 10:00:30", 0, 500, "offline"),
        make_snapshot(1, "2025-08-01 10:01:00", 0, 500, "offline"),
        make_snapshot(1, "2025-08-01 10:01:30", 0, 500, "offline"),
        make_snapshot(2, "2025-08-01 23:59:50", 1.8, 400),
        make_snapshot(2, "2025-08-02 00:00:20", 3.6, 500, None),
    ],
    events=[
        make_trip("e1", 1, "2025-08-01 10:00:30.900"),
        make_reclose("e2", 1, "2025-08-01 10:01:30.100"),
        make_trip("e3", 1, "2025-08-01 11:00:00"),
        make_reclose("e4", 2, "2025-08-01 09:00:00"),
        make_trip("e5", 2, "2025-08-01 09:30:00"),
        make_event("e6", 2, "2025-08-01 09:45:00", "maintenance"),
    ],
    locations=[make_location(1, "Harbour", "A"), make_location(2, "Hill Top 1", "B")],
    tariffs=[make_tariff("A", 209.5), make_tariff("B", 64.07)],
)
FRIDAY = date(2025, 8, 1)
SATURDAY = date(2025, 8, 2)


@pytest.fixture
def table(spark, tmp_path_factory):
    def read_table(table_def, **overrides):
        landing_dir = replace(GRID, **overrides).land(
            tmp_path_factory.mktemp("landing")
        )
        return open_tables(spark, landing_dir).read(table_def)

    return read_table


@pytest.mark.parametrize("declared", catalog.MEDALLION, ids=lambda table: table.name)
def test_computed_tables_match_declared_schemas(table, declared):
    assert table(declared).schema.simpleString() == declared.schema.simpleString()


def test_area_demand(table):
    df = table(catalog.AREA_DEMAND)

    assert collect_sorted_rows(
        df, "transformer_id", "window_start", *df.columns[7:]
    ) == [
        (
            1,
            at("2025-08-01 10:00"),
            7.1,
            7.47,
            0.0592,
            1.49,
            492.53,
            467.9,
            500,
            2,
            156.67,
            0.95,
        ),
        (
            1,
            at("2025-08-01 10:15"),
            6.6,
            6.67,
            0.055,
            1.33,
            493.33,
            488.4,
            500,
            1,
            220,
            0.99,
        ),
        (2, at("2025-08-01 23:45"), 1.8, 1.8, 0.015, 0.36, 498.2, -1.8, 500, 1, 225, 0),
        (
            2,
            at("2025-08-02 00:00"),
            3.6,
            3.75,
            0.03,
            0.75,
            496.25,
            476.4,
            500,
            1,
            225,
            0.96,
        ),
        (
            9,
            at("2025-08-01 10:00"),
            2.76,
            3.0,
            0.023,
            None,
            None,
            None,
            None,
            1,
            230,
            0.92,
        ),
    ]


def test_transformer_health(table):
    df = table(catalog.TRANSFORMER_HEALTH)

    assert collect_sorted_rows(
        df, "transformer_id", "window_start", *df.columns[5:]
    ) == [
        (1, at("2025-08-01 10:00"), 0.36, 1.44, 1.8, 7.2, 1.5, 90, 4),
        (2, at("2025-08-01 23:45"), 0.45, 0.45, 1.8, 1.8, 0, 100, 1),
        (2, at("2025-08-02 00:00"), 0.72, 0.72, 3.6, 3.6, 0, 100, 1),
    ]


def test_billing_summary(table):
    assert collect_sorted_rows(table(catalog.BILLING_SUMMARY)) == [
        (1, 1, "Harbour", "A", FRIDAY, 0.0742, 2.97, 0.97, 209.5, 15.54, 3),
        (2, 2, "Hill Top 1", "B", FRIDAY, 0.015, 1.8, 0, 64.07, 0.96, 1),
        (2, 2, "Hill Top 1", "B", SATURDAY, 0.03, 3.6, 0.96, 64.07, 1.92, 1),
        (6, 1, "Harbour", "A", FRIDAY, 0.04, 4.8, 0.93, 209.5, 8.38, 1),
        (99, 9, None, None, FRIDAY, 0.023, 2.76, 0.92, None, 0, 1),
    ]


def test_billing_by_area(table):
    assert collect_sorted_rows(table(catalog.BILLING_BY_AREA)) == [
        (FRIDAY, None, None, 0.023, 0, 1),
        (FRIDAY, "Harbour", "A", 0.1142, 23.92, 2),
        (FRIDAY, "Hill Top 1", "B", 0.015, 0.96, 1),
        (SATURDAY, "Hill Top 1", "B", 0.03, 1.92, 1),
    ]


def test_outage_log_pairs_by_rank_even_when_reclose_precedes_trip(table):
    outages = table(catalog.OUTAGE_LOG)

    assert collect_sorted_rows(
        outages, "trip_event_id", "reclose_event_id", "area_name", "duration_minutes"
    ) == [
        ("e1", "e2", "Harbour", 1.0),
        ("e3", None, "Harbour", None),
        ("e5", "e4", "Hill Top 1", -30.0),
    ]


def test_future_tariff_applies_to_historical_bills(table):
    bills = table(
        catalog.BILLING_SUMMARY,
        tariffs=[*GRID.tariffs, make_tariff("A", 300, "2030-01-01")],
    )

    assert collect_sorted_rows(bills.where("meter_id = 6"), "estimated_cost_naira") == [
        (12.0,)
    ]


def test_duplicate_reading_is_billed_twice_but_meter_is_counted_once(table):
    area_bills = table(
        catalog.BILLING_BY_AREA, readings=[*GRID.readings, GRID.readings[1]]
    )

    assert collect_sorted_rows(
        area_bills.where("service_band = 'A'"), "total_kwh", "active_meters"
    ) == [(0.1542, 2)]


def test_load_pct_is_null_for_zero_capacity(table):
    df = table(catalog.AREA_DEMAND, snapshots=[make_snapshot(9, 0, capacity=0)])

    assert collect_sorted_rows(
        df.where("transformer_id = 9"), "load_pct", "headroom_kva"
    ) == [(None, -3.0)]


@pytest.mark.parametrize("energy", [5e13, 1e14, 3.4e38])
def test_extreme_finite_energy_is_billed_in_full(table, energy):
    readings = [
        make_reading(1, 1, 0),
        make_reading(1, 1, 30, energy_kwh_interval=energy),
    ]

    bills = table(catalog.BILLING_SUMMARY, readings=readings)
    total = dashboards.TOTAL_ENERGY.over(
        table(catalog.BILLING_BY_AREA, readings=readings)
    )

    ((kwh, price, cost),) = collect_sorted_rows(
        bills, "total_kwh", *bills.columns[-3:-1]
    )
    assert kwh == pytest.approx(energy + 0.02, rel=1e-15)
    assert cost == pytest.approx(kwh * price, rel=1e-15)
    assert collect_sorted_rows(total) == [(pytest.approx(kwh, rel=1e-15),)]


def test_non_finite_measures_are_treated_as_null(table):
    non_finite_reading = make_full_reading(
        1, 1, 0, math.nan, 1, math.inf, math.nan, -math.inf
    )
    overrides = {
        "readings": [make_reading(1, 1, 0), non_finite_reading],
        "snapshots": [make_snapshot(1, 0, math.nan)],
    }

    assert collect_sorted_rows(
        table(catalog.AREA_DEMAND, **overrides), "total_load_kw", "avg_voltage_v"
    ) == [(2.4, 240)]
    assert collect_sorted_rows(
        table(catalog.FACT_TRANSFORMERS, **overrides), "load_pct"
    ) == [(None,)]


def test_window_and_snapshot_interval_are_configurable(table):
    hour = timedelta(hours=1)
    minute = timedelta(minutes=1)
    snapshots = table(catalog.FACT_TRANSFORMERS).where("transformer_id = 1")
    readings = table(catalog.FACT_METERS).where("transformer_id = 1")
    locations = table(catalog.DIM_LOCATIONS)

    health_df = health.transformer_health(snapshots, locations, hour, minute)
    demand_df = demand.area_demand(readings, snapshots, locations, hour)

    assert collect_sorted_rows(health_df, "offline_minutes", "uptime_pct") == [
        (3.0, 95.0)
    ]
    assert collect_sorted_rows(demand_df, "window_end", "total_load_kw") == [
        (at("2025-08-01 11:00"), 13.7)
    ]


def test_dashboards_count_open_outages_and_sort_results(table):
    frequency = dashboards.OUTAGE_FREQUENCY.over(table(catalog.OUTAGE_LOG))
    costs = dashboards.ENERGY_BY_AREA.over(table(catalog.BILLING_BY_AREA))
    durations = dashboards.OUTAGE_DURATION.over(
        table(catalog.OUTAGE_LOG, events=[*GRID.events, make_trip("e7", 9, 0)])
    )
    loads = dashboards.DEMAND_MAP.over(table(catalog.AREA_DEMAND))

    assert frequency.collect() == [
        ("Harbour", "A", 2, 1, 1),
        ("Hill Top 1", "B", 1, -30, -30),
    ]
    assert [row.area_name for row in costs.collect()] == ["Harbour", "Hill Top 1", None]
    assert [row.avg_duration_minutes for row in durations.collect()] == [1, -30, None]
    assert [row.avg_total_load_kw for row in loads.collect()] == [6.85, 2.76, 2.7]


def test_top_outage_transformers_filters_by_period(table):
    period = at("2025-08-01 09:30"), at("2025-08-01 11:00")

    top_transformers = dashboards.top_outage_transformers(
        table(catalog.OUTAGE_LOG), period=period
    )

    assert collect_sorted_rows(
        top_transformers, "rank_no", "transformer_id", "outage_count"
    ) == [(1, 1, 1), (2, 2, 1)]


@pytest.mark.parametrize(
    ("name", "costs"), [("  hILL", [(2.88,)]), ("H%", []), ("Top", [])]
)
def test_area_name_is_matched_by_literal_prefix(table, name, costs):
    monthly_costs = revenue.area_period_cost(table(catalog.BILLING_BY_AREA), name)

    assert collect_sorted_rows(monthly_costs, "total_cost_naira") == costs
