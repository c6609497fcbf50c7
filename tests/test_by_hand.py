"""Small query tests with hand-computed results, each covering a tie, a null and a boundary."""

from datetime import date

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
from tests.helpers import assert_same_rows
from voltloom.queries.index import QUERIES

MINUTE, HOUR, DAY = 60, 3600, 86_400
# Times are offsets in seconds from noon on March 31, so this is both a day and a month boundary.
MIDNIGHT = 12 * HOUR
MARCH = date(2026, 3, 1)
MARCH_30 = date(2026, 3, 30)
MARCH_31 = date(2026, 3, 31)
APRIL = date(2026, 4, 1)
PRICING_INPUTS = {"locations": [make_location(1)], "tariffs": [make_tariff("A", 10.0)]}


@pytest.fixture
def check(spark, landing_dir):
    def assert_query_result(query_name, grid, expected):
        assert_same_rows(QUERIES[query_name](spark, grid.land(landing_dir)), expected)

    return assert_query_result


def make_energy_reading(kwh, event_time, meter=1, transformer=1, arrived=None):
    return make_reading(
        meter, transformer, event_time, arrived, energy_kwh_interval=kwh
    )


def make_outage_events(transformer, start, end):
    return [make_trip("t", transformer, start), make_reclose("r", transformer, end)]


def test_assign_transformer(check):
    readings = [make_reading(meter, 7, 0) for meter in (-1, 0, 1, 3, None)]
    readings += [make_reading(4, None, None)] * 2
    grid = Grid(
        readings, locations=[make_location(30), make_location(10), make_location(20)]
    )

    expected = [
        (-1, 2, 20, 0),
        (0, 3, 30, 0),
        (1, 1, 10, 0),
        (3, 3, 30, 0),
        (4, 1, 10, 2),
    ]
    check("assign_transformer", grid, expected)


def test_derive_power_energy(check):
    readings = [
        make_reading(1, 1, 0),
        make_reading(2, 1, 0, voltage_v=250.0, current_a=-0.01, power_kw=None),
        make_reading(3, 1, 0, voltage_v=None),
        make_reading(4, None, 0),
    ]

    # Two rounding ties: 250 V * -0.01 A = -0.0025 kW, and -0.003 kW for 30 s = -0.000025 kWh.
    expected = [
        (1, at(0), 2.4, 0.02, True, True),
        (2, at(0), -0.003, -0.00003, None, False),
        (3, at(0), None, None, None, None),
    ]
    check("derive_power_energy", Grid(readings), expected)


def test_transformer_load(check):
    readings = [
        make_reading(1, 1, 0, power_kw=1.0),
        make_reading(2, 1, -DAY, arrived=0, power_kw=0.005),
    ]
    readings += [
        make_reading(3, 1, 0, power_kw=None),
        *[make_reading(1, 1, 30, power_kw=None)] * 2,
    ]

    check(
        "transformer_load", Grid(readings), [(1, at(0), 1.01, 3), (1, at(30), None, 2)]
    )


def test_status_transitions(check):
    snapshots = [
        make_snapshot(1, 0, status="offline", arrived=90),
        make_snapshot(1, 0, arrived=5),
    ]
    snapshots += [
        make_snapshot(1, 30, status="offline"),
        make_snapshot(1, 60.0009, status=None),
    ]
    snapshots += [make_snapshot(2, 0, status="OFFLINE")]

    expected = [
        ("EVT_1_1774958400000", "transformer", 1, "breaker_trip", at(0), at(5)),
        (
            "EVT_1_1774958460000",
            "transformer",
            1,
            "breaker_reclose",
            at(60.0009),
            at(60.0009),
        ),
    ]
    check("status_transitions", Grid(snapshots=snapshots), expected)


def test_current_load_map(check):
    readings = [make_reading(1, 1, 899), make_reading(1, 1, 900, power_kw=None)]
    readings += [make_reading(2, 2, -DAY, power_kw=1.005, power_factor=1.0)]
    grid = Grid(
        readings,
        [make_snapshot(1, 0), make_snapshot(2, 0), make_snapshot(3, 0)],
        **PRICING_INPUTS,
    )

    expected = [
        (1, "Harbour", 0.0, 0.0, at(900), None, None, None),
        (2, None, None, None, at(-DAY), 1.01, 1.01, 98.99),
    ]
    check("current_load_map", grid, expected)


def test_outage_trend(check):
    events = [
        *make_outage_events(1, MIDNIGHT - 1, MIDNIGHT + 179),
        make_trip("t", 1, MIDNIGHT),
    ]
    events += [*make_outage_events(2, 0, -60), *make_outage_events(3, 0, 0)]
    grid = Grid(events=events, locations=[make_location(1), make_location(2)])

    expected = [
        (MARCH_31, "Harbour", 2, 1.0),
        (MARCH_31, None, 1, 0.0),
        (APRIL, "Harbour", 1, None),
    ]
    check("outage_trend", grid, expected)


def test_uptime_trend(check):
    snapshots = [
        *[make_snapshot(1, 0, status="offline")] * 2,
        make_snapshot(1, HOUR - 1, status=None),
    ]
    snapshots += [make_snapshot(2, HOUR, status="offline")]

    expected = [
        (1, "Harbour", at(0), (93.33 + 100) / 2, 2),
        (2, None, at(HOUR), 96.67, 1),
    ]
    check("uptime_trend", Grid(snapshots=snapshots, **PRICING_INPUTS), expected)


def test_billing_as_of_tariff(check):
    effective_dates = {3.0: "2026-03-31", 5.0: "2026-03-31", None: "2026-04-01"}
    effective_dates |= {20.0: "2027-01-01", 9.0: "soon"}
    readings = [make_energy_reading(0.201, day * DAY) for day in (-1, 0, 1)] + [
        make_energy_reading(None, 0, meter=2)
    ]
    tariffs = [
        make_tariff("A", price, effective_date)
        for price, effective_date in effective_dates.items()
    ]
    grid = Grid(readings, locations=[make_location(1)], tariffs=tariffs)

    expected = [
        (1, 1, MARCH_30, "A", 0.201, None, None, 0.0, 4.02),
        (1, 1, MARCH_31, "A", 0.201, MARCH_31, 5.0, 1.01, 3.01),
        (1, 1, APRIL, "A", 0.201, APRIL, None, 0.0, 4.02),
        (2, 1, MARCH_31, "A", None, MARCH_31, 5.0, None, None),
    ]
    check("billing_as_of_tariff", grid, expected)


def test_monthly_meter_statement(check):
    readings = [
        make_energy_reading(0.3, -DAY),
        make_energy_reading(0.1, 0),
        make_energy_reading(0.2, MIDNIGHT - 1, transformer=2),
    ]

    expected = [
        (1, MARCH, 0.6, 4.0, 3, 2, MARCH_30, 0.3),
        (1, APRIL, None, None, 1, 1, None, None),
    ]
    check(
        "monthly_meter_statement",
        Grid([*readings, make_energy_reading(None, MIDNIGHT)], **PRICING_INPUTS),
        expected,
    )


def test_billing_subtotals(check):
    readings = [
        make_energy_reading(1.0, 0),
        make_energy_reading(2.0, MIDNIGHT - 1, transformer=2),
        make_energy_reading(None, MIDNIGHT, 2, 2),
    ]

    expected = [
        (MARCH, "area_band", "Harbour", "A", 1.0, 10.0, 1),
        (MARCH, "area", "Harbour", None, 1.0, 10.0, 1),
        (MARCH, "band", None, "A", 1.0, 10.0, 1),
        *[
            (MARCH, level, None, None, 2.0, 0.0, 1)
            for level in ("area_band", "area", "band")
        ],
        (MARCH, "all", None, None, 3.0, 10.0, 1),
        *[
            (APRIL, level, *[None] * 4, 1)
            for level in ("area_band", "area", "band", "all")
        ],
    ]
    check("billing_subtotals", Grid(readings, **PRICING_INPUTS), expected)


def test_area_cost_trend(check):
    readings = [
        make_energy_reading(0.01, -6 * DAY),
        make_energy_reading(0.02, 0),
        make_energy_reading(0.02, DAY),
        make_energy_reading(None, 2 * DAY),
    ]

    expected = [
        ("Harbour", date(2026, 3, 25), 0.1, 0.1, 0.1, None),
        ("Harbour", MARCH_31, 0.2, 0.3, 0.3, None),
        ("Harbour", APRIL, 0.2, 0.2, 0.4, 0.0),
        ("Harbour", date(2026, 4, 2), None, 0.2, 0.4, None),
    ]
    check("area_cost_trend", Grid(readings, **PRICING_INPUTS), expected)


def test_duplicate_billing_impact(check):
    duplicated = [make_energy_reading(0.00004, 0)] * 2 + [
        make_energy_reading(1.0, 0.000001)
    ]
    corrected = [
        make_energy_reading(None, 0, meter=2),
        make_energy_reading(2.0, 0, meter=2, arrived=30),
    ]
    reassigned = [
        make_energy_reading(3.0, 0, meter=3),
        make_energy_reading(3.0, 0, meter=3, transformer=2),
    ]

    expected = [
        (1, 1, MARCH_31, 1, 1.0001, 1.0, 0.0),
        (2, 1, MARCH_31, 1, 2.0, 2.0, 0.0),
        (3, 1, MARCH_31, 1, 3.0, 0.0, 30.0),
    ]
    check(
        "duplicate_billing_impact",
        Grid(duplicated + corrected + reassigned, **PRICING_INPUTS),
        expected,
    )


def test_late_billing_adjustments(check):
    cutoff = MIDNIGHT + 15 * MINUTE
    readings = [
        make_energy_reading(1.0, 0, arrived=cutoff - 1),
        *[make_energy_reading(0.00025, 30, arrived=cutoff)] * 2,
    ]
    readings += [
        make_energy_reading(None, 0, meter=2, arrived=cutoff),
        make_energy_reading(1.0, MIDNIGHT, 3, arrived=cutoff),
    ]

    expected = [
        (1, 1, MARCH_31, 2, 1.0, 1.0005, 0.01),
        (2, 1, MARCH_31, 1, 0.0, 0.0, 0.0),
    ]
    check("late_billing_adjustments", Grid(readings, **PRICING_INPUTS), expected)


def test_dedupe_readings(check):
    readings = [
        make_energy_reading(9.0, 0),
        make_energy_reading(None, 0, arrived=30),
        make_energy_reading(5.0, 0.000001),
    ]
    readings += [
        make_energy_reading(None, 0, 2, 9),
        make_energy_reading(1.0, 0, 2, 1),
        *[make_energy_reading(1.0, 0, 2, 2)] * 2,
    ]
    measures = (240.0, 10.0, 2.4, 0.95)

    expected = [
        (1, 1, at(0), *measures, None, at(30), 2),
        (1, 1, at(0.000001), *measures, 5.0, at(0.000001), 1),
        (2, 2, at(0), *measures, 1.0, at(0), 4),
    ]
    check("dedupe_readings", Grid(readings), expected)


def test_reliability_indices(check):
    readings = [make_energy_reading(1.0, 0, meter, 1) for meter in (1, 1, 2, 3)]
    readings += [make_energy_reading(1.0, 0, 4, 2), make_energy_reading(1.0, 0, 5, 3)]
    events = [
        *make_outage_events(1, MIDNIGHT - 60, MIDNIGHT + 540),
        *make_outage_events(2, 0, 300) * 2,
        make_trip("t", 3, 0),
    ]
    grid = Grid(readings, events=events, locations=[make_location(1), make_location(2)])

    expected = [
        ("Harbour", MARCH, 4, 0.75, 0.25, 7.5, 10.0),
        (None, MARCH, 1, 0.0, 0.0, 0.0, None),
    ]
    check("reliability_indices", grid, expected)


def test_energy_not_served(check):
    included = [
        make_snapshot(1, -900, 30.0, status=None),
        *[make_snapshot(1, -30, 75.0)] * 2,
    ]
    excluded = [
        make_snapshot(1, -901),
        make_snapshot(1, 0),
        make_snapshot(1, -60, None),
    ]
    excluded += [make_snapshot(1, -90, 0.0, status="offline")]
    events = [
        *make_outage_events(1, 0, 120),
        *make_outage_events(2, 0, 60),
        make_trip("t", 1, HOUR),
    ]

    expected = [(1, at(0), 2.0, 60.0, 2.0, 20.0), (2, at(0), 1.0, None, None, None)]
    check(
        "energy_not_served",
        Grid([], included + excluded, events, **PRICING_INPUTS),
        expected,
    )


def test_concurrent_outages(check):
    events = [
        *make_outage_events(1, 0, 60),
        *make_outage_events(2, 60, MIDNIGHT + 60),
        *make_outage_events(3, 30, 30),
    ]
    events += [
        *make_outage_events(1, MIDNIGHT, DAY),
        *make_outage_events(3, MIDNIGHT, DAY),
        *make_outage_events(4, 0, 60),
    ]
    grid = Grid(events=events, locations=[make_location(n) for n in (1, 2, 3)])

    expected = [
        ("Harbour", MARCH_31, 2, 1, at(0)),
        ("Harbour", APRIL, 2, 3, at(MIDNIGHT)),
        (None, MARCH_31, 1, 1, at(0)),
    ]
    check("concurrent_outages", grid, expected)


def test_breaker_event_audit(check):
    events = [
        make_trip("a", 1, 0),
        *make_outage_events(1, 60, 60),
        make_reclose("again", 1, 60),
        make_reclose("x", 1, 90),
    ]
    events += [
        make_event("n", 2, 0, None),
        make_event("m", 2, 0, "BREAKER_TRIP"),
        make_trip(None, 3, 0),
    ]

    expected = [(1, 2, 2, 1, 0, 1, 1, 1), (2, 0, 0, 0, 2, 0, 0, 0)]
    check("breaker_event_audit", Grid(events=events), expected)


def test_band_availability(check):
    snapshots = [
        make_snapshot(1, 0),
        make_snapshot(1, 29.9, status="offline"),
        make_snapshot(1, 30, status=None),
    ]
    snapshots += [make_snapshot(2, 0), make_snapshot(2, MIDNIGHT - 1)]
    snapshots += [make_snapshot(3, MIDNIGHT, status="offline")]
    grid = Grid(snapshots=snapshots, locations=[make_location(1), make_location(2)])

    expected = [
        ("A", MARCH_31, 2, 4 / 120, 1 / 120, 75.0, 50.0),
        (None, APRIL, 1, 1 / 120, 1 / 120, 0.0, 0.0),
    ]
    check("band_availability", grid, expected)
