"""Tests for the daily quality gate and the split into clean and quarantined readings."""

from datetime import date

import pytest

from tests.grids import Grid, create_table_df, make_edge_case_grid, make_reading
from tests.helpers import assert_same_rows, data_files, collect_sorted_rows
from voltloom.operators import rules
from voltloom.plans.daily_gate import DailyQualityGate
from voltloom.plans.definitions import METER_FEED
from voltloom.plans.medallion import Medallion
from voltloom.plans.validation import CLEAN_READINGS
from voltloom.queries.dashboard import total_energy
from voltloom.queries.quality import quality_gate, validate_readings
from voltloom.sources.catalog import METER_READINGS
from voltloom.sources.landing import Landing

DAY = 86_400


def test_gate_rejects_and_reports_invalid_day_and_commits_valid_days(spark, warehouse):
    gate = DailyQualityGate(warehouse, METER_FEED)
    rows = [
        make_reading(1, 1, 0),
        make_reading(2, 1, DAY),
        make_reading(None, None, DAY),
        make_reading(3, 1, 2 * DAY),
    ]

    with pytest.raises(
        rules.RuleViolation, match="04-01 breaks valid_meter_id,valid_transformer"
    ):
        gate.load(create_table_df(spark, METER_READINGS, rows))

    assert collect_sorted_rows(warehouse.read(gate.fact), "meter_id") == [(1,), (3,)]
    assert collect_sorted_rows(
        gate.report(), "update_date", "violating_rows", "committed_rows"
    ) == [
        (date(2026, 3, 31), 0, 1),
        (date(2026, 4, 1), 1, 0),
        (date(2026, 4, 2), 0, 1),
    ]


def test_reload_is_idempotent_and_rejected_reload_preserves_existing_data(
    spark, warehouse
):
    gate = DailyQualityGate(warehouse, METER_FEED)
    for _ in range(2):
        gate.load(create_table_df(spark, METER_READINGS, [make_reading(1, 1, 0)]))
    files_before = data_files(warehouse.path(gate.fact))

    with pytest.raises(rules.RuleViolation):
        gate.load(
            create_table_df(
                spark, METER_READINGS, [make_reading(2, 1, 0), make_reading(2, 1, None)]
            )
        )

    assert data_files(warehouse.path(gate.fact)) == files_before
    assert collect_sorted_rows(warehouse.read(gate.fact), "meter_id") == [(1,)]


def test_gold_is_built_from_facts_that_passed_the_gate(spark, landing_dir, warehouse):
    undated_reading = {**make_reading(None, 1, 0), "ingestion_time": None}
    quality_gate(
        spark,
        Grid([make_reading(1, 1, 0), undated_reading]).land(landing_dir),
        warehouse.root,
    )

    Medallion(Landing(spark, landing_dir), warehouse).refresh()

    assert collect_sorted_rows(total_energy(spark, warehouse.root)) == [(0.02,)]


@pytest.mark.parametrize("step", [1, -1])
def test_gate_and_stream_cannot_write_to_same_fact_table(
    spark, landing_dir, warehouse, step
):
    landing = Landing(spark, Grid([make_reading(1, 1, 0)]).land(landing_dir))
    first_write, second_write = [
        lambda: DailyQualityGate(warehouse, METER_FEED).load(
            landing.read(METER_READINGS)
        ),
        lambda: Medallion(landing, warehouse).take_to_silver(METER_FEED),
    ][::step]
    first_write()

    with pytest.raises(ValueError, match="fact_meters"):
        second_write()

    assert warehouse.read(METER_FEED.fact).count() == 1


def test_enforced_rule_rejects_null_despite_downstream_filter(spark, landing_dir):
    Grid([make_reading(1, 1, 0), make_reading(2, 1, 0, power_kw=None)]).land(
        landing_dir
    )
    readings_df = Landing(spark, landing_dir).read(METER_READINGS)

    with pytest.raises(
        rules.RuleViolation, match="draws_power"
    ), rules.reporting_violations():
        rules.enforce(readings_df, {"draws_power": "power_kw > 0"}).where(
            "meter_id = 0"
        ).count()


def test_clean_and_quarantined_readings_reconcile_with_source_after_reruns(
    spark, landing_dir, warehouse
):
    for batch in [*make_edge_case_grid(seed=3).dealt(2), Grid()]:
        quarantine_df = validate_readings(
            spark, batch.land(landing_dir), warehouse.root
        )

    assert_same_rows(
        warehouse.read(CLEAN_READINGS).union(quarantine_df.drop("reasons")),
        Landing(spark, landing_dir).read(METER_READINGS),
    )
