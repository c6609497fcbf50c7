import pytest

from tests.grids import (
    at,
    create_table_df,
    make_edge_case_grid,
    make_reading,
    make_silver_readings,
    make_silver_snapshots,
    make_snapshot,
)
from tests.helpers import assert_matches_sql, data_files, collect_sorted_rows
from voltloom.plans.incremental_demand import DEMAND, IncrementalDemand
from voltloom.queries.sql import statement
from voltloom.sources.catalog import DIM_LOCATIONS
from voltloom.sources.upsert import UpsertTable

DAY = 86_400


@pytest.fixture
def table(warehouse):
    return IncrementalDemand(warehouse)


@pytest.fixture
def apply(spark, table):
    def apply_batch(batch_id, readings=(), snapshots=(), locations=()):
        facts = make_silver_readings(spark, list(readings)), make_silver_snapshots(
            spark, list(snapshots)
        )
        table.apply(
            batch_id, *facts, create_table_df(spark, DIM_LOCATIONS, list(locations))
        )

    return apply_batch


def test_out_of_order_batches_match_full_rebuild(table, apply, landing_dir):
    grid = make_edge_case_grid(seed=5)
    for index, batch in enumerate(grid.dealt(3)):
        apply(f"0{index}", batch.readings, batch.snapshots, grid.locations)

        assert_matches_sql(
            table.read(), batch.land(landing_dir), statement("area_demand")
        )


def test_late_readings_and_new_max_capacity_update_only_affected_rows(
    table, apply, warehouse
):
    history = [
        make_reading(1, 1, 0),
        make_reading(2, 2, -DAY),
        make_reading(3, 3, -2 * DAY),
        make_reading(4, 4, 0),
    ]
    apply("first", history, [make_snapshot(2, 0), make_snapshot(3, 0)])
    unaffected_partition = f"{warehouse.path(DEMAND)}/date=2026-03-29"
    unaffected_files = data_files(unaffected_partition)
    voltage_only_change = make_reading(
        4, 4, 30, voltage_v=0.0, power_kw=0.0, energy_kwh_interval=0.0
    )
    readings = [make_reading(1, 1, 30), make_reading(1, 1, DAY), voltage_only_change]
    snapshots = [
        make_snapshot(2, DAY, capacity=200),
        make_snapshot(3, DAY, capacity=50),
    ]

    apply("second", readings, snapshots)
    files_before_replay = data_files(warehouse.root)
    apply("second", readings, snapshots)

    columns = (
        "transformer_id",
        "window_start",
        "total_load_kw",
        "capacity_kva",
        "change_type",
    )
    assert collect_sorted_rows(table.changes("second"), *columns) == [
        (1, at(0), 4.8, None, "updated"),
        (1, at(DAY), 2.4, None, "inserted"),
        (2, at(-DAY), 2.4, 200, "updated"),
        (3, at(-2 * DAY), 2.4, 100, "unchanged"),
        (4, at(0), 2.4, None, "unchanged"),
    ]
    assert collect_sorted_rows(
        table.read().where("transformer_id = 4"), "avg_voltage_v"
    ) == [(120,)]
    assert unaffected_files and data_files(unaffected_partition) == unaffected_files
    assert data_files(warehouse.root) == files_before_replay


def test_interrupted_batch_is_applied_exactly_once_on_retry(table, apply, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    apply("first", [make_reading(1, 1, 0), make_reading(2, 2, 0)])
    second_batch = [make_reading(1, 1, 30)], [make_snapshot(2, 0)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "rewrite", simulate_crash)
        apply("second", *second_batch)

    apply("second", *second_batch)

    assert collect_sorted_rows(table.read(), "total_load_kw", "capacity_kva") == [
        (2.4, 100),
        (4.8, None),
    ]
