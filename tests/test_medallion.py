"""Test medallion job restarts, validation failures and continuous execution."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.grids import (
    Grid,
    make_location,
    make_edge_case_grid,
    make_reading,
    make_snapshot,
    make_tariff,
    make_trip,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    delete_last_commit,
    collect_sorted_rows,
)
from voltloom.operators.dashboards import ENERGY_BY_AREA
from voltloom.operators.rules import RuleViolation
from voltloom.plans.definitions import EVENT_FEED, FEEDS, METER_FEED, TRANSFORMER_FEED
from voltloom.plans.live_jobs import HEALTH_WINDOWS, METER_WINDOWS
from voltloom.plans.medallion import Medallion, inventory
from voltloom.queries.index import QUERIES
from voltloom.queries.sql import statement
from voltloom.sources import catalog
from voltloom.sources.landing import Landing
from voltloom.sources.schema_checks import SchemaMismatch
from voltloom.sources.warehouse import Warehouse
from voltloom.streaming.live_tables import LIVE_BILLS, keep_bills
from voltloom.streaming.sinks import running

VALID_GRID = Grid([make_reading(1, 1, 0)], [make_snapshot(1, 0)], [make_trip("", 1, 0)])
SECOND = timedelta(seconds=1)


def write_input_with_renamed_column(landing_dir, table, column):
    """Copy an input table's rows, with one column renamed, to a landing file that sorts last."""
    table_dir = Path(landing_dir, f"{table.name}.parquet")
    pq.write_table(
        pq.read_table(table_dir).rename_columns({column: "renamed"}),
        table_dir / "z.parquet",
    )


@pytest.fixture
def job(spark, landing_dir, warehouse):
    return Medallion(Landing(spark, landing_dir), warehouse)


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Return a job that loaded edge-case data in two updates, the first missing its last commits."""
    root = tmp_path_factory.mktemp("resumed")
    first_batch, second_batch = make_edge_case_grid(seed=2).dealt(2)
    landing = Landing(spark, first_batch.land(root / "landing"))
    job = Medallion(landing, Warehouse(spark, str(root / "warehouse")), set_aside=True)
    job.update()
    for feed in FEEDS:
        for table in (feed.bronze, feed.fact, feed.rejected):
            delete_last_commit(job.warehouse, table)
    second_batch.land(landing.root)
    job.update()
    return job


def test_resumed_job_writes_each_row_exactly_once(resumed):
    counts = inventory(resumed.warehouse).drop("total_kwh")

    assert_matches_sql(counts, resumed.landing.root, statement("medallion_run"))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.log.name)
def test_fact_and_rejected_rows_reconcile_with_source(resumed, feed):
    read = resumed.warehouse.read
    raw_df = resumed.landing.read(feed.log)

    assert_same_rows(read(feed.bronze), raw_df)
    assert_same_rows(
        read(feed.fact).union(read(feed.rejected).drop("broken_rules")),
        feed.conform(raw_df),
    )
    violated_rules = ",".join(
        row[0] for row in collect_sorted_rows(read(feed.rejected), "broken_rules")
    )
    assert set(violated_rules.split(",")) <= set(feed.rules)


@pytest.mark.parametrize("table", catalog.GOLD, ids=lambda table: table.name)
def test_gold_tables_are_refreshed_and_queryable_by_name(spark, resumed, table):
    assert_matches_sql(
        spark.table(table.name), resumed.landing.root, statement(table.name)
    )


def test_dashboard_sql_runs_unmodified(spark, resumed):
    result = spark.sql(ENERGY_BY_AREA.sql)

    assert_matches_sql(result, resumed.landing.root, statement("energy_by_area"))


@pytest.mark.parametrize(
    "name", ["top_consumers", "feed_quality_report", "stream_outage_log"]
)
def test_query_results_match_between_warehouse_and_landing_zone(spark, resumed, name):
    result = QUERIES[name](spark, resumed.warehouse.root)

    assert_matches_sql(result, resumed.landing.root, statement(name))


def test_update_without_new_input_is_noop(resumed):
    sink_paths = [
        resumed.warehouse.path(table) for table in catalog.BRONZE + catalog.FACTS
    ]
    files_before = list(map(data_files, sink_paths))
    counts_before = collect_sorted_rows(inventory(resumed.warehouse))

    resumed.update()

    assert list(map(data_files, sink_paths)) == files_before
    assert collect_sorted_rows(inventory(resumed.warehouse)) == counts_before


@pytest.mark.parametrize(
    ("feed", "bad", "rule"),
    [
        (METER_FEED, Grid(readings=[make_reading(None, 1, 0)]), "valid_meter_id"),
        (METER_FEED, Grid(readings=[make_reading(1, None, 0)]), "valid_transformer_id"),
        (METER_FEED, Grid(readings=[make_reading(1, 1, None)]), "valid_event_time"),
        (
            TRANSFORMER_FEED,
            Grid(snapshots=[make_snapshot(None, 0)]),
            "valid_transformer_id",
        ),
        (
            TRANSFORMER_FEED,
            Grid(snapshots=[make_snapshot(1, None)]),
            "valid_event_time",
        ),
        (EVENT_FEED, Grid(events=[make_trip(None, 1, 0)]), "valid_event_id"),
        (EVENT_FEED, Grid(events=[make_trip("e", None, 0)]), "valid_transformer_id"),
        (EVENT_FEED, Grid(events=[make_trip("e", 1, None)]), "valid_event_time"),
    ],
)
def test_invalid_row_fails_update_with_rule_name_and_commits_nothing(
    job, feed, bad, rule
):
    VALID_GRID.land(job.landing.root)
    bad.land(job.landing.root)

    with pytest.raises(RuleViolation, match=f": {rule}$"):
        job.take_to_silver(feed)

    assert job.warehouse.read(feed.fact).isEmpty()


def test_failed_update_can_resume_by_quarantining_invalid_rows(job):
    VALID_GRID.land(job.landing.root)
    job.take_to_silver(METER_FEED)
    Grid([make_reading(2, 1, 0), make_reading(3, None, None)]).land(job.landing.root)
    with pytest.raises(RuleViolation):
        job.update()
    assert collect_sorted_rows(job.warehouse.read(METER_FEED.fact), "meter_id") == [
        (1,)
    ]
    assert not job.warehouse.spark.streams.active

    replace(job, set_aside=True).take_to_silver(METER_FEED)

    assert collect_sorted_rows(job.warehouse.read(METER_FEED.fact), "meter_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        job.warehouse.read(METER_FEED.rejected), "meter_id", "broken_rules"
    ) == [(3, "valid_transformer_id,valid_event_time")]


def test_missing_tariff_column_fails_instead_of_billing_zero(spark, job):
    renamed_df = job.landing.read(catalog.TARIFFS).withColumnRenamed(
        "tariff_price_per_kwh", "price"
    )
    invalid_df = spark.createDataFrame(
        [("A", 1.0, "2026-01-01", None)], renamed_df.schema
    )
    invalid_df.write.parquet(f"{job.landing.root}/tariffs.parquet", mode="overwrite")

    with pytest.raises(SchemaMismatch, match="tariff_price_per_kwh is missing"):
        job.refresh()


@pytest.mark.parametrize(
    ("name", "feed", "column"),
    [
        ("ingest_meters", METER_FEED, "energy_kwh_interval"),
        ("ingest_meters", METER_FEED, "event_time"),
        ("ingest_transformers", TRANSFORMER_FEED, "capacity_kva"),
        ("ingest_grid_events", EVENT_FEED, "event_type"),
    ],
)
def test_new_file_with_missing_column_fails_and_commits_nothing(
    spark, job, name, feed, column
):
    QUERIES[name](spark, VALID_GRID.land(job.landing.root), job.warehouse.root)
    write_input_with_renamed_column(VALID_GRID.land(job.landing.root), feed.log, column)

    with pytest.raises(SchemaMismatch, match=f"{column} is missing from a file"):
        QUERIES[name](spark, job.landing.root, job.warehouse.root)

    assert job.warehouse.read(feed.bronze).count() == 1


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("dim_tariffs", catalog.TARIFFS, "tariff_price_per_kwh"),
        ("dim_locations", catalog.TRANSFORMER_LOCATIONS, "service_band"),
        ("billing_summary", catalog.TARIFFS, "tariff_price_per_kwh"),
        ("billing_summary", catalog.METER_READINGS, "energy_kwh_interval"),
    ],
)
def test_query_fails_when_one_input_file_is_missing_a_column(
    spark, landing_dir, name, table, column
):
    replace(
        VALID_GRID, locations=[make_location(1)], tariffs=[make_tariff("A", 1.0)]
    ).land(landing_dir)
    assert Landing(spark, landing_dir).read(table).count() == 1
    write_input_with_renamed_column(landing_dir, table, column)

    with pytest.raises(SchemaMismatch, match=f"{column} is missing from a file"):
        QUERIES[name](spark, landing_dir)


def test_query_on_incomplete_warehouse_reports_missing_table(spark, job):
    job.take_to_silver(METER_FEED)

    with pytest.raises(catalog.UnknownTable, match="dim_locations"):
        QUERIES["billing_summary"](spark, job.warehouse.root)


def test_backlog_is_committed_in_multiple_micro_batches(job):
    for meter_id in range(3):
        Grid([make_reading(meter_id, 1, 0)]).land(job.landing.root)

    replace(job, batch_bytes=1).take_to_silver(METER_FEED)

    assert Path(job.warehouse.progress_path(METER_FEED.fact), "commits", "2").exists()
    assert job.warehouse.read(METER_FEED.fact).count() == 3


def test_continuous_job_ingests_new_files_until_stopped(job):
    stop_event = threading.Event()
    Grid(locations=[make_location(1)], tariffs=[make_tariff("A", 100.0)]).land(
        job.landing.root
    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run_continuously, stop_event, SECOND, 600 * SECOND)
        try:
            for expected_count in (1, 2):
                VALID_GRID.land(job.landing.root)
                deadline = time.monotonic() + 120
                while (
                    job.warehouse.read_or_empty(catalog.FACT_METERS).count()
                    < expected_count
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            stop_event.set()
        future.result()

    assert not job.warehouse.spark.streams.active
    assert collect_sorted_rows(
        job.warehouse.read(catalog.BILLING_BY_AREA), "total_cost_naira"
    ) == [(4.0,)]


def test_billing_stream_survives_refresh_and_uses_new_tariffs(job):
    Grid(locations=[make_location(1)]).land(job.landing.root)
    job.update()

    with running([keep_bills(job.warehouse, job.warehouse, SECOND)]) as (
        billing_query,
    ):
        billing_query.processAllAvailable()
        Grid([make_reading(1, 1, 0)], tariffs=[make_tariff("A", 100.0)]).land(
            job.landing.root
        )
        job.refresh()
        job.take_to_silver(METER_FEED)
        billing_query.processAllAvailable()

    assert collect_sorted_rows(
        job.warehouse.read(LIVE_BILLS), "estimated_cost_naira"
    ) == [(2.0,)]


def test_health_stream_survives_refresh_and_uses_new_locations(job):
    Grid(locations=[make_location(1)]).land(job.landing.root)
    job.update()

    with running([HEALTH_WINDOWS.start(job.warehouse, job.warehouse, SECOND)]) as (
        health_query,
    ):
        health_query.processAllAvailable()
        snapshots = [make_snapshot(1, 0), make_snapshot(2, 0), make_snapshot(2, 3600)]
        Grid(snapshots=snapshots, locations=[make_location(2, "Mills")]).land(
            job.landing.root
        )
        job.refresh()
        job.take_to_silver(TRANSFORMER_FEED)
        health_query.processAllAvailable()

    assert collect_sorted_rows(HEALTH_WINDOWS.read(job.warehouse), "area_name") == [
        ("Harbour",),
        ("Mills",),
    ]


def test_continuous_job_updates_live_tables(job):
    stop_event = threading.Event()
    deadline = time.monotonic() + 240
    Grid([make_reading(1, 1, 0), make_reading(1, 1, 3600)]).land(job.landing.root)

    def stop_after_window_closes(_):
        if (
            time.monotonic() > deadline
            or not METER_WINDOWS.read(job.warehouse).isEmpty()
        ):
            stop_event.set()

    job.run_continuously(
        stop_event,
        SECOND,
        SECOND,
        live=[METER_WINDOWS],
        on_refresh=stop_after_window_closes,
    )

    assert collect_sorted_rows(METER_WINDOWS.read(job.warehouse), "total_load_kw") == [
        (2.4,)
    ]
    assert not job.warehouse.spark.streams.active


def test_continuous_job_propagates_stream_failure(job):
    Grid([make_reading(None, 1, 0)]).land(job.landing.root)
    stop_event = threading.Event()
    timeout_timer = threading.Timer(120, stop_event.set)
    timeout_timer.start()

    try:
        with pytest.raises(RuleViolation, match="valid_meter_id"):
            job.run_continuously(stop_event, SECOND, 600 * SECOND)
    finally:
        timeout_timer.cancel()

    assert not job.warehouse.spark.streams.active
