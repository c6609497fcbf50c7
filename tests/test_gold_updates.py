"""Incremental gold updates must match a full rebuild and rewrite only affected date partitions."""

import re
import shutil

import pyarrow.parquet as pq
import pytest

from tests.grids import (
    Grid,
    make_location,
    make_reading,
    make_reclose,
    make_snapshot,
    make_tariff,
    make_trip,
)
from tests.helpers import (
    assert_matches_sql,
    data_files,
    get_physical_plan,
    collect_sorted_rows,
)
from voltloom.plans import publishing
from voltloom.plans.arrivals import Arrivals
from voltloom.plans.medallion import Medallion
from voltloom.queries.sql import statement
from voltloom.sources import catalog
from voltloom.sources.landing import Landing
from voltloom.sources.warehouse import Warehouse

DAY = 86_400
# Transformer 1 reports on March 29, 2 on March 30 and 3 on March 31. Only 3 has no location.
DAY_OFFSETS = {1: -2 * DAY, 2: -DAY, 3: 0}
HISTORY = Grid(
    [make_reading(n, n, offset) for n, offset in DAY_OFFSETS.items()],
    [make_snapshot(n, offset) for n, offset in DAY_OFFSETS.items()],
    [make_trip("t", n, offset) for n, offset in DAY_OFFSETS.items()]
    + [make_trip("u", 4, -2 * DAY)],
    [make_location(1, band="A"), make_location(2, band="B")],
    [make_tariff("A", 100.0), make_tariff("B", 50.0)],
)
BILLING_TABLES = ("billing_summary", "billing_by_area")


def partitions_for_day(day, *tables):
    return {(table, f"2026-03-{day}") for table in tables}


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("gold")
    job = Medallion(
        Landing(spark, HISTORY.land(root / "in")), Warehouse(spark, str(root / "out"))
    )
    job.update()
    return job


def assert_matches_full_rebuild(job):
    for table in catalog.GOLD:
        assert_matches_sql(
            job.warehouse.read(table), job.landing.root, statement(table.name)
        )


@pytest.mark.parametrize(
    ("news", "restated"),
    [
        pytest.param(Grid(), set(), id="nothing"),
        pytest.param(
            Grid([make_reading(1, 1, 30 - 2 * DAY, arrived=60)]),
            partitions_for_day(29, "area_demand", *BILLING_TABLES),
            id="late",
        ),
        pytest.param(
            Grid(tariffs=[make_tariff("B", 60.0, "2026-01-01")]),
            partitions_for_day(30, *BILLING_TABLES),
            id="tariff",
        ),
        pytest.param(
            Grid(locations=[make_location(3)]),
            partitions_for_day(31, *(t.name for t in catalog.GOLD)),
            id="location",
        ),
        pytest.param(
            Grid(
                snapshots=[
                    make_snapshot(1, 0, capacity=200),
                    make_snapshot(2, 0, capacity=50),
                ]
            ),
            partitions_for_day(29, "area_demand")
            | partitions_for_day(31, "transformer_health"),
            id="rating",
        ),
        pytest.param(
            Grid(events=[make_reclose("r", 1, 0)]),
            partitions_for_day(29, "outage_log"),
            id="reclose",
        ),
    ],
)
def test_update_rewrites_only_affected_partitions(job, news, restated):
    files_before = data_files(f"{job.warehouse.root}/gold")
    news.land(job.landing.root)

    job.update()

    new_files = data_files(f"{job.warehouse.root}/gold") - files_before
    assert {
        (path.parts[-3], path.parts[-2].partition("=")[2]) for path, _ in new_files
    } == restated
    assert_matches_full_rebuild(job)


def test_retry_restores_partition_lost_during_overwrite(job, monkeypatch):
    def delete_partition_and_fail(warehouse, table, _):
        shutil.rmtree(f"{warehouse.path(table)}/date=2026-03-29")
        raise InterruptedError

    Grid(tariffs=[make_tariff("A", 120.0, "2026-02-01")]).land(job.landing.root)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_partitions", delete_partition_and_fail)
        job.refresh()

    job.refresh()

    assert_matches_full_rebuild(job)


def test_late_reading_scans_only_partitions_containing_its_event_date(job):
    def get_arrivals(previous_counts):
        return Arrivals.of(
            job.warehouse.read_stored(catalog.FACT_METERS), previous_counts
        )

    previous_counts = get_arrivals({}).tally
    Grid([make_reading(7, 2, -DAY, arrived=DAY)]).land(job.landing.root)
    job.update()

    df = get_arrivals(previous_counts).on_grown_dates()

    (partition_filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\], PushedFilters", get_physical_plan(df)
    )
    assert sorted(re.findall(r"\d{4}-\d\d-\d\d", partition_filters)) == [
        "2026-03-30",
        "2026-04-01",
    ]
    assert collect_sorted_rows(df, "meter_id") == [(2,), (7,)]


@pytest.mark.parametrize("table", catalog.GOLD, ids=lambda table: table.name)
def test_pyarrow_reads_declared_and_partition_columns(job, table):
    arrow_table = pq.read_table(job.warehouse.path(table))

    assert set(arrow_table.column_names) == {*table.schema.names, *table.folders}


def test_published_tables_reflect_updates_and_keep_data_on_drop(
    spark, landing_dir, warehouse
):
    job = Medallion(Landing(spark, landing_dir), warehouse)
    other_session = spark.newSession()
    Grid([make_reading(1, 1, 0, power_kw=None)], locations=[make_location(1, "")]).land(
        landing_dir
    )
    job.update()
    publishing.publish(warehouse, prefix="test_")

    dictionary_rows = collect_sorted_rows(
        publishing.data_dictionary(other_session, prefix="test_")
    )

    assert [row[:5] for row in dictionary_rows] == sorted(
        (table.layer, table.name, position, field.name, field.dataType.simpleString())
        for table in catalog.MEDALLION
        for position, field in enumerate(table.schema, start=1)
    )
    counts = {(row[1], row[3]): row[5:7] for row in dictionary_rows if row[7]}
    assert len(counts) == len(dictionary_rows)
    assert counts["fact_meters", "power_kw"] == (1, 1)
    assert counts["area_demand", "area_name"] == (1, 0)
    assert counts["outage_log", "outage_end"] == (0, 0)

    Grid([make_reading(1, 1, DAY)], events=[make_trip("t", 1, 0)]).land(landing_dir)
    job.update()
    table_names = (
        "test_silver.fact_meters",
        "test_gold.billing_summary",
        "test_gold.outage_log",
    )
    assert [other_session.table(name).count() for name in table_names] == [2, 2, 1]

    files_before = data_files(warehouse.root)
    for layer in publishing.LAYERS:
        other_session.sql(f"DROP DATABASE test_{layer} CASCADE")
    assert data_files(warehouse.root) == files_before
