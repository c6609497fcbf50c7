"""Tests for streaming jobs across restarts. Each `deliver` call lands rows and restarts the job."""

import re
from datetime import timedelta
from functools import partial

import pytest

from tests.grids import (
    Grid,
    at,
    make_location,
    make_edge_case_grid,
    make_reading,
    make_reclose,
    make_snapshot,
    make_tariff,
    make_trip,
)
from tests.helpers import (
    assert_matches_sql,
    data_files,
    delete_last_commit,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from voltloom.plans import incremental_demand
from voltloom.queries import by_name, layers, live
from voltloom.queries.sql import statement
from voltloom.sources.catalog import METER_READINGS
from voltloom.sources.landing import Landing
from voltloom.streaming import live_tables, watermarked
from voltloom.streaming.sinks import (
    ROCKSDB_STATE_SETTINGS,
    append_updates_to,
    await_streams,
)

MINUTE, DAY = 60, 86_400


@pytest.fixture
def deliver(spark, landing_dir, warehouse):
    def land_and_run(job, **rows):
        return job(spark, Grid(**rows).land(landing_dir), warehouse.root)

    return land_and_run


def test_append_sink_writes_each_row_exactly_once(deliver):
    for new_ids, expected_ids in [("a", "a"), ("", "a"), ("b", "ab"), ("", "ab")]:
        job = partial(by_name.stream_append_sink, table="bronze_grid_events")
        result = deliver(
            job, events=[make_trip(event_id, 1, 0) for event_id in new_ids]
        )

        assert collect_sorted_rows(result, "event_id") == [
            (event_id,) for event_id in expected_ids
        ]


def test_initial_table_scan_returns_only_rows_ingested_after_cutoff(
    spark, deliver, landing_dir, warehouse
):
    deliver(
        layers.medallion_run,
        events=[make_trip("a", 1, 0), make_trip("b", 1, 0, arrived=DAY)],
    )
    deliver(
        layers.conform_grid_events,
        events=[make_trip("late", 1, -DAY, arrived=DAY + 30)],
    )
    files_before = data_files(warehouse.root)

    for data_dir in (landing_dir, warehouse.root):
        result = by_name.stream_table_scan(spark, data_dir, arrived_after=at(DAY))
        assert collect_sorted_rows(result, "event_id") == [("late",)]

    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2026-04-01", get_physical_plan(result)
    )
    assert data_files(warehouse.root) == files_before


@pytest.mark.parametrize(
    "job",
    [
        live.stream_meter_window_rollup,
        live.stream_transformer_health,
        live.stream_overload_alerts,
        live.stream_trip_bursts,
        live.stream_trip_impact,
    ],
)
def test_initial_watermark_keeps_rows_at_or_before_epoch(deliver, landing_dir, job):
    event_times = ["1969-12-31 23:40", "1969-12-31 23:50", "1970-01-01", 0]

    result = deliver(
        job,
        readings=[
            make_reading(1, 1, ts, arrived=0, voltage_v=0.0) for ts in event_times
        ],
        snapshots=[make_snapshot(1, ts, 150.0, arrived=0) for ts in event_times],
        events=[make_trip("t", 1, ts, arrived=0) for ts in event_times],
    )

    assert assert_matches_sql(result, landing_dir, statement(job.__name__))


def test_trip_impact_accepts_reading_exactly_15_minutes_late(deliver):
    def make_zero_voltage_reading(meter_id, ts):
        return make_reading(meter_id, 1, ts, voltage_v=0.0)

    events = [make_trip("a", 1, 0), make_trip("b", 2, 15 * MINUTE)]
    deliver(
        live.stream_trip_impact,
        events=events,
        readings=[make_zero_voltage_reading(9, 15 * MINUTE)],
    )

    result = deliver(
        live.stream_trip_impact,
        readings=[make_zero_voltage_reading(1, 0), make_zero_voltage_reading(2, -1)],
    )

    assert collect_sorted_rows(result, "meter_id") == [(1,)]


@pytest.mark.parametrize(
    "job", [live.stream_area_demand, live.stream_billing_upsert, live.stream_outage_log]
)
def test_late_row_rewrites_one_bucket_without_adding_partitions(
    deliver, warehouse, job
):
    transformer_times = [
        (transformer_id, day * DAY) for transformer_id in range(1, 6) for day in (-1, 0)
    ]
    deliver(
        job,
        readings=[
            make_reading(1, transformer_id, ts)
            for transformer_id, ts in transformer_times
        ],
        events=[
            make_trip("t", transformer_id, ts + offset)
            for transformer_id, ts in transformer_times
            for offset in (0, 60)
        ],
    )
    files_before = data_files(f"{warehouse.root}/live")

    deliver(
        job,
        readings=[make_reading(1, 1, 30 - DAY)],
        events=[make_reclose("r", 1, 30 - DAY)],
    )

    rewritten_dirs = {
        path.parent for path, _ in data_files(f"{warehouse.root}/live") - files_before
    }
    assert rewritten_dirs < {path.parent for path, _ in files_before}
    assert len({bucket_dir.name for bucket_dir in rewritten_dirs}) == 1
    assert all(
        bucket_dir.parent.name.endswith("=2026-03-30") for bucket_dir in rewritten_dirs
    )


def test_demand_window_accepts_late_rows_until_closed_and_emits_once(
    deliver, warehouse
):
    job = live.stream_meter_window_rollup
    columns = ("window_start", "active_meter_count")

    assert deliver(
        job, readings=[make_reading(1, 1, 0), make_reading(1, 1, 30 * MINUTE - 1)]
    ).isEmpty()
    before_close = [
        make_reading(1, 1, 30),
        make_reading(2, 1, 60),
        make_reading(1, 1, 30 * MINUTE),
    ]
    assert collect_sorted_rows(
        deliver(job, readings=before_close), *columns, "total_load_kw"
    ) == [(at(0), 2, 7.2)]
    delete_last_commit(warehouse, watermarked.METER_WINDOWS)
    after_close = [make_reading(3, 1, 90), make_reading(1, 1, 45 * MINUTE)]
    assert collect_sorted_rows(deliver(job, readings=after_close), *columns) == [
        (at(0), 2),
        (at(900), 1),
    ]


def test_health_window_drops_snapshots_arriving_after_close(deliver):
    job = live.stream_transformer_health
    deliver(job, snapshots=[make_snapshot(1, 0)], locations=[make_location(1)])
    deliver(
        job,
        snapshots=[
            make_snapshot(1, 30, status="offline"),
            make_snapshot(2, 30 * MINUTE),
        ],
    )

    result = deliver(job, snapshots=[make_snapshot(1, 60, status="offline")])

    assert collect_sorted_rows(result, "area_name", "snapshot_count", "uptime_pct") == [
        ("Harbour", 2, 96.67)
    ]


def test_overload_alert_is_emitted_once_per_closed_sliding_window(deliver):
    job = live.stream_overload_alerts
    zero_capacity_snapshot = make_snapshot(3, DAY, capacity=0)
    first_batch = [
        make_snapshot(1, 0, 100.01),
        make_snapshot(2, 0, 100.0),
        make_snapshot(2, 20 * MINUTE),
        zero_capacity_snapshot,
    ]

    assert collect_sorted_rows(deliver(job, snapshots=first_batch), "window_end") == [
        (at(300),)
    ]
    result = deliver(job, snapshots=[make_snapshot(2, 60 * MINUTE)])
    assert collect_sorted_rows(result, "window_end") == [
        (at(300),),
        (at(600),),
        (at(900),),
    ]


def test_deduplicates_within_watermark_across_restarts(deliver):
    job = live.stream_dedupe_readings
    originals = [
        make_reading(1, 1, 0, power_kw=None),
        make_reading(2, 1, 7 * DAY, power_kw=0.0),
    ]
    deliver(job, readings=originals)

    result = deliver(
        job,
        readings=[
            make_reading(1, 1, 0, arrived=DAY, power_kw=None),
            make_reading(2, 1, 7 * DAY, power_kw=-0.0),
            make_reading(2, 1, 7 * DAY, power_kw=1.0),
            make_reading(3, 1, 0),
            make_reading(4, 1, -1),
        ],
    )

    assert collect_sorted_rows(result, "meter_id", "power_kw") == [
        (1, None),
        (2, 0),
        (2, 1),
        (3, 2.4),
    ]


def test_deduplication_keeps_first_batch_readings_at_or_before_epoch(deliver):
    clock_reset_readings = [
        make_reading(1, 1, "1970-01-01", arrived=0),
        make_reading(2, 1, "1969-12-31 23:00", arrived=0),
    ]

    result = deliver(
        live.stream_dedupe_readings,
        readings=[*clock_reset_readings, *clock_reset_readings, make_reading(3, 1, 0)],
    )

    assert collect_sorted_rows(result, "meter_id") == [(1,), (2,), (3,)]


def test_deduplicates_across_micro_batches_in_one_run(spark, tmp_path, warehouse):
    for meter_id in range(3):
        landing_path = Grid([make_reading(9, 1, 0), make_reading(meter_id, 1, 0)]).land(
            tmp_path / "landing"
        )
    per_file_stream = Landing(spark, landing_path).stream(METER_READINGS, batch_bytes=1)
    table = watermarked.DISTINCT_READINGS

    await_streams(
        [
            append_updates_to(
                warehouse, table, watermarked.deduplicate_readings(per_file_stream)
            )
        ]
    )

    assert collect_sorted_rows(warehouse.read(table), "batch") == [
        (0,),
        (0,),
        (1,),
        (2,),
    ]


def test_trip_burst_spans_restarts_and_includes_gap_of_exactly_15_minutes(deliver):
    job = live.stream_trip_bursts
    trips_exceeding_gap = [
        make_trip(f"s{n}", 2, n * (15 * MINUTE + 0.001)) for n in (-2, -1, 0)
    ]
    deliver(
        job,
        events=[
            make_trip("a", 1, 0),
            make_trip("b", 1, 15 * MINUTE),
            *trips_exceeding_gap,
        ],
    )
    second_batch = [
        make_trip("resend", 1, 15 * MINUTE),
        make_trip("c", 1, 30 * MINUTE),
        make_trip("x", 3, 59 * MINUTE),
    ]

    assert deliver(job, events=second_batch).isEmpty()
    assert collect_sorted_rows(
        deliver(job, events=[make_trip("y", 3, 60 * MINUTE)])
    ) == [(1, at(0), at(1800), 3)]


def test_trip_burst_closes_with_microsecond_precision(deliver):
    def make_burst(transformer_id, last_trip_time):
        return [make_trip("t", transformer_id, ts) for ts in (-60, -30, last_trip_time)]

    job = live.stream_trip_bursts
    columns = ("transformer_id", "last_trip_time")
    first_batch = [
        *make_burst(1, 0.0005),
        *make_burst(2, 0.000501),
        make_trip("x", 3, 30 * MINUTE + 0.0005),
    ]

    assert collect_sorted_rows(deliver(job, events=first_batch), *columns) == [
        (1, at(0.0005))
    ]
    result = deliver(job, events=[make_trip("y", 3, 30 * MINUTE + 0.000501)])
    assert collect_sorted_rows(result, *columns) == [(1, at(0.0005)), (2, at(0.000501))]


def test_trip_burst_gap_threshold_is_exact_for_extreme_dates(deliver):
    max_gap = timedelta(minutes=15)
    over_max_gap = timedelta(minutes=15, microseconds=1)
    years = ["1700", "1900", "2026", "2170", "9000"]
    midpoints = [at(f"{year}-01-01 00:05") for year in years]
    events = [
        make_trip("t", transformer_id, (midpoint + n * step).isoformat(), arrived=0)
        for transformer_id, step in [(1, max_gap), (2, over_max_gap)]
        for midpoint in midpoints
        for n in (-1, 0, 1)
    ]

    result = deliver(
        live.stream_trip_bursts, events=[*events, make_trip("x", 3, "9999-12-30", 0)]
    )

    assert collect_sorted_rows(result) == [
        (1, midpoint - max_gap, midpoint + max_gap, 3) for midpoint in midpoints
    ]


@pytest.mark.parametrize("order", [("events", "readings"), ("readings", "events")])
def test_trip_impact_is_independent_of_stream_arrival_order(deliver, order):
    zero_voltage_readings = [
        make_reading(meter_id, 1, ts, voltage_v=0.0)
        for meter_id, ts in enumerate([-20.001, -20, 90, 90.001])
    ]
    rows = {
        "events": [
            make_trip("a", 1, 0),
            make_trip("resend", 1, 0),
            make_reclose("b", 1, 60),
        ],
        "readings": [
            *zero_voltage_readings,
            make_reading(8, 1, 0, voltage_v=None),
            make_reading(9, 2, 0, voltage_v=0.0),
        ],
    }
    deliver(live.stream_trip_impact, **{order[0]: rows[order[0]]})

    result = deliver(live.stream_trip_impact, **rows)

    assert collect_sorted_rows(result) == [
        (1, at(0), 1, at(-20)),
        (1, at(0), 2, at(90)),
    ]


def test_trip_impact_evicts_expired_join_state(spark, deliver, warehouse):
    event_times = [0, DAY]
    zero_voltage_readings = [
        make_reading(1, 1, ts, voltage_v=0.0) for ts in event_times
    ]
    deliver(
        live.stream_trip_impact,
        events=[make_trip("a", 1, ts) for ts in event_times],
        readings=zero_voltage_readings,
    )

    def read_join_state(side, column):
        reader = spark.read.format("statestore").options(operatorId=0, joinSide=side)
        return set(
            collect_sorted_rows(
                reader.load(warehouse.progress_path(watermarked.TRIP_IMPACT)), column
            )
        )

    expected_state = {(at(DAY) + watermarked.EVENT_TIME_OFFSET,)}
    assert read_join_state("left", "value.trip_time") == expected_state
    assert read_join_state("right", "value.reading_time") == expected_state


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (live.stream_area_demand, incremental_demand.DEMAND),
        (live.stream_billing_upsert, live_tables.LIVE_BILLS),
        (live.stream_transformer_state, live_tables.LIVE_TRANSFORMERS),
        (live.stream_outage_log, live_tables.LIVE_OUTAGES),
    ],
)
def test_live_tables_match_batch_result_with_out_of_order_and_replayed_input(
    spark, landing_dir, warehouse, job, table
):
    for input_batch in make_edge_case_grid(seed=4).dealt(3):
        result = job(spark, input_batch.land(landing_dir), warehouse.root)
        assert_matches_sql(result, landing_dir, statement(job.__name__))
        delete_last_commit(warehouse, table)


@pytest.mark.parametrize(
    "job",
    [live.stream_dedupe_readings, live.stream_trip_bursts, live.stream_trip_impact],
)
def test_rocksdb_state_store_matches_batch_result(spark, landing_dir, job):
    with settings(spark, ROCKSDB_STATE_SETTINGS):
        result = job(spark, make_edge_case_grid(seed=1).land(landing_dir))

    assert_matches_sql(result, landing_dir, statement(job.__name__))


def test_live_bill_does_not_accumulate_rounding_error(deliver):
    job = live.stream_billing_upsert
    low_energy_reading = make_reading(1, 1, 0, energy_kwh_interval=0.00004)
    deliver(
        job,
        readings=[low_energy_reading],
        locations=[make_location(1)],
        tariffs=[make_tariff("A", 150.0)],
    )

    result = deliver(job, readings=[low_energy_reading])

    assert collect_sorted_rows(result, "total_kwh", "estimated_cost_naira") == [
        (0.0001, 0.02)
    ]


def test_live_outage_opens_closes_and_is_corrected_by_late_events(deliver, warehouse):
    def ingest_and_collect_outages(*events):
        result = deliver(live.stream_outage_log, events=list(events))
        return collect_sorted_rows(
            result, "trip_event_id", "reclose_event_id", "state"
        )[1:]

    closed_outage_events = [
        make_trip("0", 1, -9 * DAY),
        make_reclose("00", 1, -9 * DAY + 60),
    ]
    assert ingest_and_collect_outages(*closed_outage_events, make_trip("a", 1, 0)) == [
        ("a", None, "open")
    ]
    old_partition = f"{warehouse.path(live_tables.LIVE_OUTAGES)}/start_date=2026-03-22"
    files_before = data_files(old_partition)
    assert ingest_and_collect_outages(make_reclose("b", 1, 5 * DAY)) == [
        ("a", "b", "closed")
    ]
    assert ingest_and_collect_outages(make_trip("c", 1, 3 * DAY)) == [
        ("a", None, "reclose_lost"),
        ("c", "b", "closed"),
    ]
    assert ingest_and_collect_outages(
        make_reclose("d", 1, 0), make_trip("C", 1, 3 * DAY)
    ) == [
        ("C", "b", "closed"),
        ("a", "d", "closed"),
    ]
    assert files_before and data_files(old_partition) == files_before


def test_starting_stream_preserves_session_config(spark, deliver):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        conf_before = spark.conf.getAll
        deliver(live.stream_trip_bursts)

        assert spark.conf.getAll == conf_before
