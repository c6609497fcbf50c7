"""Tests for the ML models: row coverage, prediction quality and absence of look-ahead leakage."""

import math
import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from tests.grids import Grid, at, make_reading, make_snapshot, make_trip
from tests.helpers import assert_matches_sql, assert_same_rows, collect_sorted_rows
from voltloom.queries import learned
from voltloom.queries.sql import statement

WINDOW, DAY = 900, 86_400


def test_load_forecast_covers_every_holdout_window(spark, any_landing):
    result = learned.load_forecast(spark, any_landing)

    assert_matches_sql(
        result.drop("forecast_kw"),
        any_landing,
        f"""WITH health AS ({statement("transformer_health")})
        SELECT a.transformer_id, a.window_start, a.avg_load_kw AS actual_kw,
            b.avg_load_kw AS previous_kw
        FROM health a
        JOIN health b ON a.transformer_id = b.transformer_id AND a.window_start = b.window_end
        WHERE actual_kw + previous_kw IS NOT NULL
            AND a.window_start >= (SELECT max(window_start) - INTERVAL 72 HOUR FROM health)""",
    )
    assert all(
        math.isfinite(forecast)
        for (forecast,) in collect_sorted_rows(result, "forecast_kw")
    )


def test_load_forecast_beats_persistence_baseline(spark, data_root):
    result = learned.load_forecast(spark, str(data_root / "sf0.1"))

    actual, previous, forecast = np.array(
        collect_sorted_rows(result, *result.columns[2:])
    ).T

    assert len(actual) >= 500
    assert np.abs(actual - forecast).mean() < 0.9 * np.abs(actual - previous).mean()


@pytest.mark.parametrize("history", [[], [5.0, 5.0], [0.0, 0.0, 0.0], [5.0, 9.0, 2.0]])
def test_load_forecast_handles_little_or_no_history(spark, landing_dir, history):
    training = [make_snapshot(1, n * WINDOW, load) for n, load in enumerate(history)]
    holdout = [make_snapshot(2, 9 * DAY, 7.0), make_snapshot(2, 9 * DAY + WINDOW, 8.0)]

    result = learned.load_forecast(
        spark, Grid(snapshots=training + holdout).land(landing_dir)
    )

    ((forecast,),) = collect_sorted_rows(result, "forecast_kw")
    assert math.isfinite(forecast) and (history or forecast == 7.0)


def test_trip_risk_covers_every_holdout_window(spark, any_landing):
    result = learned.trip_risk(spark, any_landing)

    assert_matches_sql(
        result.drop("trip_probability"),
        any_landing,
        f"""WITH windows AS (FROM ({statement("transformer_health")}))
        SELECT transformer_id, window_end AS as_of, EXISTS (
            FROM ({statement("distinct_trips")}) t
            WHERE t.transformer_id = w.transformer_id
                AND trip_time >= window_end AND trip_time < window_end + INTERVAL 15 MINUTE
        ) AS tripped
        FROM windows w
        WHERE window_end >= (SELECT max(window_end) - INTERVAL 72 HOUR FROM windows)""",
    )
    assert all(
        0 <= risk <= 1 for (risk,) in collect_sorted_rows(result, "trip_probability")
    )


def test_trip_risk_is_higher_for_windows_before_a_trip(spark, data_root):
    result = learned.trip_risk(spark, str(data_root / "sf0.1"))

    tripped, risk = np.array(
        collect_sorted_rows(result, "tripped", "trip_probability")
    ).T
    positive_scores = risk[tripped == 1]
    negative_scores = risk[tripped == 0]

    assert min(len(positive_scores), len(negative_scores)) >= 200
    assert (positive_scores[:, None] > negative_scores).mean() > 0.7


@pytest.mark.parametrize("trips", [[], [1], [1, 2]])
def test_trip_risk_handles_small_and_single_class_training_sets(
    spark, landing_dir, trips
):
    grid = Grid(
        snapshots=[
            make_snapshot(1, 0),
            make_snapshot(2, 0),
            make_snapshot(3, 9 * DAY, None, None),
        ],
        events=[make_trip("t", transformer, WINDOW) for transformer in trips],
    )

    ((risk,),) = collect_sorted_rows(
        learned.trip_risk(spark, grid.land(landing_dir)), "trip_probability"
    )

    assert 0 < risk < 1


@pytest.mark.parametrize(
    ("query", "time", "prediction"),
    [
        (learned.load_forecast, "window_start", "forecast_kw"),
        (learned.trip_risk, "as_of", "trip_probability"),
    ],
)
def test_future_data_does_not_leak_into_earlier_predictions(
    spark, tmp_path, query, time, prediction
):
    rng = random.Random(0)
    cutoff = 5 * DAY + 10 * WINDOW
    times = [day * DAY + 100 * n for day in (0, 5) for n in range(200)]
    original_grid = Grid(
        snapshots=[
            make_snapshot(k, ts, rng.randrange(90)) for k in range(3) for ts in times
        ],
        events=[make_trip("t", rng.randrange(3), ts) for ts in rng.sample(times, 60)],
    )
    modified_grid = replace(
        original_grid,
        snapshots=[
            (
                {**row, "load_kw": 999.0, "status": "offline"}
                if row["event_time"] >= at(cutoff)
                else row
            )
            for row in original_grid.snapshots
        ],
        events=[*original_grid.events, *(make_trip("u", k, cutoff) for k in range(3))],
    )

    def predict_until_cutoff(grid, subdir):
        rows = collect_sorted_rows(
            query(spark, grid.land(tmp_path / subdir)),
            time,
            "transformer_id",
            prediction,
        )
        return [row for row in rows if row[0] <= at(cutoff)]

    expected = predict_until_cutoff(original_grid, "real")
    assert len(expected) == 30
    assert_same_rows(predict_until_cutoff(modified_grid, "other"), expected)


def test_outlook_covers_window_after_latest_complete_window(spark, any_landing):
    result = learned.next_window_outlook(spark, any_landing)

    assert_matches_sql(
        result.select("transformer_id", "window_start", "previous_kw"),
        any_landing,
        f"""SELECT transformer_id, max(window_end) AS window_start,
            arg_max_null(avg_load_kw, window_end) AS previous_kw
        FROM ({statement("transformer_health")})
        WHERE window_end <= (SELECT max(ingestion_time) FROM ({statement("conform_transformers")}))
        GROUP BY transformer_id""",
    )
    for risk, previous, forecast in collect_sorted_rows(result, *result.columns[2:5]):
        assert 0 < risk < 1
        assert forecast is None if previous is None else math.isfinite(forecast)


def test_outlook_extrapolates_trend_and_detects_flapping_breaker(spark, landing_dir):
    times = range(0, 40 * WINDOW + 300, 30)
    grid = Grid(
        snapshots=[make_snapshot(k, ts, ts / 300) for k in (1, 2) for ts in times],
        events=[make_trip("t", 2, ts) for ts in times[::40]],
    )

    result = learned.next_window_outlook(spark, grid.land(landing_dir))

    stable, flapping = result.orderBy("transformer_id").collect()
    assert collect_sorted_rows(result, "window_start") == [(at(40 * WINDOW),)] * 2
    assert stable.trip_probability < 0.2 and flapping.trip_probability > 0.5
    assert stable.forecast_kw - stable.previous_kw == pytest.approx(3, abs=0.5)


def test_outlook_flags_transformer_without_recent_snapshots_as_stale(
    spark, landing_dir
):
    snapshots = [make_snapshot(1, n * WINDOW) for n in range(7)] + [
        make_snapshot(2, WINDOW)
    ]

    result = learned.next_window_outlook(
        spark, Grid(snapshots=snapshots).land(landing_dir)
    )

    columns = ("transformer_id", "minutes_behind", "is_stale")
    assert collect_sorted_rows(result, *columns) == [(1, 0, False), (2, 60, True)]


def assert_compact_clusters(result):
    table = np.array(collect_sorted_rows(result.drop("meter_id")))
    features, labels = table[:, :3], table[:, 3]
    non_constant = features[:, np.ptp(features, axis=0) > 0]
    standardized = (non_constant - non_constant.mean(axis=0)) / non_constant.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [standardized[labels == label].mean(axis=0) for label in range(4)]
    )
    nearest = np.linalg.norm(standardized[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_meter_segments_assigns_meters_to_nearest_centroid(spark, any_landing):
    result = learned.meter_segments(spark, any_landing)

    meter_count = assert_matches_sql(
        result.drop("segment"),
        any_landing,
        f"""SELECT meter_id, avg(power_kw) AS mean_power_kw,
            max(power_kw) / avg(power_kw) AS peak_ratio, avg(power_factor) AS mean_power_factor
        FROM ({statement("conform_meters")})
        WHERE power_kw > 0 AND power_factor > 0 AND power_factor <= 1 GROUP BY ALL""",
    )
    if meter_count:
        assert_compact_clusters(result)


def test_no_segment_is_empty_when_most_meters_are_identical(spark, landing_dir):
    loads = [1.0] * 3000 + [1 + n / 8 for n in range(1, 20)]
    grid = Grid(
        [make_reading(meter, 1, 0, power_kw=load) for meter, load in enumerate(loads)]
    )

    assert_compact_clusters(learned.meter_segments(spark, grid.land(landing_dir)))


def test_identical_meters_form_one_segment(spark, landing_dir):
    grid = Grid([make_reading(meter, 1, 0) for meter in range(5)])

    assert set(
        collect_sorted_rows(
            learned.meter_segments(spark, grid.land(landing_dir)), "segment"
        )
    ) == {(0,)}


def test_anomaly_scores_flag_tampering_but_not_heat_wave_or_outage(spark, landing_dir):
    rng, grid = random.Random(0), Grid()
    for day in range(10):
        for ts in range(day * DAY, day * DAY + 2 * WINDOW, 60):
            is_outage = day == 5 and ts % DAY < 1500
            grid.snapshots.append(
                make_snapshot(1, ts, status="offline" if is_outage else "online")
            )
            for meter in range(12):
                power = (1 + meter) * (2 if day == 3 else 1) * rng.uniform(0.8, 1.2)
                power *= {(4, 7): 0.4, (9, 1): 3}.get((meter, day), 1)
                reads_zero = is_outage or (meter, day) == (2, 8)
                measures = (
                    {"voltage_v": 0.0, "power_kw": 0.0}
                    if reads_zero
                    else {"power_kw": power}
                )
                energy = measures["power_kw"] / (240 if (meter, day) == (6, 2) else 120)
                grid.readings.append(
                    make_reading(meter, 1, ts, energy_kwh_interval=energy, **measures)
                )

    scores_df = learned.meter_anomaly_scores(spark, grid.land(landing_dir))

    assert scores_df.count() == 120
    assert collect_sorted_rows(
        scores_df.where("anomaly_score > 3"), "meter_id", "date", "finding"
    ) == [
        (2, date(2026, 4, 8), "below_expected"),
        (4, date(2026, 4, 7), "below_expected"),
        (6, date(2026, 4, 2), "register_mismatch"),
        (9, date(2026, 4, 1), "above_expected"),
    ]


def test_energy_balance_flags_sustained_tampering_but_not_reduced_usage(
    spark, landing_dir
):
    # From the fifth day on, meters 10, 20 and 30 report a quarter of their earlier load. Only
    # meter 20 reflects a real drop in usage, and meter 30's transformer sends no snapshots.
    grid = Grid()
    for day in range(10):
        for i, ts in enumerate(range(day * DAY, day * DAY + WINDOW, 30)):
            reported_kw = 4.0 if day < 4 else 1.0
            volts = 230.0 + i % 2
            grid.snapshots += [
                make_snapshot(1, ts, 12.0),
                make_snapshot(2, ts, 8.0 + reported_kw),
            ]
            for meter in (10, 11, 12, 20, 21, 22, 30, 31, 32):
                kw = 4.0 if meter % 10 else reported_kw
                measures = {
                    "voltage_v": volts,
                    "power_kw": kw,
                    "energy_kwh_interval": kw / 120,
                }
                grid.readings.append(make_reading(meter, meter // 10, ts, **measures))

    scores_df = learned.meter_anomaly_scores(spark, grid.land(landing_dir))

    unmetered_df = scores_df.where("unmetered_kw > 0")
    assert collect_sorted_rows(
        unmetered_df, "meter_id", "date", "unmetered_kw", "finding"
    ) == [(10, date(2026, 4, day), 3.0, "unmetered_load") for day in range(4, 10)]
    assert set(
        collect_sorted_rows(scores_df.where("anomaly_score > 3"), "meter_id")
    ) == {(10,), (30,)}


def test_anomaly_scores_are_finite_and_determine_inspection_rank(spark, any_landing):
    result = learned.meter_anomaly_scores(spark, any_landing)

    rows = collect_sorted_rows(result, "anomaly_score", "inspection_rank")

    assert all(math.isfinite(score) and score >= 0 for score, _ in rows)
    assert all(
        rank == 1 + sum(other > score for other, _ in rows) for score, rank in rows
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_anomaly_scores_are_higher_for_failed_inspections(spark, data_root, scale):
    data_dir = data_root / scale
    inspections_df = spark.read.parquet(str(data_dir / "meter_inspections.parquet"))

    scored_df = learned.meter_anomaly_scores(spark, str(data_dir)).join(
        inspections_df, ["meter_id", "date"]
    )

    outcomes, scores = map(
        np.array, zip(*collect_sorted_rows(scored_df, "outcome", "anomaly_score"))
    )
    failed_inspection = (outcomes == "tampered") | (outcomes == "faulty")
    ranked_above = scores[failed_inspection][:, None] > scores[outcomes == "sound"]
    assert ranked_above.mean() > 0.85
