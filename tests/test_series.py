"""Compare series operators and time joins with brute-force results at several time block sizes."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.grids import at, make_reclose, make_silver_events, make_trip
from tests.helpers import assert_same_rows
from voltloom.operators import outages, series, time_joins

BLOCK_DURATIONS = [timedelta(seconds=seconds) for seconds in (1, 7, 86_400)]


def random_points(seed, count=300):
    """Return sorted (key, second, value) tuples, unique on (key, second) and skewed to key 0."""
    rng = random.Random(seed)
    key_times = {
        (rng.choice([0, 0, 0, 1, 2]), rng.randrange(-200, 200)) for _ in range(count)
    }
    return [
        (*key_time, rng.choice([1, 1, 1, 1, 2, None]))
        for key_time in sorted(key_times | {(3, 0)})
    ]


def make_points_df(spark, points):
    rows = [(key, at(second), value) for key, second, value in points]
    return spark.createDataFrame(rows, "key int, event_time timestamp, value int")


def group_by_key(points):
    return [list(group) for _, group in groupby(points, key=lambda point: point[0])]


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
@pytest.mark.parametrize("max_gap", [None, 3])
def test_find_runs(spark, block, max_gap):
    points, expected = random_points(1), []
    for group in group_by_key(points):
        runs = [[group[0]]]
        for prev_point, point in zip(group, group[1:]):
            if prev_point[2] != point[2] or (
                max_gap and point[1] - prev_point[1] > max_gap
            ):
                runs.append([])
            runs[-1].append(point)
        for prev_run, run, next_run in zip([None, *runs], runs, [*runs[1:], None]):
            (key, start, value), end = run[0], run[-1][1]
            adjacent_times = at(prev_run and prev_run[-1][1]), at(
                next_run and next_run[0][1]
            )
            if len(run) != 2:
                expected.append(
                    (
                        key,
                        value,
                        at(start),
                        at(end),
                        len(run),
                        *adjacent_times,
                        at(start),
                    )
                )

    aggregated_df = series.group_by_event_time(
        make_points_df(spark, points * 2), "key", block
    ).agg(F.max("value").alias("value"), F.min("event_time").alias("first"))

    result = series.find_runs(
        aggregated_df,
        "key",
        ["value"],
        max_gap=max_gap and timedelta(seconds=max_gap),
        measures={"first": series.at_run_start},
        keep=F.col("moment_count") != 2,
    )

    assert_same_rows(result, expected)


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_with_next(spark, block):
    points = random_points(2)
    expected = [
        (key, at(second), at(next_point and next_point[1]))
        for group in group_by_key(points)
        for (key, second, value), next_point in zip(group, [*group[1:], None])
        if value == 1
    ]

    bucketed_df = series.with_time_block(make_points_df(spark, points), block)

    result = series.with_next(
        bucketed_df, "key", ["event_time"], keep=F.col("value") == 1
    )

    assert_same_rows(result.select("key", "event_time", "next.event_time"), expected)


@pytest.mark.parametrize("widths", [[], [5], [64, 8, 2]])
def test_with_running_total(spark, widths):
    points = [
        (key or None, second, value or -3) for key, second, value in random_points(3)
    ]
    expected = [
        (key, at(second), value, total)
        for group in group_by_key(points)
        for (key, second, value), total in zip(
            group, accumulate(point[2] for point in group)
        )
    ]
    blocks = [F.floor(F.unix_seconds("event_time") / width) for width in widths]

    result = series.with_running_total(
        make_points_df(spark, points), ["key"], ["event_time"], F.col("value"), blocks
    )

    assert_same_rows(result, expected)


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
@pytest.mark.parametrize("rows_per_group", [3, 1000])
def test_with_nearest(spark, block, rows_per_group):
    left_points = random_points(4) + [(0, 5, 1)] * 150
    right_points = random_points(5, count=150)
    expected = []
    for key, second, _ in left_points:
        candidates = [
            (abs(t - second), t, v)
            for k, t, v in right_points
            if k == key and abs(t - second) <= 3
        ]
        _, time, value = min(candidates, default=(None, None, None))
        expected.append((key, at(second), at(time), value))

    result = time_joins.with_nearest(
        make_points_df(spark, left_points),
        make_points_df(spark, right_points),
        ["key"],
        timedelta(seconds=3),
        block=block,
        rows_per_group=rows_per_group,
    )

    assert_same_rows(
        result.select("key", F.col("event_time").alias("own"), "nearest.*"), expected
    )


@pytest.mark.parametrize("length", [1, 10, 1000])
def test_trailing_sums(spark, length):
    window_ends = random_points(6)
    amounts = random_points(7)
    expected = [
        (
            key,
            at(end),
            sum(v or 0 for k, t, v in amounts if k == key and end - length <= t < end),
        )
        for key, end, _ in window_ends
    ]

    result = time_joins.trailing_sums(
        make_points_df(spark, window_ends).drop("value"),
        make_points_df(spark, amounts),
        "key",
        timedelta(seconds=length),
    )

    assert_same_rows(result, expected)


@pytest.mark.parametrize("ranks_per_page", [1, 4, 1000])
def test_duplicate_events_are_paired_by_rank_across_pages(spark, ranks_per_page):
    trips = ["a"] + ["b"] * 13 + ["c"] * 2
    recloses = ["x"] * 6 + ["y"] * 9
    times = {"a": 0, "b": 7200, "c": 7200, "x": 60, "y": 90_000}
    events = [make_trip(event_id, 1, times[event_id]) for event_id in trips]
    events += [make_reclose(event_id, 1, times[event_id]) for event_id in recloses]

    pairs_df = outages.pair_outages(make_silver_events(spark, events), ranks_per_page)

    assert_same_rows(
        pairs_df.select("trip_event_id", "reclose_event_id"),
        zip(trips, [*recloses, None]),
    )
