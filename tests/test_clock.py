from datetime import date

from pyspark.sql import functions as F

from tests.grids import at
from tests.helpers import collect_sorted_rows
from voltloom.functions import clock


def evaluate(spark, *columns):
    (row,) = collect_sorted_rows(spark.range(1).select(*columns))
    return row


def test_periods_round_down_before_unix_epoch(spark):
    timestamp = F.lit(at("1969-12-31 23:59:59.999999"))

    assert evaluate(
        spark,
        clock.period_start(timestamp, clock.WINDOW_DURATION),
        clock.utc_date(timestamp),
    ) == (
        at("1969-12-31 23:45:00"),
        date(1969, 12, 31),
    )


def test_period_includes_start_and_excludes_end(spark):
    timestamps = [at("2026-03-31 23:59:59.999999"), at("2026-04-01 00:00:00")]

    assert evaluate(
        spark, *(clock.utc_date(F.lit(timestamp)) for timestamp in timestamps)
    ) == (
        date(2026, 3, 31),
        date(2026, 4, 1),
    )


def test_day_shift_is_24_hours_across_session_dst_transition(spark):
    shifted = clock.shift_timestamp(F.lit(at("2026-04-04 06:00:00")), clock.DAY)

    assert evaluate(spark, shifted) == (at("2026-04-05 06:00:00"),)


def test_duration_truncates_both_timestamps_to_seconds(spark):
    minutes = clock.whole_second_minutes(F.lit(at(30.9)), F.lit(at(90.1)))

    assert evaluate(spark, minutes.to_double()) == (1.0,)
