"""Rank meter-days for inspection by their deviation from each meter's baseline.

A meter's expected power is its baseline, scaled by how far the other meters on its transformer
deviate from theirs. A shared increase, such as on a hot evening, is therefore not flagged, while a
single meter dropping by half is. Baselines and spreads use medians, which are robust to faults.

Long-term tampering is absorbed into the baseline, but the transformer still supplies the power.
Unmetered load is therefore attributed to meters running below their high-usage level. Conversely,
when the meters sum to the transformer's load, an unusual day is treated as real consumption.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    HOUR,
    READING_INTERVAL,
    WINDOW_DURATION,
    to_micros,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from voltloom.operators.joins import lookup
from voltloom.operators.series import with_running_total
from voltloom.sources.scratch import checkpointed

# Smoothing term added to both sides of a power ratio to avoid extreme ratios for idle meters.
_IDLE_KW = 0.05
# Prior for the spread of a meter's daily log ratio, and the prior's weight in days.
_PRIOR_SPREAD, _PRIOR_DAYS = 0.2, 5
# Quantile of a meter's per-window mean power that defines its high-usage level.
_BUSY_QUANTILE = 0.75
# A day with this many readings has twice the variance of a complete day.
_SPARSE_DAY_READINGS = 15
# Typical deviation between a healthy meter's energy register and its power, as a log ratio.
_REGISTER_SPREAD = 0.05
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Sub-window length for detecting frozen meters: energized, but reporting constant values.
_MIN_FROZEN_DURATION = WINDOW_DURATION / 5
# Score for one frozen or backward-flow reading; scales with the square root of the count.
_FAULT_SCORE = 1.5
_FAULTS = ("frozen", "backward_flow")


def meter_anomaly_scores(readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Score and rank every energized meter-day; rank 1 has the highest inspection priority.

    anomaly_score is the maximum of five signals, in robust standard deviations: deviation from
    expected power, unmetered load, mismatch between energy register and power, frozen values and
    backward flow. `finding` names the strongest signal. Tied scores share a rank.

    unmetered_kw is an upper bound on the transformer's unmetered load attributable to the meter, or
    0 without snapshots. It is not additive, as the same load can be attributed to several meters.
    """
    meter_days = checkpointed(
        _aggregate_meter_days(_get_energized_windows(readings, snapshots))
    )
    usage_log_ratio = _log_ratio("mean_power_kw", "expected_power_kw")
    observed_spread = _MAD_TO_SIGMA * F.percentile_approx(F.abs(usage_log_ratio), 0.5)
    spread = (observed_spread * F.count("*") + _PRIOR_SPREAD * _PRIOR_DAYS) / (
        F.count("*") + _PRIOR_DAYS
    )
    spreads = meter_days.groupBy("meter_id").agg(spread.alias("spread"))

    sparsity_factor = F.sqrt(1 + _SPARSE_DAY_READINGS / F.col("reading_count"))
    usage_score = _log_ratio("mean_power_kw", "plausible_kw") / (
        F.col("spread") * sparsity_factor
    )
    unmetered_log_ratio = _log_ratio(
        F.col("mean_power_kw") + F.col("unmetered_kw"), "mean_power_kw"
    )
    signals = {
        "below_expected": -usage_score,
        "above_expected": usage_score,
        "unmetered_load": unmetered_log_ratio / (_PRIOR_SPREAD * sparsity_factor),
        "register_mismatch": F.abs(_log_ratio("register_kw", "mean_power_kw"))
        / _REGISTER_SPREAD,
        **{fault: _FAULT_SCORE * F.sqrt(fault) for fault in _FAULTS},
    }
    top_signal = F.greatest(
        *(
            F.struct(score.alias("score"), F.lit(name).alias("name"))
            for name, score in signals.items()
        )
    )
    scored = meter_days.join(spreads, "meter_id").select(
        "meter_id",
        "date",
        "reading_count",
        "mean_power_kw",
        "expected_power_kw",
        "unmetered_kw",
        F.round(top_signal["score"], 3).alias("anomaly_score"),
        top_signal["name"].alias("finding"),
    )
    return _with_inspection_rank(checkpointed(scored))


def _get_energized_windows(readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute mean power per meter and window, excluding zero readings caused by outages.

    A zero-voltage reading is kept only if snapshots show the transformer online for the whole window.
    """
    window_start = period_start("event_time", WINDOW_DURATION).alias("window_start")
    supply = snapshots.groupBy("transformer_id", window_start).agg(
        F.bool_and(~F.col("is_offline")).alias("was_up"),
        F.avg(F.when(~F.col("is_offline"), F.col("load_kw"))).alias("supplied_kw"),
    )
    register_kw = F.coalesce(
        F.col("energy_kwh_interval") * (HOUR / READING_INTERVAL), "power_kw"
    )
    is_zero_voltage = F.col("voltage_v").eqNullSafe(0).alias("is_dead")
    subwindow = period_index("event_time", _MIN_FROZEN_DURATION).alias("part")
    is_frozen = (
        (F.min("voltage_v") > 0)
        & (F.min("voltage_v") == F.max("voltage_v"))
        & (F.min("power_kw") == F.max("power_kw"))
        & (
            micros_between(F.min("event_time"), F.max("event_time"))
            >= to_micros(_MIN_FROZEN_DURATION / 2)
        )
    )
    return (
        readings.where(F.col("power_kw").isNotNull())
        .groupBy("transformer_id", window_start, subwindow, "meter_id", is_zero_voltage)
        .agg(
            F.count("*").alias("n"),
            F.sum("power_kw").alias("kw"),
            F.sum(register_kw).alias("read"),
            F.when(is_frozen, F.count("*")).otherwise(0).alias("frozen"),
            F.count_if(F.col("power_kw") < 0).alias("backward_flow"),
        )
        .join(supply, ["transformer_id", "window_start"], "left")
        .where("NOT is_dead OR was_up")
        .groupBy("transformer_id", "window_start", "meter_id")
        .agg(
            F.sum("n").alias("reading_count"),
            (F.sum("kw") / F.sum("n")).alias("mean_power_kw"),
            (F.sum("read") / F.sum("n")).alias("register_kw"),
            F.max("supplied_kw").alias("supplied_kw"),
            *(F.sum(fault).alias(fault) for fault in _FAULTS),
        )
    )


def _aggregate_meter_days(windows: DataFrame) -> DataFrame:
    """Compute observed, expected, register and unmetered mean power per meter and UTC day.

    plausible_kw is the reference for scoring observed power. Any value between the baseline and the
    expected power is normal, since peers can explain a change but a meter need not follow them.
    A meter's error is also capped at its transformer's load imbalance.
    """
    windows = checkpointed(windows)
    baselines = windows.groupBy("meter_id").agg(
        F.greatest(F.percentile_approx("mean_power_kw", 0.5), F.lit(0)).alias(
            "usual_kw"
        ),
        F.percentile_approx("mean_power_kw", _BUSY_QUANTILE).alias("busy_kw"),
    )
    # Clip each peer's shift and average in one zero-shift pseudo-observation, so that a faulty
    # meter cannot cause false positives for its peers.
    shift = _clip(_log_ratio("mean_power_kw", "usual_kw"), F.lit(-1), F.lit(1))
    peer_window = Window.partitionBy("transformer_id", "window_start")
    peer_shift = (F.sum(shift).over(peer_window) - shift) / F.count("*").over(
        peer_window
    )
    power = F.col("mean_power_kw")
    expected = F.col("usual_kw") * F.exp(peer_shift)
    shortfall = F.col("busy_kw") * F.exp(peer_shift) - power
    imbalance = F.col("supplied_kw") - F.sum(power).over(peer_window)
    clipped_power = _clip(
        power, F.least("usual_kw", expected), F.greatest("usual_kw", expected)
    )
    estimates = {
        "expected_power_kw": expected,
        "plausible_kw": _clip(
            clipped_power, power - F.abs(imbalance), power + F.abs(imbalance)
        ),
        "unmetered_kw": F.greatest(
            F.least(shortfall, F.zeroifnull(imbalance)), F.lit(0)
        ),
    }
    weight = F.col("reading_count")
    mean_cols = ("mean_power_kw", "register_kw", *estimates)
    return (
        lookup(windows, baselines, ["meter_id"])
        .withColumns(estimates)
        .groupBy("meter_id", utc_date("window_start").alias("date"))
        .agg(
            F.sum(weight).alias("reading_count"),
            *(
                (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
                for name in mean_cols
            ),
            *(F.sum(fault).alias(fault) for fault in _FAULTS),
        )
    )


def _with_inspection_rank(scored: DataFrame) -> DataFrame:
    """Add inspection_rank, computed from a score histogram to avoid a global sort."""
    histogram = (
        scored.groupBy("anomaly_score")
        .count()
        .withColumn("order", -F.col("anomaly_score"))
    )
    ranks = with_running_total(
        histogram, [], ["order"], F.col("count"), [F.floor("order")]
    )
    ranks = ranks.selectExpr(
        "anomaly_score", "running_total - count + 1 AS inspection_rank"
    )
    return lookup(scored, ranks, ["anomaly_score"])


def _clip(value: Column, low: Column, high: Column) -> Column:
    """Clip `value` to [low, high], ignoring null bounds."""
    return F.least(F.greatest(value, low), high)


def _log_ratio(power: Column | str, baseline: str) -> Column:
    numerator, denominator = (
        F.greatest(kw, F.lit(0)) + _IDLE_KW for kw in (power, baseline)
    )
    return F.log(numerator / denominator)
