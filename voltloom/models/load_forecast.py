"""Forecast each transformer's mean load in the next window.

A single fleet-wide linear model predicts the change from the previous window, normalized by each
transformer's load scale. It therefore also applies to transformers not seen during training.
"""

from datetime import timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    MINUTE,
    WINDOW_DURATION,
    to_micros,
    micros_between,
    period_start,
    shift_timestamp,
)
from voltloom.functions.exact import to_fixed_point
from voltloom.models.holdout import (
    HOLDOUT,
    get_holdout_cutoff,
    filter_completed_windows,
    latest_per_transformer,
    vectorize_features,
)
from voltloom.sources.scratch import checkpointed

# Automatic reclosing completes within this time, so longer outages tend to persist.
_LONG_OUTAGE = 2 * MINUTE
# Residual floor, as a fraction of the load scale; smaller errors get no extra weight in a refit.
_SMALL_ERROR = 0.01


def window_features(
    snapshots: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute each window's mean load_kw, load scale (size_kw) and features as of its end."""
    window_start = period_start("event_time", window)
    age = to_micros(window) - micros_between(window_start, "event_time")
    online_load = F.when(~F.col("is_offline"), F.col("load_kw"))

    def exp_weighted_mean(time_constant: timedelta) -> Column:
        weight = F.when(online_load.isNotNull(), F.exp(-age / to_micros(time_constant)))
        return F.try_divide(F.sum(weight * online_load), F.sum(weight))

    last_online_age = F.coalesce(
        F.min(F.when(~F.col("is_offline"), age)), F.lit(to_micros(window))
    )
    windows = snapshots.groupBy(
        "transformer_id", window_start.alias("window_start")
    ).agg(
        to_fixed_point("load_kw").rounded_mean(2).alias("load_kw"),
        F.avg(online_load).alias("online_kw"),
        exp_weighted_mean(window / 20).alias("latest_kw"),
        exp_weighted_mean(window / 4).alias("recent_kw"),
        (last_online_age - F.min(age)).alias("down_for"),
    )
    load = F.col("load_kw")
    history_window = Window.partitionBy("transformer_id").orderBy("window_start")
    baseline_load = F.coalesce(F.avg("online_kw").over(history_window), load)
    recent_load = F.coalesce("recent_kw", load)
    features = [
        load,
        baseline_load - load,
        recent_load - load,
        F.coalesce("online_kw", load) - load,
        F.coalesce("latest_kw", load) - load,
        F.when(F.col("down_for") > 0, recent_load).otherwise(0),
        F.when(F.col("down_for") > to_micros(_LONG_OUTAGE), recent_load).otherwise(0),
    ]
    scale = F.abs(baseline_load) + F.abs(load) + 1
    return windows.select(
        "transformer_id",
        "window_start",
        "load_kw",
        scale.alias("size_kw"),
        F.array(*(feature / scale for feature in features)).alias("features"),
    )


def build_examples(
    windows: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Build a next-window example from each window with a non-null load.

    actual_kw is null if the next window was not observed.
    """
    window_spec = Window.partitionBy("transformer_id").orderBy("window_start")
    target_start = shift_timestamp("window_start", window)
    has_next_window = F.lead("window_start").over(window_spec) == target_start
    return windows.select(
        "transformer_id",
        target_start.alias("window_start"),
        F.when(has_next_window, F.lead("load_kw").over(window_spec)).alias("actual_kw"),
        F.col("load_kw").alias("previous_kw"),
        "size_kw",
        "features",
    ).where(F.col("previous_kw").isNotNull())


def train(examples: DataFrame, refits: int = 2) -> LinearRegressionModel | None:
    """Minimize absolute error using iteratively reweighted least squares.

    Each fit is a single pass over the examples. Reweighting limits the influence of outages and
    spikes, and the ridge penalty shrinks as the training set grows. Returns None for empty input.
    """
    count = examples.count()
    if count == 0:
        return None
    scaled_change = (F.col("actual_kw") - F.col("previous_kw")) / F.col("size_kw")
    labelled = vectorize_features(examples).withColumn("label", scaled_change)
    regression = LinearRegression(
        solver="normal", weightCol="weight", regParam=0.01 / count
    )
    model = regression.fit(
        labelled.withColumn("weight", 1 / F.greatest(F.abs(scaled_change), F.lit(1)))
    )
    for _ in range(refits):
        error = F.greatest(
            F.abs(scaled_change - F.col("prediction")), F.lit(_SMALL_ERROR)
        )
        reweighted = model.transform(labelled).withColumn("weight", 1 / error)
        model = regression.fit(reweighted.drop("prediction"))
    return model


def forecast(model: LinearRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Add forecast_kw, falling back to the previous window's load if `model` is None."""
    if model is None:
        predictions = examples.withColumn("prediction", F.lit(0.0))
    else:
        predictions = model.transform(vectorize_features(examples))
    forecast_kw = F.col("previous_kw") + F.col("prediction") * F.col("size_kw")
    return predictions.withColumn("forecast_kw", forecast_kw).drop(
        "size_kw", "features", "prediction"
    )


def backtest(
    snapshots: DataFrame,
    holdout: timedelta = HOLDOUT,
    window: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Train on data before the final `holdout` period and forecast each observed window in it."""
    windows = checkpointed(window_features(snapshots, window))
    is_holdout = F.col("window_start") >= get_holdout_cutoff(
        windows, "window_start", holdout
    )
    examples = checkpointed(
        build_examples(windows, window).where(F.col("actual_kw").isNotNull())
    )
    return forecast(train(examples.where(~is_holdout)), examples.where(is_holdout))


def predict_next_window(
    snapshots: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Train on all completed windows and forecast each transformer's next window.

    The forecast window follows the transformer's last completed window with a non-null load.
    """
    windows = window_features(filter_completed_windows(snapshots, window), window)
    examples = checkpointed(build_examples(windows, window))
    model = train(examples.where(F.col("actual_kw").isNotNull()))
    return forecast(model, latest_per_transformer(examples, "window_start")).drop(
        "actual_kw"
    )
