"""Predict the probability that a transformer trips in the next window using logistic regression."""

from datetime import timedelta

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    READING_INTERVAL,
    WINDOW_DURATION,
    to_micros,
    micros_between,
    period_start,
    shift_timestamp,
)
from voltloom.models.holdout import (
    HOLDOUT,
    get_holdout_cutoff,
    filter_completed_windows,
    latest_per_transformer,
    vectorize_features,
)
from voltloom.operators.outages import distinct_trips
from voltloom.sources.scratch import checkpointed


def build_examples(
    snapshots: DataFrame, events: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Build one example per transformer and window with a snapshot, as of the window's end.

    The `tripped` label indicates a trip in the next window. Features use only data before as_of:
    the historical trip rate, trips and load in the window, whether it ended offline, and whether
    the transformer had stopped reporting, in which case trips often go unlogged.
    """
    as_of = shift_timestamp(period_start("event_time", window), window).alias("as_of")
    snapshot_stats = snapshots.groupBy("transformer_id", as_of).agg(
        (F.count("*") / (window / READING_INTERVAL)).alias("exposure"),
        F.avg("load_pct").alias("mean_pct"),
        F.max("load_pct").alias("peak_pct"),
        F.max("event_time").alias("last_seen"),
        F.max(F.when(F.col("is_offline"), F.col("event_time"))).alias("last_offline"),
    )
    trip_counts = (
        distinct_trips(events)
        .groupBy("transformer_id", as_of)
        .agg(F.count("*").alias("trips"))
    )
    timeline = snapshot_stats.join(trip_counts, ["transformer_id", "as_of"], "full")

    def normalize_load(pct_col: str) -> Column:
        return F.least(F.greatest(pct_col, F.lit(0)), F.lit(200)) / 100

    history_window = Window.partitionBy("transformer_id").orderBy(
        F.unix_micros("as_of")
    )
    next_window = history_window.rangeBetween(to_micros(window), to_micros(window))
    # Smooth with a prior of 0.5 trips over two windows, since short histories are unreliable.
    trip_rate = (F.sum(F.zeroifnull("trips")).over(history_window) + 0.5) / (
        F.sum("exposure").over(history_window) + 2
    )
    features = [
        F.log(trip_rate),
        F.log1p(F.zeroifnull("trips")),
        normalize_load("mean_pct"),
        normalize_load("peak_pct"),
        F.col("last_offline").eqNullSafe(F.col("last_seen")),
        micros_between("last_seen", "as_of") > to_micros(2 * READING_INTERVAL),
    ]
    return (
        timeline.withColumn("tripped", F.count("trips").over(next_window) > 0)
        .withColumn(
            "features", F.array(*(feature.cast("double") for feature in features))
        )
        .where(F.col("last_seen").isNotNull())
        .select("transformer_id", "as_of", "tripped", "features")
    )


def train(examples: DataFrame) -> GeneralizedLinearRegressionModel | float:
    """Fit the model, or return the Laplace-smoothed trip rate if either class is missing."""
    count, positive_count = examples.agg(F.count("*"), F.count_if("tripped")).first()
    if positive_count in (0, count):
        return (positive_count + 1) / (count + 2)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=5 / count, tol=1e-2
    )
    return regression.fit(
        vectorize_features(examples).withColumn(
            "label", F.col("tripped").cast("double")
        )
    )


def score(
    model: GeneralizedLinearRegressionModel | float, examples: DataFrame
) -> DataFrame:
    """Add the predicted trip_probability to each example."""
    if isinstance(model, float):
        predictions = examples.withColumn("prediction", F.lit(model))
    else:
        predictions = model.transform(vectorize_features(examples))
    return predictions.drop("features").withColumnRenamed(
        "prediction", "trip_probability"
    )


def backtest(
    snapshots: DataFrame,
    events: DataFrame,
    holdout: timedelta = HOLDOUT,
    window: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Train on examples before the final `holdout` period and score all examples in it."""
    examples = checkpointed(build_examples(snapshots, events, window))
    is_holdout = F.col("as_of") >= get_holdout_cutoff(examples, "as_of", holdout)
    return score(train(examples.where(~is_holdout)), examples.where(is_holdout))


def look_ahead(
    snapshots: DataFrame, events: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Train on all known outcomes and score the window after each transformer's last completed one."""
    examples = checkpointed(
        build_examples(filter_completed_windows(snapshots, window), events, window)
    )
    model = train(
        examples.where(F.col("as_of") <= get_holdout_cutoff(examples, "as_of", window))
    )
    return score(model, latest_per_transformer(examples, "as_of")).drop("tripped")
