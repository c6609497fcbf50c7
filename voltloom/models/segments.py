"""Segment consumers with k-means on each meter's mean power, peak-to-average ratio and power factor."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.functions.exact import to_fixed_point
from voltloom.models.holdout import vectorize_features
from voltloom.operators.readings import USABLE_POWER_FACTOR
from voltloom.sources.scratch import checkpointed

FEATURES = ("mean_power_kw", "peak_ratio", "mean_power_factor")

_MAX_FIT_ATTEMPTS = 5


def meter_profiles(readings: DataFrame) -> DataFrame:
    """Compute `FEATURES` per meter from readings with positive power and a usable power factor."""
    power = to_fixed_point("power_kw")
    return (
        readings.where(F.col("power_kw") > 0)
        .where(USABLE_POWER_FACTOR)
        .groupBy("meter_id")
        .agg(
            power.mean().alias("mean_power_kw"),
            (F.max(power.units) * F.count("*") / F.sum(power.units)).alias(
                "peak_ratio"
            ),
            to_fixed_point("power_factor").mean().alias("mean_power_factor"),
        )
    )


def meter_segments(readings: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each meter's profile and segment, with segments numbered by ascending mean load.

    Features are standardized to give them equal weight. If an initialization leaves a cluster empty
    while the training cost is nonzero, the fit is retried with a different seed.
    """
    profiles = checkpointed(meter_profiles(readings))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    scaled_profiles = _standardize_features(profiles)
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments, seed=attempt, initSteps=2 + attempt, maxIter=100, tol=0.01
        )
        model = kmeans.fit(scaled_profiles)
        if all(model.summary.clusterSizes) or model.summary.trainingCost < 1e-9:
            break
    centroid_loads = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_load = sorted(
        range(len(centroid_loads)), key=centroid_loads.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_load), F.col("prediction")) - 1
    return model.transform(scaled_profiles).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )


def _standardize_features(profiles: DataFrame) -> DataFrame:
    moments = profiles.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    )
    z_scores = [
        (F.col(name) - mean) / stddev if stddev > 0 else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments.first())
    ]
    return vectorize_features(profiles.withColumn("features", F.array(*z_scores)))
