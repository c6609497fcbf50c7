"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, so the model is
linear and its normal equations have a fixed size. They are accumulated per partition over all
labelled documents. Isotonic regression then maps ridge scores to the observed fraction of good
documents. It is fitted on leave-one-out scores, so no separate calibration set is needed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.llm import arrays
from voltloom.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from voltloom.llm.vectors import sum_vectors_by_row
from voltloom.sources.scratch import checkpointed

NUM_FEATURES = 384
RIDGE_PENALTY = 0.01
# The kernel's length scale, in standard deviations of the statistics.
BANDWIDTH = 6.0
QUALITY_THRESHOLD = 0.5

_CALIBRATION_STEP = 0.002
# Prevents a statistic that is nearly constant in training from dominating at inference time.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel, plus a bias term."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for the kernel `exp(-|(x - y) / scale|^2 / 2)`."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(centre), num_features)) / scale[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, vectors: pa.Array) -> np.ndarray:
        centred = arrays.vectors_to_matrix(vectors, len(self.centre)) - self.centre
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            centred @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a piecewise linear calibration curve (`knots`, `probabilities`)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is of good quality. Null is scored as empty text."""
        return self.score_statistics(compute_text_statistics(text))

    def score_statistics(self, statistics: Column | str) -> Column:
        """Like `score`, but takes the precomputed output of `compute_text_statistics`."""

        @F.arrow_udf("double")
        def quality_score(vectors: pa.Array) -> pa.Array:
            raw_scores = self.features(vectors) @ self.weights
            return pa.array(
                np.interp(raw_scores, self.knots, self.probabilities).round(9)
            )

        return quality_score(statistics)


def filter_by_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return rows scoring at least `QUALITY_THRESHOLD`, unchanged. Each is scored independently."""
    return documents.where(model.score("text") >= QUALITY_THRESHOLD)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return (doc_id, statistics) for every input row, including null and duplicate ids."""
    return documents.select(
        "doc_id", compute_text_statistics("text").alias("statistics")
    )


def fit(
    document_stats: DataFrame,
    labels: DataFrame,
    *,
    features: int = NUM_FEATURES,
    bandwidth: float = BANDWIDTH,
    ridge: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the output of `compute_document_statistics` and `labels` (doc_id, quality).

    Null ids and labels other than 0 or 1 are ignored. Multiple labels for a document are averaged,
    and duplicate documents count as separate examples. With no examples, every score is 0.5.
    """
    targets = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    examples = checkpointed(
        document_stats.join(targets, "doc_id").select("statistics", "target")
    )
    examples = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)

    mean, stddev = _compute_moments(examples)
    feature_map = FourierFeatures.draw(mean, stddev * bandwidth, features, seed)
    equations = _build_normal_equations(examples, feature_map)
    gram_inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(len(equations)))
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        *_fit_calibration(examples, feature_map, weights, gram_inverse),
    )


def fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to `values` with the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        total, count = value * weight, 1
        while pools and pools[-1][0] * weight > total * pools[-1][1]:
            total, weight, count = map(sum, zip(pools.pop(), (total, weight, count)))
        pools.append((total, weight, count))
    return np.concatenate(
        [np.full(count, total / weight) for total, weight, count in pools]
    )


def _compute_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [F.col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    moments = (
        F.array(*(F.zeroifnull(agg(c)) for c in columns))
        for agg in (F.avg, F.stddev_pop)
    )
    mean, stddev = examples.agg(*moments).first()
    return np.array(mean), np.maximum(stddev, _MIN_STDDEV)


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for features Z and targets y."""
    size = len(feature_map.phases) + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            features = feature_map(batch["statistics"])
            total += features.T @ np.column_stack(
                [features, batch["target"].to_numpy()]
            )
        yield pa.record_batch(
            {"row": np.arange(size), "vector": arrays.matrix_to_vectors(total)}
        )

    partial_sums = examples.mapInArrow(sum_partition, "row long, vector array<double>")
    return sum_vectors_by_row(partial_sums, size, size + 1)


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve to a fine-grained histogram of leave-one-out scores."""

    @F.arrow_udf("double")
    def leave_one_out_score(vectors: pa.Array, targets: pa.Array) -> pa.Array:
        features = feature_map(vectors)
        leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
        raw_scores = (features @ weights - leverage * targets.to_numpy()) / (
            1 - leverage
        )
        return pa.array(np.clip(raw_scores, -1, 2))

    knot = (
        F.round(leave_one_out_score("statistics", "target") / _CALIBRATION_STEP)
        * _CALIBRATION_STEP
    )
    bins = (
        examples.withColumn("knot", knot)
        .groupBy("knot")
        .agg(F.avg("target"), F.count("*"))
    )
    knots, positive_rates, counts = np.array(sorted(bins.collect()) or [(0, 0.5, 1)]).T
    return knots, fit_isotonic(positive_rates, counts)
