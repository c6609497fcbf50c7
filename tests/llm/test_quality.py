import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from voltloom.llm import arrays, quality, queries, text_statistics
from voltloom.llm.corpus import read_table


def generate_low_quality_text(seed):
    """Generate synthetic spam: one repeated word, or uppercase words with exclamation marks."""
    words = generate_text(seed, 30 + seed % 90).split()
    return " ".join(
        [words[0]] * len(words) if seed % 2 else (f"{w.upper()}!!" for w in words)
    )


def make_labels(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id long, quality int"))


TEXTS = [
    generate_text(n, 20 + n) if n % 3 else generate_low_quality_text(n)
    for n in range(90)
]
TARGETS = [int(n % 3 > 0) for n in range(90)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 0), (0, None), (1, 1), (2, 7), (999, 0)]
    corpus_df = make_documents(spark, [*enumerate(TEXTS), (None, "no id"), (500, None)])
    return quality.fit(
        quality.compute_document_statistics(corpus_df),
        make_labels(spark, [*enumerate(TARGETS), *edge_case_labels]),
    )


def test_text_statistics_match_expected_values():
    stats, empty_text_stats = text_statistics.measure(
        pa.array(["Go go GO 42!\nGo go GO 42!", ""])
    )

    shares = dict(zip(text_statistics.STATISTIC_NAMES, stats**2))
    assert shares["capital_share"] == pytest.approx(6 / 25)
    assert shares["outcry_share"] == pytest.approx(2 / 25)
    assert shares["repeated_word_share"] == pytest.approx(6 / 8)
    assert shares["commonest_word_share"] == pytest.approx(5 / 8)
    assert shares["stuttered_word_share"] == pytest.approx(4 / 8)
    assert shares["repeated_line_share"] == pytest.approx(1 / 2)
    assert not empty_text_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    feature_map = quality.FourierFeatures.draw(
        np.zeros(3), np.full(3, 2.0), 20_000, seed=0
    )

    features = feature_map(arrays.matrix_to_vectors(points))[:, :-1]

    kernel = np.exp(-(((points[:, None] - points) / 2) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_violators_by_weight():
    fitted = quality.fit_isotonic(
        np.array([0.1, 0.6, 0.5, 0.0, 0.9]), np.array([1, 1, 2, 1, 1])
    )

    assert fitted == pytest.approx([0.1, 0.4, 0.4, 0.4, 0.9])


def test_distributed_fit_matches_local_ridge_regression(model):
    features = model.features(
        arrays.matrix_to_vectors(text_statistics.measure(pa.array(TEXTS)))
    )
    regularized_gram = features.T @ features + quality.RIDGE_PENALTY * np.eye(
        features.shape[1]
    )

    assert model.weights == pytest.approx(
        np.linalg.solve(regularized_gram, features.T @ TARGETS), abs=1e-8
    )
    assert (np.diff(model.probabilities) >= 0).all()


def test_score_returns_probabilities_for_edge_case_rows(spark, model):
    rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, "語"),
        (3, "語"),
        (4, generate_text(4, 200_000)),
    ]

    actual = collect_sorted_rows(
        make_documents(spark, rows).select("doc_id", model.score("text"))
    )

    assert [doc_id for doc_id, score in actual if 0 <= score <= 1] == [
        None,
        1,
        2,
        3,
        3,
        4,
    ]
    assert actual[1][1] == actual[2][1] and actual[3] == actual[4]


def test_filter_keeps_unseen_high_quality_text_and_preserves_columns(spark, model):
    corpus_df = make_documents(
        spark,
        [
            (1, generate_text(200, 70)),
            (2, generate_low_quality_text(201)),
            (3, generate_low_quality_text(202)),
        ],
    )

    assert (
        collect_sorted_rows(quality.filter_by_quality(corpus_df, model))
        == collect_sorted_rows(corpus_df)[:1]
    )


def test_score_defaults_to_half_with_empty_training_set(spark):
    untrained_model = quality.fit(
        quality.compute_document_statistics(make_documents(spark, [])),
        make_labels(spark, []),
    )

    assert collect_sorted_rows(
        make_documents(spark, [(1, "text")]).select(untrained_model.score("text"))
    ) == [(0.5,)]


def test_held_out_recall_and_brier_score_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores_df = queries.quality_scores(spark, data_dir).where("held_out")

    evaluation_df = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    y_true, y_pred, y_score = np.array(
        collect_sorted_rows(evaluation_df, "quality", "predicted", "score")
    ).T

    assert min((y_pred == y_true)[y_true == label].mean() for label in (0, 1)) >= 0.9
    assert np.mean((y_score - y_true) ** 2) < 0.02
