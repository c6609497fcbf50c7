import random
import re
import string
from collections import Counter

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
from voltloom.llm import language_id, queries
from voltloom.llm.corpus import read_table

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ren mo li sha dun",
    "bb": "qué zor bi nñu wex ta",
    "cc": "ко ма ди ру ше",
}
EXAMPLES = [
    (generate_text(n, 30 + n, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(5)
]
FIELDS = ("found.lang", "found.score")


def make_examples(spark, rows):
    return with_conflicting_columns(table(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def profiles(spark):
    edge_cases = [(None, "aa"), ("", "aa"), ("123", "digits"), ("no language", None)]
    return language_id.fit(make_examples(spark, [*EXAMPLES, *edge_cases]))


def reference_vector(text):
    """Compute a text's vector and trigram weights directly from the definition."""

    def encode_char(character, rotations):
        bits = np.unpackbits(
            language_id.code_point_sign_bits(ord(character), language_id.DIMENSIONS)
        )
        return np.roll(1.0 - 2 * bits, 8 * rotations)

    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    trigrams = Counter(zip(normalized, normalized[1:], normalized[2:]))
    weights = np.rint(np.sqrt(list(trigrams.values())))
    return (
        weights
        @ [
            encode_char(a, 2) * encode_char(b, 1) * encode_char(c, 0)
            for a, b, c in trigrams
        ],
        weights,
    )


def test_score_matches_reference_cosine_similarity(profiles):
    encoded_examples = (
        reference_vector(text) for text, lang in EXAMPLES if lang == "bb"
    )
    prototype = sum(
        vector / np.linalg.norm(weights) for vector, weights in encoded_examples
    )
    text = generate_text(99, 25, SYLLABLES["bb"])
    vector, _ = reference_vector(text)

    prediction = profiles.compare(pa.array(["before", text, "after"]))[1].as_py()

    cosine = vector @ prototype / np.linalg.norm(vector) / np.linalg.norm(prototype)
    assert (prediction["lang"], prediction["score"]) == (
        "bb",
        pytest.approx(cosine, abs=1e-5),
    )


def test_identify_handles_edge_case_rows(spark, profiles):
    long_text = generate_text(1, 150_000, SYLLABLES["cc"])
    rows = [
        (None, "MOLI"),
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        *[(4, "quézor")] * 2,
        (5, long_text),
    ]

    result_df = make_documents(spark, rows).select(
        "doc_id", profiles.identify("text").alias("found")
    )

    assert profiles.languages == ("aa", "bb", "cc")
    assert [
        (doc_id, lang, 0 < score <= 1)
        for doc_id, lang, score in collect_sorted_rows(result_df, "doc_id", *FIELDS)
    ] == [
        *[(None, "aa", True), (1, "und", False), (2, "und", False), (3, "und", False)],
        *[(4, "bb", True), (4, "bb", True), (5, "cc", True)],
    ]


def test_filter_keeps_known_languages_even_in_short_texts_and_drops_unknown(
    spark, profiles
):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + "    ", k=3000))
    texts = ["Renmo.", generate_text(7, 3000, SYLLABLES["cc"])]
    texts += [noise, "αυτό δεν είναι γνωστό " * 9, "42", None]
    corpus_df = make_documents(spark, enumerate(texts))

    assert (
        collect_sorted_rows(language_id.filter_known_languages(corpus_df, profiles))
        == collect_sorted_rows(corpus_df)[:2]
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_profiles = language_id.fit(
        make_examples(spark, [("same text", "y"), ("same text", "x")])
    )

    assert tied_profiles.compare(pa.array(["same"]))[0]["lang"].as_py() == "x"


def test_empty_training_set_predicts_undetermined_and_keeps_all_rows(spark):
    empty_profiles = language_id.fit(make_examples(spark, []))
    corpus_df = make_documents(spark, [(1, "text")])

    assert collect_sorted_rows(
        corpus_df.select(empty_profiles.identify("text").alias("found")), *FIELDS
    ) == [("und", 0)]
    assert language_id.filter_known_languages(corpus_df, empty_profiles).count() == 1


def test_held_out_accuracy_meets_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).where("held_out")

    evaluation_df = predictions_df.join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    pairs = collect_sorted_rows(evaluation_df, "lang", "lang_pred")

    assert np.mean([expected == predicted for expected, predicted in pairs]) >= 0.98
