import random

import pytest

from tests.helpers import assert_same_rows, collect_sorted_rows, settings
from tests.llm.corpora import (
    run_corpus_sql,
    make_documents,
    table,
    with_conflicting_columns,
)
from voltloom.llm import phrase_index, queries
from voltloom.llm.decontamination import compute_contamination
from voltloom.llm.scratch import materialize
from voltloom.llm.statements import BENCHMARK_CONTAMINATION_SQL

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def make_benchmark(spark, rows):
    return with_conflicting_columns(table(spark, rows, "item_id string, text string"))


def find_occurrences(words, phrase, slack):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining = iter(
            enumerate(words[start : start + len(phrase) + slack], start + 1)
        )
        ends = [
            next((end for end, word in remaining if word == term), None)
            for term in phrase
        ]
        if ends[-1]:
            yield start, ends[-1], ends[-1] - start - len(phrase)


@pytest.mark.parametrize("slack", [0, 2])
def test_index_search_matches_brute_force_scan(spark, tmp_path, slack):
    rng = random.Random(slack)
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 0.3], k=rng.randint(0, 60)) for _ in range(60)
    ]
    weights = [8, 4, 2, 1, 1, 0.2]
    phrases = [rng.choices("abcdef", weights, k=rng.randint(1, 6)) for _ in range(50)]
    corpus = make_documents(spark, enumerate(map(" ".join, texts)))
    index = materialize(
        phrase_index.build_index(corpus, segment_bytes=400), str(tmp_path / "index")
    )
    phrases_df = table(
        spark, enumerate([*phrases, [], None]), "item_id int, terms array<string>"
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        actual = collect_sorted_rows(phrase_index.search(index, phrases_df, slack))

    assert actual == [
        (item_id, doc_id, *occurrence)
        for item_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for occurrence in find_occurrences(words, phrase, slack)
    ]


def test_hits_are_counted_once_for_edge_case_rows(spark):
    items = [
        ("long", BENCHMARK_TEXT),
        ("long", BENCHMARK_TEXT),
        ("short", "Twelve, Monkeys!"),
        (None, "nameless item"),
    ]
    items += [("blank", "?!"), ("null", None)]
    rows = [
        *[
            (1, None),
            (2, ""),
            (None, BENCHMARK_TEXT),
            (3, f"So: {BENCHMARK_TEXT.upper()}_monkeys too"),
        ],
        *[
            (4, "one two three four five six seven eight nine"),
            (5, "ten eleven twelve"),
        ],
        *[(6, "a nameless item"), (6, "a nameless item"), (6, "a lesser text")],
        (7, "twelve " * 500_000 + "monkeys"),
    ]

    actual = compute_contamination(
        make_documents(spark, rows).coalesce(1), make_benchmark(spark, items)
    )

    assert collect_sorted_rows(
        actual, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (1, 0, 0, [], False),
        (2, 0, 0, [], False),
        (3, 15, 13, ["long", "short"], True),
        (4, 9, 0, [], False),
        (5, 3, 0, [], False),
        (6, 3, 2, [], True),
        (7, 500_001, 2, ["short"], True),
    ]


def test_slack_matches_phrase_with_inserted_word(spark):
    corpus = make_documents(
        spark, [(1, "x one two ahem three four y"), (2, "one two x y three four")]
    )

    actual = compute_contamination(
        corpus, make_benchmark(spark, [("q", BENCHMARK_TEXT)]), window=4, slack=1
    )

    assert collect_sorted_rows(actual, "doc_id", "n_hit", "spans") == [
        (1, 5, [{"start": 1, "end": 6}]),
        (2, 0, []),
    ]


@pytest.mark.parametrize(
    ("rows", "items", "expected"),
    [([], [("q", BENCHMARK_TEXT)], []), ([(1, BENCHMARK_TEXT)], [], [(1, False)])],
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items, expected):
    actual = compute_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )

    assert collect_sorted_rows(actual, "doc_id", "contaminated") == expected


def test_contamination_query_matches_reference_sql(spark, data_root):
    corpus_dir = data_root / "sf0.01"

    actual = queries.benchmark_contamination(spark, str(corpus_dir))

    assert_same_rows(actual, run_corpus_sql(corpus_dir, BENCHMARK_CONTAMINATION_SQL))
    assert not actual.where("contaminated").isEmpty()
