import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import run_corpus_sql, make_documents, generate_text, table
from voltloom.llm import jaccard_join, queries, shingles
from voltloom.llm.components import find_connected_components
from voltloom.llm.jaccard_join import near_duplicate_components, find_similar_pairs
from voltloom.llm.scratch import scratch_tables
from voltloom.llm.statements import NEAR_DUPLICATES_SQL

TOKENS = st.sets(st.integers(0, 40), min_size=1).map(sorted).map(np.array)


def shingle_set(text, size=5):
    words = [
        word.encode().lower() for word in re.findall(shingles.WORD_PATTERN, text or "")
    ]
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, percent=75):
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def generate_near_duplicates(seed, count):
    """Generate documents with random 64-bit IDs by applying small edits to earlier texts."""
    rng = random.Random(seed)
    texts = [generate_text(seed + n, 30 + 10 * n).split() for n in range(5)]
    while len(texts) < count:
        words = list(rng.choice(texts[-20:]))
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = rng.choices(
            "uvwxyz", k=rng.randint(0, 2)
        )
        texts.append(words)
    return [(rng.randrange(-(2**63), 2**63), " ".join(words)) for words in texts]


@settings(deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 20))
def test_overlap_filters_have_no_false_negatives(x, y, min_overlap):
    overlap = len(set(x) & set(y))

    assert jaccard_join.suffix_overlap_bound(x, y, 3) >= overlap
    assert jaccard_join.overlap_if_at_least(x, y, min_overlap) == (
        overlap if overlap >= min_overlap else 0
    )


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingles, "POSTINGS_AT_ONCE", 2000)
    rows = generate_near_duplicates(seed=1, count=400)
    sets = {doc_id: shingle_set(text) for doc_id, text in rows}
    labels = reference_components(sets, brute_force_similar_pairs(sets))

    result_df = near_duplicate_components(make_documents(spark, rows))

    assert 5 < len(set(labels.values())) < 300
    assert_same_rows(
        result_df, [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets]
    )


def test_pairs_and_link_counts_match_brute_force(spark):
    rows = [*generate_near_duplicates(seed=2, count=200), (1, None), (2, "")]
    sets = {doc_id: shingle_set(text, 3) for doc_id, text in rows}
    edges = brute_force_similar_pairs(sets, percent=60)
    duplicate_ids = {b for _, b, similarity in edges if similarity == 1}
    degrees = Counter(node for *endpoints, _ in edges for node in endpoints)

    result = find_similar_pairs(make_documents(spark, rows), words=3, threshold=0.6)

    assert duplicate_ids
    assert_same_rows(
        result.pairs, [edge for edge in edges if not duplicate_ids & set(edge[:2])]
    )
    assert_same_rows(
        result.link_counts(), [(doc_id, degrees[doc_id]) for doc_id in sets]
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = " ".join(f"w{n}" for n in range(300_000))
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (None, "no id")],
        *[
            (4, "Two words"),
            (5, "two\nWORDS "),
            (6, "two words more"),
            (7, "É"),
            (8, "é"),
        ],
        # Jaccard similarities of 3/4 and 4/5 meet the threshold; 3/5 does not.
        *[(9, "a b c d e f g"), (10, "a b c d e f g h"), (11, "z y a b c d e f g")],
        *[
            (12, "a b c d e f g h i"),
            (13, "lesser"),
            (13, "two words"),
            (13, "two words"),
        ],
        *[(14, long_text), (15, f"{long_text} and an end")],
    ]

    assert collect_sorted_rows(
        near_duplicate_components(make_documents(spark, rows))
    ) == [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 8),
        ],
        *[(9, 3, 9), (10, 4, 9), (11, 5, 11), (12, 5, 9), (13, 1, 4)],
        *[(14, 299_996, 14), (15, 299_999, 14)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(make_documents(spark, [])).isEmpty()


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    base = generate_text(3, 150).split()
    candidate_counts = []
    original_verified = jaccard_join._PrefixJoin.verified
    rows = [
        (n, " ".join([*base[: n % 150], f"x{n}", *base[n % 150 + 1 :]]))
        for n in range(1500)
    ]

    def verified_spy(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(join, candidates_df)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "verified", verified_spy)
    result_df = near_duplicate_components(make_documents(spark, rows))

    assert set(collect_sorted_rows(result_df, "component_id")) == {(0,)}
    assert sum(candidate_counts) < 5 * len(rows)


def test_long_chain_forms_single_component(spark):
    edges_df = table(
        spark, [*((n, n + 1) for n in range(60)), (70, 71), (71, 70)], "a long, b long"
    )

    with scratch_tables(spark) as materialize:
        actual = collect_sorted_rows(find_connected_components(edges_df, materialize))

    assert actual == [*((n, 0) for n in range(61)), (70, 70), (71, 70)]


@pytest.mark.parametrize(
    "options", [{"words": 0}, {"threshold": 0}, {"threshold": 1.1}]
)
def test_rejects_invalid_parameters(spark, options):
    with pytest.raises(ValueError):
        near_duplicate_components(make_documents(spark, []), **options)


def test_near_duplicates_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"

    result_df = queries.near_duplicates(spark, str(data_dir))

    assert_same_rows(result_df, run_corpus_sql(data_dir, NEAR_DUPLICATES_SQL))
