import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    assert_no_python_udfs,
    make_documents,
    generate_text,
    table,
)
from voltloom.llm import syncmers
from voltloom.llm.syncmers import CHARACTER_SYNCMERS, WORD_SYNCMERS, Syncmers


def hash_ngrams(spark, sequences, width, element_type):
    """Return the Spark hash of every n-gram of length `width` in each sequence."""
    ngram_lists = [
        list(zip(*(items[start:] for start in range(width)))) for items in sequences
    ]
    distinct_df = table(
        spark,
        {(ngram,) for ngrams in ngram_lists for ngram in ngrams},
        f"run array<{element_type}>",
    )
    hashes = {
        tuple(ngram): value
        for ngram, value in collect_sorted_rows(
            distinct_df.select("run", F.hash("run"))
        )
    }
    return [[hashes[ngram] for ngram in ngrams] for ngrams in ngram_lists]


@pytest.mark.parametrize(
    "kind", [WORD_SYNCMERS, CHARACTER_SYNCMERS, Syncmers("[a-z]", k=3, s=1)]
)
def test_anchors_are_closed_syncmers(spark, kind):
    texts = [
        None,
        "",
        "ab",
        "x" * kind.k,
        "a " * 50,
        "語😀é\n" * 20,
        generate_text(1, 600),
    ]
    k, s = kind.k, kind.s
    symbols = [re.findall(kind.symbol, text or "") for text in texts]
    s_mers = hash_ngrams(spark, symbols, s, "string")
    k_mers = hash_ngrams(spark, s_mers, k - s + 1, "int")

    def find_closed_syncmers(s_mer_hashes, k_mer_hashes):
        for start, k_mer_hash in enumerate(k_mer_hashes):
            window = s_mer_hashes[start : start + k - s + 1]
            if min(window) in (window[0], window[-1]):
                yield {"position": start, "hash": k_mer_hash}

    result_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", kind.anchors("text")
    )

    expected = [
        list(find_closed_syncmers(*doc_hashes)) for doc_hashes in zip(s_mers, k_mers)
    ]
    assert collect_sorted_rows(result_df) == list(enumerate(expected))
    assert (
        max(b["position"] - a["position"] for a, b in pairwise(expected[-1])) <= k - s
    )


def test_dice_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 20_000)
    other_text = generate_text(2, 20_000, "qu zor bi nu wex fa gli op")
    midpoint = len(text) // 2
    pairs = [
        (text[:900], text[:900]),
        (None, ""),
        ("short", "short"),
        ("short", "brief"),
    ]
    pairs += [
        (text[:900], other_text[:900]),
        (text, other_text[:midpoint] + text[midpoint:]),
    ]
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )

    result_df = pairs_df.select(
        "n", syncmers.dice_similarity(*map(WORD_SYNCMERS.fingerprint, "ab"))
    )

    assert [value for _, value in collect_sorted_rows(result_df)] == [
        1,
        1,
        1,
        0,
        0,
        pytest.approx(0.5, abs=0.02),
    ]
    assert_no_python_udfs(result_df)


def test_as_hex_uses_eight_digits_per_hash(spark):
    hex_df = spark.range(1).select(syncmers.as_hex(F.lit([-1, 10])))

    assert collect_sorted_rows(hex_df) == [("FFFFFFFF0000000A",)]


def test_locates_passage_regardless_of_surrounding_text(spark):
    passage = generate_text(1, 60)
    filler = generate_text(2, 200, "qu zor bi nu wex fa gli op")
    repeated_passage_text = (
        f"{filler} {passage} and again\n{passage.replace(' ', '  ')}"
    )
    rows = [
        (1, passage),
        (1, passage),
        (2, repeated_passage_text),
        (3, filler),
        (4, None),
        (None, passage),
    ]
    passages_df = table(
        spark, [("p", passage), ("q", None)], "passage_id string, text string"
    )

    matches = collect_sorted_rows(
        syncmers.locate(passages_df, make_documents(spark, rows))
    )

    assert [row[:3] for row in matches] == [("p", 1, 0), ("p", 2, 200), ("p", 2, 262)]
    assert (
        len(
            {
                (count, start - offset, end - offset)
                for *_, offset, count, start, end in matches
            }
        )
        == 1
    )
    assert syncmers.locate(passages_df, make_documents(spark, [])).isEmpty()
