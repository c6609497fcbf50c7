import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import helpers
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    run_corpus_sql,
    make_documents,
    generate_text,
    sha256,
    table,
)
from voltloom.llm import byte_bpe, queries
from voltloom.llm.bpe_words import SPLIT_PATTERN, apply_bpe_merges, pre_tokenize

EDGE_CASE_TEXTS = st.text("'' strevmldA1²!. \n\t\r\x1c\x85\xa0\u3000é\u0301語😀\0")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(queries.get_tokenizer_path(queries.BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXTS))
def test_pre_tokenize_matches_split_pattern(texts):
    words, offsets = pre_tokenize(pa.array(texts, pa.string()))

    actual = [
        words[start:stop].cast(pa.string()).to_pylist()
        for start, stop in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(deadline=None, database=None, max_examples=400)
@given(text=EDGE_CASE_TEXTS | st.text("aab ", max_size=300))
def test_bpe_merges_match_tiktoken(ranks, library, text):
    words = pre_tokenize(pa.array([text]))[0].to_pylist()

    assert [
        i for word in words for i in apply_bpe_merges(word, ranks)
    ] == library.encode_ordinary(text)


@pytest.mark.parametrize("frequent_words", [0, 50])
def test_token_ids_do_not_depend_on_frequent_word_limit(
    spark, ranks, library, frequent_words
):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|> isn't special",
        "語" * 30_000,
        generate_text(1, 60_000),
    ]
    texts += [generate_text(seed, 40) for seed in range(20)]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, "<")]

    actual = byte_bpe.encode(
        make_documents(spark, rows), ranks, frequent_words=frequent_words
    )

    expected_ids = [library.encode_ordinary(text or "") for text in texts]
    assert collect_sorted_rows(actual) == [
        (doc_id, ids, pack_ids(ids)) for doc_id, ids in enumerate(expected_ids)
    ]


def test_decode_preserves_rows_and_columns_across_batches(spark, ranks, library):
    text = "Grüße, 世界! " * 20
    ids = library.encode_ordinary(text)
    rows = [
        (1, ids),
        (1, ids),
        (None, ids[:1]),
        (2, []),
        (3, None),
        (4, [ranks[b"a"], -1, None]),
    ]
    encoded = table(
        spark, [(*row, "kept") for row in rows], "id int, ids array<int>, bytes string"
    )

    with helpers.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_rows(
            byte_bpe.decode(encoded.coalesce(1), ranks), "id", "bytes", "decoded"
        )

    assert actual == [
        (None, "kept", library.decode_bytes(ids[:1])),
        *[(1, "kept", text.encode())] * 2,
        (2, "kept", b""),
        (3, "kept", b""),
        (4, "kept", "a\ufffd\ufffd".encode()),
    ]


def test_round_trip_uses_one_python_worker_per_task(spark, ranks):
    text = generate_text(1, 40)

    with helpers.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        actual = byte_bpe.round_trip(make_documents(spark, [(1, text)]), ranks)
        stages = regex.split(r"\bExchange", helpers.get_physical_plan(actual))

    assert (
        max(len(regex.findall("MapInArrow|EvalPython", stage)) for stage in stages) == 1
    )
    assert collect_sorted_rows(actual, "doc_id", "decoded_sha256") == [
        (1, sha256(text))
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert byte_bpe.round_trip(make_documents(spark, []), ranks).isEmpty()


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.encode(make_documents(spark, []), {b"a": 0})


def test_round_trip_query_matches_tiktoken(spark, data_root, library):
    corpus_dir = data_root / "sf0.01"
    texts = collect_sorted_rows(
        run_corpus_sql(corpus_dir, "SELECT doc_id, text FROM documents")
    )
    encoded = [(doc_id, text, library.encode_ordinary(text)) for doc_id, text in texts]

    assert_same_rows(
        queries.bpe_round_trip(spark, str(corpus_dir)),
        [
            (doc_id, len(ids), sha256(pack_ids(ids)), sha256(text))
            for doc_id, text, ids in encoded
        ],
    )
