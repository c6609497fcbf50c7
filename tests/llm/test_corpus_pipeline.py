from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import run_corpus_sql, make_documents, sha256
from voltloom.sources.scratch import get_scratch_root

CLEAN_TEXTS_SQL = """SELECT text FROM documents JOIN labels USING (doc_id)
WHERE quality = 1 AND n_chars > 1500 ORDER BY doc_id"""


@pytest.fixture(scope="module")
def corpus(data_root, tmp_path_factory):
    """Write the sample documents plus one for each filter to drop. Return the path and texts by id."""
    source_dir = data_root / "sf0.001"
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sentences = [
        text.split(". ")
        for text in run_corpus_sql(source_dir, CLEAN_TEXTS_SQL)["text"].to_pylist()
    ]
    first_text, second_text = (
        ". ".join(" ".join(s.split()[::-1]) for s in text) for text in sentences[:2]
    )
    # Synthetic texts: two clean ones, spam, Cyrillic text and a near duplicate.
    synthetic_texts = {
        -1: second_text,
        -2: "BUY!! " * 200,
        -3: first_text.translate(
            {n: n - ord("a") + ord("а") for n in range(ord("a"), ord("z") + 1)}
        ),
        -4: f"{first_text} The end.",
        -5: first_text,
        -6: None,
    }
    synthetic_docs = pa.table(
        {"doc_id": list(synthetic_texts), "text": list(synthetic_texts.values())}
    )
    docs = pa.concat_tables(
        [pq.read_table(source_dir / "documents.parquet"), synthetic_docs],
        promote_options="permissive",
    )
    pq.write_table(docs, corpus_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(source_dir / "labels.parquet"), corpus_dir / "labels.parquet"
    )
    benchmark_item = {"item_id": [1], "text": [" ".join(second_text.split()[100:115])]}
    pq.write_table(pa.table(benchmark_item), corpus_dir / "benchmark.parquet")
    return str(corpus_dir), dict(collect_sorted_rows(docs.select(["doc_id", "text"])))


def test_run_applies_all_filters_and_tokenizes_remaining_documents(
    spark, corpus, tmp_path
):
    corpus_dir, texts = corpus
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    scratch_dirs_before = set(scratch_root.glob("**/*-corpus"))

    result = (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "tokens"))
        .toArrow()
        .to_pylist()
    )

    assert [row["doc_id"] for row in result if row["doc_id"] < 0] == [-5]
    assert len(result) > 0.6 * len(texts)
    for row in result:
        assert row["decoded_sha256"] == sha256(texts[row["doc_id"]])
        assert row["ids_sha256"] == sha256(row["packed"])
        assert row["n_tokens"] * 4 == len(row["packed"])
    assert set(scratch_root.glob("**/*-corpus")) == scratch_dirs_before


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filters_do_not_modify_edge_case_rows_and_handle_empty_input(
    spark, corpus, name
):
    corpus_dir, texts = corpus
    stage = dict(corpus_pipeline.STAGES)[name]
    clean_text = texts[-5]
    docs = make_documents(
        spark,
        [
            (1, clean_text),
            (1, clean_text),
            (None, clean_text),
            (2, None),
            (3, "é " * 300_000),
        ],
    )

    filtered = stage(spark, docs, corpus_dir).toArrow()

    assert filtered.column_names == docs.columns
    assert (
        {row for row in collect_sorted_rows(docs) if row[0] == 1}
        <= set(collect_sorted_rows(filtered))
        <= set(collect_sorted_rows(docs))
    )
    assert stage(spark, make_documents(spark, []), corpus_dir).isEmpty()
