"""Test that the corpus pipeline buffers little text off-heap, regardless of input split size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpora import make_documents, generate_text, table
from voltloom.llm import arrays, phrase_index, shingles

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    doc_rows = [(seed, generate_text(seed, 40), "xx") for seed in range(9)]
    tables = {
        "documents": table(spark, doc_rows, "doc_id long, text string, lang string"),
        "labels": table(
            spark, [(seed, 1) for seed in range(9)], "doc_id long, quality int"
        ),
        "benchmark": table(
            spark, [(1, generate_text(99, 12))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_result_uses_small_arrow_batches(spark, folder, name):
    session = spark.newSession()
    result = dict(corpus_pipeline.STAGES)[name](
        session, make_documents(session, []), folder
    )
    texts = result.sparkSession.range(0, 200, 1, 1).select(F.rpad("id", 50_000, "a"))

    batch_sizes = texts.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )

    assert max(collect_sorted_rows(batch_sizes))[0] < 2 * 2**20
    assert session.conf.get(VECTORED_IO_KEY) == "false"


def test_run_respects_caller_settings_and_restores_session_config(
    spark, folder, monkeypatch
):
    session = spark.newSession()
    observed_settings = []
    session.conf.set(VECTORED_IO_KEY, "true")

    def record_settings(spark, docs, sf_dir):
        observed_settings.extend(
            map(spark.conf.get, (ARROW_BATCH_BYTES_KEY, VECTORED_IO_KEY))
        )
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", record_settings)])
    corpus_pipeline.run(session, folder)

    assert observed_settings == [str(2**20), "true"]
    assert ARROW_BATCH_BYTES_KEY not in session.conf.getAll
    assert session.conf.get(VECTORED_IO_KEY) == "true"


def test_small_batches_do_not_fragment_the_index(spark):
    docs = make_documents(
        spark, [(seed, generate_text(seed, 60)[:100]) for seed in range(30)]
    ).coalesce(1)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        index = phrase_index.build_index(docs, segment_bytes=1000)
        segments = collect_sorted_rows(index.select("segment").distinct())
        indexed_ids = collect_sorted_rows(
            phrase_index.get_indexed_documents(index), "doc_id"
        )

    assert segments == [(0,), (10,), (20,)]
    assert indexed_ids == [(doc_id,) for doc_id in range(30)]


def test_postings_are_packed_in_small_bucket_batches():
    num_shingles = 300_000
    shingles_per_doc = 1000
    num_buckets = 50
    shingle_sets = arrays.to_list_array(
        np.arange(num_shingles), np.arange(0, num_shingles + 1, shingles_per_doc)
    )

    batches = list(
        shingles._pack_postings_by_bucket(
            pa.record_batch({"doc_id": range(300), "set": shingle_sets}), num_buckets
        )
    )

    postings = pa.concat_batches(batches)
    hashes = arrays.extract_bytes(postings["shingles"])[0].view(np.int64)
    doc_ids, offsets = arrays.delta_decode(postings["doc_ids"])
    assert max(map(len, batches)) < num_buckets / 2
    assert postings["bucket"].to_pylist() == list(range(num_buckets))
    assert np.array_equal(np.sort(hashes), np.arange(num_shingles))
    assert np.array_equal(hashes % num_buckets, arrays.parent_indices(offsets))
    assert np.array_equal(hashes // shingles_per_doc, doc_ids)
