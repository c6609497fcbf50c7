"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage is a function of (spark, docs, sf_dir). `sf_dir` is the corpus directory: the quality and
language filters are trained on its `documents` and `labels`, and its `benchmark` is used for
decontamination. Every stage except the last returns a subset of its input rows with all columns
unchanged. Empty input produces empty output.

The stages need `buffers.SMALL_BUFFER_CONFIG` to run on low-memory executors. Calling a stage
directly leaves those settings in the session, since its result is lazy; `run` reverts them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltloom.llm import byte_bpe, language_id, quality
from voltloom.llm.buffers import small_buffers, configure_small_buffers
from voltloom.llm.corpus import deduplicate_by_doc_id, read_table, exclude_documents
from voltloom.llm.decontamination import compute_contamination
from voltloom.llm.jaccard_join import near_duplicate_components
from voltloom.llm.queries import BPE_RANKS_FILE, get_tokenizer_path, read_training_split
from voltloom.llm.scratch import scratch_tables, materialize
from voltloom.sources.scratch import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the quality classifier accepts. Null text is treated as empty."""
    configure_small_buffers(spark)
    training_stats = quality.compute_document_statistics(
        read_training_split(spark, sf_dir, "documents")
    )
    return quality.filter_by_quality(
        docs, quality.fit(training_stats, read_training_split(spark, sf_dir, "labels"))
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows identified as one of the corpus languages. Texts with no letters are dropped."""
    configure_small_buffers(spark)
    profiles = language_id.fit(read_training_split(spark, sf_dir, "documents"))
    return language_id.filter_known_languages(docs, profiles)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per non-null id, then the smallest id in each near-duplicate cluster."""
    configure_small_buffers(spark)
    docs = deduplicate_by_doc_id(docs)
    components = near_duplicate_components(docs)
    return exclude_documents(
        docs, components.where(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per non-null id, then drop documents that quote a benchmark item."""
    configure_small_buffers(spark)
    docs = deduplicate_by_doc_id(docs)
    contamination = compute_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contamination.where("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with digests of the ids and the decoded bytes."""
    configure_small_buffers(spark)
    return byte_bpe.round_trip(
        docs, byte_bpe.read_ranks(get_tokenizer_path(BPE_RANKS_FILE))
    )


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet.

    The final result is written to `output_dir`, which must not exist yet, or by default to a new
    directory under `spark.checkpoint.dir`. Intermediate results are deleted once it is written.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with small_buffers(spark), scratch_tables(spark) as materialize_scratch:
        for _, stage in filter_stages:
            docs = materialize_scratch(stage(spark, docs, sf_dir))
        return materialize(
            final_stage(spark, docs, sf_dir), output_dir or new_scratch_path(spark)
        )
