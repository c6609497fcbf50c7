"""Ready-to-run reports over a directory of corpus tables, each a function of (spark, data_dir).

The directory contains `documents` (doc_id, text) and, for some reports, `labels` (doc_id, quality)
or `benchmark` (item_id, text). Unless a path is given, tokenizer files are loaded from the
directory set in the TOKENIZER_DIR environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltloom.llm import byte_bpe, language_id, quality
from voltloom.llm.corpus import is_held_out, read_table
from voltloom.llm.decontamination import compute_contamination
from voltloom.llm.jaccard_join import near_duplicate_components
from voltloom.llm.licences import scan_licences
from voltloom.llm.token_counts import UnigramVocabulary, with_token_counts
from voltloom.sources.scratch import checkpointed

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a tokenizer file under TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def read_training_split(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents` or `labels`, excluding held-out rows."""
    return read_table(spark, data_dir, table).where(~is_held_out(F.col("doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, fitting on the training split only."""
    document_stats = checkpointed(
        quality.compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    model = quality.fit(document_stats, read_training_split(spark, data_dir, "labels"))
    scores = document_stats.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        model.score_statistics("statistics").alias("score"),
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles fitted on the training split."""
    profiles = language_id.fit(read_training_split(spark, data_dir, "documents"))
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", profiles.identify("text").alias("found")).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.familiarity",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document against known licence texts and detect licences declared in its lines."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document, using a SentencePiece model's pieces as a unigram vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        model_path or get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    documents = read_table(spark, data_dir, "documents")
    return with_token_counts(documents, vocabulary).select("doc_id", "n_tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    contamination = compute_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document; return the token count and digests of ids and bytes."""
    ranks = byte_bpe.read_ranks(ranks_path or get_tokenizer_path(BPE_RANKS_FILE))
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), ranks, with_tokens=False
    )
