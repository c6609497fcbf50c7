"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.llm import phrase_index
from voltloom.llm.scratch import scratch_tables
from voltloom.sources.scratch import checkpointed

WINDOW_SIZE = 10


def build_benchmark_ngrams(
    benchmark: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return all n-grams of `window` words in each benchmark item, as (item_id, terms).

    An item shorter than `window` yields one n-gram. An item with no words or null text yields none.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        "item_id", phrase_index.extract_terms("text").alias("terms")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    return (
        items.where(F.size("terms") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("terms", F.col("start"), window).alias("terms"))
    )


def compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_SIZE,
    slack: int = 0
) -> DataFrame:
    """Build a temporary index of the documents and run `compute_contamination_from_index` on it.

    To check a corpus against several benchmarks, persist the output of `phrase_index.build_index`
    and reuse it instead.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        index = materialize(phrase_index.build_index(documents))
        return checkpointed(
            compute_contamination_from_index(
                index, benchmark, window=window, slack=slack
            )
        )


def compute_contamination_from_index(
    index: DataFrame, benchmark: DataFrame, *, window: int = WINDOW_SIZE, slack: int = 0
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with `benchmark` (item_id, text).

    Returns `doc_id`, `n_words`, `n_hit` (the number of words covered by any match), `spans` (the
    word positions [`start`, `end`) of each match), the sorted `item_ids` and `contaminated`.
    A match may contain up to `slack` inserted words, which also count towards `n_hit`.

    Benchmark rows that share an id are treated as one item. Rows with a null id still produce
    matches but are omitted from `item_ids`.
    """
    hits = (
        phrase_index.search(index, build_benchmark_ngrams(benchmark, window), slack)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        phrase_index.get_indexed_documents(index)
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.zeroifnull(_count_covered_positions(F.col("spans"))).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("spans").isNotNull().alias("contaminated"),
        )
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of `spans`, which must be sorted by start."""

    def make_state(count: Column, max_end: Column) -> Column:
        return F.struct(
            count.cast("long").alias("count"), max_end.cast("long").alias("reached")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        newly_covered = max_end - F.greatest(acc["reached"], span["start"])
        return make_state(acc["count"] + newly_covered, max_end)

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["count"]
