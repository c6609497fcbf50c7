"""Exact Jaccard self-join on word shingles by prefix filtering (PPJoin+, Xiao et al., WWW 2008).

Each document is represented by its set of shingles of `words` words. Text is split on ASCII
whitespace, and A to Z are lowercased. A shorter text yields one shingle. Null, empty or blank text
yields an empty set and matches nothing, not even another empty set. Two documents match if their
Jaccard similarity is at least `threshold`; the comparison uses integer arithmetic, so a pair
exactly at the threshold matches. Null and duplicate ids are handled as in `deduplicate_by_doc_id`,
and other columns are ignored.

1. Documents with identical sets are deduplicated, with the smallest id as their representative.
2. Every set is ordered by corpus frequency, rarest first. Similar sets must share an element of
   their prefixes, so candidates come from a join on prefix shingles.
3. The length and positional filters are applied as join conditions.
4. Each distinct candidate pair is joined to its two sets once, to apply the suffix filter and
   compute the exact overlap.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.llm import shingles
from voltloom.llm.components import relabel_nodes, find_connected_components
from voltloom.llm.corpus import prepare_texts, exclude_documents
from voltloom.llm.scratch import Materializer, scratch_tables
from voltloom.operators.joins import lookup
from voltloom.sources.scratch import checkpointed

SHINGLE_SIZE = 5
THRESHOLD = 0.75
SUFFIX_DEPTH = 3


class SimilarPairs(NamedTuple):
    """The full join result, with identical sets collapsed to avoid redundant pairs.

    `pairs` has (a, b, similarity) for matching representatives with a < b. `members` has (doc_id,
    n_shingles, representative) for every document.
    """

    pairs: DataFrame
    members: DataFrame

    def link_counts(self) -> DataFrame:
        """Count the other documents that each document matches, as (doc_id, n_links)."""
        group_sizes = self.members.groupBy(F.col("representative").alias("b")).count()
        edges = self.pairs.select("a", "b").union(self.pairs.select("b", "a"))
        matched_sizes = (
            lookup(edges, group_sizes, ["b"]).select("a", "count").union(group_sizes)
        )
        degrees = matched_sizes.groupBy(F.col("a").alias("representative")).agg(
            (F.sum("count") - 1).alias("n_links")
        )
        return lookup(self.members, degrees, ["representative"]).select(
            "doc_id", "n_links"
        )


def find_similar_pairs(
    documents: DataFrame, *, words: int = SHINGLE_SIZE, threshold: float = THRESHOLD
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least `threshold`.

    A cluster of n near-duplicates can produce up to n * (n - 1) / 2 pairs.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        join = _PrefixJoin.prepare(documents, words, threshold, materialize)
        candidates = join.candidates(
            join.prefixes().withColumn("group", F.col("posting.doc_id"))
        )
        return SimilarPairs(
            checkpointed(join.verified(candidates)), checkpointed(join.members)
        )


def near_duplicate_components(
    documents: DataFrame, *, words: int = SHINGLE_SIZE, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id in its component.

    Equivalent to running connected components on `find_similar_pairs`, but a large cluster of
    near-duplicates costs about one comparison per member. The join runs in two passes. The first
    compares each posting only with the leader of its posting list, which connects most of such a
    cluster. The second verifies the remaining candidate pairs that are not yet connected.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        join = _PrefixJoin.prepare(documents, words, threshold, materialize)
        leader_pairs = materialize(join.leader_candidates())
        labels = find_connected_components(
            materialize(join.verified(leader_pairs)), materialize
        )

        remaining = join.candidates(join.prefixes(labels)).join(
            leader_pairs, ["a", "b"], "left_anti"
        )
        new_edges = materialize(join.verified(remaining)).select("a", "b")
        if not new_edges.isEmpty():
            labels = find_connected_components(new_edges.union(labels), materialize)

        components = relabel_nodes(join.members, "representative", labels)
        return checkpointed(
            components.withColumnRenamed("representative", "component_id")
        )


@dataclass(frozen=True)
class _PrefixJoin:
    """The materialized inputs of a prefix-filtering join.

    `records` has (doc_id, size, tokens) for the representatives that could meet the threshold. A
    token is a shingle hash with its frequency bucket in the high bits, so ascending order is rarest
    first. Shingles unique to one set would sort first; they count towards `size` but are omitted
    from `tokens`.
    """

    members: DataFrame
    records: DataFrame
    threshold: Fraction

    @classmethod
    def prepare(
        cls,
        documents: DataFrame,
        words: int,
        threshold: float,
        materialize: Materializer,
    ) -> "_PrefixJoin":
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )
        min_similarity = Fraction(threshold).limit_denominator(10**6)
        texts = prepare_texts(documents)
        members = materialize(
            _assign_representatives(
                materialize(shingles.summarize_shingle_sets(texts, words))
            )
        )
        is_duplicate = F.col("doc_id") != F.col("representative")
        total_shingles = (
            members.where(~is_duplicate).agg(F.sum("n_shingles")).first()[0] or 0
        )
        unique_texts = exclude_documents(texts, members.where(is_duplicate))
        postings = materialize(
            shingles.build_shared_postings(unique_texts, words, total_shingles)
        )

        # Use three buckets per doubling of the frequency so that the token fits in 63 bits.
        frequency_bits = F.shiftleft(F.ceil(3 * F.log2("count")), shingles.HASH_BITS)
        records = (
            lookup(postings, postings.groupBy("shingle").count(), ["shingle"])
            .select("doc_id", (frequency_bits + F.col("shingle")).alias("token"))
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
            .join(members.select("doc_id", F.col("n_shingles").alias("size")), "doc_id")
            .where(F.size("tokens") >= _multiply_ceil(F.col("size"), min_similarity))
        )
        return cls(members, materialize(records), min_similarity)

    def prefixes(self, labels: DataFrame | None = None) -> DataFrame:
        """Return a `posting` per prefix `token`, plus the document's `group` if `labels` is given.

        `reach` is the size of the largest set that could still meet the threshold if this is the
        pair's first shared token, since only this and later tokens can then overlap.
        """
        records, size = self.records, F.col("size")
        if labels is not None:
            records = relabel_nodes(
                records.withColumn("group", F.col("doc_id")), "group", labels
            )
        prefix_length = F.size("tokens") - _multiply_ceil(size, self.threshold) + 1
        n_remaining = (F.size("tokens") - F.col("place")).cast("long")
        posting = F.struct(
            (size - n_remaining).alias("position"),
            "doc_id",
            "size",
            (_multiply_floor(n_remaining, 1 + 1 / self.threshold) - size).alias(
                "reach"
            ),
            F.get("tokens", F.col("place") - 1).alias("previous"),
        )
        prefix = F.posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
            "place", "token"
        )
        exploded = records.select("*", prefix).withColumn("posting", posting)
        return exploded.drop("place", *self.records.columns)

    def leader_candidates(self) -> DataFrame:
        """Pair each posting with its posting list's leader, the one with the lowest `position`."""
        prefixes = self.prefixes()
        leaders = prefixes.groupBy("token").agg(F.min("posting").alias("partner"))
        return self._filtered_pairs(lookup(prefixes, leaders, ["token"]))

    def candidates(self, prefixes: DataFrame) -> DataFrame:
        """Return all cross-group pairs that share a prefix token and pass the filters.

        Groups are joined before their postings, so pairs within a group are never generated. The
        smaller set of a pair must satisfy `size <= reach`, so only a shorter prefix is indexed.
        """
        groups = prefixes.groupBy("token", "group").agg(
            F.min("posting.size").alias("size"), F.max("posting.reach").alias("reach")
        )
        indexed = groups.where(F.col("size") <= F.col("reach"))
        group_pairs = (
            indexed.toDF("token", "partner_group", "partner_size", "partner_reach")
            .join(groups, "token")
            .where(
                "group != partner_group AND size <= partner_reach AND partner_size <= reach"
            )
        )
        partners = prefixes.withColumnsRenamed(
            {"group": "partner_group", "posting": "partner"}
        )
        return self._filtered_pairs(
            group_pairs.join(prefixes, ["token", "group"]).join(
                partners, ["token", "partner_group"]
            )
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (a, b) that meet the threshold, with their `similarity`."""
        records = self.records.select("doc_id", "size", "tokens")
        for side in "ab":
            candidates = candidates.join(
                records.toDF(side, f"size_{side}", f"tokens_{side}"), side
            )
        verify = partial(_verify_candidates, threshold=self.threshold)
        return candidates.mapInArrow(verify, "a long, b long, similarity double")

    def _filtered_pairs(self, posting_pairs: DataFrame) -> DataFrame:
        x, y = F.col("posting"), F.col("partner")
        sizes = (x["size"], y["size"])
        ids = (x["doc_id"], y["doc_id"])
        length_filter = F.least(*sizes) >= _multiply_ceil(
            F.greatest(*sizes), self.threshold
        )
        positional_filter = (x["size"] <= y["reach"]) & (y["size"] <= x["reach"])
        same_previous_token = F.coalesce(x["previous"] == y["previous"], F.lit(False))
        return (
            posting_pairs.where(
                (ids[0] != ids[1])
                & length_filter
                & positional_filter
                & ~same_previous_token
            )
            .select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b"))
            .distinct()
        )


def _assign_representatives(shingle_sets: DataFrame) -> DataFrame:
    non_empty = shingle_sets.where(F.col("n_shingles") > 0)
    representatives = non_empty.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return lookup(shingle_sets, representatives, ["digest"]).select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("representative")
    )


def _multiply_floor(count: Column, factor: Fraction) -> Column:
    return F.call_function("div", count * factor.numerator, F.lit(factor.denominator))


def _multiply_ceil(count: Column, factor: Fraction) -> Column:
    dividend = count * factor.numerator + (factor.denominator - 1)
    return F.call_function("div", dividend, F.lit(factor.denominator))


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size_sums = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
        min_overlaps = [
            ceil(total * threshold / (1 + threshold)) for total in size_sums.tolist()
        ]
        token_sets = (
            [row.values.to_numpy() for row in batch[f"tokens_{side}"]] for side in "ab"
        )
        overlaps = np.fromiter(
            map(overlap_if_at_least, *token_sets, min_overlaps), np.int64, len(batch)
        )
        pairs = {
            "a": batch["a"],
            "b": batch["b"],
            "similarity": overlaps / (size_sums - overlaps),
        }
        yield pa.record_batch(pairs).filter(overlaps > 0)


def overlap_if_at_least(x: np.ndarray, y: np.ndarray, needed: int) -> int:
    """Return the intersection size of two ascending arrays, or 0 if it is less than `needed`."""
    if min(len(x), len(y)) < needed:
        return 0
    prefix_end = min(x[-needed], y[-needed])
    i = x.searchsorted(prefix_end, "right")
    j = y.searchsorted(prefix_end, "right")
    overlap = len(np.intersect1d(x[:i], y[:j], assume_unique=True))
    if overlap + suffix_overlap_bound(x[i:], y[j:], SUFFIX_DEPTH) < needed:
        return 0
    overlap += len(np.intersect1d(x[i:], y[j:], assume_unique=True))
    return overlap if overlap >= needed else 0


def suffix_overlap_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return the suffix filter's upper bound on the intersection size of two ascending arrays.

    Both are split recursively at the median token of `x`. Only parts on the same side can overlap.
    """
    if depth == 0 or not len(x) or not len(y):
        return min(len(x), len(y))
    mid = len(x) // 2
    split = y.searchsorted(x[mid])
    pivot_match = int(split < len(y) and y[split] == x[mid])
    left_bound = suffix_overlap_bound(x[:mid], y[:split], depth - 1)
    return (
        left_bound
        + pivot_match
        + suffix_overlap_bound(x[mid + 1 :], y[split + pivot_match :], depth - 1)
    )
