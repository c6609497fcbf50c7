"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), using only Spark SQL functions.

A text is a sequence of symbols, and a k-mer is `k` consecutive symbols. A k-mer is a closed
syncmer, or anchor, if its first or last s-mer (substring of `s` symbols) has the minimum hash, ties
included. Selection depends only on the k-mer, so a passage has the same anchors wherever it occurs.
About two in `k - s + 1` k-mers are anchors, and any window of `2k - s - 1` symbols contains at
least one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.llm.corpus import prepare_texts, normalize_text
from voltloom.llm.expressions import let
from voltloom.operators.joins import broadcast_if_small
from voltloom.sources.scratch import checkpointed

# Thai, Lao, Chinese and Japanese are written without spaces, so treat each character as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u2E80-\u9FFF"


@dataclass(frozen=True)
class Syncmers:
    """A syncmer scheme: a regex matching one symbol, and the k-mer and s-mer lengths."""

    symbol: str
    k: int
    s: int

    def __post_init__(self) -> None:
        if not 0 < self.s <= self.k - 2:
            raise ValueError("The inner substrings need between 1 and k - 2 symbols")

    def anchors(self, text: Column | str) -> Column:
        """Return anchors in text order, each with a zero-based symbol `position` and 32-bit `hash`.

        The result is empty if the text is null or has fewer than `k` symbols.
        """

        def make_anchor(position: Column, hash_value: Column) -> Column:
            return F.struct(position.alias("position"), hash_value.alias("hash"))

        return self._scan(normalize_text(text), make_anchor)

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's distinct anchor hashes, in order of first occurrence.

        A text too short to have an anchor falls back to its own hash, and null is treated as empty
        text. Fingerprints are therefore never empty, and equal texts have a `dice_similarity` of 1.
        """
        text = normalize_text(text)
        anchor_hashes = F.array_distinct(
            self._scan(text, lambda _, hash_value: hash_value)
        )
        fallback = F.array(F.hash(text))
        return let(
            anchor_hashes,
            lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(fallback),
        )

    def _scan(
        self, text: Column, map_anchor: Callable[[Column, Column], Column]
    ) -> Column:
        """Return an array of `map_anchor(position, hash)` for every anchor."""
        num_s_mers = self.k - self.s + 1

        def map_if_closed(k_mer: Column, position: Column) -> Column:
            hashes = [k_mer[str(i)] for i in range(num_s_mers)]
            is_closed = F.least(hashes[0], hashes[-1]) == F.least(*hashes)
            return F.when(is_closed, map_anchor(position, F.hash(k_mer)))

        s_mers = _sliding_windows(
            F.regexp_extract_all(text, F.lit(self.symbol), 0), self.s
        )
        k_mers = _sliding_windows(
            F.transform(s_mers, lambda s_mer: F.hash(s_mer)), num_s_mers
        )
        return F.array_compact(F.transform(k_mers, map_if_closed))


# Word syncmers ignore whitespace. Character syncmers detect finer edits, at several times the cost.
WORD_SYNCMERS = Syncmers(
    rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]", k=6, s=2
)
CHARACTER_SYNCMERS = Syncmers("(?s).", k=20, s=5)


def as_hex(hashes: Column | str) -> Column:
    """Format a fingerprint as a hexadecimal string with eight digits per hash."""
    hex_hashes = F.transform(
        hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.array_join(hex_hashes, "")


def dice_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Dice coefficient of two fingerprints: the fraction of hashes they share."""
    return 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def locate(
    passages: DataFrame,
    documents: DataFrame,
    syncmers: Syncmers = WORD_SYNCMERS,
    min_anchors: int = 2,
) -> DataFrame:
    """Find full or partial matches of `passages` (passage_id, text) in `documents`.

    Shared anchors with the same `shift` (document position minus passage position) form one match.
    The result has `passage_id`, `doc_id`, `shift`, `n_anchors` and the document's symbol range
    [`start`, `end`). Only an anchor's first occurrence within a passage is used. Null and duplicate
    document ids are handled as in `deduplicate_by_doc_id`. Other columns are ignored.
    """
    anchors = F.inline(syncmers.anchors("text"))
    passage_anchors = checkpointed(
        passages.select("passage_id", anchors)
        .groupBy("passage_id", "hash")
        .agg(F.min("position").alias("offset"))
    )
    return (
        prepare_texts(documents)
        .select("doc_id", anchors)
        .join(broadcast_if_small(passage_anchors, passage_anchors.count()), "hash")
        .groupBy(
            "passage_id", "doc_id", (F.col("position") - F.col("offset")).alias("shift")
        )
        .agg(
            F.count("*").alias("n_anchors"),
            F.min("position").alias("start"),
            (F.max("position") + syncmers.k).alias("end"),
        )
        .where(F.col("n_anchors") >= min_anchors)
    )


def _sliding_windows(values: Column, width: int) -> Column:
    """Return an array's sliding windows of size `width`, as structs with fields 0, 1 and so on."""

    def zip_slices(array: Column) -> Column:
        num_windows = F.greatest(F.size(array) - width + 1, F.lit(0))
        return F.arrays_zip(
            *(F.slice(array, start + 1, num_windows) for start in range(width))
        )

    return let(values, zip_slices)
