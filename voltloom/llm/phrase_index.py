"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. Each segment covers a few megabytes of whole documents and has
one row per term, holding the term's positions, plus one row listing the documents. Posting lists
are bounded by the segment size, so frequent terms do not cause task skew.

Terms are runs of digits, a to z and non-ASCII characters, after A to Z have been lower-cased.
"""

import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.llm import arrays
from voltloom.llm.corpus import prepare_texts, normalize_text
from voltloom.operators.joins import broadcast_if_small, lookup

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 6 << 20

_TERM_TABLE = arrays.build_translation_table(TERM_PATTERN)
_INDEX_SCHEMA = (
    "segment long, term string, occurrences long, positions binary, "
    "documents array<struct<doc_id: long, n_words: long>>"
)
# A posting is packed into one integer: the term id, followed by this many bits for the position.
_POSITION_BITS = 34
_SENTINEL_POSITION = 1 << 32
_CANDIDATE_BATCH_SIZE = 500_000


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text the same way the index does. Null yields an empty array."""
    case_mapping = string.ascii_uppercase, string.ascii_lowercase
    return F.regexp_extract_all(
        F.translate(normalize_text(text), *case_mapping), F.lit(TERM_PATTERN), 0
    )


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of every document. Materialize the result before searching it.

    A null text has no words. Null and duplicate ids are handled as in `deduplicate_by_doc_id`.
    Other columns are ignored.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _rebatch_texts(batches, segment_bytes):
            yield from _build_segment(texts).to_batches()

    return prepare_texts(documents).mapInArrow(index_partition, _INDEX_SCHEMA)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return `doc_id` and `n_words` for every document in the index."""
    return index.where(F.col("term").isNull()).select(F.inline("documents"))


def search(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Find all matches of `phrases` (item_id, terms) in a materialized index.

    A match contains the phrase's terms in order, with at most `slack` intervening words in total;
    0 requires an exact match. The result has `item_id`, `doc_id`, the zero-based word range
    [`start`, `end`) and `extra_words`. Only the shortest match is returned for each start position.
    An empty phrase matches nothing.

    Each phrase is routed only to the segments that contain its rarest term. Within a segment, the
    posting lists are shifted by their terms' offsets in the phrase and intersected, shortest first.
    """
    if slack < 0:
        raise ValueError("The slack cannot be negative")
    phrase_terms = phrases.select(
        "item_id", "terms", F.explode(F.array_distinct("terms")).alias("term")
    )
    term_hashes = phrase_terms.select(F.xxhash64("term").alias("term_hash")).distinct()
    postings = index.where(F.col("term").isNotNull()).drop("documents")
    postings = postings.join(
        broadcast_if_small(term_hashes, term_hashes.count()),
        F.xxhash64("term") == F.col("term_hash"),
        "left_semi",
    )
    frequencies = postings.groupBy("term").agg(F.sum("occurrences").alias("frequency"))
    probes = (
        lookup(phrase_terms, frequencies, ["term"])
        .groupBy("item_id", "terms")
        .agg(F.min(F.struct(F.zeroifnull("frequency"), "term"))["term"].alias("term"))
        .join(postings.select("term", "segment"), "term")
    )
    item_type = phrases.schema["item_id"].dataType.simpleString()
    return (
        index.where(F.col("term").isNull())
        .select("segment", "documents")
        .unionByName(postings.drop("occurrences"), allowMissingColumns=True)
        .unionByName(probes.drop("term"), allowMissingColumns=True)
        .withColumn("is_probe", F.col("terms").isNotNull().cast("int"))
        .repartition("segment")
        .sortWithinPartitions("segment", "is_probe")
        .mapInArrow(
            partial(_search_segments, slack=slack),
            f"item_id {item_type}, doc_id long, start long, end long, extra_words long",
        )
    )


def _rebatch_texts(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup whole texts into batches of up to `max_bytes`, merging small input batches."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for rows in arrays.slice_texts(batch["text"], max_bytes):
            num_bytes = len(arrays.extract_bytes(batch["text"][rows])[0])
            if buffer and buffered_bytes + num_bytes > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[rows])
            buffered_bytes += num_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _build_segment(texts: pa.RecordBatch) -> pa.Table:
    """Build one segment, identified by its first `doc_id`. Positions are segment-relative."""
    words, doc_offsets = arrays.split_words(texts["text"], _TERM_TABLE)
    term_ids = words.indices.to_numpy().astype(np.int64)
    occurrences = np.bincount(term_ids)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))) & (
        _SENTINEL_POSITION - 1
    )
    postings = {
        "term": words.dictionary.cast(pa.string()),
        "occurrences": occurrences,
        "positions": arrays.delta_encode(
            positions, arrays.lengths_to_offsets(occurrences)
        ),
    }
    documents = pa.record_batch(
        {"doc_id": texts["doc_id"], "n_words": np.diff(doc_offsets)}
    )
    metadata = {
        "documents": arrays.to_list_array(documents.to_struct_array(), [0, len(texts)])
    }
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(metadata)], promote_options="default"
    )
    return rows.add_column(0, "segment", pa.repeat(texts["doc_id"][0], len(rows)))


def _search_segments(
    batches: Iterable[pa.RecordBatch], slack: int
) -> Iterator[pa.RecordBatch]:
    """Load each segment's postings, then match its phrases one batch at a time."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                arrays.run_offsets(batch[key].to_numpy())
                for key in ("segment", "is_probe")
            )
            yield from (
                batch[start:stop] for start, stop in pairwise(np.union1d(*boundaries))
            )

    def get_group_key(chunk: pa.RecordBatch) -> tuple[int, int]:
        return chunk["segment"][0].as_py(), chunk["is_probe"][0].as_py()

    for (_, is_probe), group in groupby(split_batches(), get_group_key):
        if not is_probe:
            segment = _Segment(pa.concat_batches(list(group)))
            continue
        for phrases in group:
            yield from segment.matches(phrases, slack)


class _Segment:
    """An in-memory segment: its documents and the posting lists for the query terms."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        documents = rows["documents"].flatten()
        self.doc_ids = documents.field("doc_id")
        self.doc_bounds = arrays.lengths_to_offsets(
            documents.field("n_words").to_numpy()
        )
        self.terms = rows["term"].drop_null()
        self.positions, self.bounds = arrays.delta_decode(rows["positions"].drop_null())
        postings = arrays.parent_indices(self.bounds) << _POSITION_BITS | self.positions
        self.postings = np.append(postings, 1 << 62)

    def matches(self, phrases: pa.RecordBatch, slack: int) -> Iterator[pa.RecordBatch]:
        """Yield the matches for `phrases` in batches of bounded size."""
        lengths = pc.list_value_length(phrases["terms"]).to_numpy()
        posting_list_sizes = np.append(np.diff(self.bounds), 0)
        for length in np.unique(lengths):
            group = phrases.filter(lengths == length)
            flat_term_ids = pc.index_in(group["terms"].flatten(), self.terms).fill_null(
                len(self.terms)
            )
            term_ids = flat_term_ids.to_numpy().astype(np.int64).reshape(-1, length)
            sizes = posting_list_sizes[term_ids]
            for rows in arrays.slice_by_size(
                sizes.min(axis=1) * (slack + 1), _CANDIDATE_BATCH_SIZE
            ):
                phrase_idx, start = self._intersect(term_ids[rows], sizes[rows], slack)
                phrase_idx, start, end = self._complete(
                    term_ids[rows], phrase_idx, start, slack
                )
                yield self._in_documents(
                    group["item_id"][rows].take(phrase_idx), start, end, length
                )

    def _intersect(
        self, term_ids: np.ndarray, sizes: np.ndarray, slack: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate candidate starts from each phrase's rarest term and filter by its other terms."""
        offsets = np.argsort(sizes, axis=1)
        rarest = term_ids[np.arange(len(term_ids)), offsets[:, 0]]
        counts = sizes.min(axis=1)
        phrase_idx = np.repeat(np.arange(len(term_ids)), counts)
        start = (
            self.positions[arrays.concat_ranges(self.bounds[rarest], counts)]
            - offsets[phrase_idx, 0]
        )
        for step in range(1, term_ids.shape[1]):
            offset = offsets[phrase_idx, step]
            next_position = self._next(
                term_ids[phrase_idx, offset], start + offset - slack
            )
            within_slack = next_position <= start + offset + slack
            phrase_idx = phrase_idx[within_slack]
            start = start[within_slack]
        return phrase_idx, start

    def _complete(
        self,
        term_ids: np.ndarray,
        phrase_idx: np.ndarray,
        start: np.ndarray,
        slack: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify candidates by matching terms in order, starting up to `slack` words earlier."""
        first_positions = self._next(
            term_ids[phrase_idx, :1], start[:, None] - np.arange(slack + 1)
        )
        unique_candidates, _ = arrays.tally(
            (phrase_idx[:, None] << _POSITION_BITS | first_positions).ravel()
        )
        phrase_idx, start = np.divmod(unique_candidates, 1 << _POSITION_BITS)
        last = start
        for offset in range(1, term_ids.shape[1]):
            last = self._next(term_ids[phrase_idx, offset], last + 1)
        is_match = (last < _SENTINEL_POSITION) & (
            last - start < term_ids.shape[1] + slack
        )
        return phrase_idx[is_match], start[is_match], last[is_match] + 1

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or the sentinel if none."""
        term_base = term_ids << _POSITION_BITS
        next_postings = self.postings[self.postings.searchsorted(term_base + positions)]
        return np.minimum(next_postings - term_base, _SENTINEL_POSITION)

    def _in_documents(
        self, item_ids: pa.Array, start: np.ndarray, end: np.ndarray, phrase_length: int
    ) -> pa.RecordBatch:
        """Map matches to document-relative positions, dropping any that span documents."""
        doc_idx = self.doc_bounds.searchsorted(start, "right") - 1
        matches = {
            "item_id": item_ids,
            "doc_id": self.doc_ids.take(doc_idx),
            "start": start - self.doc_bounds[doc_idx],
            "end": end - self.doc_bounds[doc_idx],
            "extra_words": end - start - phrase_length,
        }
        return pa.record_batch(matches).filter(end <= self.doc_bounds[doc_idx + 1])
