"""Build sets of shingles (word n-grams) and find the shingles shared between documents.

A shingle is represented by a 56-bit hash of its words. For a document with 20,000 shingles, the
collision probability is 3 in a billion; a collision would reduce the set size by one.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from voltloom.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BITS = 56
# Target number of postings a task holds in memory, on either side of the shuffle.
POSTINGS_AT_ONCE = 1_000_000

_WORD_TABLE = arrays.build_translation_table(WORD_PATTERN)
# Packing needs several times the memory of the postings, so it is done a few buckets at a time.
_PACK_BATCH_SIZE = 1 << 17
_HASH_MASK = (1 << HASH_BITS) - 1
_DUPLICATE_FLAG = 1 << HASH_BITS
# 2^64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def summarize_shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Return each document's `n_shingles` and a 128-bit `digest` that is equal for equal sets."""

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _hash_shingle_batches(batches, words):
            hashes, offsets = (
                batch["set"].values.to_numpy(),
                batch["set"].offsets.to_pylist(),
            )
            digests = [
                xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets)
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        summarize_partition, "doc_id long, n_shingles long, digest binary"
    )


def build_shared_postings(
    texts: DataFrame, words: int, total_shingles: int
) -> DataFrame:
    """Return (doc_id, shingle) postings for shingles that occur in more than one document.

    Most shingles are unique, so postings are filtered in packed form, about nine bytes each, and
    only shared ones are expanded into rows. A shingle that repeats within a task sends one posting
    to its hash bucket; the rest are partitioned by document to avoid skew from common phrases.
    """
    buckets = total_shingles // POSTINGS_AT_ONCE + 1
    partition_postings = partial(_partition_postings, words=words, buckets=buckets)
    # A posting's bucket depends on the rest of its batch, so task retries need deterministic order.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    packed_postings = sorted_texts.mapInArrow(
        partition_postings, "bucket long, shingles binary, doc_ids binary"
    )
    return packed_postings.groupBy("bucket").applyInArrow(
        _drop_unique_shingles, "doc_id long, shingle long"
    )


def _hash_shingle_batches(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.slice_texts(batch["text"], max_rows=1 << (64 - HASH_BITS)):
            shingle_sets = _hash_shingles(batch["text"][rows], words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][rows], "set": shingle_sets}
            )


def _hash_shingles(texts: pa.Array, words: int) -> pa.Array:
    """Return each text's distinct shingle hashes in ascending order."""
    tokens, text_offsets = arrays.split_words(texts, _WORD_TABLE)
    vocabulary = tokens.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
    lengths = np.diff(text_offsets)
    starts = arrays.lengths_to_offsets(lengths + words)
    padded = np.zeros(starts[-1] + words, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], lengths)] = word_hashes[
        tokens.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(words):
        hashes += padded[offset : offset + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER

    # Pack the row index into the unused high bits so one sort orders and deduplicates all sets.
    counts = np.maximum(lengths - words + 1, lengths > 0)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    hashes = hashes[arrays.concat_ranges(starts[:-1], counts)] >> (64 - HASH_BITS)
    keys, _ = arrays.tally(row_indices << HASH_BITS | hashes)
    sizes = np.bincount((keys >> HASH_BITS).view(np.int64), minlength=len(texts))
    return arrays.to_list_array(
        (keys & _HASH_MASK).view(np.int64), arrays.lengths_to_offsets(sizes)
    )


def _partition_postings(
    batches: Iterable[pa.RecordBatch], words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for shingle_sets in _hash_shingle_batches(batches, words):
        buffer.append(shingle_sets)
        buffer_size += len(shingle_sets["set"].values) + len(shingle_sets)
        if buffer_size >= POSTINGS_AT_ONCE:
            yield from _pack_postings_by_bucket(pa.concat_batches(buffer), buckets)
            buffer, buffer_size = [], 0
    if buffer:
        yield from _pack_postings_by_bucket(pa.concat_batches(buffer), buckets)


def _pack_postings_by_bucket(
    shingle_sets: pa.RecordBatch, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack the postings of `shingle_sets` into one row per non-empty bucket."""
    shingles = shingle_sets["set"].flatten().to_numpy().copy()
    doc_ids = np.repeat(
        shingle_sets["doc_id"].to_numpy(),
        pc.list_value_length(shingle_sets["set"]).to_numpy(),
    )
    prev_indices, next_indices = _find_adjacent_duplicates(shingles)
    bucket_ids = shingles % buckets
    bucket_ids[next_indices] = (
        doc_ids[next_indices].view(np.uint64) * _HASH_MULTIPLIER >> 16
    ) % buckets
    shingles[prev_indices] |= _DUPLICATE_FLAG
    shingles[next_indices] |= _DUPLICATE_FLAG

    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    starts = arrays.run_offsets(bucket_ids[order])
    for rows in arrays.slice_by_size(np.diff(starts), _PACK_BATCH_SIZE):
        indices = order[starts[rows.start] : starts[rows.stop]]
        offsets = starts[rows.start : rows.stop + 1] - starts[rows.start]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[indices[offsets[:-1]]],
                "shingles": arrays.to_binary_array(
                    shingles[indices], offsets * shingles.itemsize
                ),
                "doc_ids": arrays.delta_encode(doc_ids[indices], offsets),
            }
        )


def _drop_unique_shingles(parcels: pa.Table) -> pa.Table:
    flagged_hashes = arrays.extract_bytes(parcels["shingles"].combine_chunks())[0].view(
        np.int64
    )
    doc_ids, _ = arrays.delta_decode(parcels["doc_ids"].combine_chunks())
    shingles = flagged_hashes & _HASH_MASK
    is_shared = flagged_hashes >= _DUPLICATE_FLAG
    for indices in _find_adjacent_duplicates(shingles):
        is_shared[indices] = True
    return pa.table({"doc_id": doc_ids[is_shared], "shingle": shingles[is_shared]})


def _find_adjacent_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the original indices (previous, next) of equal values adjacent in sorted order."""
    order = np.argsort(values)
    pair_starts = np.flatnonzero(np.diff(values[order]) == 0)
    return order[pair_starts], order[pair_starts + 1]
