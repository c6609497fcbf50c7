"""Byte-level BPE tokenization of a corpus that encodes each distinct word only once.

1. Split the texts into words, deduplicate the words with a shuffle, and encode each one.
2. Join the token ids back. A few words dominate any corpus and would skew the join, so a bounded
   number of the most frequent are broadcast and joined map-side. Every other occurrence is
   exploded into a row with its position and goes through a shuffle join.
3. Reassemble each document's ids in position order.

Each Python operator in a task uses its own worker process, which outlives the task and retains
its memory. Tasks in this module therefore contain at most one Python operator.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.llm import arrays
from voltloom.llm.bpe_words import apply_bpe_merges, pre_tokenize
from voltloom.llm.corpus import prepare_texts
from voltloom.llm.scratch import scratch_tables
from voltloom.sources.scratch import checkpointed

# Together these cap the broadcast of frequent words and their ids at 44 MB; 7 MB is typical.
MAX_FREQUENT_WORDS = 1 << 18
MAX_FREQUENT_WORD_BYTES = 32
# The vocabulary size is capped because it is broadcast to every executor.
MAX_VOCABULARY_BYTES = 32 << 20

_SLICE_BYTES = 4 << 20
_TOKEN_BATCH_SIZE = 1 << 20
Batches = Iterable[pa.RecordBatch]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. A token's rank is also its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    frequent_words: int = MAX_FREQUENT_WORDS,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each document to token `ids`, also returned `packed` as little-endian 32-bit integers.

    The ids match tiktoken's `encode_ordinary` with `bpe_words.SPLIT_PATTERN`, so special tokens
    are treated as ordinary text. A null or empty text has no ids. Null and duplicate document ids
    are handled by `deduplicate_by_doc_id`, and other columns are ignored. `frequent_words` only
    affects shuffle size. `with_decoded` adds the output of `decode` without a second Python worker.
    """
    _validate_vocabulary(ranks)
    sc = documents.sparkSession.sparkContext
    texts = prepare_texts(documents)
    with scratch_tables(documents.sparkSession) as materialize:
        partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
        word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        encode_words = partial(_encode_words, ranks=sc.broadcast(dict(ranks)))
        lexicon = materialize(
            word_counts.mapInArrow(
                encode_words, "word binary, count long, ids array<int>"
            )
        )

        frequent = sc.broadcast(_collect_frequent_words(lexicon, frequent_words))
        explode_rare = partial(_explode_rare_words, frequent=frequent)
        rare_ids = materialize(
            texts.mapInArrow(explode_rare, "doc_id long, position long, word binary")
            .join(lexicon, "word")
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"].alias(
                    "rare"
                )
            )
        )
        rare_ids = checkpointed(rare_ids)

    word_indices = texts.mapInArrow(
        partial(_encode_word_indices, frequent=frequent), "doc_id long, outline binary"
    )
    # Force a sort-merge join: a broadcast join would put both Python operators in one task.
    joined = word_indices.join(rare_ids.hint("merge"), "doc_id", "left")
    schema = "doc_id long, ids array<int>, packed binary"
    if not with_decoded:
        return joined.mapInArrow(
            partial(_assemble_token_ids, frequent=frequent), schema
        )
    tokens = sc.broadcast(build_token_table(ranks))
    assemble_and_decode = partial(
        _assemble_and_decode, frequent=frequent, tokens=tokens
    )
    return joined.mapInArrow(assemble_and_decode, f"{schema}, decoded binary")


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace the `ids` column with `decoded`, the concatenated bytes of those tokens.

    All rows and other columns are preserved, except that an existing `decoded` is overwritten.
    Null or empty arrays decode to empty bytes; a null or out-of-vocabulary id decodes to U+FFFD.

    The token table is broadcast, and each batch's ids are hash-joined to it as one flat column.
    This preserves their order and is much cheaper than exploding to one Spark row per token.
    """
    tokens = df.sparkSession.sparkContext.broadcast(build_token_table(ranks))

    @F.arrow_udf("binary")
    def decode_tokens(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, tokens.value)

    return df.withColumn("decoded", decode_tokens("ids")).drop("ids")


def round_trip(
    documents: DataFrame, ranks: Mapping[bytes, int], *, with_tokens: bool = True
) -> DataFrame:
    """Encode and decode documents, returning `doc_id`, `n_tokens` and two SHA-256 digests.

    `ids_sha256` is the digest of the packed ids. `decoded_sha256` equals the text's digest if the
    round trip is lossless. `with_tokens` also includes the `packed` ids.
    """
    token_columns = ["packed"] if with_tokens else []
    return encode(documents, ranks, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *token_columns,
    )


def build_token_table(ranks: Mapping[bytes, int]) -> pa.RecordBatch:
    """Build a lookup table of `id` and `bytes` from the vocabulary."""
    _validate_vocabulary(ranks)
    return pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )


def _validate_vocabulary(ranks: Mapping[bytes, int]) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"The vocabulary's tokens exceed {MAX_VOCABULARY_BYTES} bytes")


def _collect_frequent_words(lexicon: DataFrame, max_words: int) -> pa.RecordBatch:
    """Collect short words and their ids, most frequent first. A count histogram sets the cutoff."""
    short_words = lexicon.where(F.length("word") <= MAX_FREQUENT_WORD_BYTES)
    bucket = F.floor(8 * F.log2("count"))
    total_words, cutoff = 0, -1
    for bucket_id, num_words in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        total_words += num_words
        if total_words > max_words:
            cutoff = bucket_id
            break
    top_words = (
        short_words.where(bucket > cutoff).toArrow().sort_by([("count", "descending")])
    )
    return pa.record_batch(
        {name: top_words[name].combine_chunks() for name in ("word", "ids")}
    )


def _pre_tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Yield document ids, words and row offsets for each size-limited slice of the batches."""
    for batch in batches:
        for row_slice in arrays.slice_texts(batch["text"], _SLICE_BYTES):
            yield batch["doc_id"][row_slice], *pre_tokenize(batch["text"][row_slice])


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, words, _ in _pre_tokenize_batches(batches):
        yield pa.record_batch(words.value_counts().flatten(), names=["word", "count"])


def _encode_words(batches: Batches, ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    vocabulary = ranks.value
    for batch in batches:
        ids = [
            apply_bpe_merges(word, vocabulary)
            for word in batch["word"].to_numpy(zero_copy_only=False)
        ]
        yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))


def _lookup_word_indices(words: pa.Array, frequent: Broadcast) -> np.ndarray:
    """Return each word's 1-based index in the frequent-word table, or 0 for a rare word."""
    return pc.index_in(words, frequent.value["word"]).fill_null(-1).to_numpy() + 1


def _explode_rare_words(
    batches: Batches, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    for doc_ids, words, offsets in _pre_tokenize_batches(batches):
        rare_idx = np.flatnonzero(_lookup_word_indices(words, frequent) == 0)
        row_idx = offsets.searchsorted(rare_idx, "right") - 1
        columns = [
            doc_ids.take(row_idx),
            rare_idx - offsets[row_idx],
            words.take(rare_idx),
        ]
        yield pa.record_batch(columns, names=["doc_id", "position", "word"])


def _encode_word_indices(
    batches: Batches, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each text as varint word indices, about a third of the original size."""
    for doc_ids, words, offsets in _pre_tokenize_batches(batches):
        encoded_indices = arrays.encode_varints(
            _lookup_word_indices(words, frequent), offsets
        )
        yield pa.record_batch({"doc_id": doc_ids, "outline": encoded_indices})


def _assemble_token_ids(
    batches: Batches, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    frequent_ids = frequent.value["ids"]
    for batch in batches:
        for row_slice in arrays.slice_texts(batch["outline"], _SLICE_BYTES // 16):
            word_indices, offsets = arrays.decode_varints(batch["outline"][row_slice])
            rare_ids = batch["rare"][row_slice].flatten().cast(frequent_ids.type)
            word_indices[word_indices == 0] = (
                len(frequent_ids) + 1 + np.arange(len(rare_ids))
            )
            ids_per_word = pa.concat_arrays([frequent_ids, rare_ids]).take(
                word_indices - 1
            )
            ids = ids_per_word.values
            id_offsets = ids_per_word.offsets.to_numpy()[offsets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": arrays.to_list_array(ids, id_offsets),
                    "packed": arrays.to_binary_array(
                        ids.to_numpy().astype("<u4"), id_offsets * 4
                    ),
                }
            )


def _assemble_and_decode(
    batches: Batches, frequent: Broadcast, tokens: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in _assemble_token_ids(batches, frequent):
        yield batch.append_column("decoded", _decode_ids(batch["ids"], tokens.value))


def _decode_ids(ids: pa.Array, tokens: pa.RecordBatch) -> pa.Array:
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    slices = arrays.slice_by_size(lengths, _TOKEN_BATCH_SIZE)
    return pa.concat_arrays(
        [_concat_token_bytes(ids[s], lengths[s], tokens) for s in slices]
    )


def _concat_token_bytes(
    ids: pa.Array, lengths: np.ndarray, tokens: pa.RecordBatch
) -> pa.Array:
    token_bytes = tokens["bytes"].take(pc.index_in(ids.flatten(), tokens["id"]))
    data, offsets = arrays.extract_bytes(token_bytes.fill_null("\ufffd".encode()))
    return arrays.to_binary_array(data, offsets[arrays.lengths_to_offsets(lengths)])
