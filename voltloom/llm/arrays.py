"""NumPy views of Arrow batches, for code that runs on executors.

Variable-length rows are stored as one flat array plus `offsets`: row `i` spans the elements from
`offsets[i]` (inclusive) to `offsets[i + 1]` (exclusive).
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# Sentinel for word separators. This byte never occurs in UTF-8.
_GAP = 0xFF


def slice_by_size(
    sizes: np.ndarray, limit: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield row slices with total size at most `limit`; an oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        num_rows = (
            int(offsets.searchsorted(offsets[start] + limit, "right")) - 1 - start
        )
        stop = start + max(1, min(num_rows, max_rows or num_rows))
        yield slice(start, stop)
        start = stop


def slice_texts(
    texts: pa.Array, limit: int = SLICE_BYTES, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield slices of whole texts, about `limit` bytes each, to bound a task's memory usage."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit, max_rows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def vectors_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def extract_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
        : len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of `texts` and their row offsets."""
    utf32 = str(extract_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<i4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Return the class of each code point, calling `classify` once per distinct value."""
    counts = np.bincount(code_points)
    distinct = np.flatnonzero(counts)
    classes = np.zeros(len(counts), dtype)
    classes[distinct] = [classify(chr(code_point)) for code_point in distinct]
    return classes.take(code_points)


def build_translation_table(word_pattern: str) -> bytes:
    """Build a `split_words` table from a `[...]+` pattern that matches all non-ASCII characters."""
    lowercased = bytes(range(256)).lower()
    return bytes(
        byte if re.fullmatch(word_pattern, chr(byte)) else _GAP for byte in lowercased
    )


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the UTF-8 words of `texts`, with ASCII letters lowercased, and their row offsets."""
    data, offsets = extract_bytes(texts)
    translated = data.tobytes().translate(table)
    is_word_byte = np.frombuffer(translated, np.uint8) != _GAP
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    word_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    word_bytes = np.frombuffer(translated.translate(None, bytes([_GAP])), np.uint8)
    words = to_binary_array(word_bytes, lengths_to_offsets(word_ends - word_starts + 1))
    return words.dictionary_encode(), word_starts.searchsorted(offsets)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row's integers as varints (seven bits per byte), so small values are compact."""
    remaining = values.astype(np.uint64)
    widths = np.ones(len(remaining), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << shift
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(data, starts[offsets])


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into values and row offsets."""
    data, offsets = extract_bytes(encoded)
    starts = np.concatenate([[0], np.flatnonzero(data <= 0x7F) + 1])
    digits = data[starts[:-1]]
    values = (digits & 0x7F).astype(np.int64)
    pending = np.flatnonzero(digits > 0x7F)
    byte_idx = 1
    while len(pending):
        digits = data[starts[pending] + byte_idx]
        values[pending] |= (digits & 0x7F).astype(np.int64) << 7 * byte_idx
        pending = pending[digits > 0x7F]
        byte_idx = byte_idx + 1
    return values, starts.searchsorted(offsets)


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each row as varints. Rows must be non-empty and sorted in ascending order."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return encode_varints(deltas, offsets)


def delta_decode(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `delta_encode` into values and row offsets."""
    deltas, offsets = decode_varints(encoded)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
