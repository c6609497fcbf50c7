"""The two per-text steps of byte-level BPE: pre-tokenization and merging each word's bytes."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex

from voltloom.llm import arrays

# Pre-tokenization pattern used by GPT-2 and the vocabularies derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHAR_CLASS_PATTERN = regex.compile(
    r"(\p{White_Space})|(\p{L})|(\p{N})|(.)", regex.DOTALL
)
_BLANK = 1


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the matches of `SPLIT_PATTERN` in `texts`, as UTF-8, and their row offsets.

    Match boundaries depend only on adjacent characters, so the search is vectorized across all
    texts. This is several times faster than a regular expression engine.
    """
    code_points, offsets = arrays.extract_code_points(texts)
    char_classes = arrays.classify_code_points(
        code_points, lambda char: _CHAR_CLASS_PATTERN.match(char).lastindex, np.uint8
    )
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True

    # A word is a run of one character class. The last whitespace character before it is split
    # off, and becomes the word's prefix if it is a space.
    split_mask = is_text_boundary.copy()
    class_changes = char_classes[1:] != char_classes[:-1]
    split_mask[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    split_mask[:-2] |= (
        class_changes & (char_classes[:-1] == _BLANK) & ~is_text_boundary[1:-1]
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & split_mask[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True

    data, byte_offsets = arrays.extract_bytes(texts)
    byte_split_mask = np.append(data & 0xC0 != 0x80, True)
    byte_split_mask[byte_split_mask.copy()] = split_mask
    word_offsets = np.flatnonzero(byte_split_mask)
    return arrays.to_binary_array(data, word_offsets), word_offsets.searchsorted(
        byte_offsets
    )


def apply_bpe_merges(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return a word's token ids by merging adjacent pairs, lowest rank first and leftmost on ties.

    A word already in the vocabulary maps to a single token. A heap keeps very long words fast.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Linked list of tokens, indexed by start byte: each token's end (0 if no token starts there)
    # and the previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
