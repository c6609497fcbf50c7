"""Language-agnostic document statistics: length, character composition and repetition."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from voltloom.llm import arrays
from voltloom.llm.corpus import normalize_text

_CHAR_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "newline",
    "stop",
    "outcry",
    "symbol",
    "control",
)
_REPETITION_METRICS = ("repeated", "commonest", "stuttered")

STATISTIC_NAMES = (
    "log_characters",
    "log_word_length",
    "log_line_length",
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    *(
        f"{metric}_{unit}_share"
        for unit in ("word", "line")
        for metric in _REPETITION_METRICS
    ),
)

_WORD_TABLE = arrays.build_translation_table(r"[^\x20\x09-\x0D]+")
_LINE_TABLE = arrays.build_translation_table(r"[^\r\n]+")
_CLASS_BY_CHARACTER = {
    **dict.fromkeys("\r\n", "newline"),
    **dict.fromkeys("\t", "space"),
    **dict.fromkeys(".,;:。，、", "stop"),
    **dict.fromkeys("!?¡¿！？", "outcry"),
}
# Keyed by the first letter of the Unicode general category.
_CLASS_BY_UNICODE_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "Z": "space",
    "C": "control",
}


def compute_text_statistics(text: Column | str) -> Column:
    """Return an array of statistics in `STATISTIC_NAMES` order; all zeros for null or empty text.

    Shares are square-root transformed to spread out small values.
    """

    @F.arrow_udf("array<double>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        chunk_stats = [
            measure(texts[row_slice]) for row_slice in arrays.slice_texts(texts)
        ]
        return arrays.matrix_to_vectors(np.vstack(chunk_stats))

    return text_statistics(normalize_text(text))


def measure(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in `STATISTIC_NAMES`."""
    code_points, offsets = arrays.extract_code_points(texts)
    flat_indices = arrays.parent_indices(offsets) * len(
        _CHAR_CLASSES
    ) + arrays.classify_code_points(code_points, _classify_character, np.uint8)
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(_CHAR_CLASSES)
    ).reshape(len(texts), -1)
    char_counts = np.diff(offsets)
    (word_counts, word_repetition), (line_counts, line_repetition) = (
        _compute_repetition_stats(texts, table) for table in (_WORD_TABLE, _LINE_TABLE)
    )
    lengths = np.column_stack(
        [char_counts, char_counts / word_counts, char_counts / line_counts]
    )
    shares = np.hstack(
        [
            class_counts / np.maximum(char_counts, 1)[:, None],
            word_repetition,
            line_repetition,
        ]
    )
    return np.hstack([np.log1p(lengths), np.sqrt(shares)])


def _classify_character(character: str) -> int:
    if character.isupper():
        return _CHAR_CLASSES.index("capital")
    default_class = _CLASS_BY_UNICODE_CATEGORY.get(
        unicodedata.category(character)[0], "symbol"
    )
    return _CHAR_CLASSES.index(_CLASS_BY_CHARACTER.get(character, default_class))


def _compute_repetition_stats(
    texts: pa.Array, table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit (word or line) count, floored at 1, and its repetition ratios.

    The ratios cover duplicates of any earlier unit, duplicates of the most frequent unit, and
    consecutive duplicates.
    """
    units, offsets = arrays.split_words(texts, table)
    row_indices = arrays.parent_indices(offsets)
    keys = row_indices << 32 | units.indices.to_numpy()
    unique_keys, frequencies = arrays.tally(keys)
    total_repeats = np.bincount(unique_keys >> 32, frequencies - 1, len(texts))
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, frequencies - 1)
    consecutive_repeats = np.bincount(
        row_indices[1:][keys[1:] == keys[:-1]], minlength=len(texts)
    )
    unit_counts = np.maximum(np.diff(offsets), 1)
    return (
        unit_counts,
        np.column_stack([total_repeats, max_repeats, consecutive_repeats])
        / unit_counts[:, None],
    )
