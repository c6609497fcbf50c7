"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random bipolar vector. A trigram is encoded by rotating its letter
vectors by position and binding them (element-wise product). A text is encoded by bundling (summing)
its trigram vectors, each weighted by the square root of its count so that repeated words do not
dominate. A language's prototype bundles its training texts, and each text is assigned to the
prototype with the highest cosine similarity.

Case is ignored, and every run of non-letters is collapsed to one space.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.llm import arrays
from voltloom.llm.corpus import normalize_text
from voltloom.llm.vectors import sum_vectors_by_row

DIMENSIONS = 4096
UNDETERMINED = "und"
# The prototypes are shipped to every task and take 33 MB at this limit.
MAX_LANGUAGES = 1000
# Familiarity is about 1 for a trained language, and below 0.1 for other scripts or random letters.
MIN_FAMILIARITY = 0.2

_NGRAM_SIZE = 3
_TEXT_BATCH_SIZE = 512
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's unit-norm prototype and the mean projection of its trigrams onto it."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    typical: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Predict the language of the full text, as a struct of `lang`, `score` and `familiarity`.

        `score` is the cosine similarity to the language's prototype, clipped at 0; it is low for
        any short text. `familiarity` does not drop for short texts, so use it to reject unknown
        languages. Ties are broken alphabetically. Returns (und, 0, 0) if the text is null or has no
        letters, or if no languages were trained.
        """

        @F.arrow_udf("struct<lang: string, score: double, familiarity: double>")
        def language(texts: pa.Array) -> pa.Array:
            slices = arrays.slice_texts(texts, max_rows=_TEXT_BATCH_SIZE)
            return pa.concat_arrays([self.compare(texts[rows]) for rows in slices])

        return language(normalize_text(text))

    def compare(self, texts: pa.Array) -> pa.StructArray:
        """Compute the `identify` results for a batch of a few hundred texts."""
        trigrams = _Trigrams.of(texts)
        lang_ids = np.full(len(texts), len(self.languages))
        score, familiarity = np.zeros((2, len(texts)))
        if self.languages:
            total_weights = np.bincount(trigrams.text, trigrams.weight, len(texts))
            has_letters = total_weights > 0
            vectors = trigrams.bundle(
                trigrams.text, trigrams.weight, len(texts), self.prototypes.shape[1]
            )
            vectors = vectors[has_letters]
            projections = (vectors @ self.prototypes.T).round(6)
            lang_ids[has_letters], max_projection = projections.argmax(
                axis=1
            ), projections.max(axis=1).clip(0)
            score[has_letters] = np.minimum(
                max_projection / np.linalg.norm(vectors, axis=1), 1
            )
            familiarity[has_letters] = (
                max_projection
                / total_weights[has_letters]
                / self.typical[lang_ids[has_letters]]
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        results = {"lang": labels, "score": score, "familiarity": familiarity}
        return pa.record_batch(results).to_struct_array()


def filter_known_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Return the rows in a trained language unchanged, or all rows if no languages were trained."""
    if not profiles.languages:
        return documents
    return documents.where(profiles.identify("text")["familiarity"] >= min_familiarity)


def fit(examples: DataFrame, dimensions: int = DIMENSIONS) -> LanguageProfiles:
    """Train language prototypes on all `examples` (text, lang), weighting each row equally.

    Rows with a null language or no letters are skipped, and other columns are ignored.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError(
            "The number of dimensions must be a multiple of 8, and 64 at least"
        )
    examples = examples.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), normalize_text("text").alias("text")
    )
    lang_rows = examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
    labels = pa.array(sorted(row.lang for row in lang_rows), pa.string())

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each language's partial vector sum, with its total trigram weight appended."""
        totals = np.zeros((len(labels), dimensions + 1))
        for batch in batches:
            for rows in arrays.slice_texts(batch["text"], max_rows=_TEXT_BATCH_SIZE):
                trigrams = _Trigrams.of(batch["text"][rows])
                lang_ids = pc.index_in(batch["lang"][rows], labels).to_numpy()[
                    trigrams.text
                ]
                text_norms = np.sqrt(np.bincount(trigrams.text, trigrams.weight**2))
                weights = trigrams.weight / text_norms[trigrams.text]
                totals[:, :-1] += trigrams.bundle(
                    lang_ids, weights, len(labels), dimensions
                )
                totals[:, -1] += np.bincount(lang_ids, weights, len(labels))
        seen_ids = np.flatnonzero(totals[:, -1])
        yield pa.record_batch(
            {"row": seen_ids, "vector": arrays.matrix_to_vectors(totals[seen_ids])}
        )

    partial_sums = examples.mapInArrow(sum_partition, "row long, vector array<double>")
    sums = sum_vectors_by_row(partial_sums, len(labels), dimensions + 1)
    is_trained = sums[:, -1] > 0
    vectors = sums[is_trained, :-1]
    total_weights = sums[is_trained, -1]
    norms = np.linalg.norm(vectors, axis=1)
    languages = tuple(labels.filter(is_trained).to_pylist())
    return LanguageProfiles(languages, vectors / norms[:, None], norms / total_weights)


def code_point_sign_bits(code_point: int, dimensions: int) -> np.ndarray:
    """Return a code point's random vector, packed eight signs per byte; a set bit means -1."""
    hasher = hashlib.shake_128(int(code_point).to_bytes(4, "little"))
    return np.frombuffer(hasher.digest(dimensions // 8), np.uint8)


@dataclass(frozen=True)
class _Trigrams:
    """Sparse trigram weights for a batch of texts, with one entry per (trigram, text) pair.

    `letters` stores each distinct trigram as indices into `alphabet`. The entries of trigram `i`
    are the slice `bounds[i]:bounds[i + 1]` of `text` and `weight`.
    """

    alphabet: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Trigrams":
        space = ord(" ")
        padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
        code_points, offsets = arrays.extract_code_points(padded)
        code_points = arrays.classify_code_points(
            code_points, lambda c: ord(c.lower()[0]) if c.isalpha() else space, int
        )
        keep_mask = (code_points != space) | np.roll(code_points != space, 1)
        keep_mask[offsets[:-1]] = True
        code_points = code_points[keep_mask]
        text_ids = arrays.parent_indices(offsets)[keep_mask]

        is_present = np.bincount(code_points) > 0
        alphabet = np.flatnonzero(is_present)
        letter_ids = (np.cumsum(is_present) - 1).take(code_points)
        n_windows = max(len(letter_ids) - _NGRAM_SIZE + 1, 0)
        keys = np.zeros(n_windows, np.int64)
        for position in range(_NGRAM_SIZE):
            keys = keys * len(alphabet) + letter_ids[position : position + n_windows]
        within_text = text_ids[:n_windows] == text_ids[_NGRAM_SIZE - 1 :]
        entries, counts = arrays.tally(
            (keys * len(texts) + text_ids[:n_windows])[within_text]
        )
        keys, text_ids = np.divmod(entries, len(texts))
        offsets = arrays.run_offsets(keys)
        letters = np.column_stack(
            np.unravel_index(keys[offsets[:-1]], [len(alphabet)] * _NGRAM_SIZE)
        )
        return cls(alphabet, letters, offsets, text_ids, np.rint(np.sqrt(counts)))

    def bundle(
        self, group_ids: np.ndarray, weights: np.ndarray, n_groups: int, dimensions: int
    ) -> np.ndarray:
        """Sum the entries' weighted trigram vectors by `group_ids` into `n_groups` vectors."""
        bits = np.array(
            [
                code_point_sign_bits(code_point, dimensions)
                for code_point in self.alphabet
            ]
        )
        rotated = [
            np.roll(bits, _NGRAM_SIZE - 1 - position, axis=1)
            for position in range(_NGRAM_SIZE)
        ]
        negative_sums = np.zeros((n_groups, dimensions), np.float32)
        for start in range(0, len(self.letters), _NGRAM_BATCH_SIZE):
            letters = self.letters[start : start + _NGRAM_BATCH_SIZE]
            offsets = self.bounds[start : start + len(letters) + 1]
            entries = slice(offsets[0], offsets[-1])
            flat_indices = group_ids[entries] * len(letters) + arrays.parent_indices(
                offsets
            )
            batch_weights = np.bincount(
                flat_indices, weights[entries], n_groups * len(letters)
            ).astype(np.float32)
            # Multiplying signs is equivalent to XORing their sign bits.
            trigram_bits = np.bitwise_xor.reduce(
                [table[ids] for table, ids in zip(rotated, letters.T)]
            )
            negative_sums += batch_weights.reshape(n_groups, -1) @ np.unpackbits(
                trigram_bits, axis=1
            ).astype(np.float32)
        return np.bincount(group_ids, weights, n_groups)[:, None] - 2 * negative_sums
