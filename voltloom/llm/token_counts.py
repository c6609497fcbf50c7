"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. A Viterbi pass tracks
only the best score and its piece count at each position, so no lattice or backtracking is needed.
The rules follow the SentencePiece and Hugging Face unigram models:

- ties between paths to a position are broken in favor of the longest final piece;
- an out-of-vocabulary character scores 10 below the lowest-scoring piece. With byte fallback it
  counts as one token per UTF-8 byte; otherwise a run of such characters counts as one token.

Scores are accumulated per word in double precision. A tokenizer that uses lower precision may rank
two paths differently when their scores differ by less than its rounding error.
"""

import heapq
import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.llm.corpus import normalize_text

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Cap the vocabulary size because it is broadcast to every executor.
MAX_PIECES = 2_000_000

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces of a unigram tokenizer and their scores.

    Text is normalized by `sentencepiece_model` if provided. Otherwise each space is replaced with
    `SPACE`, and a leading `SPACE` is prepended.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    sentencepiece_model: bytes | None = None

    def __post_init__(self) -> None:
        if not 0 < len(self.scores) <= MAX_PIECES:
            raise ValueError(f"A vocabulary needs between 1 and {MAX_PIECES} pieces")

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramVocabulary":
        """Load the non-special pieces of a `.model` file, regardless of its training algorithm."""
        model = Path(path).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = range(processor.get_piece_size())
        normal_ids = (i for i in ids if not any(check(i) for check in special_checks))
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in normal_ids}
        return cls(scores, any(map(processor.is_byte, ids)), model)


def with_token_counts(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace `n_tokens`, the token count of each document's full text.

    Null or empty text has 0 tokens. Rows are counted independently, regardless of their ids.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        vars(vocabulary)
    )

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(UnigramVocabulary(**broadcast_vocabulary.value))
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return documents.withColumn("n_tokens", token_count(normalize_text("text")))


class PieceCounter(dict[str, int]):
    """Token counter whose dict entries cache the piece counts of recently seen words."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        super().__init__()
        scores = vocabulary.scores
        model = vocabulary.sentencepiece_model
        self._normaliser = model and sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._byte_fallback = vocabulary.byte_fallback
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY, False)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()

        # Words can be counted independently unless a piece or unknown run can span a word boundary.
        has_multiword_pieces = any(SPACE in piece.lstrip(SPACE) for piece in scores)
        can_split_words = not has_multiword_pieces and (
            self._byte_fallback or SPACE in self._alphabet
        )
        self._words = re.compile(
            f"{SPACE}*[^{SPACE}]+|{SPACE}+" if can_split_words else "(?s).+"
        )

    def count(self, text: str) -> int:
        """Return the number of pieces in `text`."""
        if self._normaliser is not None:
            text = self._normaliser.normalize(text)
        elif text:
            text = SPACE + text.replace(" ", SPACE)
        return sum(map(self.__getitem__, self._words.findall(text)))

    def __missing__(self, word: str) -> int:
        piece_count = self._viterbi(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = piece_count
        return piece_count

    def _viterbi(self, word: str) -> int:
        # Matches with the same end position arrive longest first, so the strict comparison below
        # keeps the longest piece on ties.
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            unknown_matches = (
                (i, self._unknown)
                for i, c in enumerate(word)
                if c not in self._alphabet
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        best = [(0.0, 0, True)] + [(-math.inf, 0, True)] * len(word)
        for end, (length, score, is_piece) in matches:
            prefix_score, piece_count, follows_piece = best[end + 1 - length]
            if prefix_score + score > best[end + 1][0]:
                if is_piece:
                    piece_count += 1
                else:
                    piece_count += (
                        len(word[end].encode())
                        if self._byte_fallback
                        else follows_piece
                    )
                best[end + 1] = (prefix_score + score, piece_count, is_piece)
        return best[-1][1]
