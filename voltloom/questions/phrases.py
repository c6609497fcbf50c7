"""Extract phrases from a question's `text`, leaving only the unrecognized words."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
_LATIN = "".join(map(chr, range(0xE0, 0x180)))

NUMBER = rf"(?:\d{{1,4}}|{'|'.join(_NUMBER_WORDS)})"
EXCLUDING = "(?:excluding|except(?: for| in)?|outside(?: of)?|other than|without)"


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, strip accents and collapse non-alphanumeric runs to single spaces."""
    base_letters = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _LATIN)
    unaccented = F.regexp_replace(
        F.translate(F.lower(text), _LATIN, base_letters), r"\p{M}", ""
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def take(df: DataFrame, output_column: str, pattern: str) -> DataFrame:
    """Move the first whole-word `pattern` match from `text` to `output_column` (null if none)."""
    word_pattern = rf"\b(?:{pattern})\b"
    matched_text = F.regexp_substr("text", F.lit(word_pattern))
    remaining_text = F.regexp_replace("text", f"^(.*?){word_pattern} ?", "$1")
    return df.withColumns({output_column: matched_text, "text": remaining_text})


def extract_number(phrase_column: str) -> Column:
    """Return the first number in a phrase, in digits or spelled out, or null if there is none."""
    matched_text = F.regexp_substr(phrase_column, F.lit(rf"\b{NUMBER}\b"))
    word_value = F.array_position(F.lit(_NUMBER_WORDS), matched_text).cast("int")
    return F.coalesce(matched_text.try_cast("int"), word_value)


def classify_phrase(phrase_column: str, patterns: dict[str, str]) -> Column:
    """Return the first key of `patterns` whose regex has a whole-word match in the phrase."""
    text = F.col(phrase_column)
    cases = (
        F.when(text.rlike(rf"\b(?:{pattern})\b"), label)
        for label, pattern in patterns.items()
    )
    return F.coalesce(*cases)
