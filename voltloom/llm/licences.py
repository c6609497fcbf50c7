"""Detect licences by hashing their canonical text, using only Spark SQL functions.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, copyright lines
and spelling variants are ignored, but every other word must match. A modified licence therefore
never matches the original.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltloom.llm.corpus import prepare_texts, normalize_text
from voltloom.llm.expressions import replace_each
from voltloom.llm.licence_texts import iter_licence_texts
from voltloom.operators.joins import broadcast_if_small
from voltloom.sources.scratch import checkpointed

# Spelling variants and their canonical forms. Each word or stem must be long enough not to turn
# one word into another: replacing a bare "our", for example, would turn "four" into "for".
SPELLING_VARIANTS = (
    ("&", "and"),
    ("©", "(c)"),
    ("alogue", "alog"),  # analogue, catalogue
    ("artefact", "artifact"),
    ("centre", "center"),
    ("dgement", "dgment"),  # acknowledgement, judgement
    ("elled", "eled"),  # cancelled, labelled, modelled
    ("elling", "eling"),
    ("favour", "favor"),
    ("fulfill", "fulfil"),
    ("https", "http"),
    ("ization", "isation"),  # authorization, organization
    ("ize", "ise"),
    ("izing", "ising"),
    ("labour", "labor"),
    ("licenc", "licens"),
    ("lyz", "lys"),  # analyze
    ("offence", "offense"),
    ("practise", "practice"),
    ("programme", "program"),
    ("signall", "signal"),
    ("whilst", "while"),
    ("willful", "wilful"),
)

_RIGHTS_RESERVED = r"(?:[^\p{L}\p{N}]*all rights reserved)?"
# Matches a line that starts a copyright statement. Requiring a year, symbol or placeholder avoids
# matching a sentence that wraps just before "copyright", or a list item "(c)".
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\r\n]*(?:copyright:?[ \t]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4}).*"
    + _RIGHTS_RESERVED
)
# Matches the opening words of common licences and notices.
_LICENCE_START = (
    "permission (?:is|to)|redistribution and|everyone is permitted|spdx-licen"
    r"|(?:this \w+ is )?(?:licen[cs]ed|released|distributed) under"
)
# Matches an inline copyright statement in text without line breaks. Limited to one dated sentence
# so that added licence terms are not stripped: a full stop may only follow a short word like "Inc".
_COPYRIGHT_SENTENCE = (
    r"(?:copyright:?[ \t]*(?:\(c\)|©)?|©|\(c\))[ \t]*\d{4}"
    r"(?:(?!(?<=\p{L}{5})\.\s).){0,120}?"
    + _RIGHTS_RESERVED
    + rf"[^\p{{L}}\p{{N}}\r\n]*(?={_LICENCE_START}|(?m:$))"
)


def canonical_text(text: Column | str) -> Column:
    """Normalize a licence text to its canonical alphanumeric form. Null becomes an empty string."""
    body = F.lower(normalize_text(text))
    for pattern in (_COPYRIGHT_SENTENCE, _COPYRIGHT_LINE):
        body = F.regexp_replace(body, pattern, "")
    alphanumeric = F.regexp_replace(
        replace_each(body, SPELLING_VARIANTS), r"[^\p{L}\p{N}]+", ""
    )
    return replace_each(alphanumeric, [("copyrightowner", "copyrightholder")])


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of `canonical_text`."""
    return F.sha2(canonical_text(text), 256)


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return the texts in `licence_texts` as (licence, text), without needing a Python worker."""
    spdx_ids, texts = (
        F.split(F.lit("\0".join(values)), "\0") for values in zip(*iter_licence_texts())
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.arrays_zip(spdx_ids, texts)).alias("licence", "text")
    )


def read_licence_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of `IDENTIFIER.txt` files (e.g. the SPDX licence list) as (licence, text)."""
    identifier = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    texts = spark.read.text(path, wholetext=True)
    return texts.select(identifier.alias("licence"), F.col("value").alias("text"))


def scan_licences(
    documents: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text and each line against `known_licences` (licence, text).

    Returns `doc_id`, the full text's `digest`, its matching `licence` or null, and `notices`: the
    sorted licences matched by individual lines. Text that is null, empty, or empty after
    normalization matches nothing. If several known licences share a digest, the alphabetically
    first identifier is used. Null and duplicate ids are handled as in `deduplicate_by_doc_id`, and
    other columns are ignored.
    """
    known_licences = (
        built_in_licences(documents.sparkSession)
        if known_licences is None
        else known_licences
    )
    digests = checkpointed(
        known_licences.where(canonical_text("text") != "")
        .groupBy(canonical_digest("text").alias("digest"))
        .agg(F.min("licence").alias("licence"))
    )
    text_and_lines = F.concat(F.array("text"), F.split("text", "\n"))
    is_full_text = F.col("piece") == 0
    licence_match = F.struct("digest", "licence")
    return (
        prepare_texts(documents)
        .select("doc_id", F.posexplode(text_and_lines).alias("piece", "text"))
        .select("doc_id", "piece", canonical_digest("text").alias("digest"))
        .join(broadcast_if_small(digests, digests.count()), "digest", "left")
        .where(is_full_text | F.col("licence").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.max(F.when(is_full_text, licence_match)).alias("entire"),
            F.sort_array(F.collect_set(F.when(~is_full_text, F.col("licence")))).alias(
                "notices"
            ),
        )
        .select("doc_id", "entire.digest", "entire.licence", "notices")
    )
