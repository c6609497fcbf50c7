"""Match place mentions in a question against the area names in the data.

Names of any length are matched. An exact match on an area's full name, or on the part before the
first comma, takes precedence. Otherwise a mention resolves to all areas that have it as a prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.questions.periods import MONTHS
from voltloom.questions.phrases import EXCLUDING, normalize_text

# Words that do not match an area by themselves, even if they are a prefix of its name.
_COMMON_WORDS = (
    "a|all|an|and|area|at|band|day|each|energy|for|how|in|is|kwh|last|load|meter|month|most|of|on"
    rf"|power|service|the|this|to|top|total|transformer|week|\d+|{MONTHS.replace(' ', '|')}"
)


def with_places(questions: DataFrame, locations: DataFrame) -> DataFrame:
    """Extract up to one included and one excluded place from each `text`.

    Adds `place` and `except_place`, with the matching area names in `areas` and `except_areas`.
    """
    questions = questions.withColumn("words", F.split("text", " "))
    mentions = (
        _find_place_mentions(questions, locations)
        .groupBy("asked")
        .agg(F.collect_list("it").alias("all"))
    )

    def contains_position(mention: Column, position: Column) -> Column:
        return position.between(
            mention["start"], mention["start"] + mention["length"] - 1
        )

    def has_no_earlier_overlap(mention: Column) -> Column:
        start = mention["start"]
        return ~F.exists(
            "all",
            lambda other: (other["start"] < start) & contains_position(other, start),
        )

    def get_first_mention(excluded: bool) -> Column:
        candidates = F.filter(
            "all", lambda m: has_no_earlier_overlap(m) & (m["excluded"] == excluded)
        )
        return F.array_min(candidates)

    def is_unmatched_word(_: Column, position: Column) -> Column:
        is_matched = contains_position(F.col("meant"), position) | contains_position(
            F.col("unmeant"), position
        )
        return ~F.coalesce(is_matched, F.lit(False))

    with_mentions = questions.join(mentions, "asked", "left").withColumns(
        {
            "meant": get_first_mention(excluded=False),
            "unmeant": get_first_mention(excluded=True),
        }
    )
    place_columns = {
        "text": F.array_join(F.filter("words", is_unmatched_word), " "),
        "place": F.col("meant.place"),
        "areas": F.col("meant.areas"),
        "except_place": F.col("unmeant.place"),
        "except_areas": F.col("unmeant.areas"),
    }
    return with_mentions.withColumns(place_columns).drop(
        "words", "all", "meant", "unmeant"
    )


def _find_place_mentions(questions: DataFrame, locations: DataFrame) -> DataFrame:
    """Find the longest area name prefix that matches at each word position of a question.

    The span of an excluded place starts at its exclusion keyword.
    """
    areas = locations.select("area_name").distinct()
    areas = areas.withColumns(
        {
            "name": F.split(normalize_text("area_name"), " "),
            "short_name": normalize_text(F.substring_index("area_name", ",", 1)),
        }
    )
    start = F.col("start")
    word_matches = F.transform(
        "name", lambda word, i: word.eqNullSafe(F.get("words", start + i))
    )
    prefix_length = (
        F.array_position(F.array_append(word_matches, False), False) - 1
    ).cast("int")
    is_exact_match = (F.col("length") == F.size("name")) | (
        F.col("place") == F.col("short_name")
    )
    exclusion_phrase = F.regexp_substr(
        F.array_join(F.slice("words", 1, start), " "), F.lit(rf"\b{EXCLUDING}$")
    )
    mention = F.struct(
        (start - F.col("lead")).alias("start"),
        (F.col("length") + F.col("lead")).alias("length"),
        (F.col("lead") > 0).alias("excluded"),
        "place",
        "areas",
    )
    return (
        questions.select("asked", "words", F.posexplode("words").alias("start", "word"))
        .join(areas, F.col("word") == F.get("name", 0))
        .withColumn("length", prefix_length)
        .withColumn("place", F.array_join(F.slice("name", 1, F.col("length")), " "))
        .where(~F.col("place").rlike(rf"^(?:(?:{_COMMON_WORDS})\b ?)*$"))
        .withColumns(
            {
                "is_whole": is_exact_match,
                "lead": F.zeroifnull(F.array_size(F.split(exclusion_phrase, " "))),
            }
        )
        .groupBy("asked", "start", "lead", "length", "is_whole", "place")
        .agg(F.sort_array(F.collect_set("area_name")).alias("areas"))
        .groupBy("asked", "start")
        .agg(F.max_by(mention, F.struct("length", "is_whole")).alias("it"))
    )
