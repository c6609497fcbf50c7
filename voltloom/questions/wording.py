"""Parse a question into its measure, filters, time period, and grouping or ranking.

Each part is extracted from the text in turn: places, devices, period, measure, grouping and
aggregate. Any remaining word, except a stop word, could change the meaning and causes a rejection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.questions.metrics import MEASURES, get_measure_attribute
from voltloom.questions.periods import with_period
from voltloom.questions.phrases import (
    EXCLUDING,
    NUMBER,
    classify_phrase,
    extract_number,
    normalize_text,
    take,
)
from voltloom.questions.places import with_places
from voltloom.sources.catalog import BILLING_SUMMARY
from voltloom.sources.scratch import checkpointed

# Dimensions that a question can filter on or exclude, besides areas.
FILTER_PATTERNS = {
    "band": r"(?:service )?band \w",
    "transformer": r"transformer \d+",
    "meter": r"meter \d+",
}

_SUBJECTS = {
    "transformer": "transformers?",
    "meter": "meters?|customers?|consumers?",
    "area": "areas?|districts?|neighbou?rhoods?|^where",
    "band": "(?:service )?bands?",
    "day": "days?|dates?|^when",
}
_SUBJECT = f"(?:{'|'.join(_SUBJECTS.values())})"
_RANK_DIRECTIONS = {
    "maximum": "highest|most|largest|greatest|biggest",
    "minimum": "lowest|least|fewest|smallest|bottom",
    "best": "best",
    "worst": "worst",
}
_RANK_DIRECTION = "|".join(_RANK_DIRECTIONS.values())
_AGGREGATES = {
    "mean": "average|mean|typical",
    "maximum": "maximum|max|peak|longest",
    "minimum": "minimum|shortest",
    "total": "total|sum",
}
_UNITS = {
    "kWh": "kwh",
    "kW": "kw",
    "kVA": "kva",
    "V": "volts",
    "%": "percent",
    "naira": "naira",
    "min": "minutes",
}
_PHRASES = {
    "unit_asked": f"(?:in|how many|how much) (?:{'|'.join(_UNITS.values())})",
    "how_long": "how long",
    "ranking": f"(?:(?:which|what|top) (?:{NUMBER} )?|{NUMBER} ){_SUBJECT}|^where|^when",
    "end": _RANK_DIRECTION,
    "aggregate": "|".join(_AGGREGATES.values()),
    "daily": "daily|per day",
    "breakdown": f"(?:down )?(?:by|per|each|every) {_SUBJECT}",
    "request": "break(?: down)?|broken",
}
_STOP_WORDS = """a all an are at bring brings by can consume consumed could did do does during for give
had has have hello hey hi how in is it list me much network of on over overall please s show tell
thanks the there use used uses was we were what with you"""


def parse_questions(questions: DataFrame, locations: DataFrame) -> DataFrame:
    """Parse distinct (asked, question, now) rows, putting any rejection reason in `objection`.

    Adds the `measure`, its `aggregate`, and whether that applies to `daily` totals; the filters
    from `with_places`, `with_period` and `FILTER_PATTERNS`, the last with `except_` variants; the
    `split_by` dimension; and for rankings, the top N (`leaders`) and sort order (`highest_wins`).
    `roll_call` flags a "which" question with no sort order, which lists all non-zero subjects.
    """
    parsed = questions.withColumn(
        "text", F.coalesce(normalize_text("question"), F.lit(""))
    )
    parsed = checkpointed(with_places(parsed, locations))
    for name, pattern in FILTER_PATTERNS.items():
        parsed = take(
            take(parsed, f"except_{name}", f"{EXCLUDING} {pattern}"), name, pattern
        )
    filter_columns = [
        prefix + name for name in FILTER_PATTERNS for prefix in ("", "except_")
    ]
    parsed = parsed.withColumns(
        {
            column: F.upper(F.substring_index(column, " ", -1))
            for column in filter_columns
        }
    )

    parsed = with_period(parsed).withColumn(
        "measure",
        classify_phrase("text", {measure.name: measure.words for measure in MEASURES}),
    )
    measure_pattern = get_measure_attribute(
        lambda measure: rf"^(.*?)\b(?:{measure.words})\b ?"
    )
    remaining_text = F.regexp_replace("text", measure_pattern, "$1")
    parsed = parsed.withColumn("text", F.coalesce(remaining_text, "text"))
    for name, pattern in _PHRASES.items():
        parsed = take(parsed, name, pattern)
    intents = _with_intent(checkpointed(parsed))
    temp_columns = ["unit_asked", "how_long", "ranking", "end", "breakdown", "request"]
    return intents.withColumn("objection", _rejection_reason()).drop(
        "text", *temp_columns
    )


def _with_intent(questions: DataFrame) -> DataFrame:
    kind = get_measure_attribute(lambda measure: measure.kind)
    is_ranking = F.col("ranking").isNotNull()
    direction = classify_phrase("end", _RANK_DIRECTIONS)
    explicit_aggregate = classify_phrase("aggregate", _AGGREGATES)
    higher_is_better = get_measure_attribute(lambda measure: measure.higher_is_better)
    inferred_descending = F.when(
        direction.isin("best", "worst"), (direction == "best") == higher_is_better
    )
    is_descending = F.coalesce(inferred_descending, direction == "maximum")
    implied_aggregate = F.when(is_descending, "maximum").when(~is_descending, "minimum")

    # In a ranking "highest" sets the sort order; elsewhere it selects the maximum aggregate.
    aggregate = F.coalesce(
        explicit_aggregate,
        F.when(~is_ranking, implied_aggregate),
        get_measure_attribute(lambda m: m.usual),
    )
    has_daily_phrase = F.col("daily").isNotNull()
    uses_daily_totals = (aggregate != "total") & (
        (kind == "amount") | (kind == "length") & has_daily_phrase
    )
    split_by = F.coalesce(
        classify_phrase("ranking", _SUBJECTS),
        classify_phrase("breakdown", _SUBJECTS),
        F.when(has_daily_phrase & ~uses_daily_totals, "day"),
    )
    is_nested = is_ranking & F.col("breakdown").isNotNull()
    is_nested |= has_daily_phrase & ~uses_daily_totals & (split_by != "day")
    is_nested |= ~is_ranking & (explicit_aggregate != implied_aggregate)
    top_n = extract_number("ranking")
    has_sort_order = (
        direction.isNotNull() | top_n.isNotNull() | aggregate.isin("maximum", "minimum")
    )
    is_unranked_list = (
        is_ranking & ~has_sort_order & ~F.col("ranking").startswith("top")
    )
    return questions.withColumns(
        {
            "aggregate": aggregate,
            "daily": uses_daily_totals,
            "split_by": split_by,
            "leaders": F.when(
                is_ranking & ~is_unranked_list, F.coalesce(top_n, F.lit(1))
            ),
            "roll_call": is_unranked_list,
            "highest_wins": F.coalesce(
                is_descending, explicit_aggregate != "minimum", F.lit(True)
            ),
            "is_nested": is_nested,
        }
    )


def _rejection_reason() -> Column:
    """Return the reason a question cannot be answered, or null if it is valid."""
    kind = get_measure_attribute(lambda m: m.kind)
    measure_names = ", ".join(measure.name for measure in MEASURES)
    unknown_words = F.array_except(
        F.split("text", " "), F.lit(["", *_STOP_WORDS.split()])
    )
    is_billing_measure = get_measure_attribute(
        lambda measure: measure.table == BILLING_SUMMARY
    )
    needs_meter_grain = F.coalesce("meter", "except_meter").isNotNull() | (
        F.col("split_by") == "meter"
    )
    is_total = F.col("aggregate") == "total"
    unit = get_measure_attribute(lambda measure: measure.unit)
    has_unit_mismatch = classify_phrase("unit_asked", _UNITS) != unit
    has_unit_mismatch |= F.col("how_long").isNotNull() & (unit != "min")
    lacks_sort_order = F.col("roll_call") & (kind == "level")
    is_valid_period = F.coalesce(
        F.col("first_date") <= F.col("last_date"), F.lit(False)
    )

    def format_message(template: str) -> Column:
        return F.format_string(template, "measure", "aggregate")

    return (
        F.when(
            F.col("measure").isNull(), f"Not understood. Ask about: {measure_names}."
        )
        .when(
            F.size(unknown_words) > 0,
            F.format_string("Not understood: %s.", F.array_join(unknown_words, " ")),
        )
        .when(F.col("is_nested"), "Ask for one figure, split or ranked in one way.")
        .when(has_unit_mismatch, format_message("The %s is not kept in that unit."))
        .when(lacks_sort_order, format_message("Ask for the highest or the lowest %s."))
        .when(
            F.col("period").isNotNull() & ~is_valid_period, "There is no such period."
        )
        .when(
            needs_meter_grain & ~is_billing_measure,
            format_message("The %s is not kept per meter."),
        )
        .when(
            F.col("after").isNotNull() & is_billing_measure,
            format_message("The %s is kept per day."),
        )
        .when(
            (kind == "level") & is_total | (kind == "members") & ~is_total,
            format_message("The %s has no %s."),
        )
    )
