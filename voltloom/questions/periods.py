"""Parse a question's time period relative to `now`, the UTC timestamp at which it was asked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import HOUR, to_micros, utc_date
from voltloom.questions.phrases import NUMBER, extract_number, take

MONTHS = "january february march april may june july august september october november december"

_MONTH = f"(?:{MONTHS.replace(' ', '|')})"
_YEAR = r"[12]\d{3}"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_DATE = (
    rf"(?:{_YEAR} \d\d \d\d|(?:{_DAY} (?:of )?{_MONTH}|{_MONTH} {_DAY})(?: {_YEAR})?)\b"
)
_OPEN_RANGE_PREFIX = "(?:since|after|before|until)"
_PERIOD = "|".join(
    [
        f"(?:from|between) {_DATE} (?:to|through|until|and) {_DATE}",
        f"(?:{_OPEN_RANGE_PREFIX} )?(?:{_DATE}|(?<!^){_MONTH}(?: {_YEAR})?|(?:this|last) (?:week|month|year))",
        f"(?:{_OPEN_RANGE_PREFIX} )?(?:today|yesterday)|(?:until )?now|(?:in|{_OPEN_RANGE_PREFIX}) {_YEAR}",
        f"(?:last|past) (?:{NUMBER} (?:week|day|hour)s?|hour)|past week",
    ]
)


def with_period(questions: DataFrame) -> DataFrame:
    """Extract the `period` phrase from `text`, and add its start and end bounds.

    Adds `first_date` and `last_date`, plus `after` and `until` for periods given in hours. All are
    null if the question has no period, and invalid dates are also null. Weeks start on Monday. A
    month without a year resolves to its latest occurrence that has started, and a date without a
    year is at most a month ahead. "Since" and "until" are inclusive; "after" and "before" are not.
    """
    phrase, today = F.col("period"), F.col("today")
    month_number = _extract_month(phrase)
    temp_columns = {
        "today": utc_date("now"),
        "dates": F.regexp_extract_all(phrase, F.lit(rf"\b({_DATE})")),
        "length": F.coalesce(extract_number("period"), F.lit(1)),
        "year": _extract_year(phrase),
    }
    lookback_start = F.timestamp_micros(
        F.unix_micros("now") - F.col("length") * to_micros(HOUR)
    )
    week_start, month_start, year_start = (
        F.trunc(today, unit) for unit in ("week", "month", "year")
    )
    default_year = F.year(today) - (month_number > F.month(today)).cast("int")
    named_month = F.make_date(F.coalesce("year", default_year), month_number, F.lit(1))
    named_year = F.make_date("year", F.lit(1), F.lit(1))
    is_in_hours = phrase.contains("hour")
    lookback_days = F.col("length") * F.when(phrase.contains("week"), 7).otherwise(1)
    endpoints = (
        F.when(
            F.size("dates") > 0,
            F.transform("dates", lambda text: _parse_date(text, today)),
        )
        .when(phrase.rlike(r"today|now"), F.array(today))
        .when(phrase.contains("yesterday"), F.array(today - 1))
        .when(phrase.contains("this week"), F.array(week_start, week_start + 6))
        .when(phrase.contains("last week"), F.array(week_start - 7, week_start - 1))
        .when(phrase.contains("this month"), F.array(month_start, F.last_day(today)))
        .when(
            phrase.contains("last month"),
            F.array(F.add_months(month_start, -1), month_start - 1),
        )
        .when(
            phrase.contains("this year"),
            F.array(year_start, F.add_months(year_start, 12) - 1),
        )
        .when(
            phrase.contains("last year"),
            F.array(F.add_months(year_start, -12), year_start - 1),
        )
        .when(is_in_hours, F.array(utc_date(lookback_start), today))
        .when(
            phrase.rlike("day|week"),
            F.array(F.date_sub(today, lookback_days - 1), today),
        )
        .when(month_number > 0, F.array(named_month, F.last_day(named_month)))
        .when(F.col("year") > 0, F.array(named_year, F.add_months(named_year, 12) - 1))
    )
    first_date = F.get("ends", 0)
    last_date = F.try_element_at("ends", F.lit(-1))
    min_date = F.lit("0001-01-01").cast("date")
    date_range = (
        F.when(phrase.startswith("since"), F.array(first_date, today))
        .when(phrase.startswith("after"), F.array(last_date + 1, today))
        .when(phrase.startswith("before"), F.array(min_date, first_date - 1))
        .when(phrase.startswith("until"), F.array(min_date, last_date))
        .otherwise(F.array(first_date, last_date))
    )
    bounds = {
        "first_date": date_range[0],
        "last_date": date_range[1],
        "after": F.when(is_in_hours, lookback_start),
        "until": F.when(is_in_hours, F.col("now")),
    }
    parsed = (
        take(questions, "period", _PERIOD)
        .withColumns(temp_columns)
        .withColumn("ends", endpoints)
    )
    return parsed.withColumns(bounds).drop(*temp_columns, "ends")


def _parse_date(text: Column, today: Column) -> Column:
    def build_date(year: Column) -> Column:
        day = F.regexp_substr(text, F.lit(r"\b\d\d?(?!\d)"))
        return F.concat_ws("-", year, _extract_month(text), day).try_cast("date")

    next_month = F.add_months(today, 1)
    default_year = F.year(next_month) - (
        _extract_month(text) > F.month(next_month)
    ).cast("int")
    textual_date = build_date(F.coalesce(_extract_year(text), default_year))
    numeric_date = F.translate(text, " ", "-").try_cast("date")
    return F.when(text.rlike("[a-z]"), textual_date).otherwise(numeric_date)


def _extract_month(text: Column) -> Column:
    return F.array_position(
        F.lit(MONTHS.split()), F.regexp_substr(text, F.lit(_MONTH))
    ).cast("int")


def _extract_year(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(_YEAR)).cast("int")
