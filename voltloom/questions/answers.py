"""Answer a DataFrame of questions and format the results as sentences."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.questions.figures import compute_metrics
from voltloom.questions.metrics import get_measure_attribute
from voltloom.questions.wording import parse_questions
from voltloom.sources.catalog import DIM_LOCATIONS, FACT_METERS, Table
from voltloom.sources.scratch import checkpointed


def answer_questions(
    questions: DataFrame,
    read_table: Callable[[Table], DataFrame],
    now: datetime | None = None,
) -> DataFrame:
    """Answer each row's `question` from the tables returned by `read_table`.

    Keeps the input columns and adds the parsed `measure` and `aggregate`, the `value` and `unit`,
    and the `answer` as a sentence. A breakdown or ranking returns one row per `subject`. Rankings
    also set `rank_no`, with ties broken by id or name. A question that cannot be parsed or has no
    data returns one row, with a null value and an explanatory answer.

    Relative dates such as "today" are resolved against the row's `asked_at`. Without that column
    they use `now`, which defaults to the latest ingestion time of the readings. Only the tables
    that the questions need are scanned.
    """
    if "asked_at" in questions.columns:
        reference_time = F.col("asked_at")
    else:
        reference_time = F.lit(now) if now else _get_reference_time(read_table)
    join_key = F.md5(F.concat_ws(" ", F.unix_micros(reference_time), "question"))
    distinct_questions = questions.select(
        join_key.alias("asked"), "question", reference_time.alias("now")
    ).distinct()
    parsed = checkpointed(
        parse_questions(distinct_questions, read_table(DIM_LOCATIONS))
    )
    metrics = compute_metrics(parsed.where(F.col("objection").isNull()), read_table)
    answers = parsed.join(metrics, "asked", "left").withColumn(
        "unit", get_measure_attribute(lambda m: m.unit)
    )
    result_columns = ["measure", "aggregate", "rank_no", "subject", "value", "unit"]
    answers = answers.select(
        F.col("asked").alias("_key"), *result_columns, _format_answer().alias("answer")
    )
    keyed_questions = questions.drop(*result_columns, "answer").withColumn(
        "_key", join_key
    )
    return keyed_questions.join(answers, "_key").drop("_key")


def _get_reference_time(read_table: Callable[[Table], DataFrame]) -> Column:
    latest_micros = (
        read_table(FACT_METERS).agg(F.unix_micros(F.max("ingestion_time"))).first()[0]
    )
    return (
        F.lit(datetime.now(UTC))
        if latest_micros is None
        else F.timestamp_micros(F.lit(latest_micros + 1))
    )


def _format_answer() -> Column:
    filter_text = F.expr(
        """concat_ws(' ', 'for meter ' || meter, 'on transformer ' || transformer,
        'in ' || initcap(place), 'in band ' || band, 'outside ' || initcap(except_place),
        'without band ' || except_band, 'without transformer ' || except_transformer,
        'without meter ' || except_meter,
        CASE WHEN after IS NOT NULL THEN 'in the ' || period
        WHEN period RLIKE '^(before|until)' THEN 'until ' || last_date
        WHEN first_date = last_date THEN 'on ' || first_date
        ELSE nvl('from ' || first_date || ' to ' || last_date, 'over all dates') END)"""
    )
    is_distinct_count = get_measure_attribute(lambda measure: measure.kind == "members")
    metric_text = F.concat_ws(
        " ",
        F.when(~is_distinct_count, F.col("aggregate")),
        F.when(F.col("daily"), "daily"),
        "measure",
    )
    subject_text = F.expr(
        """if(value IS NULL, '', nvl(', ' || split_by || ' ' || nvl(subject, 'unknown'), '')
        || nvl(' (' || if(highest_wins, 'highest', 'lowest') || ', no. ' || rank_no || ')', ''))"""
    )
    value_text = F.expr("""nvl(trim(format_number(value, '#,##0.###') || ' ' || unit),
        if(roll_call, 'none on record', 'no data'))""")
    sentence = F.format_string(
        "The %s %s%s: %s.", metric_text, filter_text, subject_text, value_text
    )
    return F.coalesce("objection", sentence)
