import re

import pytest

from tests.grids import (
    Grid,
    at,
    make_location,
    make_reading,
    make_reclose,
    make_snapshot,
    make_tariff,
    make_trip,
)
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb,
    settings,
)
from voltloom.operators import skew
from voltloom.plans.definitions import open_tables
from voltloom.queries.asked import answer_question
from voltloom.queries.sql import statement
from voltloom.questions import figures
from voltloom.questions.answers import answer_questions
from voltloom.sources.scratch import checkpointed

# The last reading arrives on Wednesday 2026-04-01 at 10:00.
GRID = Grid(
    readings=[
        make_reading(10, 1, "2026-03-25 10:00", energy_kwh_interval=8.0),
        make_reading(10, 1, "2026-04-01 10:00", energy_kwh_interval=1.0),
        make_reading(
            11, 1, "2026-04-01 10:00", energy_kwh_interval=2.0, voltage_v=220.0
        ),
        make_reading(20, 2, "2026-04-01 10:00", energy_kwh_interval=4.0),
        make_reading(
            30, 3, "2026-03-31 10:00", energy_kwh_interval=16.0, power_factor=0.5
        ),
    ],
    snapshots=[
        make_snapshot(1, "2026-04-01 10:00", 120.0),
        make_snapshot(2, "2026-04-01 10:00", 0.0, status="offline"),
    ],
    events=[
        make_trip("a", 1, "2026-03-25 10:00"),
        make_reclose("b", 1, "2026-03-25 10:09"),
        make_trip("c", 2, "2026-03-30 10:00"),
        make_reclose("d", 2, "2026-03-30 10:01"),
        make_trip("e", 2, "2026-04-01 10:00"),
    ],
    locations=[
        make_location(1, "Harbour Phase 1", "A"),
        make_location(2, " HARBOUR east", "B"),
        make_location(3, "The Mills", "B"),
        make_location(4, None),
    ],
    tariffs=[make_tariff("A", 100.0), make_tariff("B", 10.0)],
)

# Synthetic questions mapped to their expected (subject, value).
EXPECTED_ANSWERS = {
    "Which transformer had the most outages this week?": ("2", 2),
    "Which transformer had the most outages last week?": ("1", 1),
    "What is the total energy cost for Harbour this month?": (None, 340),
    "how much did harbour phase 1 pay in march": (None, 800),
    "Energy cost in March 2025": (None, None),
    "How many kWh did The Mills consume yesterday?": (None, 16),
    "Total energy from 2026-03-25 to 2026-03-31": (None, 24),
    "Total energy since 2026-03-31": (None, 23),
    "Total energy over the past 8 days in band a": (None, 11),
    "Which area used the least electricity?": (" HARBOUR east", 4),
    "Which service band brings the most revenue?": ("A", 1100),
    "Which customer on transformer 1 had the highest bill today?": ("11", 200),
    "When did meter 10 use the most energy?": ("2026-03-25", 8),
    "Which transformer has the worst uptime?": ("2", 96.67),
    "Which transformer has the best uptime?": ("1", 100),
    "Where was the longest outage?": ("Harbour Phase 1", 9),
    "How long do outages last?": (None, 5),
    "How many outages did transformer 3 have?": (None, 0),
    "What was the peak load of transformer #1?": (None, 120),
    "What is the voltage at transformer 1 now?": (None, 230),
    "How many outages did meter 10 have?": (None, None),
    "Which meter had the most outages?": (None, None),
    "How many outages were there in Atlantis?": (None, None),
    "Which transformer has the minimum uptime?": ("2", 96.67),
    "Total energy in kWh this year": (None, 31),
    "Total energy in 2025": (None, None),
    "Energy cost last year": (None, None),
    "energy cost in atlantis": (None, None),
    "How long were the outages in total?": (None, 10),
    "What percentage of energy was used in Harbour?": (None, None),
    "What is the total outage duration?": (None, 10),
    "What is the average daily energy cost?": (None, 433.3333),
    "What was the highest daily energy consumption?": (None, 16),
    "What was the maximum voltage?": (None, 240),
    "What was the peak demand?": (None, 4.8),
    "How much energy was used on March 25?": (None, 8),
    "How much energy was used from 26 March 2026 through April 1st?": (None, 23),
    "How many outages in the last hour?": (None, 1),
    "How many outages in the past 49 hours?": (None, 2),
    "Total energy cost excluding Harbour": (None, 160),
    "Total energy in Harbour outside Harbour East excluding meter 10": (None, 2),
    "Outage count except band A, please": (None, 2),
    "How many transformers had outages?": (None, 2),
    "How many meters were active in April?": (None, 3),
    "Which transformer had the fewest outages?": ("3", 0),
    "Which meter has the lowest power factor?": ("30", 0.5),
    "Which area had the lowest maximum outage duration?": (" HARBOUR east", 1),
    "How long was transformer 2 offline?": (None, 0.5),
    "How long was the longest outage in minutes?": (None, 9),
    "How long was the average outage?": (None, 5),
    "What was the energy cost in naira yesterday?": (None, 160),
    "Total energy before March 31": (None, 8),
    "Total energy until March 31": (None, 24),
    "Total energy after March 25": (None, 23),
    "Total energy before this month": (None, 24),
    "Total energy in the past week": (None, 23),
    "Total energy over the last two weeks": (None, 31),
    "Which transformers had outages yesterday?": (None, None),
    "Will it rain tomorrow?": (None, None),
    "": (None, None),
    None: (None, None),
}
EXPECTED_RANKINGS = {
    "Top 5 transformers by outages": [("2", 2), ("1", 1), ("3", 0), ("4", 0)],
    "List the two days with the lowest energy use": [
        ("2026-04-01", 7),
        ("2026-03-25", 8),
    ],
    "Energy cost by area": [
        (" HARBOUR east", 40),
        ("Harbour Phase 1", 1100),
        ("The Mills", 160),
    ],
    "Show the meter count for each service band": [("A", 2), ("B", 2)],
    "Daily energy for meter 10": [("2026-03-25", 8), ("2026-04-01", 1)],
    "Break the energy cost down by band": [("A", 1100), ("B", 200)],
    "Which transformers had outages?": [("1", 1), ("2", 2)],
    "Which transformers were offline today?": [("2", 0.5)],
    "When did transformer 2 trip?": [("2026-03-30", 1), ("2026-04-01", 1)],
}
EXPECTED_REJECTIONS = {
    "How many outages in Harbour were caused by lightning?": "Not understood: caused lightning.",
    "Top 5 transformers by repair cost": "Not understood: repair.",
    "Total energy in Harbour and The Mills": "Not understood: and mills.",
    "How many outages were there in Atlantis?": "Not understood: atlantis.",
    "How many outages did meter 10 have?": "The outage count is not kept per meter.",
    "Energy cost in the last 6 hours": "The energy cost is kept per day.",
    "What is the total uptime?": "The uptime has no total.",
    "Total energy on February 30": "There is no such period.",
    "Which area used the most energy by day?": "Ask for one figure, split or ranked in one way.",
    "How many meters are down?": "Not understood: down.",
    "How much does a kWh cost?": "Not understood: kwh.",
    "What was the peak load in kW?": "The load percentage is not kept in that unit.",
    "How long was the uptime?": "The uptime is not kept in that unit.",
    "Which areas have headroom?": "Ask for the highest or the lowest headroom.",
}
ALL_QUESTIONS = list(EXPECTED_ANSWERS | EXPECTED_RANKINGS | EXPECTED_REJECTIONS)


def answer_all(spark, data_dir, questions=ALL_QUESTIONS):
    questions_df = spark.createDataFrame(
        [(text,) for text in questions], "question string"
    )
    return answer_questions(questions_df, open_tables(spark, data_dir).read)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    return GRID.land(tmp_path_factory.mktemp("asked"))


@pytest.fixture(scope="module")
def answers(spark, landed):
    rows = answer_all(spark, landed).orderBy("rank_no", "subject").collect()
    return {
        question: [row for row in rows if row.question == question]
        for question in ALL_QUESTIONS
    }


@pytest.mark.parametrize("question", EXPECTED_ANSWERS | EXPECTED_RANKINGS)
def test_returns_expected_subjects_and_values(answers, question):
    expected = EXPECTED_RANKINGS.get(question) or [EXPECTED_ANSWERS[question]]

    assert [(row.subject, row.value) for row in answers[question]] == expected


@pytest.mark.parametrize("question", EXPECTED_REJECTIONS)
def test_rejects_unsupported_question(answers, question):
    assert [(row.value, row.answer) for row in answers[question]] == [
        (None, EXPECTED_REJECTIONS[question])
    ]


def test_answer_text_explains_interpretation_or_missing_result(answers):
    answer_texts = {row.answer for rows in answers.values() for row in rows}

    assert answer_texts >= {
        "The total outage count from 2026-03-30 to 2026-04-05, transformer 2 (highest, no. 1): 2.",
        "The total energy cost in Harbour from 2026-04-01 to 2026-04-30: 340 naira.",
        "The total energy cost from 2025-03-01 to 2025-03-31: no data.",
        "The mean daily energy cost over all dates: 433.333 naira.",
        "The total energy use until 2026-03-30: 8 kWh.",
        "The total outage count on 2026-03-31: none on record.",
    }
    assert answers["Will it rain tomorrow?"][0].answer.startswith(
        "Not understood. Ask about: "
    )


def test_full_area_name_takes_precedence_over_prefix_at_any_length(spark, landing_dir):
    prefix = "Old Road By The Big Green"
    names = [
        f"{prefix} North",
        f"{prefix} South",
        "Quay",
        "Qua\u0301y, behind the depot",
        "Quay West",
    ]
    readings = [make_reading(n, n, 0, energy_kwh_interval=10.0**n) for n in range(5)]
    Grid(
        readings, locations=[make_location(n, name) for n, name in enumerate(names)]
    ).land(landing_dir)
    expected = {
        f"Energy in {prefix} North": 1,
        f"Energy in {prefix}": 11,
        "Energy in Quáy": 1100,
    }

    result = answer_all(spark, landing_dir, expected)

    assert dict(collect_sorted_rows(result, "question", "value")) == expected


def test_relative_dates_resolve_against_asked_at_per_row(spark, landed):
    days = ["2026-03-25 23:59", "2026-04-01", "2026-04-01"]
    rows = [(n, at(day), "Total energy today") for n, day in enumerate(days)]
    questions_df = spark.createDataFrame(
        rows, "id int, asked_at timestamp, question string"
    )

    result = answer_questions(questions_df, open_tables(spark, landed).read)

    assert collect_sorted_rows(result, "id", "value") == [(0, 8), (1, 7), (2, 7)]


def test_every_question_gets_answer_text_when_tables_are_empty(spark, landing_dir):
    answer_rows = collect_sorted_rows(answer_all(spark, landing_dir), "answer")

    assert len(answer_rows) == len(ALL_QUESTIONS) and all(
        text for (text,) in answer_rows
    )


def test_user_questions_are_answered_unless_out_of_scope(spark, data_root):
    data_dir = data_root / "sf0.01"
    out_of_scope_pattern = (
        "weather|raining|lightning|oil|owns|engineer|repair|cash| age|erase|^.{400}"
    )

    result = answer_question(spark, str(data_dir)).checkpoint()

    outcomes_df = result.where("question RLIKE '[a-zA-Z]'").selectExpr(
        "question",
        f"question RLIKE '(?is){out_of_scope_pattern}'",
        "answer NOT LIKE 'The %: %'",
    )
    assert [
        text
        for text, out_of_scope, rejected in collect_sorted_rows(outcomes_df)
        if out_of_scope != rejected
    ] == []
    costs_sql = (
        f"SELECT area_name, total_cost_naira FROM ({statement('energy_by_area')})"
    )
    assert_same_rows(
        result.where("question = 'Energy cost by area'")
        .select("subject", "value")
        .distinct(),
        run_duckdb(data_dir, costs_sql),
    )


def test_large_gold_tables_are_repartitioned_for_rollup_and_join(
    spark, tmp_path, monkeypatch
):
    question = "What is the total energy cost for Harbour this month?"
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(skew, "TASK_ROWS", 1)
    monkeypatch.setattr(figures, "checkpointed", capture_plan_and_checkpoint)
    read_table = open_tables(spark, GRID.land(tmp_path)).read

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = answer_questions(
            spark.createDataFrame([(question,)], "question string"), read_table
        )

    assert collect_sorted_rows(result, "subject", "value") == [
        EXPECTED_ANSWERS[question]
    ]
    shuffles = re.findall(
        r"Exchange (range|hash)partitioning.*, (REPARTITION|ENSURE)", plans[-1]
    )
    explicit_shuffle = ("hash", "REPARTITION")
    implicit_shuffle = ("hash", "ENSURE")
    assert shuffles[2:] == [
        explicit_shuffle,
        implicit_shuffle,
        ("range", "REPARTITION"),
        explicit_shuffle,
    ]
