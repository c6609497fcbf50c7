"""Answers to users' natural-language questions."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.plans.definitions import open_tables
from voltloom.questions.answers import answer_questions
from voltloom.sources.catalog import USER_QUESTIONS
from voltloom.sources.landing import Landing


def answer_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each row of user_questions from the gold tables, or report why it is unanswerable."""
    questions = Landing(spark, data_dir).read(USER_QUESTIONS)
    return answer_questions(questions, open_tables(spark, data_dir).read)
