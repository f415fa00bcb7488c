"""Streaming job that answers planner questions and counts them by hour and intent."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.questions import AnswerBook, look_up_answers, route_questions
from tillcast.session import run_concurrently
from tillcast.sources.versions import KeyedTable
from tillcast.streaming.runner import AVAILABLE_NOW_TRIGGER, start_deduplicated
from tillcast.streaming.totals import add_to_totals


def answers_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "question_id bigint, run_date date, intent string, category string, "
        "sku_ids array<string>, figure double, second_figure double, answer string"
    )
    return KeyedTable(spark, f"{output}/answers", schema, ("question_id",))


def hourly_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "asked_date date, asked_hour int, intent string, questions bigint, answered bigint, "
        "empty_category bigint"
    )
    return KeyedTable(
        spark, f"{output}/hourly_counts", schema, ("asked_date", "asked_hour", "intent")
    )


def start_question_answers(
    feed: DataFrame,
    answer_book: AnswerBook,
    output: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Answer each valid question once. Restart with a newly saved ``answer_book`` after each run."""
    spark = feed.sparkSession
    answers = answers_table(spark, output)
    counts = hourly_counts_table(spark, output)

    def process_batch(questions: DataFrame, label: str) -> None:
        answered = look_up_answers(
            route_questions(questions, answer_book.categories), answer_book
        )
        increments = answered.selectExpr(
            "to_date(asked_at) AS asked_date",
            "hour(asked_at) AS asked_hour",
            "coalesce(intent, 'invalid') AS intent",
            "1L AS questions",
            "bigint(run_date IS NOT NULL) AS answered",
            "bigint(empty_category) AS empty_category",
        )
        run_concurrently(
            spark,
            lambda: answers.append(answered.filter("is_valid"), label),
            lambda: add_to_totals(counts, increments, label),
        )

    return start_deduplicated(feed, "question_id", process_batch, output, trigger)
