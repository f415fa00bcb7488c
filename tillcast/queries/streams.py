"""Streaming jobs, each backfilled from its full source table with intermediate restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.planning import materialize_metrics
from tillcast.operators.questions import answer_book
from tillcast.plans.retailers import RetailerStore
from tillcast.queries.inputs import issued_forecasts, load_live_network
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.tables import load_table
from tillcast.streaming import questions, sales, tills, uploads
from tillcast.streaming.runner import backfill, read_landing_stream

_ARRIVAL_COLUMNS = {
    "retail_sales": "received_at",
    "till_lines": "received_at",
    "sales_uploads": "uploaded_at",
    "planner_questions": "asked_at",
}


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploads as they arrive and return each retailer's upload status."""
    output = _run_backfill(
        spark, data_dir, "sales_uploads", uploads.start_upload_ingest
    )
    return uploads.summarize_upload_status(RetailerStore(spark, output))


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales as they arrive and return them with each row's lateness in days."""
    output = _run_backfill(spark, data_dir, "retail_sales", sales.start_clean_sales)
    return sales.read_clean_sales(spark, output)


def stream_till_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals per day and store."""
    output = _run_backfill(spark, data_dir, "till_lines", tills.start_till_totals)
    return tills.store_totals_table(spark, output).read()


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lag and rolling features for each store and SKU."""
    output = _run_backfill(spark, data_dir, "retail_sales", sales.start_latest_features)
    return sales.read_latest_features(spark, output)


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's forecast, refreshed with the live model whenever its sales change."""
    network = load_live_network(spark, data_dir)
    output = _run_backfill(
        spark, data_dir, "retail_sales", sales.start_forecast_refresh, network
    )
    return sales.forecasts_table(spark, output).read()


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast error per issued run and category, updated as sales arrive."""
    forecasts = issued_forecasts(spark, data_dir)
    output = _run_backfill(
        spark, data_dir, "retail_sales", sales.start_forecast_error, forecasts
    )
    return sales.forecast_errors_table(spark, output).read()


def stream_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer questions as they arrive and return their counts per hour and intent."""
    answers = answer_book(
        materialize_metrics(issued_forecasts(spark, data_dir))
    ).stored()
    output = _run_backfill(
        spark, data_dir, "planner_questions", questions.start_question_answers, answers
    )
    return questions.hourly_counts_table(spark, output).read()


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_job: Callable[..., StreamingQuery],
    *job_args,
) -> str:
    """Backfill the job from the full table into a new output directory and return its path."""
    landing = scratch_folder(spark, f"{table}-landing")
    output = scratch_folder(spark, "stream")
    backfill(
        load_table(spark, data_dir, table),
        _ARRIVAL_COLUMNS[table],
        landing,
        lambda: start_job(
            read_landing_stream(spark, table, landing), *job_args, output
        ),
    )
    return output
