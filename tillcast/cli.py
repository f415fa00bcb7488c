"""The command line: ``python -m tillcast <job> ...``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp, struct, to_json

from tillcast.models.chat import get_configured_endpoint
from tillcast.models.store import load_network
from tillcast.models.training import NotEnoughHistory
from tillcast.operators.assistant import answer_open_questions
from tillcast.operators.intake import RejectedSales, ingest
from tillcast.operators.planning import materialize_metrics
from tillcast.operators.questions import (
    MAX_QUESTION_LENGTH,
    MIN_QUESTION_LENGTH,
    answer_book,
)
from tillcast.plans import refresh, reports, retailers
from tillcast.plans.bundle import Bundle, as_forecast_run
from tillcast.plans.etl import run_etl
from tillcast.queries.catalog import all_queries
from tillcast.session import build_session
from tillcast.settings import REFRESH_EPOCHS, UPLOAD_EPOCHS
from tillcast.sources.files import read_table, write_table
from tillcast.sources.sales_files import read_sales_csv, read_typed_sales_csv
from tillcast.sources.scratch import materialize, scratch_scope
from tillcast.sources.tables import SCHEMAS
from tillcast.sources.uploads import read_upload_folder
from tillcast.streaming import questions, sales, tills, uploads
from tillcast.streaming.runner import AVAILABLE_NOW_TRIGGER, read_landing_stream

_SALES_READERS = {
    "parquet": lambda spark, path: read_table(spark, path, SCHEMAS["retail_sales"]),
    "table": lambda spark, name: spark.table(name),
    "csv": lambda spark, path: materialize(
        read_typed_sales_csv(spark, path), "typed-sales"
    ),
    "export": lambda spark, path: ingest(read_sales_csv(spark, path)).sales,
}

# Each streaming job with the table that it reads, and the option that names its fixed input.
_STREAMING_JOBS = {
    "uploads": (uploads.start_upload_ingest, "sales_uploads", None),
    "clean-sales": (sales.start_clean_sales, "retail_sales", None),
    "latest-features": (sales.start_latest_features, "retail_sales", None),
    "forecasts": (sales.start_forecast_refresh, "retail_sales", "weights"),
    "forecast-error": (sales.start_forecast_error, "retail_sales", "forecasts"),
    "till-totals": (tills.start_till_totals, "till_lines", None),
    "answers": (questions.start_question_answers, "planner_questions", "forecasts"),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = _build_parser().parse_args(arguments)
    try:
        with scratch_scope():
            options.job(spark or build_session(), options)
    except (
        RejectedSales,
        NotEnoughHistory,
        retailers.NoForecast,
        FileNotFoundError,
    ) as error:
        print(f"tillcast: {error}", file=sys.stderr)
        return 1
    return 0


def _etl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean sales and store features, SKU summary and profile under OUTPUT/etl."""
    outputs = run_etl(
        _read_sales(spark, options),
        f"{options.output}/etl",
        series_keys=("sku_id", "store_id") if options.per_store else ("sku_id",),
        week_start=options.week_start,
        dedupe=not options.sum_repeats,
    )
    _print_json_rows(outputs.profile)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the network and publish it with its forecasts under OUTPUT/forecast."""
    job = refresh.run_pipeline if options.rebuild else refresh.train_and_forecast
    bundle = job(
        _read_sales(spark, options),
        options.output,
        epochs=options.epochs,
        split_mode=options.split,
        strict_holdout=options.strict_holdout,
    )
    _print_json_rows(bundle.summary)


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish forecasts from a stored network under OUTPUT/forecast, without training."""
    lines = _read_sales(spark, options)
    network = _read_network(spark, options)
    _print_json_rows(
        refresh.publish_forecasts(lines, network, options.model, options.output).summary
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the headline figures of the published forecast, or the record of one SKU."""
    bundle = _load_published_bundle(spark, options)
    _print_json_rows(
        bundle.kpis if options.sku is None else _get_sku_record(bundle, options.sku)
    )


def _ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer one question from the published forecast."""
    records = as_forecast_run(_load_published_bundle(spark, options), "1970-01-01")
    asked = spark.range(1).select(
        col("id").alias("question_id"),
        localtimestamp().alias("asked_at"),
        lit(options.question).alias("question"),
    )
    answered = answer_open_questions(
        asked, materialize_metrics(records), get_configured_endpoint(spark)
    )
    print(answered.first().answer)


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish board, KPIs, outlook, charts and answers for the forecast under OUTPUT/reports."""
    bundle = refresh.published_bundle(spark, options.output)
    _print_json_rows(reports.publish_reports(bundle, f"{options.output}/reports").kpis)


def _uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take retailers' uploaded files through to a forecast and planning reports for each."""
    store = retailers.RetailerStore(spark, options.output)
    if options.format == "folder":
        files = read_upload_folder(spark, options.input)
    else:
        files = read_table(spark, options.input, SCHEMAS["sales_uploads"])
    reports.upload_to_planning(files, store, options.epochs)
    _print_json_rows(store.verdicts.read().groupBy("status").count().orderBy("status"))


def _reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reset retailers to their first accepted upload and rebuild their forecasts."""
    chosen = options.retailer and spark.createDataFrame(
        zip(options.retailer), "retailer_id bigint"
    )
    store = retailers.RetailerStore(spark, options.output)
    retailers.restore_baseline(store, chosen, options.epochs)
    reports.publish_retailer_reports(store)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that land in INPUT."""
    start_job, table, needs = _STREAMING_JOBS[options.name]
    if needs and getattr(options, needs) is None:
        raise SystemExit(f"tillcast: the {options.name} stream needs --{needs}")
    inputs = []
    if needs == "weights":
        inputs = [_read_network(spark, options)]
    elif needs == "forecasts":
        inputs = [read_table(spark, options.forecasts, SCHEMAS["issued_forecasts"])]
    if options.name == "answers":
        inputs = [answer_book(materialize_metrics(*inputs)).stored()]
    feed = read_landing_stream(spark, table, options.input, options.files_per_batch)
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    start_job(feed, *inputs, options.output, trigger).awaitTermination()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made queries over a folder of input tables."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        write_table(result, options.output, options.format)
    else:
        result.show(truncate=60)


def _read_sales(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _SALES_READERS[options.format](spark, options.input)


def _read_network(spark: SparkSession, options: argparse.Namespace):
    return load_network(
        read_table(spark, options.weights, SCHEMAS["model_weights"]), options.model
    )


def _load_published_bundle(spark: SparkSession, options: argparse.Namespace) -> Bundle:
    if options.retailer is None:
        return refresh.published_bundle(spark, options.output)
    return retailers.RetailerStore(spark, options.output).published_bundle(
        options.retailer
    )


def _get_sku_record(bundle: Bundle, sku_id: str) -> DataFrame:
    record = bundle.forecasts.filter(col("sku_id") == sku_id)
    if record.isEmpty():
        raise SystemExit(f"tillcast: there is no forecast for SKU {sku_id!r}")
    return record


def _print_json_rows(few_rows: DataFrame) -> None:
    for row in few_rows.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).collect():
        print(row[0])


def _question(text: str) -> str:
    if not MIN_QUESTION_LENGTH <= len(text) <= MAX_QUESTION_LENGTH:
        limits = f"{MIN_QUESTION_LENGTH} to {MAX_QUESTION_LENGTH}"
        raise argparse.ArgumentTypeError(f"a question has {limits} characters")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Retail demand analytics."
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add(job, *positionals: str, **parser_options) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        summary = job.__doc__
        command = jobs.add_parser(
            name, help=summary, description=summary, **parser_options
        )
        command.set_defaults(job=job)
        for positional in positionals:
            command.add_argument(positional, metavar=positional.upper())
        return command

    sales_input = argparse.ArgumentParser(add_help=False)
    sales_input.add_argument(
        "--format",
        choices=_SALES_READERS,
        default="parquet",
        help="'csv' has the feed's own columns; 'export' is a retailer's file, validated first",
    )
    model_choice = argparse.ArgumentParser(add_help=False)
    model_choice.add_argument(
        "--model", default="live", help="which of the stored networks"
    )

    command = add(_etl, "input", "output", parents=[sales_input])
    command.add_argument(
        "--per-store", action="store_true", help="keep each store's series apart"
    )
    command.add_argument(
        "--sum-repeats", action="store_true", help="add up a day's lines"
    )
    command.add_argument("--week-start", choices=["sunday", "monday"], default="sunday")

    command = add(_train, "input", "output", parents=[sales_input])
    command.add_argument(
        "--epochs", type=int, default=REFRESH_EPOCHS, help="at least 3 are run"
    )
    command.add_argument(
        "--rebuild", action="store_true", help="do not reuse stored features"
    )
    command.add_argument("--split", choices=["pooled", "temporal"], default="pooled")
    command.add_argument(
        "--strict-holdout", action="store_true", help="train without the holdout"
    )

    add(_forecast, "input", "weights", "output", parents=[sales_input, model_choice])
    whose = argparse.ArgumentParser(add_help=False)
    whose.add_argument(
        "--retailer", type=int, help="if OUTPUT is that of the uploads job"
    )
    add(_show, "output", parents=[whose]).add_argument("--sku")
    command = add(_ask, "output", parents=[whose])
    command.add_argument("question", type=_question, metavar="QUESTION")
    add(_plan, "output")

    command = add(_uploads, "input", "output")
    command.add_argument("--format", choices=["folder", "parquet"], default="folder")
    command.add_argument("--epochs", type=int, default=UPLOAD_EPOCHS)

    command = add(_reset, "output")
    command.add_argument(
        "--retailer", type=int, action="append", help="default: all of them"
    )
    command.add_argument("--epochs", type=int, default=UPLOAD_EPOCHS)

    command = add(_stream, parents=[model_choice])
    command.add_argument("name", choices=_STREAMING_JOBS)
    command.add_argument("input", metavar="INPUT")
    command.add_argument("output", metavar="OUTPUT")
    command.add_argument(
        "--every", help="keep running, e.g. '1 minute'; default: catch up and stop"
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument("--weights", help="the table of stored networks")
    command.add_argument("--forecasts", help="the table of issued forecasts")

    listing = "\n".join(
        f"  {n:29}{q.__doc__.splitlines()[0]}" for n, q in all_queries().items()
    )
    command = add(
        _report, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument("data", metavar="DATA")
    command.add_argument("--output", help="a new folder; default: print the first rows")
    command.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    return parser
