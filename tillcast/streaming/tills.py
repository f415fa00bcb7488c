"""Running daily totals per store from a stream of till lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.intake import parse_sales_columns, filter_valid_lines
from tillcast.session import run_concurrently
from tillcast.sources.tables import SCHEMAS
from tillcast.sources.versions import KeyedTable
from tillcast.streaming.runner import AVAILABLE_NOW_TRIGGER, start_deduplicated
from tillcast.streaming.totals import add_to_totals


def store_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "sale_date date, store_id string, line_count bigint, units_sold double, revenue double, "
        "promo_flag int, late_lines bigint"
    )
    path = f"{output}/store_totals"
    keys = ("sale_date", "store_id")
    return KeyedTable(
        spark, path, schema, keys, bucket_by=["store_id"], dated_by="sale_date"
    )


def quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"{SCHEMAS['till_lines']}, problem string"
    return KeyedTable(spark, f"{output}/quarantine", schema, ("till_line_id",))


def start_till_totals(
    feed: DataFrame, output: str, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Aggregate deduplicated lines by sale date and store, quarantining invalid dates or units.

    A line is late if it arrives more than one calendar day after the sale. It is still counted.
    """
    spark = feed.sparkSession
    totals = store_totals_table(spark, output)
    quarantine = quarantine_table(spark, output)

    def process_batch(lines: DataFrame, label: str) -> None:
        parsed = parse_sales_columns(lines)
        increments = filter_valid_lines(parsed).selectExpr(
            "*",
            "1L AS line_count",
            "bigint(datediff(to_date(received_at), sale_date) > 1) AS late_lines",
        )
        run_concurrently(
            spark,
            lambda: quarantine.append(parsed.filter("problem IS NOT NULL"), label),
            lambda: add_to_totals(totals, increments, label, largest=["promo_flag"]),
        )

    return start_deduplicated(feed, "till_line_id", process_batch, output, trigger)
