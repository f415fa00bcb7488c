"""Serving table holding the latest forecast per SKU and day across overlapping runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillcast.operators.monitoring import SKU_DAY_KEY, forecast_points
from tillcast.sources.versions import KeyedTable

SERVING_SCHEMA = (
    "sku_id string, sale_date date, run_date date, step int, units double, "
    "first_run_date date, first_units double, versions int"
)


def serving_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SERVING_SCHEMA, keys=("sale_date", "sku_id"))


def publish_runs(records: DataFrame, table: KeyedTable) -> None:
    """Upsert the runs in ``records`` one at a time, skipping any that are already published."""
    runs = (
        forecast_points(records)
        .groupBy("run_date")
        .agg(F.min("sale_date"), F.max("sale_date"))
    )
    for run_date, start_date, end_date in sorted(runs.collect()):
        run = records.filter(col("run_date") == run_date)
        merged = _merge_with_stored(run, table, start_date, end_date)
        table.upsert(merged, label=f"run-{run_date}", replaces="versions > 1")


def _merge_with_stored(
    run: DataFrame, table: KeyedTable, start_date: date, end_date: date
) -> DataFrame:
    """Merge a run's points with matching stored rows, which may come from older or newer runs."""
    stored = table.read(col("sale_date").between(start_date, end_date))
    stored = stored.selectExpr(
        *SKU_DAY_KEY,
        "struct(run_date, step, units) AS newest",
        "struct(first_run_date, first_units) AS oldest",
        "versions",
    )
    merged = (
        forecast_points(run)
        .join(stored, SKU_DAY_KEY, "left")
        .selectExpr(
            *SKU_DAY_KEY,
            "greatest(newest, struct(run_date, step, units)) AS newest",
            "least(oldest, struct(run_date AS first_run_date, units AS first_units)) AS oldest",
            "coalesce(versions, 0) + 1 AS versions",
        )
    )
    return merged.select(*SKU_DAY_KEY, "newest.*", "oldest.*", "versions")
