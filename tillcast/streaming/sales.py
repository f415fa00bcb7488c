"""Streaming jobs over the sales feed.

Any line may supersede an earlier one of any age, so the jobs use the clean sales table itself
as their state. Each micro-batch is first upserted into that table. Downstream tables are then
updated incrementally from the changed rows rather than recomputed from the full history.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tillcast.models.scoring import Forecaster
from tillcast.operators.cleaning import (
    union_candidate_lines,
    plan_store_ordering,
    select_lines_to_upsert,
)
from tillcast.operators.features import TRAILING_FEATURES, TRAILING_FEATURES_SCHEMA
from tillcast.operators.forecasting import build_forecast_arrays
from tillcast.operators.monitoring import daily_actuals, forecast_points, point_errors
from tillcast.operators.series import STORE_ORDERING, SKU
from tillcast.sources.tables import CLEAN_SALES_SCHEMA, SALES_KEY
from tillcast.sources.versions import KeyedTable
from tillcast.streaming import series_state
from tillcast.streaming.runner import AVAILABLE_NOW_TRIGGER, start

_BY_DAY_AND_SKU = {"bucket_by": SKU, "dated_by": "sale_date"}


def clean_sales_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the clean sales table. ``stored_units`` holds an updated row's previous units."""
    schema = f"{CLEAN_SALES_SCHEMA}, days_late int, stored_units double"
    return KeyedTable(
        spark, f"{output}/clean_sales", schema, SALES_KEY, **_BY_DAY_AND_SKU
    )


def units_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return a clean sales table with only the columns that downstream jobs need."""
    schema = (
        "line_id bigint, sale_date date, store_id string, sku_id string, units_sold double, "
        "stored_units double"
    )
    return KeyedTable(
        spark, f"{output}/clean_units", schema, SALES_KEY, **_BY_DAY_AND_SKU
    )


def latest_features_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"{series_state.SCHEMA}, sale_date date, units_sold double, {TRAILING_FEATURES_SCHEMA}"
    return KeyedTable(
        spark, f"{output}/latest_features", schema, STORE_ORDERING.keys, bucket_by=SKU
    )


def series_states_table(spark: SparkSession, output: str) -> KeyedTable:
    path = f"{output}/series_state"
    return KeyedTable(
        spark, path, series_state.SCHEMA, STORE_ORDERING.keys, bucket_by=SKU
    )


def forecasts_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "sku_id string, row_count bigint, first_forecast_date date, units array<double>"
    )
    return KeyedTable(spark, f"{output}/forecasts", schema, SKU)


def daily_errors_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "run_date date, category string, sale_date date, point_count bigint, "
        "forecast_units double, actual_units double, absolute_error double, squared_error double"
    )
    keys = ("run_date", "category", "sale_date")
    return KeyedTable(spark, f"{output}/daily_errors", schema, keys)


def forecast_errors_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "run_date date, category string, point_count bigint, forecast_units double, "
        "actual_units double, mae double, rmse double"
    )
    return KeyedTable(
        spark, f"{output}/forecast_errors", schema, ("run_date", "category")
    )


def start_clean_sales(
    feed: DataFrame, output: str, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain one row per date, store and SKU, recording how many days late it arrived."""
    clean_table = clean_sales_table(feed.sparkSession, output)
    days_late = expr("greatest(datediff(to_date(received_at), sale_date) - 1, 0)")
    with_days_late = feed.withColumn("days_late", days_late)
    return start(
        with_days_late,
        lambda lines, label: upsert_clean_sales(lines, clean_table, label),
        output,
        trigger,
    )


def start_latest_features(
    feed: DataFrame, output: str, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain features for the latest row per store and SKU, by sale date rather than arrival."""
    clean_table = units_table(feed.sparkSession, output)
    features_table = latest_features_table(feed.sparkSession, output)

    def process_batch(lines: DataFrame, label: str) -> None:
        upsert_clean_sales(lines, clean_table, label)
        states = series_state.compute_updated_states(features_table, clean_table, label)
        features_table.upsert(series_state.with_latest_features(states), label)

    return start(_select_units_columns(feed), process_batch, output, trigger)


def start_forecast_refresh(
    feed: DataFrame,
    model: Forecaster,
    output: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Refit the scaler and recompute the forecast for every SKU whose sales change."""
    spark = feed.sparkSession
    clean_table = units_table(spark, output)
    forecasts = forecasts_table(spark, output)
    state_table = series_states_table(spark, output)

    def process_batch(lines: DataFrame, label: str) -> None:
        upsert_clean_sales(lines, clean_table, label)
        state_table.upsert(
            series_state.compute_updated_states(state_table, clean_table, label), label
        )
        store_states = state_table.touched_by(state_table.changes(label), SKU)
        forecasts.upsert(
            build_forecast_arrays(series_state.build_sku_profiles(store_states), model),
            label,
        )

    return start(_select_units_columns(feed), process_batch, output, trigger)


def start_forecast_error(
    feed: DataFrame,
    records: DataFrame,
    output: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain error metrics per run and category for the issued forecasts in ``records``.

    A line from another store revises a day's actuals, so errors are stored per day. Each batch
    rescores only the forecast dates it changed, and totals are aggregated from that small table.
    """
    spark = feed.sparkSession
    clean_table = units_table(spark, output)
    errors = forecast_errors_table(spark, output)
    daily_errors = daily_errors_table(spark, output)
    forecast_dates = _collect_sale_dates(forecast_points(records))

    def process_batch(lines: DataFrame, label: str) -> None:
        upsert_clean_sales(lines, clean_table, label)
        changed_dates = sorted(
            forecast_dates & _collect_sale_dates(clean_table.changes(label))
        )
        is_changed = col("sale_date").isin(changed_dates)
        sales = clean_table.read(is_changed)
        points = point_errors(records, daily_actuals(sales), "category").filter(
            is_changed
        )
        daily_metrics = points.groupBy(*daily_errors.keys).agg(
            count("*").alias("point_count"),
            F.sum("units").alias("forecast_units"),
            F.sum("actual").alias("actual_units"),
            expr("sum(abs(error)) AS absolute_error"),
            expr("sum(error * error) AS squared_error"),
        )
        daily_errors.upsert(daily_metrics, label)
        totals = (
            daily_errors.read()
            .groupBy(*errors.keys)
            .agg(
                F.sum("point_count").alias("point_count"),
                F.sum("forecast_units").alias("forecast_units"),
                F.sum("actual_units").alias("actual_units"),
                expr("sum(absolute_error) / sum(point_count) AS mae"),
                expr("sqrt(sum(squared_error) / sum(point_count)) AS rmse"),
            )
        )
        errors.replace(totals)

    return start(_select_units_columns(feed), process_batch, output, trigger)


def read_clean_sales(spark: SparkSession, output: str) -> DataFrame:
    return clean_sales_table(spark, output).read().drop("stored_units")


def read_latest_features(spark: SparkSession, output: str) -> DataFrame:
    output_cols = ("row_count", "sale_date", "units_sold", *TRAILING_FEATURES)
    return (
        latest_features_table(spark, output)
        .read()
        .select(*STORE_ORDERING.keys, *output_cols)
    )


def upsert_clean_sales(lines: DataFrame, clean_table: KeyedTable, label: str) -> None:
    """Upsert each valid line that has a new key or a lower ``line_id`` than the existing row."""
    existing = clean_table.around(lines, SALES_KEY, history=True)
    existing = existing.select(*SALES_KEY, "line_id", "units_sold", "_version")
    candidates = clean_table.in_ranges(
        union_candidate_lines(existing, lines, plan_store_ordering(lines))
    )
    upserts = select_lines_to_upsert(candidates, clean_table.range_keys)
    clean_table.upsert(upserts, label, replaces="stored_units IS NOT NULL", ranged=True)


def _collect_sale_dates(rows: DataFrame) -> set[date]:
    return {day for (day,) in rows.select("sale_date").dropna().distinct().collect()}


def _select_units_columns(feed: DataFrame) -> DataFrame:
    return feed.select("line_id", *SALES_KEY, "units_sold")
