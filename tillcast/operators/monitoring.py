"""Compare issued forecasts with actual sales and with earlier forecasts.

Sales are aggregated per SKU and day before being joined to forecasts. Each SKU then has at most
one row per calendar day, so the joins and windows here have no hot keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from tillcast.functions import arrays
from tillcast.functions.rounding import round2
from tillcast.operators.planning import (
    with_forecast_totals,
    overall_errors,
    with_errors,
    with_trend,
)
from tillcast.operators.runs import run_dates
from tillcast.operators.skew import find_hot_groups
from tillcast.operators.summaries import is_promoted
from tillcast.settings import HORIZON, TOLERANCE
from tillcast.sources.scratch import materialize

RECORD_KEY = ["run_date", "sku_id"]
SKU_DAY_KEY = ["sku_id", "sale_date"]


def daily_actuals(daily: DataFrame, *also: Column) -> DataFrame:
    """Sum ``actual`` units per SKU and day across stores, with extra aggregates from ``also``."""
    return daily.groupBy(*SKU_DAY_KEY).agg(F.sum("units_sold").alias("actual"), *also)


def forecast_points(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode records into one row per forecast ``step``, retaining ``keep_cols``."""
    points = records.select(
        *RECORD_KEY, *keep_cols, posexplode("points").alias("offset", "point")
    )
    return points.selectExpr(*RECORD_KEY, *keep_cols, "offset + 1 AS step", "point.*")


def point_errors(records: DataFrame, actuals: DataFrame, *keep_cols: str) -> DataFrame:
    """Inner-join forecast points to ``actuals`` and add ``error`` (units minus actual)."""
    matched = forecast_points(records, *keep_cols).join(actuals, SKU_DAY_KEY)
    return matched.withColumn("error", col("units") - col("actual"))


def forecast_vs_actual(records: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each record's error metrics on days with sales data, alongside its holdout MAE."""
    scores = (
        point_errors(records, daily_actuals(daily))
        .groupBy(*RECORD_KEY)
        .agg(
            count("*").cast("int").alias("matched_days"),
            F.sum("units").alias("forecast_units"),
            F.sum("actual").alias("actual_units"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
        )
    )
    holdout = with_errors(records).select(
        *RECORD_KEY, col("typical_error").alias("holdout_mae")
    )
    return scores.join(holdout, RECORD_KEY, "right").fillna(0, subset=["matched_days"])


def error_by_step_and_promo(records: DataFrame, daily: DataFrame) -> DataFrame:
    """Aggregate error metrics across all runs by forecast step and promotion status."""
    actuals = daily_actuals(daily, bool_or(is_promoted()).alias("on_promo"))
    return (
        point_errors(records, actuals)
        .groupBy("step", "on_promo")
        .agg(
            count("*").alias("point_count"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(error) AS bias"),
            expr("try_divide(sum(abs(error)), sum(actual)) AS wape"),
        )
    )


def safety_buffer_coverage(records: DataFrame, daily: DataFrame) -> DataFrame:
    """Count forecast points that cover demand with a buffer of zero, run MAE or record MAE."""
    records = with_errors(records)
    # Safe to broadcast: one row per run.
    run_errors = broadcast(records.groupBy("run_date").agg(*overall_errors()))
    points = point_errors(records, daily_actuals(daily), "category", "mae")
    points = points.join(run_errors, "run_date")
    buffers = {
        "covered_plain": lit(0),
        "covered_overall": col("overall_mae"),
        "covered_own": col("mae"),
    }
    return points.groupBy("run_date", "category").agg(
        count("*").alias("point_count"),
        *(
            count_if(col("actual") <= col("units") + buffer + TOLERANCE).alias(name)
            for name, buffer in buffers.items()
        ),
        expr("sum(greatest(actual - units - overall_mae, 0)) AS short_units"),
    )


def forecast_revisions(records: DataFrame) -> DataFrame:
    """Compare each forecast with the SKU's previous forecast on their overlapping dates."""
    current = struct("run_date", "trend", "points")
    previous = lag(current).over(Window.partitionBy("sku_id").orderBy("run_date"))
    pairs = with_trend(records).select(
        *RECORD_KEY, "trend", "points", previous.alias("previous")
    )

    def get_overlapping_units(points_col: str, other_col: str):
        first, last = (element_at(other_col, index)["sale_date"] for index in (1, -1))
        overlap = F.filter(
            points_col, lambda point: point["sale_date"].between(first, last)
        )
        return overlap["units"]

    overlaps = pairs.filter("previous IS NOT NULL").withColumns(
        {
            "before": get_overlapping_units("previous.points", "points"),
            "now": get_overlapping_units("points", "previous.points"),
        }
    )
    prev_units = col("before")
    curr_units = col("now")
    return overlaps.select(
        *RECORD_KEY,
        col("previous.run_date").alias("previous_run_date"),
        size(curr_units).alias("shared_days"),
        when(size(curr_units) > 0, arrays.total(prev_units)).alias("previous_units"),
        when(size(curr_units) > 0, arrays.total(curr_units)).alias("current_units"),
        arrays.mean_absolute(arrays.difference(curr_units, prev_units)).alias(
            "mean_abs_change"
        ),
        col("previous.trend").alias("previous_trend"),
        "trend",
    )


def revenue_at_latest_price(records: DataFrame, daily: DataFrame) -> DataFrame:
    """Reprice each forecast at the SKU's latest selling price before the run date.

    The as-of join is implemented as a window over the union of records and daily closing prices.
    """
    closing = (
        daily.filter("unit_price IS NOT NULL")
        .groupBy(*SKU_DAY_KEY)
        .agg(max_by("unit_price", struct("store_id")).alias("price"))
    )
    prices = closing.selectExpr(
        "sku_id", "sale_date AS day", "struct(sale_date, price) AS closing"
    )
    forecasts = with_forecast_totals(records).selectExpr(
        *RECORD_KEY, "run_date AS day", "unit_price", "total_units", "forecast_revenue"
    )
    # Sort records before same-day prices so that the run date's own price is excluded.
    as_of_window = Window.partitionBy("sku_id").orderBy("day", isnull("run_date"))
    latest_closing = F.last("closing", ignorenulls=True).over(as_of_window)
    priced = (
        forecasts.unionByName(prices, allowMissingColumns=True)
        .withColumn("known", latest_closing)
        .filter("run_date IS NOT NULL")
        .withColumn("latest_price", coalesce("known.price", "unit_price"))
    )
    return priced.select(
        *RECORD_KEY,
        "total_units",
        "forecast_revenue",
        "latest_price",
        col("known.sale_date").alias("price_date"),
        round2(col("total_units") * col("latest_price")).alias("repriced_revenue"),
    )


def allocate_to_stores(
    records: DataFrame, daily: DataFrame, days: int = HORIZON
) -> DataFrame:
    """Allocate each forecast to stores by their share of sales in the ``days`` before its run.

    If every store sold zero units, the forecast is split evenly. If there are no sales rows, it
    is assigned to a single row with a null store, so allocations always sum to the forecast.
    """
    runs = run_dates(records)
    if runs:
        daily = daily.filter(
            col("sale_date").between(runs[0] - timedelta(days), runs[-1])
        )
    # Safe to broadcast: one row per run and lookback day.
    lookback = broadcast(
        records.select("run_date")
        .distinct()
        .selectExpr("run_date", f"explode(sequence(1, {days})) AS days_before")
        .selectExpr("run_date", "date_sub(run_date, days_before) AS sale_date")
    )
    by_store = daily.join(lookback, "sale_date").groupBy(*RECORD_KEY, "store_id")
    stores = materialize(
        by_store.agg(F.sum("units_sold").alias("recent_units")), "recent-units"
    )

    totals = stores.groupBy(*RECORD_KEY).agg(
        F.sum("recent_units").alias("all_units"), count("*").alias("stores")
    )
    forecasts = records.select(
        *RECORD_KEY, arrays.total(col("points.units")).alias("units")
    )
    forecasts = forecasts.join(totals, RECORD_KEY, "left")
    matched = find_hot_groups(stores, RECORD_KEY).join(
        stores, forecasts, spread_by=["store_id"]
    )
    unmatched = forecasts.filter("stores IS NULL")
    share_sql = "coalesce(try_divide(recent_units, all_units), 1 / stores, 1)"
    return matched.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        *RECORD_KEY,
        "store_id",
        "coalesce(recent_units, 0) AS recent_units",
        f"{share_sql} AS store_share",
        f"{share_sql} * units AS allocated_units",
    )
