"""Exact sales aggregates per day, product, week and ETL run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    grouping,
    lit,
    weekday,
    when,
)

from tillcast.frames import merge_on_keys
from tillcast.functions.rounding import to_cents
from tillcast.operators.ordering import last_rows, plan_ordering
from tillcast.operators.series import SERIES_ORDER, SKU
from tillcast.settings import WEEK
from tillcast.sources.scratch import materialize

PRODUCT_COLUMNS = ("sku_id", "sku_name", "category", "unit_price")
SKU_SUMMARY_SCHEMA = (
    "sku_id string, sku_name string, category string, unit_price double, total_units double, "
    "total_revenue double, avg_daily_units double, last_date date"
)
ETL_PROFILE_SCHEMA = (
    "rows_read bigint, rows_in bigint, feature_rows bigint, skus bigint, distinct_skus bigint, "
    "date_min date, date_max date"
)


def week_start() -> Column:
    """Return the Monday on or before ``sale_date``."""
    return date_sub("sale_date", weekday("sale_date")).alias("week_start")


def is_promoted() -> Column:
    return coalesce(col("promo_flag") > 0, lit(False))


def aggregate_daily(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines by day, store, product and price."""
    return lines.groupBy("sale_date", "store_id", *PRODUCT_COLUMNS).agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.max("promo_flag").alias("promo_flag"),
        count("*").alias("line_count"),
    )


def sku_summary(daily: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales per SKU, with one row for each combination of name, category and price."""
    return daily.groupBy(*scope, *PRODUCT_COLUMNS).agg(
        F.sum("units_sold").alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
        avg("units_sold").alias("avg_daily_units"),
        F.max("sale_date").alias("last_date"),
    )


def etl_profile(
    sales: DataFrame, daily: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute counts that reconcile the raw ``sales`` with the derived ``daily`` rows.

    ``rows_in`` counts rows after cleaning, and ``skus`` counts rows in the SKU summary.
    """
    products = daily.groupBy(*scope, *PRODUCT_COLUMNS).agg(
        count("*").alias("row_count"),
        F.min("sale_date").alias("date_min"),
        F.max("sale_date").alias("date_max"),
    )
    clean_stats = products.groupBy(*scope).agg(
        F.sum("row_count").alias("rows_in"),
        F.sum("row_count").alias("feature_rows"),
        count("*").alias("skus"),
        count_distinct("sku_id").alias("distinct_skus"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
    )
    raw_stats = sales.groupBy(*scope).agg(count("*").alias("rows_read"))
    count_columns = ["rows_in", "feature_rows", "skus", "distinct_skus"]
    return merge_on_keys([raw_stats, clean_stats], scope).fillna(
        0, subset=count_columns
    )


def weekly_rollup(daily: DataFrame) -> DataFrame:
    """Roll up sales by week, category and store, with the aggregation level in ``grain``."""
    promo_units = when(is_promoted(), col("units_sold")).otherwise(0.0)
    measures = {
        "units_sold": col("units_sold"),
        "revenue": coalesce("revenue", lit(0.0)),
        "promo_units": promo_units,
    }
    levels = ["week_start", "category", "store_id"]
    # Grouping sets duplicate every row once per grain, so pre-aggregate by week.
    weekly = daily.groupBy(week_start(), "category", "store_id", "sku_id").agg(
        count("*").alias("row_count"),
        *(F.sum(v).alias(name) for name, v in measures.items()),
    )
    grain = (
        when(grouping("category") == 1, "week")
        .when(grouping("store_id") == 1, "category")
        .otherwise("store")
    )
    totals = weekly.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        count_distinct("sku_id").alias("skus"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return totals.select("grain", *levels, "row_count", "skus", *measures)


def top_sellers(daily: DataFrame) -> DataFrame:
    """Rank all SKUs by revenue, with cumulative revenue share and recent mean demand."""
    totals = daily.groupBy("sku_id").agg(
        to_cents(F.sum(coalesce("revenue", lit(0.0)))).alias("revenue_cents"),
        F.sum("units_sold").alias("total_units"),
        F.max("sale_date").alias("last_date"),
    )
    recent_sales = last_rows(daily, SKU, SERIES_ORDER, WEEK)
    recent_means = recent_sales.groupBy("sku_id").agg(
        avg("units_sold").alias("recent_mean")
    )
    sku_totals = materialize(totals.join(recent_means, "sku_id"), "sku-totals")
    ranked = plan_ordering(sku_totals, (), ["-revenue_cents", "sku_id"]).scan(
        sku_totals,
        position="place",
        running={"cents_so_far": col("revenue_cents")},
        totals={"all_cents": F.sum("revenue_cents")},
    )
    return ranked.selectExpr(
        "sku_id",
        "place",
        "revenue_cents / 100 AS total_revenue",
        "try_divide(cents_so_far, all_cents) AS cumulative_share",
        "total_units",
        "last_date",
        "recent_mean",
    )
