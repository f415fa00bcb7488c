"""Store-level demand analysis: promotion uplift, price history and spike detection.

Everything is computed per store and SKU, so each group has at most one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofweek,
    expr,
    isnotnull,
    lag,
    lead,
    try_divide,
    when,
)

from tillcast.frames import filter_without_pushdown
from tillcast.operators.features import with_mean_and_deviation
from tillcast.operators.ordering import Lags
from tillcast.operators.series import STORE_ORDERING
from tillcast.operators.summaries import is_promoted
from tillcast.settings import TOLERANCE, WEEK


def promo_uplift(daily: DataFrame) -> DataFrame:
    """Compute each promoted SKU's uplift over its non-promo baseline by store and weekday."""
    weekday_stats = (
        daily.withColumn("promoted", is_promoted())
        .groupBy(*STORE_ORDERING.keys, dayofweek("sale_date"))
        .agg(
            count_if("promoted").alias("promo_rows"),
            expr("sum(units_sold) FILTER (WHERE promoted) AS promo_units"),
            expr("avg(units_sold) FILTER (WHERE NOT promoted) AS baseline"),
        )
        .filter("promo_rows > 0")
    )
    sku_totals = weekday_stats.groupBy("sku_id").agg(
        F.sum("promo_rows").alias("promo_rows"),
        expr("sum(if(baseline IS NULL, 0, promo_rows)) AS compared_rows"),
        expr("sum(if(baseline IS NULL, 0, promo_units)) AS promo_units"),
        expr("sum(coalesce(baseline, 0) * promo_rows) AS baseline_units"),
    )
    return sku_totals.withColumn(
        "uplift", try_divide("promo_units", "baseline_units") - 1
    )


def price_periods(daily: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per store and SKU, one row per constant-price period.

    ``valid_to`` is exclusive, and null for the current period. Rows with a null price are skipped.
    """
    series_window = Window.partitionBy(*STORE_ORDERING.keys)
    by_date = series_window.orderBy("sale_date")
    by_period = series_window.orderBy("period_no")
    price_changed = ~col("unit_price").eqNullSafe(lag("unit_price").over(by_date))
    periods = (
        daily.filter("unit_price IS NOT NULL")
        .withColumn("changed", price_changed)
        .withColumn("period_no", count_if("changed").over(by_date).cast("int"))
        .groupBy(*STORE_ORDERING.keys, "period_no")
        .agg(
            F.min("unit_price").alias("unit_price"),
            F.min("sale_date").alias("valid_from"),
            count("*").alias("row_count"),
            avg("units_sold").alias("avg_daily_units"),
        )
    )
    return periods.select(
        *STORE_ORDERING.keys,
        "period_no",
        "unit_price",
        lag("unit_price").over(by_period).alias("previous_price"),
        "valid_from",
        lead("valid_from").over(by_period).alias("valid_to"),
        "row_count",
        "avg_daily_units",
    )


def detect_demand_spikes(
    daily: DataFrame, span: int = WEEK, z_threshold: float = 3
) -> DataFrame:
    """Return rows more than ``z_threshold`` sample standard deviations from the rolling mean.

    Both statistics are computed over the preceding ``span`` rows.
    """
    lags = Lags("units_sold", span)
    df = STORE_ORDERING.scan(daily, lags=lags).filter(isnotnull(lags.names[-1]))
    df = with_mean_and_deviation(df, lags.names, "prior_mean", "prior_std")
    deviation = col("units_sold") - col("prior_mean")
    is_outlier = F.abs(deviation) > z_threshold * col("prior_std") + TOLERANCE
    return filter_without_pushdown(df, is_outlier).select(
        "line_id",
        "sale_date",
        "store_id",
        "sku_id",
        "units_sold",
        "prior_mean",
        "prior_std",
        when(deviation > 0, "spike").otherwise("drop").alias("direction"),
        is_promoted().alias("on_promo"),
    )
