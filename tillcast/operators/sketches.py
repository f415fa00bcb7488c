"""Approximate aggregates over all sales. Tasks shuffle fixed-size sketches instead of keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofweek,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tillcast.operators.summaries import week_start

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With n counters, a frequent-items sketch's error is at most this factor * row count / n.
_FREQUENT_ITEMS_ERROR = 3.5


def sales_profile(sales: DataFrame) -> DataFrame:
    """Estimate distinct SKUs, stores and series per week and overall (null ``week_start``)."""
    sketch_columns = {
        "approx_skus": ["sku_id"],
        "approx_stores": ["store_id"],
        "approx_series": ["sku_id", "store_id"],
    }

    def build_sketch(columns):
        # Hash the values because the sketch skips empty strings, which are valid IDs.
        all_non_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _HLL_PRECISION)

    weekly = (
        sales.filter("sale_date IS NOT NULL")
        .groupBy(week_start())
        .agg(
            count("*").alias("row_count"),
            F.min("sale_date").alias("date_min"),
            F.max("sale_date").alias("date_max"),
            *(
                build_sketch(columns).alias(name)
                for name, columns in sketch_columns.items()
            ),
        )
    )
    overall = weekly.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    combined = weekly.unionByName(overall, allowMissingColumns=True)
    return combined.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_columns}
    )


def demand_quantiles(daily: DataFrame) -> DataFrame:
    """Return approximate quantiles and the max of store-day units, per category and weekday."""
    estimates = percentile_approx(
        "units_sold", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return daily.groupBy("category", dayofweek("sale_date").alias("dow")).agg(
        count("*").alias("row_count"),
        F.max("units_sold").alias("max_units"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitter_skus(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all SKUs with at least ``share`` of their category's lines, and none below half that.

    The estimation error is at most ``share / 4``, so the threshold is midway between the bounds.
    """
    num_counters = int(_FREQUENT_ITEMS_ERROR / (share / 4)) + 1
    num_candidates = int(2 / share) + 1
    categories = (
        sales.filter("sku_id IS NOT NULL")
        .groupBy("category")
        .agg(
            count("*").alias("category_rows"),
            expr(f"approx_top_k(sku_id, {num_candidates}, {num_counters})").alias(
                "leaders"
            ),
        )
    )
    return (
        categories.select("*", inline("leaders").alias("sku_id", "approx_rows"))
        .filter(col("approx_rows") >= 0.75 * share * col("category_rows"))
        .select("category", "sku_id", "category_rows", "approx_rows")
    )
