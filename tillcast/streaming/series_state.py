"""Fixed-size state for each store and SKU series, updated incrementally from new rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    sort_array,
)

from tillcast.frames import join_on
from tillcast.operators.features import DEFAULT_LAGS, with_mean_and_deviation
from tillcast.operators.ordering import last_rows
from tillcast.operators.series import STORE_ORDERING, history_tail, with_scale
from tillcast.settings import MIN_FORECAST_ROWS, WEEK, WINDOW
from tillcast.sources.tables import POINTS_TYPE
from tillcast.sources.versions import KeyedTable

# `spread` is the sum of squared deviations from the mean; `recent` has the last rows, newest first.
SCHEMA = (
    "sku_id string, store_id string, row_count bigint, mean double, spread double, "
    f"lowest double, highest double, recent {POINTS_TYPE}"
)
_WEIGHTED_MEAN_EXPR = "sum(row_count * mean) / sum(row_count)"
# The between-group term is sum(n * (mean - overall)^2). Covariances compute it in one pass and,
# being centred, avoid catastrophic cancellation when the mean is large and the variance small.
_BETWEEN_GROUP_SUM_SQUARES_EXPR = f"count(mean) * (covar_pop(row_count * mean, mean) - {_WEIGHTED_MEAN_EXPR} * covar_pop(row_count, mean))"
_MERGED_MOMENT_EXPRS = (
    "sum(row_count) AS row_count",
    f"{_WEIGHTED_MEAN_EXPR} AS mean",
    f"sum(spread) + greatest({_BETWEEN_GROUP_SUM_SQUARES_EXPR}, 0) AS spread",
    "min(lowest) AS lowest",
    "max(highest) AS highest",
)


def compute_updated_states(
    state_table: KeyedTable, clean_table: KeyedTable, label: str
) -> DataFrame:
    """Return the new state of each series affected by the delta ``label`` in ``clean_table``.

    A superseded value cannot be retracted from a minimum or maximum, so the few series with
    replaced rows are recomputed from their stored rows.
    """
    keys = STORE_ORDERING.keys
    sales = clean_table.changes(label)
    existing_states = state_table.around(sales, keys)
    keys_to_recompute = sales.filter("stored_units IS NOT NULL").select(*keys)
    if not keys_to_recompute.isEmpty():
        full_series = clean_table.touched_by(keys_to_recompute, keys)
        sales = join_on(sales, keys_to_recompute, keys, "left_anti").unionByName(
            full_series
        )
        existing_states = join_on(existing_states, keys_to_recompute, keys, "left_anti")

    partial_states = _build_partial_states(sales).withColumn("is_touched", lit(True))
    grouped = partial_states.unionByName(
        existing_states, allowMissingColumns=True
    ).groupBy(*keys)
    newest_first = sort_array(flatten(collect_list("recent")), asc=False)
    recent = F.slice(newest_first, 1, WINDOW).alias("recent")
    is_touched = bool_or("is_touched").alias("is_touched")
    merged = grouped.agg(*map(expr, _MERGED_MOMENT_EXPRS), recent, is_touched)
    return merged.filter("is_touched").drop("is_touched")


def with_latest_features(states: DataFrame) -> DataFrame:
    """Add the date, units, lags and rolling statistics for the latest row of each series."""
    units = col("recent.units")
    window_cols = {f"_{offset}_back": get(units, offset) for offset in range(WEEK)}
    lag_cols = {f"lag_{k}": coalesce(get(units, k), lit(0.0)) for k in DEFAULT_LAGS}
    latest_cols = {"sale_date": col("recent")[0]["sale_date"], "units_sold": units[0]}
    df = states.withColumns(window_cols | lag_cols | latest_cols)
    return with_mean_and_deviation(
        df, list(window_cols), "roll_7_mean", "roll_7_std"
    ).drop(*window_cols)


def build_sku_profiles(states: DataFrame) -> DataFrame:
    """Merge store-level states into the per-SKU scaler and history used for forecasting."""
    merged = states.groupBy("sku_id").agg(*map(expr, _MERGED_MOMENT_EXPRS))
    moments = merged.filter(col("row_count") >= MIN_FORECAST_ROWS).selectExpr(
        "sku_id",
        "row_count",
        "mean AS mean_units",
        "sqrt(spread / row_count) AS _deviation",
        "lowest AS _lowest",
        "highest AS _highest",
    )
    recent_sales = states.select(
        *STORE_ORDERING.keys, inline("recent").alias("sale_date", "units_sold")
    )
    return with_scale(moments).join(history_tail(recent_sales, rows=WINDOW), "sku_id")


def _build_partial_states(sales: DataFrame) -> DataFrame:
    """Build two partial states per series: one with its moments and one with its latest rows.

    Rows are clustered by date, so in a large batch a task rarely reads two from one series. The
    raw rows are shuffled once, since map-side partial aggregates would be several times larger.
    """
    keys = STORE_ORDERING.keys
    sales = sales.select(*keys, "sale_date", "units_sold").repartition(*keys)
    moments = sales.groupBy(*keys).agg(
        # Both branches must read the same columns to reuse the shuffle. Clean dates are never null.
        count("sale_date").alias("row_count"),
        avg("units_sold").alias("mean"),
        expr("var_pop(units_sold) * count(sale_date) AS spread"),
        F.min("units_sold").alias("lowest"),
        F.max("units_sold").alias("highest"),
    )
    tails = last_rows(sales, keys, STORE_ORDERING.order, WINDOW).groupBy(*keys)
    recent = tails.agg(
        expr("collect_list(struct(sale_date, units_sold AS units)) AS recent")
    )
    return moments.unionByName(recent, allowMissingColumns=True)
