"""Time series operators for cleaned sales: attributes, scalers, training windows and splits.

A series is one SKU's rows ordered by date, then store, so row position is the time index and
stores are interleaved. ``keys`` can narrow it to one store or one retailer. No operator here
collects a whole series: arrays only hold a fixed-length window or tail.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    isnull,
    lit,
    min_by,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from tillcast.frames import (
    broadcast_if_small,
    join_on,
    estimate_table_bytes,
    merge_on_keys,
)
from tillcast.operators.cleaning import clean_sales, filter_valid
from tillcast.operators.ordering import Lags, Ordering, last_rows, plan_ordering
from tillcast.operators.skew import HotGroups
from tillcast.settings import (
    HISTORY_ROWS,
    HOLDOUT,
    MIN_FORECAST_ROWS,
    MIN_TRAINING_ROWS,
    MIN_UPLOAD_ROWS,
    TRAIN_PERCENT,
    WINDOW,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import SALES_KEY

SKU = ("sku_id",)
SERIES_ORDER = ("sale_date", "store_id")

# A store-level series has at most one row per calendar day, so it never needs skew handling.
STORE_ORDERING = Ordering(keys=("sku_id", "store_id"), order=("sale_date",))

SCALER_COLUMNS = ("row_count", "mean_units", "scale")
SCALERS_SCHEMA = "sku_id string, row_count bigint, mean_units double, scale double"


def plan_series_ordering(sales: DataFrame, keys: Sequence[str] = SKU) -> Ordering:
    """Plan the ordering of each series, splitting hot series. Also accepts raw sales."""
    return plan_ordering(
        sales, keys, [name for name in SERIES_ORDER if name not in keys]
    )


def prepare_series(
    sales: DataFrame, num_tasks: int | None = None
) -> tuple[DataFrame, Ordering]:
    """Clean raw sales using the per-SKU ordering, and return both the result and the ordering.

    Spark sizes tasks by bytes unless ``num_tasks`` is given.
    """
    ordering = replace(plan_series_ordering(sales), tasks=num_tasks)
    return clean_sales(sales, ordering), ordering


def attribute_aggregates() -> list[Column]:
    """Return aggregates for the name, category and price in a series' first row, even if null."""
    attributes = ("sku_name", "category", "unit_price")
    first_row = min_by(struct(*attributes), struct(*SERIES_ORDER))
    return [first_row[name].alias(name) for name in attributes]


def scaler_moments(units: Column) -> dict[str, Column]:
    """Return the aggregate expressions that ``with_scale`` uses to build a scaler."""
    return {
        "mean_units": avg(units),
        "_deviation": stddev_pop(units),
        "_lowest": F.min(units),
        "_highest": F.max(units),
    }


def with_scale(moments: DataFrame) -> DataFrame:
    """Add ``scale``: the standard deviation, or 1 for a constant series.

    Constant series are detected by min and max, as their deviation can be floating-point noise.
    """
    scale = F.expr("if(_lowest < _highest AND _deviation > 0, _deviation, 1)")
    return moments.withColumn("scale", scale).drop("_deviation", "_lowest", "_highest")


def series_attributes(daily: DataFrame, keys: Sequence[str] = SKU) -> DataFrame:
    """Build the product table: first-row attributes, date range, store count and mean demand."""
    return daily.groupBy(*keys).agg(
        *attribute_aggregates(),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        count("*").alias("row_count"),
        (count_distinct("store_id") + F.max(isnull("store_id").cast("int"))).alias(
            "stores"
        ),
        avg("units_sold").alias("avg_daily_units"),
    )


def series_eligibility(sales: DataFrame) -> DataFrame:
    """Flag whether each SKU in raw sales has enough rows for intake, training and forecasting."""
    lines = sales.filter("sku_id IS NOT NULL").select("sku_id", "line_id").distinct()
    clean_keys = filter_valid(sales).select(*SALES_KEY).distinct()
    counts = [
        lines.groupBy("sku_id").agg(count("*").alias("line_count")),
        clean_keys.groupBy("sku_id").agg(count("*").alias("clean_rows")),
    ]
    clean_rows = coalesce("clean_rows", lit(0))
    is_trainable = clean_rows >= MIN_TRAINING_ROWS
    return merge_on_keys(counts, SKU).select(
        "sku_id",
        "line_count",
        (col("line_count") >= MIN_UPLOAD_ROWS).alias("passes_gate"),
        clean_rows.alias("clean_rows"),
        is_trainable.alias("trains"),
        (clean_rows >= MIN_FORECAST_ROWS).alias("gets_forecast"),
        when(is_trainable, clean_rows - WINDOW).otherwise(0).alias("window_count"),
    )


def filter_eligible_series(
    daily: DataFrame, hot: HotGroups, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Keep only the series, identified by ``hot.keys``, that have at least ``min_rows`` rows."""
    eligible_keys = daily.groupBy(*hot.keys).count().filter(col("count") >= min_rows)
    return hot.join(daily, eligible_keys, SERIES_ORDER, how="left_semi").select(
        *daily.columns
    )


def fit_scalers(
    daily: DataFrame,
    keys: Sequence[str] = SKU,
    min_rows: int = MIN_TRAINING_ROWS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Fit the mean and population standard deviation of each series with at least ``min_rows``.

    ``also`` lists extra aggregates to include.
    """
    moments = (
        expr.alias(name) for name, expr in scaler_moments(col("units_sold")).items()
    )
    stats = daily.groupBy(*keys).agg(count("*").alias("row_count"), *moments, *also)
    return with_scale(stats.filter(col("row_count") >= min_rows))


def scaled(units: Column) -> Column:
    return (units - col("mean_units")) / col("scale")


def unscaled(value: Column) -> Column:
    """Convert a scaled value back to units, clipped at 0 because demand cannot be negative."""
    return greatest(value * col("scale") + col("mean_units"), lit(0.0))


def standardize(daily: DataFrame, scalers: DataFrame, hot: HotGroups) -> DataFrame:
    """Add ``z``, the units standardized with ``scalers``. Series without a scaler are dropped."""
    return hot.join(daily, scalers, SERIES_ORDER).withColumn(
        "z", scaled(col("units_sold"))
    )


def history_tail(
    daily: DataFrame, keys: Sequence[str] = SKU, rows: int = HISTORY_ROWS
) -> DataFrame:
    """Collect each series' last rows into a ``history`` array of date and units, oldest first."""
    tail = last_rows(daily, keys, SERIES_ORDER, rows)
    point = struct("sale_date", col("units_sold").alias("units")).alias("point")
    points = sort_array(collect_list(struct("from_end", point)), asc=False)["point"]
    return tail.groupBy(*keys).agg(points.alias("history"))


def series_profiles(
    daily: DataFrame,
    keys: Sequence[str] = SKU,
    min_rows: int = MIN_FORECAST_ROWS,
    history_rows: int = MIN_FORECAST_ROWS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row of forecast inputs per series: its scaler and recent history."""
    scalers = fit_scalers(daily, keys, min_rows, also)
    return join_on(scalers, history_tail(daily, keys, history_rows), keys)


def training_windows(
    daily: DataFrame, ordering: Ordering, window_size: int = WINDOW
) -> DataFrame:
    """Build scaled inputs ``x`` and target ``y`` for each row after the first ``window_size``.

    Existing columns are preserved, and ``pos`` and the series' scaler columns are added.
    """
    lags = Lags("units_sold", window_size)
    totals = {"row_count": count("*"), **scaler_moments(col("units_sold"))}
    df = with_scale(ordering.scan(daily, position="pos", lags=lags, totals=totals))
    inputs_sql = ", ".join(
        f"({name} - mean_units) / scale" for name in reversed(lags.names)
    )
    return (
        df.filter((col("row_count") >= MIN_TRAINING_ROWS) & (col("pos") > window_size))
        .withColumns(
            {"x": F.expr(f"array({inputs_sql})"), "y": scaled(col("units_sold"))}
        )
        .drop(*lags.names)
    )


def train_window_count(window_count: Column) -> Column:
    return call_function("div", window_count * TRAIN_PERCENT, lit(100))


def split_windows_pooled(
    windows: DataFrame, scalers: DataFrame, hot: HotGroups, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``pooled_pos``, ordered by SKU and then position, and ``is_train`` for the first 80%.

    Only the materialized ``scalers``, one row per series, are sorted. Each window's position is
    then added to its series' offset. ``pool_size`` counts all windows within ``scope``.
    """
    n_windows = col("row_count") - WINDOW
    counts = plan_ordering(
        scalers, scope, [key for key in hot.keys if key not in scope]
    ).scan(
        scalers, running={"through": n_windows}, totals={"pool_size": F.sum(n_windows)}
    )
    offsets = counts.select(
        *hot.keys, (col("through") - n_windows).alias("offset"), "pool_size"
    )
    offsets = broadcast_if_small(offsets, estimate_table_bytes(scalers))
    return (
        hot.join(windows, offsets, spread_by=["pos"])
        .withColumn("pooled_pos", col("offset") + col("pos") - WINDOW)
        .withColumn(
            "is_train", col("pooled_pos") <= train_window_count(col("pool_size"))
        )
        .drop("offset")
    )


def split_windows_temporal(windows: DataFrame) -> DataFrame:
    """Add ``is_train``, true for the earliest 80% of each series' windows."""
    train_count = train_window_count(col("row_count") - WINDOW)
    return windows.withColumn("is_train", col("pos") - WINDOW <= train_count)


def split_boundaries(split: DataFrame, keys: Sequence[str] = SKU) -> DataFrame:
    """Return the train and test window counts and the split boundary for each series."""
    return split.groupBy(*keys).agg(
        F.expr("count_if(is_train) AS train_windows"),
        F.expr("count_if(NOT is_train) AS test_windows"),
        F.expr("max(sale_date) FILTER (WHERE is_train) AS last_train_date"),
        F.expr(
            "min_by(line_id, pos) FILTER (WHERE NOT is_train) AS first_test_line_id"
        ),
        F.expr("min(sale_date) FILTER (WHERE NOT is_train) AS first_test_date"),
    )


def holdout_split(
    daily: DataFrame, ordering: Ordering, min_rows: int = MIN_FORECAST_ROWS
) -> DataFrame:
    """Keep series with at least ``min_rows``, adding ``pos`` and ``is_holdout`` for the tail."""
    df = ordering.scan(daily, position="pos", totals={"series_rows": count("*")})
    return (
        df.filter(col("series_rows") >= min_rows)
        .withColumn("is_holdout", col("pos") > col("series_rows") - HOLDOUT)
        .drop("series_rows")
    )


def standardize_without_holdout(split: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``z`` to a ``holdout_split`` result, fitting scalers on non-holdout rows only."""
    train_units = when(~col("is_holdout"), col("units_sold"))
    df = with_scale(ordering.scan(split, totals=scaler_moments(train_units)))
    return df.withColumn("z", scaled(col("units_sold")))


class TrainingSet(NamedTuple):
    """Per-series ``scalers``, ``split`` windows with ``is_train``, and train/test ``sizes``."""

    scalers: DataFrame
    split: DataFrame
    sizes: DataFrame

    def stored(self, *columns: str) -> "TrainingSet":
        """Return a copy with the windows materialized, since training reads them repeatedly."""
        split = self.split.select(*columns, "sku_id", "pos", "x", "y", "is_train")
        return self._replace(split=materialize(split, "windows"))


def split_windows(
    daily: DataFrame,
    ordering: Ordering,
    scope: Sequence[str] = (),
    mode: str = "pooled",
    strict_holdout: bool = False,
) -> TrainingSet:
    """Fit scalers, build sliding windows and split them into train and test sets.

    ``mode`` is 'pooled' to split across SKUs, 'temporal' to split each SKU by time, or
    'none' to train on everything. ``strict_holdout`` excludes each series' last rows from both
    scalers and windows, so that they can be used for backtesting without data leakage.
    """
    if strict_holdout:
        non_holdout = holdout_split(daily, ordering).filter("NOT is_holdout")
        columns = dict.fromkeys([*ordering.keys, *SERIES_ORDER, "units_sold"])
        daily = materialize(non_holdout.select(*columns), "known-rows")
    min_rows = WINDOW if strict_holdout else MIN_TRAINING_ROWS
    scalers = materialize(fit_scalers(daily, ordering.keys, min_rows), "scalers")
    trainable = scalers.filter(col("row_count") >= MIN_TRAINING_ROWS)
    windows = training_windows(daily, ordering)

    n_windows = col("row_count") - WINDOW
    if mode == "pooled":
        split = split_windows_pooled(windows, trainable, ordering.hot_groups, scope)
        train_count = train_window_count(F.sum(n_windows))
    elif mode == "temporal":
        split = split_windows_temporal(windows)
        train_count = F.sum(train_window_count(n_windows))
    elif mode == "none":
        split = windows.withColumn("is_train", lit(True))
        train_count = F.sum(n_windows)
    else:
        raise ValueError(f"mode must be 'pooled', 'temporal' or 'none', not {mode!r}.")
    sizes = trainable.groupBy(*scope).agg(
        train_count.alias("train_windows"),
        (F.sum(n_windows) - train_count).alias("test_windows"),
    )
    return TrainingSet(scalers, split, sizes.fillna(0))
