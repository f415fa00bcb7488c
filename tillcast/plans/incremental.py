"""Incremental refresh of the feature table.

A sales line affects its own row and the next seven. Each batch therefore recomputes a SKU only
from its earliest date in the batch, with a seven-row lookback, and upserts only new or changed
rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc_nulls_last, expr, to_date, trunc

from tillcast.frames import filter_without_pushdown
from tillcast.operators.cleaning import filter_valid, merge_lines
from tillcast.operators.features import (
    DEFAULT_LAGS,
    TRAILING_FEATURES,
    TRAILING_FEATURES_SCHEMA,
    trailing_features,
)
from tillcast.operators.ordering import Ordering
from tillcast.operators.series import SERIES_ORDER, SKU, plan_series_ordering
from tillcast.sources.tables import SALES_KEY
from tillcast.sources.versions import KeyedTable

FEATURE_TABLE_SCHEMA = (
    "line_id bigint, sale_date date, store_id string, sku_id string, units_sold double, "
    f"{TRAILING_FEATURES_SCHEMA}, batch_month date"
)


def feature_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, FEATURE_TABLE_SCHEMA, SALES_KEY, bucket_by=SKU)


def refresh_by_month(sales: DataFrame, table: KeyedTable) -> None:
    """Apply sales lines in one batch per arrival month, oldest first.

    Each batch is committed atomically with its completion marker, so an interrupted run resumes
    at the first unfinished month. A month is reprocessed if it has received new lines.
    """
    lines = sales.withColumn("batch_month", trunc(to_date("received_at"), "month"))
    ordering = plan_series_ordering(
        sales.select(*SALES_KEY).union(table.history().select(*SALES_KEY))
    )
    for month, line_count in sorted(lines.groupBy("batch_month").count().collect()):
        label = f"month-{month:%Y-%m}-of-{line_count}-lines"
        if not table.has_applied(label):
            apply_batch(_filter_by_arrival_month(lines, month), table, ordering, label)


def apply_batch(
    lines: DataFrame, table: KeyedTable, ordering: Ordering, label: str | None = None
) -> None:
    """Upsert the feature rows added or changed by ``lines``, which must have ``batch_month``."""
    lines = filter_valid(lines).select(
        *SALES_KEY, "line_id", "units_sold", "batch_month"
    )
    start_dates = lines.groupBy("sku_id").agg(F.min("sale_date").alias("since"))
    stored = table.touched_by(lines, SKU, history=True)
    stored = stored.withColumnsRenamed({n: f"stored_{n}" for n in TRAILING_FEATURES})
    stored = ordering.hot_groups.join(stored, start_dates, SERIES_ORDER)

    # Versions of one row share a rank, so this keeps all versions of the last seven rows.
    latest_first = Window.partitionBy("sku_id").orderBy(
        *map(desc_nulls_last, SERIES_ORDER)
    )
    lookback = (
        stored.filter("sale_date < since")
        .withColumn("distance", dense_rank().over(latest_first))
        .filter(col("distance") <= max(DEFAULT_LAGS))
    )
    affected = lookback.unionByName(
        stored.filter("sale_date >= since"), allowMissingColumns=True
    )

    features = trailing_features(merge_lines(affected, lines, ordering), ordering)
    unchanged_sql = " AND ".join(
        f"{name} <=> stored_{name}" for name in TRAILING_FEATURES
    )
    changed = filter_without_pushdown(
        features, expr(f"distance IS NULL AND NOT ({unchanged_sql})")
    )
    table.upsert(changed, label, replaces="stored_units IS NOT NULL")


def _filter_by_arrival_month(lines: DataFrame, month: date) -> DataFrame:
    """Filter to one arrival month with a range predicate, so the scan skips other months' files."""
    next_month = (month + timedelta(days=31)).replace(day=1)
    return lines.filter(
        f"received_at >= timestamp_ntz'{month}' AND received_at < timestamp_ntz'{next_month}'"
    )
