"""Validate and deduplicate the raw sales feed to one row per date, store and SKU."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    min_by,
    row_number,
    struct,
    when,
)

from tillcast.functions.parsing import is_finite
from tillcast.operators.ordering import Ordering, plan_ordering
from tillcast.sources.tables import SALES_COLUMNS, SALES_KEY


def is_valid_sale() -> Column:
    """Check for a date, a SKU and finite, non-negative units. Zero is a valid observation."""
    return (
        col("sale_date").isNotNull()
        & col("sku_id").isNotNull()
        & col("units_sold").between(0, sys.float_info.max)
    )


def filter_valid(sales: DataFrame) -> DataFrame:
    return sales.filter(is_valid_sale())


def plan_store_ordering(sales: DataFrame, scope: Sequence[str] = ()) -> Ordering:
    """Plan a date ordering per SKU and store. Only heavy duplication can skew these groups."""
    return plan_ordering(sales, (*scope, "sku_id", "store_id"), ["sale_date"])


def dedupe_sales(
    sales: DataFrame, ordering: Ordering, order_by: str = "line_id"
) -> DataFrame:
    """Keep the first line by ``order_by`` for each date, store and SKU.

    Duplicates are dropped, not summed. The partition keys and sort columns of ``ordering``
    must together cover date, store and SKU.
    """
    return ordering.first_of_ties(
        _deduplicate_hot_keys(sales, ordering, order_by), [order_by]
    )


def clean_sales(
    sales: DataFrame, ordering: Ordering | None = None, order_by: str = "line_id"
) -> DataFrame:
    """Return one valid row per date, store and SKU, the input to every analysis.

    Cleaning takes one shuffle, which later steps reuse. By default the output is partitioned by
    SKU and store and sorted by date. Pass a downstream scan's ``ordering`` to share its shuffle.
    """
    if ordering:
        return dedupe_sales(filter_valid(sales), ordering, order_by)
    ordering = plan_store_ordering(sales)
    return clean_sales(sales, ordering, order_by).drop(ordering.segment_column)


def merge_lines(existing: DataFrame, lines: DataFrame, ordering: Ordering) -> DataFrame:
    """Clean incoming ``lines`` and merge them with ``existing`` rows from ``KeyedTable.history``.

    Keeps the latest stored row per key, unless an incoming line has a lower id. Incoming lines
    have a null ``_version``. ``stored_units`` holds the key's previously stored units, if any.
    """
    return ordering.first_of_ties(
        union_candidate_lines(existing, lines, ordering),
        tiebreak=_dedup_order(),
        over_ties={"stored_units": _stored_units()},
    )


def union_candidate_lines(
    existing: DataFrame, lines: DataFrame, ordering: Ordering
) -> DataFrame:
    """Union the ``existing`` rows with the valid incoming ``lines`` that may replace them."""
    incoming = _deduplicate_hot_keys(filter_valid(lines), ordering, "line_id")
    return incoming.unionByName(existing, allowMissingColumns=True)


def select_lines_to_upsert(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the incoming lines that ``merge_lines`` would keep, using one sort by ``keys``.

    ``candidates`` is the output of ``union_candidate_lines``.
    """
    key_window = Window.partitionBy(*keys).orderBy(*_dedup_order())
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = candidates.withColumns(
        {
            "_rank": row_number().over(key_window),
            "stored_units": _stored_units().over(full_window),
        }
    )
    return ranked.filter("_rank = 1 AND _version IS NULL").drop("_rank")


def sum_sales(sales: DataFrame) -> DataFrame:
    """Sum valid lines per key. Use instead of ``clean_sales`` for transaction-level feeds.

    Name, category and price come from the first line. Redelivered lines are counted once.
    """
    summed = (
        filter_valid(sales)
        .dropDuplicates(["line_id"])
        .groupBy(*SALES_KEY)
        .agg(
            F.min("line_id").alias("line_id"),
            *(
                min_by(name, "line_id").alias(name)
                for name in ("sku_name", "category", "unit_price")
            ),
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
            F.max("promo_flag").alias("promo_flag"),
        )
    )
    return summed.select("line_id", *SALES_COLUMNS)


def audit_dropped_lines(sales: DataFrame) -> DataFrame:
    """Return every distinct line that ``clean_sales`` drops, with the first reason that applies.

    Each duplicate references the line that was kept. It is ``conflicting`` if their units
    differ, which suggests a real second sale rather than a redelivered message.
    """
    units = col("units_sold")
    invalid_reason = (
        when(col("sale_date").isNull(), "no_date")
        .when(col("sku_id").isNull(), "no_sku")
        .when(units.isNull() | ~is_finite(units), "bad_units")
        .when(units < 0, "negative_units")
    )
    lines = sales.selectExpr("line_id", *SALES_KEY, "units_sold", "1L AS deliveries")
    invalid = lines.withColumn("reason", invalid_reason).filter("reason IS NOT NULL")

    valid = filter_valid(lines)
    ordering = plan_ordering(sales, SALES_KEY, ["line_id"])
    if hot_keys := ordering.crowded_places:
        hot_groups = valid.filter(hot_keys.contains_row()).groupBy(
            "line_id", *SALES_KEY, "units_sold"
        )
        delivery_counts = hot_groups.agg(F.sum("deliveries").alias("deliveries"))
        valid = valid.filter(~hot_keys.contains_row()).unionByName(delivery_counts)
    kept_aggs = {
        "kept_line_id": F.min("line_id"),
        "kept_units": min_by("units_sold", "line_id"),
    }
    duplicates = (
        ordering.scan(valid, totals=kept_aggs)
        .filter("line_id > kept_line_id")
        .selectExpr(
            "line_id",
            "'repeated_key' AS reason",
            "deliveries",
            "kept_line_id",
            "units_sold AS dropped_units",
            "units_sold != kept_units AS conflicting",
        )
    )
    dropped = duplicates.unionByName(invalid, allowMissingColumns=True)
    per_line = dropped.groupBy(*duplicates.drop("deliveries").columns)
    return per_line.agg(F.sum("deliveries").alias("deliveries")).select(
        *duplicates.columns
    )


def _dedup_order() -> list[Column]:
    return [col("line_id"), desc_nulls_last("_version")]


def _stored_units() -> Column:
    return min_by("units_sold", when(isnotnull("_version"), col("line_id")))


def _deduplicate_hot_keys(
    sales: DataFrame, ordering: Ordering, order_by: str
) -> DataFrame:
    """Deduplicate keys with too many lines for one task, aggregating them before any shuffle."""
    hot_keys = ordering.crowded_places
    if not hot_keys:
        return sales
    hot_groups = sales.filter(hot_keys.contains_row()).groupBy(*hot_keys.keys)
    deduplicated = hot_groups.agg(min_by(struct("*"), order_by).alias("line")).select(
        "line.*"
    )
    return sales.filter(~hot_keys.contains_row()).unionByName(deduplicated)
