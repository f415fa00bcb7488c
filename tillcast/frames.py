"""Small DataFrame helpers shared across the library."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    when,
)

# Join keys that use null-safe equality: a null store or category matches another null.
NULL_IS_A_VALUE = ("store_id", "category")

MAX_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 48


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: Collection[str] = NULL_IS_A_VALUE,
) -> DataFrame:
    """Equi-join (inner, left, semi or anti), using null-safe equality for ``null_safe`` keys."""
    if not set(keys) & set(null_safe):
        return left.join(right, list(keys), how)
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = (
        f"{key} {'<=>' if key in null_safe else '='} {right_keys[key]}" for key in keys
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_keys.values())


def merge_on_keys(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that each have at most one row per key. Without keys, return one row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    agg_exprs = (
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    )
    return unioned.groupBy(*keys).agg(*agg_exprs)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row, assuming primitive column types."""
    row_text = concat_ws("", *(col(name).cast("string") for name in rows.columns))
    return octet_length(row_text) + _ROW_OVERHEAD_BYTES


def estimate_table_bytes(rows: DataFrame) -> int:
    """Sum ``estimate_row_bytes`` over the DataFrame. Triggers a full scan."""
    return rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0


def broadcast_if_small(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if within the size limit. Otherwise a join shuffles both sides."""
    return broadcast(rows) if size_in_bytes <= MAX_BROADCAST_BYTES else rows


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute.

    The optimizer pushes a regular filter below the projection, which recomputes those columns
    for every reference. It does not push down a generator.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(0))))).drop(
        "_kept"
    )
