"""Running totals updated incrementally by each micro-batch."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.versions import KeyedTable


def add_to_totals(
    table: KeyedTable, increments: DataFrame, label: str, largest: Collection[str] = ()
) -> None:
    """Merge ``increments`` into ``table`` by key, using max for ``largest`` columns, else sum.

    ``increments`` must have the table's columns and may have multiple rows per key. Only the
    affected totals are read and written.
    """
    existing = table.touched_by(increments, table.keys)
    agg_exprs = (
        (F.max(name) if name in largest else F.sum(name)).alias(name)
        for name in existing.columns
        if name not in table.keys
    )
    grouped = increments.select(*existing.columns).union(existing).groupBy(*table.keys)
    table.upsert(grouped.agg(*agg_exprs), label)
