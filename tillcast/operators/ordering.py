"""Skew-tolerant row numbers, running sums and lags within ordered groups.

A standard window processes each group in a single task. That fails when one SKU accounts for a
third of all sales, or when all SKUs are ranked together. ``Ordering`` range-partitions such groups
into segments. Window functions run per segment and are then adjusted using a small summary of the
preceding segments: row counts, sums and trailing values. Segment boundaries are literals in the
query plan, so partitioning is deterministic across task retries.
"""

import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    flatten,
    from_json,
    get,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tillcast.frames import join_on
from tillcast.operators.skew import HotGroups, group_hash_sql, sample_for_splitting


class Lags(NamedTuple):
    """Lags of ``column`` at offsets 1 to ``depth``; null where no such preceding row exists."""

    column: str
    depth: int

    @property
    def names(self) -> list[str]:
        """The lag column names, in ascending offset order."""
        return [f"_{self.column}_{offset}_back" for offset in range(1, self.depth + 1)]


class SegmentBoundary(NamedTuple):
    """A segment's lower bound: its group hash, and its sort key as JSON and as a hash."""

    group: int
    place: str
    place_hash: int


@dataclass(frozen=True)
class Ordering:
    """Groups rows by ``keys`` and sorts by the SQL expressions ``order`` (ascending, nulls first).

    Construct it directly if groups are known to be small; otherwise use ``plan_ordering``.
    ``tasks`` sets the shuffle partition count in ``first_of_ties``, for expensive downstream work.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[SegmentBoundary, ...] = ()
    place_type: DataType | None = None
    tasks: int | None = None

    @property
    def hot_groups(self) -> HotGroups:
        """The groups that are split into multiple segments."""
        boundary_counts = Counter(boundary.group for boundary in self.cuts)
        return HotGroups(
            self.keys, {group: count + 1 for group, count in boundary_counts.items()}
        )

    @property
    def crowded_places(self) -> HotGroups:
        """Sort keys with too many tied rows for one segment. Boundaries cannot split ties."""
        hot_keys = {
            b.place_hash: count for b, count in Counter(self.cuts).items() if count > 1
        }
        return HotGroups((*self.keys, *self.order), hot_keys)

    @property
    def segment_column(self) -> str:
        """The segment ID column name, with a checksum to avoid collisions between orderings."""
        return f"_segment_{zlib.crc32(repr((self.keys, self.order, self.cuts)).encode()):08x}"

    def segmented(self, rows: DataFrame) -> DataFrame:
        """Add ``segment_column`` if there are boundaries. Steps that reuse it share a shuffle.

        In hot groups, binary search counts the boundaries at or before each row. Other rows get 0.
        """
        name = self.segment_column
        if not self.cuts or name in rows.columns:
            return rows
        sort_key = when(self.hot_groups.contains_row(), _place(self.keys, self.order))
        rows = rows.withColumns({"_place": sort_key, name: lit(0)})
        segment = col(name)
        for bit in reversed(range(len(self.cuts).bit_length())):
            # Candidate pivots for this search step. Spark constant-folds them into one array.
            pivots_json = ",".join(
                b.place for b in self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            pivots = from_json(lit(f"[{pivots_json}]"), ArrayType(self.place_type))
            in_upper_half = get(pivots, segment) <= col("_place")
            rows = rows.withColumn(
                name, segment * 2 + when(in_upper_half, 1).otherwise(0)
            )
        return rows.drop("_place")

    def first_of_ties(
        self,
        rows: DataFrame,
        tiebreak: Sequence[str | Column],
        over_ties: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Segment and deduplicate by group and sort key, adding the ``over_ties`` aggregates."""
        order = [F.expr(expr) for expr in self.order]
        tie_window = Window.partitionBy(*self._partition_columns, *order)
        aggregates = {
            name: agg.over(tie_window) for name, agg in (over_ties or {}).items()
        }
        rows = self.segmented(rows)
        if self.tasks:
            rows = rows.repartition(self.tasks, *self._partition_columns)
        rows = rows.withColumns(aggregates)
        window = Window.partitionBy(*self._partition_columns).orderBy(*order, *tiebreak)
        is_duplicate = row_number().over(window) > 1
        for expr in order:
            is_duplicate &= expr.eqNullSafe(lag(expr).over(window))
        return (
            rows.withColumn("_repeats", is_duplicate)
            .filter("NOT _repeats")
            .drop("_repeats")
        )

    def scan(
        self,
        rows: DataFrame,
        position: str | None = None,
        lags: Lags | None = None,
        running: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add row numbers, lags, running sums and totals within each ordered group.

        ``position`` names the 1-based row number column. ``running`` sums non-null values up to
        and including the current row. ``totals`` are aggregates over the whole group, and are the
        only outputs that account for tied sort keys.
        """
        running, totals = running or {}, totals or {}
        window = Window.partitionBy(*self._partition_columns).orderBy(
            *map(F.expr, self.order)
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        window_cols = {"_row": row_number().over(window)}
        if lags:
            for offset, name in enumerate(lags.names, start=1):
                window_cols[name] = lag(lags.column, offset).over(window)
        window_cols |= {
            name: F.sum(value).over(running_window) for name, value in running.items()
        }
        window_cols |= {name: agg.over(full_window) for name, agg in totals.items()}
        segmented = self.segmented(rows)
        windowed = segmented.withColumns(window_cols)
        if self.cuts:
            context = self._segment_context(segmented, window, lags, running, totals)
            windowed = self._connect_segments(windowed, context, lags, running, totals)
        if position:
            windowed = windowed.withColumn(position, col("_row").cast("long"))
        return windowed.drop(
            "_row", *([] if segmented is rows else [self.segment_column])
        )

    @property
    def _partition_columns(self) -> tuple[str, ...]:
        return (*self.keys, self.segment_column) if self.cuts else self.keys

    def _segment_context(self, rows, window, lags, running, totals) -> DataFrame:
        """For each segment of a hot group, summarize preceding segments and add group totals."""
        rows = hot_rows = rows.filter(self.hot_groups.contains_row())
        group_hash = F.expr(group_hash_sql(self.keys))
        group = F.max(group_hash).alias("_group")
        group_window = Window.partitionBy("_group", *self.keys).orderBy(
            self.segment_column
        )
        preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)

        sums = {"rows": lit(1), **running}
        local_aggs = [
            F.sum(value).alias(f"_own_{name}") for name, value in sums.items()
        ]
        context = [F.sum(f"_own_{name}").over(preceding).alias(name) for name in sums]
        if lags:
            is_tail_row = lead(self.segment_column, lags.depth).over(window).isNull()
            indexed_value = struct(row_number().over(window), lags.column)
            rows = rows.withColumn("_last", when(is_tail_row, indexed_value))
            local_aggs.append(
                sort_array(collect_list("_last"))[lags.column].alias("_own_tail")
            )
            # The summary has no empty segments, so `depth` segments supply at least `depth` values.
            tails = collect_list("_own_tail").over(
                group_window.rowsBetween(-lags.depth, -1)
            )
            context.append(flatten(tails).alias("tail"))
        summary = rows.groupBy(*self._partition_columns).agg(group, *local_aggs)
        if totals:
            aggregates = (agg.alias(name) for name, agg in totals.items())
            group_totals = hot_rows.groupBy(group_hash, *self.keys).agg(
                group, *aggregates
            )
            # The totals row has a null segment, so it sorts first and matches no input row.
            summary = summary.unionByName(group_totals, allowMissingColumns=True)
            context += [first(name).over(preceding).alias(name) for name in totals]
        return summary.select(
            *self._partition_columns, struct(*context).alias("_context")
        )

    def _connect_segments(self, windowed, context, lags, running, totals) -> DataFrame:
        """Convert per-segment window results to group-level results using ``context``."""
        adjusted = {"_row": F.expr("_row + coalesce(_context.rows, 0)")}
        if lags:
            for offset, name in enumerate(lags.names, start=1):
                tail_value_sql = f"try_element_at(_context.tail, _row - {offset + 1})"
                adjusted[name] = F.expr(
                    f"if(_row > {offset}, {name}, {tail_value_sql})"
                )
        adjusted |= {
            name: F.expr(f"{name} + coalesce(_context.{name}, 0)") for name in running
        }
        adjusted |= {name: coalesce(f"_context.{name}", name) for name in totals}
        # Safe to broadcast: one row per segment, and the sample size bounds the segment count.
        join_keys = self._partition_columns
        joined = join_on(
            windowed, broadcast(context), join_keys, "left", null_safe=self.keys
        )
        return joined.withColumns(adjusted).select(*windowed.columns)


def plan_ordering(
    reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Ordering:
    """Choose balanced segment boundaries by sampling ``reference_df``, which is scanned twice.

    Results are exact for any boundaries, so ``reference_df`` can be a cheaper proxy for the actual
    input, such as sales before cleaning. With no keys, the table is always split into segments.
    """
    keys, order = tuple(keys), tuple(order)
    sample = sample_for_splitting(reference_df, min_hot_rows=None if keys else 1)
    if sample is None:
        return Ordering(keys, order)
    key_hash = F.expr(group_hash_sql((*keys, *order))).alias("place_hash")
    # The sample is bounded, so one task can safely sort it. The explode stops Spark from treating
    # the group as a constant, which avoids a spurious warning about unpartitioned windows.
    sort_keys = sample.rows.select(
        explode(array(_place(keys, order))).alias("place"), key_hash
    )
    row_num = row_number().over(Window.partitionBy("place.group").orderBy("place"))
    splits = sort_keys.withColumn("number", row_num).filter(
        col("number") % sample.per_piece == 0
    )
    split_rows = splits.select(
        "place.group", "number", to_json("place"), "place_hash"
    ).collect()

    split_counts = Counter(row.group for row in split_rows)
    hot_splits = (
        row
        for row in sorted(split_rows)
        if split_counts[row.group] >= sample.hot_pieces
    )
    boundaries = tuple(
        SegmentBoundary(group, *key_fields) for group, _, *key_fields in hot_splits
    )
    return Ordering(keys, order, boundaries, sort_keys.schema["place"].dataType)


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with the row number in ``place``."""
    return _limit_groups(rows, keys, [F.expr(expr) for expr in order], count, "place")


def last_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows of each group; ``from_end`` is 1 for the final row."""
    return _limit_groups(rows, keys, _reverse_order(order), count, "from_end")


def _limit_groups(
    rows, keys, order: list[Column], count: int, rank_col: str
) -> DataFrame:
    """Limit rows per group. Spark also does so before the shuffle, so hot groups need no split."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= count
    )


def _place(keys: Sequence[str], order: Sequence[str]) -> Column:
    sort_fields = ", ".join(f"'by_{index}', {expr}" for index, expr in enumerate(order))
    return F.expr(f"named_struct('group', {group_hash_sql(keys)}, {sort_fields})")


def _reverse_order(order: Sequence[str]) -> list[Column]:
    return [F.expr(expr).desc_nulls_last() for expr in order]
