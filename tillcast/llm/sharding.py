"""Partition a corpus into contiguous shards, minimising the size of the largest shard.

Identical texts form a group that is never split. Groups are ordered by hash, which also randomises
the corpus order. A binary search finds the smallest capacity at which greedy packing fits all
groups. The search needs exact group end offsets only near shard boundaries, so it runs on coarse
offset ranges, and Spark refines any range that contains a boundary. All row processing stays in
the JVM.
"""

from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.llm.corpus import (
    deduplicate_documents,
    join_by_document,
    store,
    store_result,
)
from tillcast.session import shuffle_partition_count
from tillcast.sources.scratch import scratch_scope

RECORD_OVERHEAD = 8

_SEGMENTS_PER_TASK = 8
_MAX_SEGMENTS = 65_536


class OffsetRange(NamedTuple):
    """A byte range with known group ends at ``low`` and ``high``, and possibly more in between."""

    low: int
    high: int


@scratch_scope()
def assign_shards(
    docs_df: DataFrame, shards: int = 24, max_ranges: int = 32_768
) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a zero-based ``slot`` within that shard.

    Also returns ``size`` (the UTF-8 byte length of the text plus eight) and a ``text_crc32``
    checksum for readers to verify. Null text is treated as empty text. A group larger than the
    average shard size sorts first and gets its own shard, and the remaining groups are balanced
    across the other shards. Shards are left empty only when there are no groups left to assign.

    ``max_ranges`` limits the offset ranges collected per iteration and does not affect the result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text_bytes = coalesce("text", lit("")).cast("binary")
    sizes_df = deduplicate_documents(docs_df).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("copies"),
    )
    layout_df = store(_with_rank_and_offset(store(sizes_df, "sizes"), shards), "layout")
    group_ends_df = layout_df.groupBy("copies").agg(
        F.max("end").alias("end"), F.max("rank").alias("rank")
    )
    group_ends_df = store(group_ends_df.drop("copies"), "group-ends")

    boundaries = find_minimax_boundaries(group_ends_df, shards, max_ranges)
    boundary_ranks = [
        0,
        *sorted(
            row.rank
            for row in group_ends_df.filter(col("end").isin(boundaries)).collect()
        ),
    ]
    assigned_df = layout_df.withColumn(
        "shard", _count_below(boundaries[:-1], col("end"))
    )
    slot = col("rank") - lit(boundary_ranks).cast("array<long>")[col("shard")] - 1
    columns = ("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
    return store_result(assigned_df.select(*columns), "shards")


def write_shards(docs_df: DataFrame, assignment_df: DataFrame, path: str) -> None:
    """Write each shard as Parquet to a new ``path/shard=N`` directory.

    A shard can be written by multiple tasks. Reading its files in name order yields slot order.
    """
    slots_df = assignment_df.select("doc_id", "shard", "slot")
    assigned_df = join_by_document(deduplicate_documents(docs_df), slots_df)
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(
    group_ends_df: DataFrame, shards: int, max_ranges: int
) -> list[int]:
    """Return the end offset of each non-empty shard, given every group's ``end`` offset.

    The search assumes that a range can be split at any offset, so the capacity it finds is a lower
    bound. Once every boundary falls on a known group end, the bound is attained and hence optimal.
    """
    total_bytes = group_ends_df.agg(F.max("end")).first()[0]
    if total_bytes is None:
        return []
    ranges = [OffsetRange(0, total_bytes)]
    while True:
        boundaries, unresolved = _find_boundaries_in_ranges(ranges, shards)
        if not unresolved:
            return boundaries
        refined = _refine_ranges(
            group_ends_df, sorted(unresolved), max(2, max_ranges // len(unresolved))
        )
        ranges = sorted({*ranges, *refined, OffsetRange(0, 0)} - unresolved)


def _with_rank_and_offset(sizes_df: DataFrame, shards: int) -> DataFrame:
    """Add each document's one-based global ``rank`` and its ``end`` byte offset.

    Running totals are computed per segment, then offset by the totals of all preceding segments.
    """
    segmented_df = _with_segments(sizes_df, shards)
    totals_df = segmented_df.groupBy("segment").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    preceding_window = Window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = totals_df.select(
        "segment",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in ("rows", "bytes")
        ),
    )
    segment_window = Window.partitionBy("segment").orderBy("copies", "doc_id")
    return segmented_df.join(broadcast(offsets_df), "segment").select(
        *sizes_df.columns,
        (col("rows") + row_number().over(segment_window)).alias("rank"),
        (col("bytes") + F.sum("size").over(segment_window)).alias("end"),
    )


def _with_segments(sizes_df: DataFrame, shards: int) -> DataFrame:
    """Add a sortable ``segment`` key: a text hash range, or one salted part of a skewed group.

    A skewed group has more rows than the target for a hash range, so there are fewer skewed groups
    than ranges, and fewer salted parts than twice the number of ranges. Likewise, fewer than
    ``shards`` groups can exceed the average shard size.
    """
    row_count, total_bytes = sizes_df.agg(
        F.count("*"), zeroifnull(F.sum("size"))
    ).first()
    n_ranges = min(
        _MAX_SEGMENTS,
        _SEGMENTS_PER_TASK * shuffle_partition_count(sizes_df.sparkSession),
    )
    groups_df = sizes_df.groupBy("copies").agg(
        ceil(F.count("*") / (row_count // n_ranges + 1)).alias("parts"),
        (F.sum("size") <= total_bytes // shards).alias("is_light"),
    )
    large_groups_df = store(
        groups_df.filter("parts > 1 OR NOT is_light"), "large-groups"
    )
    segment = struct(
        coalesce("is_light", lit(True)),
        shiftright("copies", 64 - n_ranges.bit_length()),
        when(col("parts") > 1, col("copies")),
        when(col("parts") > 1, pmod(xxhash64("doc_id"), "parts")),
    )
    joined_df = sizes_df.join(broadcast(large_groups_df), "copies", "left")
    return joined_df.select(*sizes_df.columns, segment.alias("segment"))


def _find_boundaries_in_ranges(
    ranges: list[OffsetRange], shards: int
) -> tuple[list[int], set[OffsetRange]]:
    """Return the optimal boundaries and the ranges that any search pass split internally.

    The data after a full shard may fit a smaller capacity, so the search is repeated from there.
    """
    range_starts = [offset_range.low for offset_range in ranges]
    total_bytes = ranges[-1].high

    def find_range(offset: int) -> OffsetRange:
        return ranges[bisect_right(range_starts, offset) - 1]

    def pack_greedily(start: int, n_shards: int, capacity: int) -> list[int]:
        offsets = [start]
        while len(offsets) <= n_shards and offsets[-1] < total_bytes:
            offsets.append(
                min(offsets[-1] + capacity, find_range(offsets[-1] + capacity).high)
            )
        return offsets

    boundaries, unresolved = [0], set()
    while boundaries[-1] < total_bytes:
        start, remaining_shards = boundaries[-1], shards + 1 - len(boundaries)
        infeasible_capacity = 0
        feasible_capacity = total_bytes - start
        while feasible_capacity - infeasible_capacity > 1:
            capacity = (infeasible_capacity + feasible_capacity) // 2
            if pack_greedily(start, remaining_shards, capacity)[-1] == total_bytes:
                feasible_capacity = capacity
            else:
                infeasible_capacity = capacity
        offsets = pack_greedily(start, remaining_shards, feasible_capacity)
        unresolved |= {
            find_range(boundary)
            for boundary in offsets
            if boundary not in find_range(boundary)
        }
        shard_sizes = [end - begin for begin, end in zip(offsets, offsets[1:])]
        boundaries += offsets[1 : shard_sizes.index(feasible_capacity) + 2]
    return boundaries[1:], unresolved


def _refine_ranges(
    group_ends_df: DataFrame, coarse_ranges: list[OffsetRange], n_buckets: int
) -> list[OffsetRange]:
    """Split each range into ``n_buckets`` equal-width buckets, each trimmed to its group ends."""
    range_index = _count_below(
        [offset_range.high for offset_range in coarse_ranges[:-1]], col("end")
    )
    low, high = (
        lit(list(bounds)).cast("array<long>")[col("number")]
        for bounds in zip(*coarse_ranges)
    )
    in_range_df = group_ends_df.withColumn("number", range_index).filter(
        col("end").between(low, high)
    )
    bucket = floor((col("end") - low) / (high - low + 1) * n_buckets)
    bucket_stats_df = in_range_df.groupBy("number", bucket).agg(
        F.min("end"), F.max("end"), F.count("*")
    )
    refined = []
    for *_, min_end, max_end, count in bucket_stats_df.collect():
        has_interior_ends = count > 2
        refined += (
            [OffsetRange(min_end, max_end)]
            if has_interior_ends
            else [OffsetRange(min_end, min_end), OffsetRange(max_end, max_end)]
        )
    return refined


def _count_below(boundaries: list[int], value: Column, base_count: int = 0) -> Column:
    """Build a binary search expression that counts the ascending ``boundaries`` below ``value``."""
    if not boundaries:
        return lit(base_count)
    middle = len(boundaries) // 2
    upper_branch = _count_below(
        boundaries[middle + 1 :], value, base_count + middle + 1
    )
    lower_branch = _count_below(boundaries[:middle], value, base_count)
    return when(value > boundaries[middle], upper_branch).otherwise(lower_branch)
