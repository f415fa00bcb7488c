"""Skew handling: detect groups too large for one task and salt joins to avoid stragglers.

Hot groups are detected from a sample of bounded size. The sample only affects partitioning:
results are the same whichever groups it selects.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tillcast.frames import broadcast_if_small, join_on, estimate_table_bytes
from tillcast.session import shuffle_partition_count
from tillcast.settings import SEED

# Session setting: groups below this many rows are never split.
MIN_HOT_ROWS_SETTING = "spark.tillcast.minHotRows"
_MIN_HOT_ROWS = 50_000

_PIECES_PER_TASK = 8
_MAX_PIECES = 16_384
_SAMPLES_PER_PIECE = 64
_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class HotGroups:
    """The number of splits (``pieces``) for each hot group, keyed by the hash of its ``keys``."""

    keys: tuple[str, ...]
    pieces: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains_row(self) -> Column:
        return self._is_among(self.pieces)

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        spread_by: Sequence[str],
        on: Sequence[str] | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join with hot keys salted by ``spread_by``, replicating only their lookup rows.

        ``on`` defaults to ``keys`` and must include them.
        """
        on = self.keys if on is None else on
        if not self:
            return join_on(facts, lookup, on, how)
        salt_count = self._salt_count()
        facts = facts.withColumn(
            "_salt", pmod(xxhash64(*spread_by), salt_count).cast("int")
        )
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
        return join_on(facts, lookup, (*on, "_salt"), how).drop("_salt")

    def _salt_count(self) -> Column:
        """Round split counts up to powers of two, so a few set lookups cover all hot groups."""
        groups_by_count = defaultdict(list)
        for group_hash, num_splits in self.pieces.items():
            groups_by_count[1 << (num_splits - 1).bit_length()].append(group_hash)
        counts = (
            when(self._is_among(hashes), n) for n, hashes in groups_by_count.items()
        )
        return coalesce(*counts, lit(1))

    def _is_among(self, hashes) -> Column:
        return expr(
            f"{group_hash_sql(self.keys)} IN ({', '.join(f'{h}L' for h in hashes)})"
        )


class Sample(NamedTuple):
    """Sampled ``rows``, the samples per split, and the split count at which a group is hot."""

    rows: DataFrame
    per_piece: int
    hot_pieces: int


def find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Detect hot groups. Scans ``rows`` twice, so pass a stored table rather than a costly plan."""
    sample = sample_for_splitting(rows)
    if sample is None:
        return HotGroups(tuple(keys))
    full_splits = floor(count("*") / sample.per_piece).alias("pieces")
    sizes = sample.rows.groupBy(expr(group_hash_sql(keys))).agg(full_splits)
    hot = sizes.filter(col("pieces") >= sample.hot_pieces).collect()
    return HotGroups(
        tuple(keys), {group_hash: num_splits + 1 for group_hash, num_splits in hot}
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a stored lookup if it is small; otherwise shuffle join, salting hot keys."""
    hinted = broadcast_if_small(lookup, estimate_table_bytes(lookup))
    if hinted is not lookup:
        return join_on(facts, hinted, keys, how)
    return find_hot_groups(facts, keys).join(facts, lookup, spread_by, how=how)


def apply_bloom_filter(rows: DataFrame, key: Column, hashes: DataFrame) -> DataFrame:
    """Keep rows whose 64-bit hash ``key`` may be in the single-column DataFrame ``hashes``.

    A fixed-size Bloom filter avoids shuffling ``rows`` but allows false positives, so an exact
    join must follow.
    """
    word = pmod(shiftright("_hash", 12), lit(_BITMAP_WORDS)).alias("_word")
    mask = expr("(1L << int(_hash & 63)) | (1L << int((_hash >> 6) & 63))")
    bitmap = hashes.toDF("_hash").groupBy(word).agg(bit_or(mask).alias("_bitmap"))
    candidates = (
        rows.withColumn("_hash", key).select("*", word).join(broadcast(bitmap), "_word")
    )
    return candidates.filter(col("_bitmap").bitwiseAND(mask) == mask).select(
        *rows.columns
    )


def sample_for_splitting(
    rows: DataFrame, min_hot_rows: int | None = None
) -> Sample | None:
    """Sample up to about a million rows, or return None if no group can be hot.

    A split is an eighth of a task's target size, so that hash partitioning balances the load.
    """
    spark = rows.sparkSession
    if min_hot_rows is None:
        min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS)))
    row_count = rows.count()
    if row_count < min_hot_rows:
        return None
    rows_per_task = max(min_hot_rows, row_count / shuffle_partition_count(spark))
    rows_per_split = math.ceil(
        max(rows_per_task / _PIECES_PER_TASK, row_count / _MAX_PIECES)
    )
    samples_per_split = min(rows_per_split, _SAMPLES_PER_PIECE)
    sampled = rows.sample(fraction=samples_per_split / rows_per_split, seed=SEED)
    return Sample(sampled, samples_per_split, math.ceil(min_hot_rows / rows_per_split))


def group_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"
