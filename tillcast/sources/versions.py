"""Versioned outputs with atomic commits.

Every write goes to a new numbered folder, which becomes visible only once its marker file exists.
An interrupted job therefore leaves the previous state readable, and a rerun supersedes the old
output without deleting anything. Assumes a single writer per path.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    shiftleft,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillcast.frames import (
    broadcast_if_small,
    join_on,
    estimate_table_bytes,
    estimate_row_bytes,
)
from tillcast.operators.skew import apply_bloom_filter
from tillcast.sources.files import hadoop_path, read_table, write_table

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{8})-([\w-]+)")
_SNAPSHOT_LABEL = "whole"
_MERGED_LABEL_PREFIX = "merged-from-"

MIN_CHANGES_TO_COMPACT = 8
NUM_BUCKETS = 4_096
SMALL_BATCH_ROWS = 100_000
# Parquet skips files, row groups and pages using min/max statistics, so small pages reduce reads.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}


class Version(NamedTuple):
    number: int
    label: str
    folder: str


@dataclass(frozen=True)
class VersionStore:
    """Manages the version folders of one output, named like ``<path>/v00000001-<label>``."""

    spark: SparkSession
    path: str

    def live(self) -> list[Version]:
        """Return the latest snapshot and later deltas, oldest first, skipping superseded deltas."""
        versions, merged_from = [], math.inf
        for version in self._newest_first():
            if version.number < merged_from and self._is_published(version):
                versions.append(version)
                if version.label == _SNAPSHOT_LABEL:
                    break
                if version.label.startswith(_MERGED_LABEL_PREFIX):
                    merged_from = int(version.label.removeprefix(_MERGED_LABEL_PREFIX))
        return versions[::-1]

    def find(self, label: str | None = None) -> Version | None:
        """Return the latest published version, optionally filtered by ``label``."""
        candidates = (
            version
            for version in self._newest_first()
            if label in (None, version.label)
        )
        return next(filter(self._is_published, candidates), None)

    def current_folder(self) -> str:
        version = self.find()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}.")
        return version.folder

    @contextmanager
    def publishing(self, label: str = _SNAPSHOT_LABEL) -> Iterator[str]:
        """Yield a new version folder and publish it if the block exits without an error."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label consists of letters, digits and hyphens, not {label!r}."
            )
        number = (
            max((version.number for version in self._newest_first()), default=0) + 1
        )
        folder = f"{self.path}/v{number:08d}-{label}"
        yield folder
        file_system, marker = hadoop_path(self.spark, f"{folder}/{_PUBLISHED_MARKER}")
        file_system.create(marker, False).close()

    def _newest_first(self) -> list[Version]:
        """List all versions, newest first, including unpublished ones."""
        file_system, root = hadoop_path(self.spark, self.path)
        entries = file_system.listStatus(root) if file_system.exists(root) else []
        matches = filter(
            None,
            (
                _VERSION_FOLDER_PATTERN.fullmatch(entry.getPath().getName())
                for entry in entries
            ),
        )
        versions = (Version(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches)
        return sorted(versions, reverse=True)

    def _is_published(self, version: Version) -> bool:
        file_system, marker = hadoop_path(
            self.spark, f"{version.folder}/{_PUBLISHED_MARKER}"
        )
        return file_system.exists(marker)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose write cost scales with the delta rather than the table.

    A delta stores only its own rows and flags those that replace earlier ones. Reads drop the
    superseded rows with an anti join. ``keys`` may identify one row (a store and date) or a
    group of rows (a retailer's dataset). Writes with a ``label`` are idempotent.

    With ``bucket_by``, rows are clustered by the date key ``dated_by``, then by a hash bucket of
    the ``bucket_by`` keys. ``touched_by`` then scans only the dates and buckets in a batch.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    file_format: str = "parquet"
    bucket_by: Sequence[str] = ()
    dated_by: str | None = None

    @property
    def versions(self) -> VersionStore:
        return VersionStore(self.spark, self.path)

    def has_applied(self, label: str) -> bool:
        return self.versions.find(label) is not None

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current rows. ``key_filter`` is pushed down and must use only key columns."""
        live_versions = self.versions.live()
        df = self._scan(live_versions)
        deltas = self._scan(live_versions[1:])
        if key_filter is not None:
            df = df.filter(key_filter)
            deltas = deltas.filter(key_filter)
        replaced_keys = deltas.filter("_replaces").selectExpr(
            *(f"{name} AS _replaced_{name}" for name in (*self.keys, "_version"))
        )
        size_bytes = (
            estimate_table_bytes(replaced_keys) if len(live_versions) > 1 else 0
        )
        if size_bytes:
            keys_match = " AND ".join(f"{key} <=> _replaced_{key}" for key in self.keys)
            is_superseded = expr(f"{keys_match} AND _version < _replaced__version")
            df = df.join(
                broadcast_if_small(replaced_keys, size_bytes),
                is_superseded,
                "left_anti",
            )
        return self._without_bookkeeping(df)

    def history(self, key_filter: Column | None = None) -> DataFrame:
        """Scan the stored rows with their ``_version``, without removing superseded ones."""
        df = self._scan(self.versions.live())
        return self._without_bookkeeping(
            df if key_filter is None else df.filter(key_filter), "_version"
        )

    def touched_by(
        self, batch: DataFrame, on: Sequence[str], history: bool = False
    ) -> DataFrame:
        """Return the current rows, or their ``history``, whose ``on`` keys appear in ``batch``.

        ``on`` must include ``bucket_by``. Distinct dates and ``NUM_BUCKETS`` bound the filter size.
        """
        read = self.history if history else self.read
        if self.versions.find() is None:
            return read()
        batch_keys = batch.select(*on).distinct()
        layout = self._layout(self.dated_by in on)
        set_aggs = map(collect_set, layout.values())
        size_bytes, *layout_values = batch_keys.agg(
            F.sum(estimate_row_bytes(batch_keys)), *set_aggs
        ).first()
        if not size_bytes:
            return read(lit(False))
        candidates = read(_build_in_filter(layout, layout_values))
        return join_on(
            candidates,
            broadcast_if_small(batch_keys, size_bytes),
            on,
            "left_semi",
            null_safe=on,
        )

    def around(
        self, batch: DataFrame, on: Sequence[str], history: bool = False
    ) -> DataFrame:
        """Return a superset of ``touched_by`` without shuffling the batch.

        Use this when a later step groups the result with the batch and can drop false positives.
        """
        read = self.history if history else self.read
        if self.versions.find() is None:
            return read()
        layout = self._layout(self.dated_by in on)
        row_count, *layout_values = batch.agg(
            count("*"), *map(collect_set, layout.values())
        ).first()
        candidates = read(_build_in_filter(layout, layout_values))
        if row_count > SMALL_BATCH_ROWS:
            if self.dated_by not in on:
                return candidates
            # Skip keys for dates not yet stored, as they would only saturate the Bloom filter.
            existing_dates = broadcast(candidates.select(self.dated_by).distinct())
            batch = batch.join(existing_dates, self.dated_by, "left_semi")
        return apply_bloom_filter(
            candidates, xxhash64(*on), batch.select(xxhash64(*on))
        )

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` to match the table's bucketed layout. This scans ``df`` twice.

        A window partitioned by ``range_keys`` reuses this shuffle, as does a ``ranged`` upsert.
        """
        df = df.withColumns(self._layout(with_date=True))
        epoch_day = unix_date(self.dated_by) if self.dated_by else lit(0)
        # One numeric key resolves nearly every comparison and sorts faster than dates and strings.
        sub_bucket = pmod(xxhash64(*self.bucket_by), lit(1 << 20))
        sort_key = (
            shiftleft(epoch_day.cast("long") * NUM_BUCKETS + col("_bucket"), 20)
            + sub_bucket
        )
        return df.withColumn("_place", sort_key).repartitionByRange(*self.range_keys)

    @property
    def range_keys(self) -> tuple[str, ...]:
        return ("_place", *self.keys)

    def changes(self, label: str) -> DataFrame:
        """Return the rows written by the delta with this label."""
        return self._without_bookkeeping(self._scan([self.versions.find(label)]))

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        replaces: str = "true",
        ranged: bool = False,
    ) -> None:
        """Upsert rows by key. The SQL predicate ``replaces`` may be false for keys known to be new.

        Set ``ranged`` if ``df`` is still partitioned by ``in_ranges``, to avoid another shuffle.
        """
        self._change(
            self._flagged(df, replaces, *(["_place"] if ranged else [])), label
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self.upsert(df, label, replaces="false")

    def replace_groups(self, groups: DataFrame, df: DataFrame) -> None:
        """Overwrite each key in ``groups`` with its rows in ``df``, or delete it if it has none."""
        tombstones = groups.selectExpr(
            *self.keys, "true AS _replaces", "false AS _is_row"
        )
        df = self._flagged(df, "false")
        is_first_write = self.versions.find() is None
        self._change(
            df
            if is_first_write
            else df.unionByName(tombstones, allowMissingColumns=True)
        )

    def replace(self, df: DataFrame) -> None:
        self._store(self._flagged(df, "false"), _SNAPSHOT_LABEL)

    def compact(self) -> None:
        """Compact the live versions into a single snapshot."""
        if len(self.versions.live()) > 1:
            self.replace(self.read())

    def _change(self, df: DataFrame, label: str | None = None) -> None:
        if label and self.has_applied(label):
            return
        self._fold_changes()
        self._store(df, label or "change")

    def _fold_changes(self) -> None:
        """Limit live versions by compacting from the oldest one no larger than all newer combined.

        Except for the last two, a version is rewritten only when the merge would double its size.
        """
        live_versions = self.versions.live()
        if len(live_versions) <= MIN_CHANGES_TO_COMPACT:
            return
        folders = (hadoop_path(self.spark, version.folder) for version in live_versions)
        sizes = [
            file_system.getContentSummary(path).getLength()
            for file_system, path in folders
        ]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = min(next(eligible_indices, len(live_versions)), len(live_versions) - 2)
        if start == 0:
            self.compact()
        else:
            self._publish(
                self._scan(live_versions[start:]),
                f"{_MERGED_LABEL_PREFIX}{live_versions[start - 1].number + 1}",
            )

    def _store(self, df: DataFrame, label: str) -> None:
        previous = self.versions.find()
        number = previous.number + 1 if previous else 1
        self._publish(df.withColumn("_version", lit(number)), label)

    def _publish(self, df: DataFrame, label: str) -> None:
        layout = self._layout(with_date=True)
        with self.versions.publishing(label) as folder, ExitStack() as stack:
            if "_place" in df.columns:
                df = df.sortWithinPartitions(*self.range_keys).drop("_place")
                df = df.withColumns(layout)
            elif layout:
                # Persist because a global sort reads its input twice, first to sample range bounds.
                df = df.withColumns(layout).persist()
                stack.callback(df.unpersist)
                df = df.orderBy(*layout, *self.keys)
            write_table(
                df, folder, self.file_format, **(_SMALL_PAGE_OPTIONS if layout else {})
            )

    def _layout(self, with_date: bool) -> dict[str, Column]:
        """Return the clustering columns as expressions over the key columns."""
        layout = (
            {self.dated_by: col(self.dated_by)} if with_date and self.dated_by else {}
        )
        if self.bucket_by:
            layout["_bucket"] = pmod(F.hash(*self.bucket_by), lit(NUM_BUCKETS))
        return layout

    def _flagged(self, df: DataFrame, replaces: str, *extra_cols: str) -> DataFrame:
        return df.selectExpr(
            *self._columns, f"{replaces} AS _replaces", "true AS _is_row", *extra_cols
        )

    def _without_bookkeeping(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.filter("_is_row").selectExpr(*self._columns, *extra_cols)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _scan(self, versions: list[Version]) -> DataFrame:
        schema = f"{self.schema}, _replaces boolean, _is_row boolean, _version int, _bucket int"
        if not versions:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        return read_table(
            self.spark, [v.folder for v in versions], schema, self.file_format
        )


def _build_in_filter(columns: Iterable[str], value_lists: Sequence[list]) -> Column:
    """Build a predicate requiring each column to be IN its corresponding list of values."""
    if not all(value_lists):
        return lit(False)
    in_lists = (", ".join(map(_to_sql_literal, values)) for values in value_lists)
    predicates = (f"{name} IN ({in_list})" for name, in_list in zip(columns, in_lists))
    return expr(" AND ".join(["true", *predicates]))


def _to_sql_literal(value: date | int) -> str:
    return f"DATE '{value}'" if isinstance(value, date) else str(value)
