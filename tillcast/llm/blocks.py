"""Block-based shuffle for records that are too small and numerous to be individual Spark rows.

One Spark row per word would cost several times the size of the word. Instead, each task packs all
records for a destination into a single compressed row, and Spark shuffles those blocks.
"""

import io
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillcast.llm.arrays import (
    hash_in_chunks,
    mix_hash64,
    lengths_to_offsets,
    find_runs,
    stable_argsort,
)
from tillcast.llm.corpus import store
from tillcast.session import shuffle_partition_count, task_count
from tillcast.sources.scratch import scratch_scope

# Each row is either a block of records of one kind for one shard or a partial sum of a named total.
BLOCK_SCHEMA = "shard int, kind string, block binary, total double"
_BLOCK_ARROW_FIELDS = {
    "shard": pa.int32(),
    "kind": pa.string(),
    "block": pa.binary(),
    "total": pa.float64(),
}

_MOST_PER_NEEDED = 8
_OWN_CODE_BYTES = 1024
_RECORDS_PER_CHUNK = 8_000
# Trailing byte marking a block as final or in transit. Only in-transit records include a shard ID.
_ADDRESSED, _UNDER_WAY = b".", b">"

# The columns of all records received by a shard, keyed by record kind.
ColumnsByKind = dict[str, list[np.ndarray]]


@dataclass(frozen=True)
class ShardRouter:
    """Route records to ``count`` shards, each processed by one task.

    A task writes to at most ``fanout`` shards, so blocks stay large regardless of the shard count.
    Each additional factor of ``fanout`` adds a shuffle round. All rounds use the same fan-out,
    which minimizes the number of blocks.
    """

    count: int
    fanout: int = 512

    def of(self, keys: np.ndarray) -> np.ndarray:
        return hash_in_chunks(
            len(keys), lambda chunk: mix_hash64(keys[chunk]) % self.count
        ).astype(np.int32)

    def send(
        self, kind: str, shard: np.ndarray | int, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows routed to their shards, preserving input order.

        All records of the same kind must have the same column types.
        """
        if np.ndim(shard):
            return self._toward(
                self._spans[0], kind, np.asarray(shard, np.int32), columns
            )
        blocks = _serialize_blocks(columns, [0]) if len(columns[0]) else []
        return _make_block_batch(kind, [shard] * len(blocks), blocks)

    def apply(
        self,
        block_dfs: Sequence[DataFrame],
        shard_fn: Callable[[int, ColumnsByKind], Iterable[pa.RecordBatch]],
        schema: str = BLOCK_SCHEMA,
    ) -> DataFrame:
        """Shuffle the blocks and call ``shard_fn`` with each non-empty shard's ID and records."""

        def forward_blocks(batches, span):
            in_transit_batches = []
            for batch in batches:
                in_transit = pc.ends_with(batch["block"], _UNDER_WAY)
                in_transit_batches.append(batch.filter(in_transit))
                yield pa.record_batch(
                    batch.filter(pc.invert(in_transit)).columns,
                    list(_BLOCK_ARROW_FIELDS),
                )
            for kind, (shard, *columns) in _read_blocks(in_transit_batches).items():
                yield self._toward(span, kind, shard, columns)

        def process_shard(batches):
            first = next(filter(len, batches), None)
            if first is not None:
                yield from shard_fn(
                    first["shard"][0].as_py(), _read_blocks(chain([first], batches))
                )

        blocks = reduce(DataFrame.unionByName, block_dfs)
        for span in self._spans[1:]:
            shuffled = blocks.repartitionById(self.count, "shard")
            blocks = shuffled.mapInArrow(
                partial(forward_blocks, span=span), BLOCK_SCHEMA
            )
        return blocks.repartitionById(self.count, "shard").mapInArrow(
            process_shard, schema
        )

    @property
    def _spans(self) -> list[int]:
        """Shard group size per shuffle round. A round moves each record into its target's group."""
        num_rounds = 1
        while self.fanout**num_rounds < self.count:
            num_rounds += 1
        round_fanout = next(
            n for n in range(1, self.fanout + 1) if n**num_rounds >= self.count
        )
        return [round_fanout**remaining for remaining in reversed(range(num_rounds))]

    def _toward(
        self, span: int, kind: str, shard: np.ndarray, columns
    ) -> pa.RecordBatch:
        if not len(shard):
            return _make_block_batch(kind, [], [])
        group_ids = shard // span
        order = stable_argsort(group_ids)
        starts, _ = find_runs(group_ids.take(order))
        base_shards = group_ids[order[starts]] * span
        next_hops = base_shards + TaskContext.get().partitionId() % np.minimum(
            span, self.count - base_shards
        )
        payload, marker = (
            (columns, _ADDRESSED) if span == 1 else ((shard, *columns), _UNDER_WAY)
        )
        blocks = _serialize_blocks(
            [column.take(order, axis=0) for column in payload], starts.tolist(), marker
        )
        return _make_block_batch(kind, next_hops, blocks)


def plan_shards(
    spark: SparkSession, total_size: float, shard_size: float
) -> ShardRouter:
    """Choose enough shards to bound the load per shard, adding more if the cluster has capacity.

    Shards exchange blocks with each other, so too many small shards would produce many tiny blocks.
    """
    min_shards = max(1, math.ceil(total_size / shard_size))
    return ShardRouter(
        max(
            min_shards,
            min(shuffle_partition_count(spark), _MOST_PER_NEEDED * min_shards),
        )
    )


def filter_by_kind(blocks: DataFrame, *kinds: str) -> DataFrame:
    return blocks.filter(col("kind").isin(*kinds) & col("total").isNull())


def collect_records(blocks: DataFrame, kind: str) -> list[np.ndarray]:
    """Collect any shard-local records of ``kind`` as columns. The record count must be bounded."""
    return _read_blocks(filter_by_kind(blocks, kind).toArrow().to_batches()).get(
        kind, []
    )


def make_totals_batch(**partial_sums: float) -> pa.RecordBatch:
    rows = [
        {"kind": name, "total": float(value)} for name, value in partial_sums.items()
    ]
    return pa.RecordBatch.from_pylist(rows, pa.schema(_BLOCK_ARROW_FIELDS))


def collect_totals(blocks: DataFrame, *names: str) -> list[float]:
    sums = (F.sum(when(col("kind") == name, col("total"))) for name in names)
    return [total or 0.0 for total in blocks.agg(*sums).first()]


def sum_matrices(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum the arrays produced by all partitions. Each reducer sums one slice incrementally."""
    num_slices = task_count(df.sparkSession)

    def sum_partition(batches):
        total = sum(partition_fn(batches))
        if isinstance(total, np.ndarray):
            parts = [
                part.tobytes()
                for part in np.array_split(total.astype(dtype).ravel(), num_slices)
            ]
            yield pa.record_batch(
                {"slice": np.arange(num_slices, dtype=np.int32), "part": parts}
            )

    def merge_partial_sums(batches):
        totals = defaultdict(np.float64)
        for batch in batches:
            for slice_id, part in zip(batch["slice"].to_numpy(), batch["part"]):
                totals[slice_id] += np.frombuffer(part.as_buffer(), dtype)
        for slice_id, total in totals.items():
            yield pa.record_batch(
                {"slice": [slice_id], "part": [total.astype(dtype).tobytes()]}
            )

    schema = "slice int, part binary"
    partial_sums = df.mapInArrow(sum_partition, schema).repartitionById(
        num_slices, "slice"
    )
    with scratch_scope():
        slice_sums = sorted(
            store(
                partial_sums.mapInArrow(merge_partial_sums, schema), "matrix"
            ).collect()
        )
    if not slice_sums:
        return np.zeros(shape, dtype)
    return np.concatenate(
        [np.frombuffer(row.part, dtype) for row in slice_sums]
    ).reshape(shape)


def _make_block_batch(
    kind: str, shards: Sequence[int], blocks: list[bytes]
) -> pa.RecordBatch:
    columns = shards, [kind] * len(blocks), blocks, [None] * len(blocks)
    return pa.record_batch(
        list(map(pa.array, columns, _BLOCK_ARROW_FIELDS.values())),
        list(_BLOCK_ARROW_FIELDS),
    )


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> ColumnsByKind:
    blocks = defaultdict(list)
    for batch in batches:
        for kind, block in zip(batch["kind"].to_pylist(), batch["block"].to_pylist()):
            blocks[kind].append(block)
    return {kind: _deserialize_blocks(blocks.pop(kind)) for kind in list(blocks)}


def _serialize_blocks(
    columns: Sequence[np.ndarray], starts: list[int], marker: bytes = _ADDRESSED
) -> list[bytes]:
    """Split the records at ``starts`` and serialize each range into a compressed block.

    Numbers are split into byte planes because high bytes compress much better than low bytes.
    Object columns hold byte strings: their lengths are encoded as numbers, and their bytes follow.
    """
    header = json.dumps(
        [(column.dtype.str, column.shape[1:]) for column in columns]
    ).encode()
    string_columns = [column for column in columns if column.dtype == object]
    byte_views = []
    for column in columns:
        values = (
            np.fromiter(map(len, column), np.int64)
            if column.dtype == object
            else column
        )
        byte_views.extend(
            np.ascontiguousarray(values).reshape(len(column), -1).view(np.uint8).T
        )
    planes = np.empty((len(byte_views), len(columns[0])), np.uint8)
    _copy_in_chunks(list(zip(planes, byte_views)), planes.shape[1])
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, stop in pairwise([*starts, len(columns[0])]):
        block_planes = planes[:, start:stop]
        string_data = [b"".join(column[start:stop]) for column in string_columns]
        parts = [b"%b\n%d\n" % (header, stop - start)]
        if stop - start < _OWN_CODE_BYTES:
            parts.append(
                compressor.compress(b"".join((block_planes.tobytes(), *string_data)))
            )
        else:
            stream = compressor.compressobj(
                block_planes.size + sum(map(len, string_data))
            )
            for plane in filter(len, (*block_planes, *string_data)):
                parts += stream.compress(plane), stream.flush(
                    zstandard.COMPRESSOBJ_FLUSH_BLOCK
                )
            parts.append(stream.flush())
        blocks.append(b"".join((*parts, marker)))
    return blocks


def _deserialize_blocks(blocks: list[bytes]) -> list[np.ndarray]:
    """Deserialize the blocks and concatenate their records into one array per column."""
    headers, counts, bodies = zip(*(block.split(b"\n", 2) for block in blocks))
    (header,) = set(headers)
    column_types = json.loads(header)
    offsets = lengths_to_offsets(list(map(int, counts))).tolist()
    columns = [
        np.zeros(
            (offsets[-1], *shape), np.int64 if np.dtype(dtype) == object else dtype
        )
        for dtype, shape in column_types
    ]
    byte_views = [
        plane
        for column in columns
        for plane in column.reshape(len(column), -1).view(np.uint8).T
    ]
    planes = np.empty((len(byte_views), offsets[-1]), np.uint8)
    string_buffers = []
    decompressor = zstandard.ZstdDecompressor()
    for body, (start, stop) in zip(bodies, pairwise(offsets)):
        data = decompressor.decompress(memoryview(body)[:-1])
        size = len(byte_views) * (stop - start)
        planes[:, start:stop] = np.frombuffer(data, np.uint8, size).reshape(
            len(byte_views), -1
        )
        string_buffers.append(io.BytesIO(data[size:]))
    _copy_in_chunks(
        [pair for pair in zip(byte_views, planes) if pair[1].max()], offsets[-1]
    )
    for index, (dtype, _) in enumerate(column_types):
        if np.dtype(dtype) == object:
            lengths_by_block = np.split(columns[index], offsets[1:-1])
            strings = (
                map(buffer.read, lengths.tolist())
                for buffer, lengths in zip(string_buffers, lengths_by_block)
            )
            columns[index] = np.fromiter(
                chain.from_iterable(strings), object, offsets[-1]
            )
    return columns


def _copy_in_chunks(
    targets_and_sources: list[tuple[np.ndarray, np.ndarray]], count: int
) -> None:
    """Copy all byte planes one chunk of records at a time, for CPU cache locality."""
    for start in range(0, count, _RECORDS_PER_CHUNK):
        chunk = slice(start, start + _RECORDS_PER_CHUNK)
        for target, source in targets_and_sources:
            target[chunk] = source[chunk]
