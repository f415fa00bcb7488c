"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with exactly g free tokens. Each piece is placed to
minimise the sum of N(g) squared (Csirik, Johnson, Kenyon, Orlin, Shor and Weber 2006). This keeps
a wide range of gap sizes available, so later pieces are likely to find an exact fit.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillcast.llm.corpus import store
from tillcast.session import shuffle_partition_count

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_INFEASIBLE_COST = 1 << 30


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, group_size: int = 8_192
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each piece from ``tokenize_pieces``.

    Only ``doc_id``, ``piece`` and ``length`` are required. Existing placement columns are replaced
    and all others pass through, so drop the token ids first if you only need the layout. Pieces
    are hash-partitioned into groups of about ``group_size``. Each group is packed independently,
    longest piece first, with ties broken by id. A length outside 1 to ``capacity`` is an error.
    """
    pieces = store(pieces.drop(*_PLACEMENT_COLUMNS), "pieces")
    n_groups = max(1, math.ceil(pieces.count() / group_size))
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_group(group: pa.Table) -> pa.Table:
        order = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        group_id = group["sequence_id"][0].as_py()
        group = group.drop("sequence_id").sort_by(order)
        sequence_ids, offsets = pack_sum_of_squares(
            group["length"].to_pylist(), capacity
        )
        packed = group.append_column(
            "sequence_id", pa.array(sequence_ids * n_groups + group_id)
        )
        return packed.append_column("offset", pa.array(offsets))

    keyed = pieces.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "piece"), lit(n_groups))
    )
    partitioned = keyed.repartition(
        min(n_groups, shuffle_partition_count(pieces.sparkSession)), "sequence_id"
    )
    return partitioned.groupBy("sequence_id").applyInArrow(pack_group, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in input order and return each piece's sequence id and offset.

    Ties are broken by tightest fit. Once the sequence count reaches the lower bound implied by the
    total token count, a new sequence is opened only if a piece fits in no existing one.
    """
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    min_sequences = math.ceil(sum(lengths) / capacity)
    n_sequences = 0
    gap_counts = np.zeros(capacity + 1, np.int32)
    sequences_by_gap = [[] for _ in range(capacity)]
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece_idx, length in enumerate(lengths):
        # Cost change, indexed by remaining gap. Full and unopened sequences add nothing to the sum.
        cost_delta = 2 * (gap_counts[: capacity - length + 1] - gap_counts[length:]) + 2
        cost_delta[0] -= 1
        cost_delta[-1] = (
            cost_delta[-1] - 1 if n_sequences < min_sequences else _INFEASIBLE_COST - 1
        )
        cost_delta[:-1][gap_counts[length:capacity] == 0] = _INFEASIBLE_COST
        remaining = int(cost_delta.argmin())
        gap = remaining + length
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if remaining:
            sequences_by_gap[remaining].append(sequence_id)
            gap_counts[remaining] += 1
        sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, capacity - gap
    return sequence_ids, offsets
