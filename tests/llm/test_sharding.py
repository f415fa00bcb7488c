import itertools
import random
import zlib
from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_by_key, collect_rows
from tests.llm.corpora import documents, generate_text, read_column, with_edge_cases
from tillcast.llm import queries
from tillcast.llm.sharding import assign_shards, find_minimax_boundaries, write_shards


def brute_force_min_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the smallest possible maximum shard size by trying every contiguous split."""
    prefix_sums = [0, *itertools.accumulate(sizes)]

    @cache
    def min_capacity(count: int, num_shards: int) -> int:
        if num_shards == 1:
            return prefix_sums[count]
        return min(
            max(min_capacity(i, num_shards - 1), prefix_sums[count] - prefix_sums[i])
            for i in range(count + 1)
        )

    return min_capacity(len(sizes), num_shards)


def get_shard_sizes(rows: list[dict]) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    slots_by_shard = defaultdict(list)
    shard_sizes = defaultdict(int)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


def test_report_minimizes_max_shard_size_for_its_group_order(spark, corpus_dir):
    texts = read_column(corpus_dir, "documents", "text")
    texts = {n: (text or "").encode() for n, text in texts.items()}
    rows = collect_rows(queries.sharding(spark, corpus_dir).orderBy("shard", "slot"))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted((n, len(text) + 8, zlib.crc32(text)) for n, text in texts.items())
    runs = itertools.groupby(rows, lambda row: (row["shard"], texts[row["doc_id"]]))
    groups = [list(group) for _, group in runs]
    assert len(groups) == len(set(texts.values())) and len(get_shard_sizes(rows)) <= 24
    assert max(get_shard_sizes(rows)) == brute_force_min_capacity(
        [sum(r["size"] for r in group) for group in groups], 24
    )


@pytest.mark.parametrize("shards, outline_size", [(1, 2), (3, 2), (7, 20), (200, 500)])
def test_boundaries_are_optimal_with_coarse_offset_sample(spark, shards, outline_size):
    rng = random.Random(shards)
    sizes = [8 + int(rng.paretovariate(1.2) * 10) for _ in range(90)]
    end_offsets = list(itertools.accumulate(sizes))
    boundaries = find_minimax_boundaries(
        spark.createDataFrame(zip(end_offsets), "end long").cache(),
        shards,
        outline_size,
    )
    assert (
        set(boundaries) <= set(end_offsets)
        and boundaries[-1] == end_offsets[-1]
        and len(boundaries) <= shards
    )
    assert max(
        b - a for a, b in zip([0, *boundaries], boundaries)
    ) == brute_force_min_capacity(sizes, min(shards, 90))


def test_skewed_duplicate_group_leaves_other_shards_balanced(spark, eager_splitting):
    texts = [generate_text(20, max(n, 1_000)) for n in range(3_000)]
    rows = collect_rows(assign_shards(documents(spark, texts), shards=8))
    first_size, *other_sizes = get_shard_sizes(rows)
    assert first_size == 1_001 * (len(texts[0].encode()) + 8)
    assert len(other_sizes) == 7 and min(other_sizes) > 0.98 * max(other_sizes)


def test_writes_shards_in_slot_order_and_handles_edge_cases(spark, tmp_path):
    texts = [None, "", *(generate_text(n, n) for n in range(1, 40))]
    docs = with_edge_cases(documents(spark, texts), "shard", "slot", "size", "end")
    assignment_df = assign_shards(docs, shards=3)
    assignments = collect_by_key("doc_id", assignment_df)
    assert (assignments[0]["size"], assignments[0]["text_crc32"]) == (8, 0)
    assert assignments[0]["shard"] == assignments[1]["shard"]

    write_shards(docs, assignment_df, str(tmp_path / "shards"))
    written = {}
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written |= {row["doc_id"]: row["text"] for row in rows}
    assert written == dict(enumerate(texts))
    assert assign_shards(docs.limit(0)).count() == 0
