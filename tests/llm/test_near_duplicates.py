import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    generate_text,
    read_column,
    with_edge_cases,
)
from tillcast.llm import near_duplicates, queries
from tillcast.llm.near_duplicates import near_duplicate_classes
from tillcast.llm.shingles import OrderMinHash, banded_distance, hash_shingles_per_text
from tillcast.llm.words import split_normalized_words


def edit_distance(left, right) -> int:
    indices = np.arange(len(right) + 1)
    right = np.asarray(right)
    row = indices
    for i, symbol in enumerate(left, start=1):
        row = np.concatenate(
            ([i], np.minimum(row[1:] + 1, row[:-1] + (right != symbol)))
        )
        row = np.minimum.accumulate(row - indices) + indices
    return int(row[-1])


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    """Cluster by full pairwise edit distance, skipping pairs sharing at most a third of their distinct shingles."""
    shingles = dict(
        zip(
            texts,
            hash_shingles_per_text(split_normalized_words(pa.array(texts.values())), 5),
        )
    )
    shingle_sets = {doc_id: set(hashes.tolist()) for doc_id, hashes in shingles.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        if clusters[a] != clusters[b] and 3 * len(
            shingle_sets[a] & shingle_sets[b]
        ) > len(shingle_sets[a]):
            max_length = max(len(shingles[a]), len(shingles[b]))
            if 5 * edit_distance(shingles[a], shingles[b]) <= max_length:
                min_id, max_id = sorted((clusters[a], clusters[b]))
                clusters = {
                    n: min_id if cluster_id == max_id else cluster_id
                    for n, cluster_id in clusters.items()
                }
    return clusters


def collect_clusters(df) -> dict[int, int]:
    rows = df.collect()
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.class_id for row in rows}


@settings(deadline=None, max_examples=500)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(0, 28))
def test_banded_distance_matches_edit_distance_within_band(left, right, band):
    distance = edit_distance(left, right)
    expected = distance if distance <= band else None
    assert banded_distance(np.array(left), np.array(right), band) == expected


def test_sketches_are_sensitive_to_order_and_repetition():
    shingles = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    minhash = OrderMinHash(600, 2)

    def estimate_similarity(other: np.ndarray) -> float:
        return np.mean(minhash.sketch(shingles) == minhash.sketch(other))

    assert (
        estimate_similarity(shingles.copy()) == 1
        and estimate_similarity(shingles[::-1]) == 0
    )
    assert estimate_similarity(np.roll(shingles, 150)) == pytest.approx(0.5, abs=0.08)
    assert estimate_similarity(np.tile(shingles, 2)) == pytest.approx(0.25, abs=0.08)


def test_report_matches_brute_force(spark, medium_data):
    expected = brute_force_clusters(read_column(medium_data, "documents", "text"))
    assert collect_clusters(queries.near_duplicates(spark, medium_data)) == expected


def test_transitive_clusters_match_brute_force_with_small_tiles(spark):
    texts = []
    for base_seed in range(6):
        versions = [generate_words(150, base_seed)]
        for seed in range(100 * base_seed, 100 * base_seed + 25):
            rng = random.Random(seed)
            versions.append(
                apply_random_edits(rng.choice(versions), rng.randint(1, 8), seed)
            )
        texts += map(" ".join, versions)
    texts = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_clusters(texts)
    assert 6 < len(set(expected.values())) < len(texts) / 2
    assert (
        collect_clusters(
            near_duplicate_classes(documents(spark, texts), tile_words=600)
        )
        == expected
    )


def test_large_cluster_and_boilerplate_do_not_require_tiling(spark, monkeypatch):
    tiled_row_counts = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(members, tile_words):
        tiled_row_counts.append(members.count())
        return original_tiles(members, tile_words)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    variants = [
        " ".join(apply_random_edits(generate_words(120, -1), 1, n))
        for n in range(1_000)
    ]
    boilerplate = [
        f"{generate_text(100, -2)} {generate_text(50, n)}" for n in range(3, 1_003)
    ]
    docs = documents(
        spark, [*variants, *boilerplate, *[generate_text(30, 2_000)] * 1_000]
    )
    expected = [*[0] * 1_000, *range(1_000, 2_000), *[2_000] * 1_000]
    assert collect_clusters(near_duplicate_classes(docs)) == dict(enumerate(expected))
    assert tiled_row_counts == [0]


def test_handles_edge_cases_long_documents_and_threshold_boundary(
    spark, eager_splitting, monkeypatch
):
    monkeypatch.setattr("tillcast.frames.MAX_BROADCAST_BYTES", -1)
    long = generate_words(30_000, 1)
    short = generate_words(104, 2)
    texts = [
        long,
        apply_random_edits(long, 200, 1),
        short,
        short[:84],
        short[21:],
        ["ONE!"],
    ]
    docs = documents(spark, [*EDGE_CASE_TEXTS, *map(" ".join, texts)])
    docs = with_edge_cases(docs, "bucket", "class_id")
    expected = [0, 0, *range(2, 10), 10, 10, 12, 12, 14, 3]
    assert collect_clusters(near_duplicate_classes(docs)) == dict(enumerate(expected))


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
