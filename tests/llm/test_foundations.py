"""Tests for shared primitives: word splitting, packed shuffles, connected components, row cleanup."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split
from tillcast.llm import arrays
from tillcast.llm.blocks import BLOCK_SCHEMA, ShardRouter, sum_matrices
from tillcast.llm.components import connected_components
from tillcast.llm.corpus import deduplicate_documents, store, survey, iter_text_chunks
from tillcast.llm.words import VERBATIM_TABLE, split_normalized_words, split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é \n\x0b ", max_size=90)))
def test_word_splitting_and_hashing_match_regex_reference(texts):
    texts = [*texts, "a" * 40 + "b", "a" * 41, "a" * 41]
    words = split_words(pa.array(texts, pa.string()), VERBATIM_TABLE)
    expected = [word.encode() for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    for variant in (words, words.single_spaced()):
        assert variant.passages(np.arange(len(expected)), 1) == expected
        hashes = variant.hashes().tolist()
        assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_normalization_handles_case_punctuation_and_invalid_utf8():
    # The second text is deliberately invalid UTF-8.
    texts = pa.array(["«ÉTÉ» — “Ça” va, l’Ami?".encode(), b"Bad \xff byte"]).view(
        pa.string()
    )
    words = split_normalized_words(texts)
    assert b" ".join(words.data.split()).decode() == "été ça va l ami bad � byte"


@pytest.mark.parametrize("width", [1, 2, 5, 46, 50])
def test_rolling_hashes_are_equal_iff_windows_are_equal(width):
    values = np.tile(np.random.default_rng(0).integers(0, 3, 70), 3)
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = arrays.rolling_hashes(arrays.mix_hash64(values), width).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )
    assert arrays.rolling_min(values, width).tolist() == list(map(min, windows))


def test_hashes_are_independent_of_chunk_size(monkeypatch):
    words = split_words(
        pa.array([*EDGE_CASE_TEXTS[:9], generate_text(100, 1)]), VERBATIM_TABLE
    )
    expected = arrays.rolling_hashes(words.hashes(), 50)
    monkeypatch.setattr(arrays, "_VALUES_IN_CACHE", 7)
    assert arrays.rolling_hashes(words.hashes(), 50).tolist() == expected.tolist()


def test_text_chunks_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch(
        {"text": [*EDGE_CASE_TEXTS, *(generate_text(20, n) for n in range(200))]}
    )
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([batch, batch[:0]], 1_000)
    ]
    assert sum(chunks, []) == batch["text"].to_pylist()
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 1_000 for chunk in chunks)


@pytest.mark.parametrize("fanout", [2, 3, 512])
def test_routes_records_to_correct_shard_for_any_fanout(spark, fanout):
    router = ShardRouter(11, fanout)

    def send(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            payloads = np.array([b"\x00" * (n % 3) for n in ids], object)
            blocks = router.send(
                "numbers", ids % 11, ids, np.column_stack((ids / 2, -ids)), payloads
            )
            assert len(blocks) <= fanout
            yield blocks

    def receive(shard, shard_data):
        ids, pairs, payloads = shard_data["numbers"]
        assert (ids % 11 == shard).all() and (
            pairs == np.column_stack((ids / 2, -ids))
        ).all()
        assert payloads.tolist() == [b"\x00" * (n % 3) for n in ids]
        yield pa.record_batch({"id": ids})

    blocks = spark.range(0, 40_000, 1, 3).mapInArrow(send, BLOCK_SCHEMA)
    received_ids = router.apply([blocks], receive, "id long").toArrow()["id"]
    assert sorted(received_ids.to_pylist()) == list(range(40_000))


def test_matrices_are_summed_over_partitions(spark):
    def compute_power_sums(batches):
        for batch in batches:
            yield np.array(
                [[(batch["id"].to_numpy() ** power).sum() for power in range(3)]]
            )

    assert sum_matrices(
        spark.range(0, 5, 1, 7), compute_power_sums, (1, 3)
    ).tolist() == [[5, 10, 30]]
    assert sum_matrices(spark.range(0), compute_power_sums, (1, 3)).tolist() == [
        [0, 0, 0]
    ]


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(spark):
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (999, 999),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=40
    )
    expected = [(n, -60) for n in range(-59, 60)] + [
        (n, 500) for n in (*range(501, 600), 900)
    ]
    assert sorted(map(tuple, components_df.collect())) == expected


def test_deduplicates_documents_by_id_and_drops_null_ids(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted(map(tuple, deduplicate_documents(docs).collect())) == [
        (1, "b"),
        (2, None),
    ]


def test_survey_estimates_corpus_size_from_bounded_sample(spark):
    stats = survey(
        spark.range(50_000).selectExpr("id AS doc_id", "repeat('x', 99) AS text")
    )
    assert stats.sample.count() == pytest.approx(4_000, rel=0.1)
    assert stats.corpus_bytes == pytest.approx(5_000_000, rel=0.1)


def test_store_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    store(documents(spark, ["a"]), "test")
    changed_conf = spark.conf.getAll.items() - original_conf.items()
    assert changed_conf <= {
        ("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    }


def test_router_batches_relayed_records_and_keeps_single_shard_blocks_intact(spark):
    router = ShardRouter(16, fanout=15)

    def send(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield router.send("dealt", ids % 16, ids)
            yield router.send("own", 6, -ids)

    def receive(shard, shard_data):
        assert (shard_data["dealt"][0] % 16 == shard).all() and (
            "own" in shard_data
        ) == (shard == 6)
        yield from (pa.record_batch({"id": ids}) for (ids,) in shard_data.values())

    blocks = spark.range(1, 801, 1, 1).mapInArrow(send, BLOCK_SCHEMA)
    assert sorted(row.shard for row in blocks.collect()) == [0, 4, 6, 8, 12]
    received_ids = router.apply([blocks], receive, "id long").toArrow()["id"]
    assert sorted(received_ids.to_pylist()) == [*range(-800, 0), *range(1, 801)]


@given(st.lists(st.integers(0, 9) | st.integers(0, (1 << 64) - 1)))
def test_stable_argsort_and_factorize_match_numpy(values):
    keys = np.array(values, np.uint64)
    assert np.array_equal(arrays.stable_argsort(keys), np.argsort(keys, kind="stable"))
    assert all(
        map(
            np.array_equal, arrays.factorize(keys), np.unique(keys, return_inverse=True)
        )
    )
