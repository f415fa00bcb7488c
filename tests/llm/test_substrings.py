import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.corpora import documents, generate_text, run_sql, split, with_edge_cases
from tillcast.llm import queries, queries_sql
from tillcast.llm.blocks import ShardRouter
from tillcast.llm.substrings import deduplicate_substrings, find_duplicate_windows
from tillcast.llm.words import VERBATIM_TABLE, Words, split_words


def brute_force_dedup(texts: dict[int, str], window: int) -> dict[int, list[str]]:
    seen, deduped = set(), {}
    for doc_id, words in sorted(
        (doc_id, split(text)) for doc_id, text in texts.items()
    ):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        deduped[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduped


def test_report_matches_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.SUBSTRING_DEDUP, corpus_dir)
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(queries.substring_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize("window, alphabet", [(1, 4_000), (4, 12), (12, 2)])
def test_dense_overlapping_duplicates_match_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(str(rng.randrange(alphabet)) for _ in range(rng.randrange(90)))
        for doc_id in rng.sample(range(-(2**40), 2**40), 80)
    }
    deduped_df = deduplicate_substrings(
        documents(spark, texts), window, minimiser_words=3, bucket_bytes=3_000
    )
    actual = {
        doc_id: split(row["text"])
        for doc_id, row in collect_by_key("doc_id", deduped_df).items()
    }
    assert actual == brute_force_dedup(texts, window)


def test_preserves_whitespace_and_handles_edge_cases(spark):
    texts = [
        "a b c",
        "x\n\na  b\tc y\nz",
        "w\na b c\n",
        "a b c",
        "q r s q r s",
        "a B c",
        None,
        "",
    ]
    docs = with_edge_cases(
        documents(spark, texts), "removed", "n_words", "first", "shard"
    )
    actual = collect_by_key(
        "doc_id", deduplicate_substrings(docs, window=3, carry=["lang", "removed"])
    )
    assert [actual[n]["text"] for n in range(8)] == [
        texts[0],
        "x\n\ny\nz",
        "w",
        "",
        *texts[4:],
    ]
    assert (
        actual[1]["removed"] == [{"first": 1, "stop": 4}] and actual[1]["lang"] == "en"
    )
    assert len(actual) == 8 and (actual[1]["n_words"], actual[1]["n_removed"]) == (6, 3)
    assert deduplicate_substrings(docs.limit(0)).count() == 0


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words, "hashes", lambda words, seed: original_hashes(words, seed) * bool(seed)
    )
    words = split_words(
        pa.array(["a b c", "d e f", "a b c"]), VERBATIM_TABLE
    ).single_spaced()
    assert find_duplicate_windows(words, np.arange(3), 3)[2].tolist() == [
        False,
        False,
        True,
    ]


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    shard_sizes = []
    original_apply = ShardRouter.apply

    def spy_apply(router, block_dfs, *args):
        sizes_df = block_dfs[0].groupBy("shard").agg(F.sum(length("block")))
        shard_sizes.extend(size for _, size in sizes_df.collect())
        return original_apply(router, block_dfs, *args)

    monkeypatch.setattr(ShardRouter, "apply", spy_apply)
    texts = [
        f"{generate_text(8, n)} {generate_text(70, -1)} {generate_text(8, n + 5_000)}"
        for n in range(2, 1_502)
    ]
    deduped_df = deduplicate_substrings(documents(spark, texts))
    assert deduped_df.filter("n_removed >= 70").count() == len(texts) - 1
    assert len(shard_sizes) >= 8 and max(shard_sizes) < 1.3 * sum(shard_sizes) / len(
        shard_sizes
    )
