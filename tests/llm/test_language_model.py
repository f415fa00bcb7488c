import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.corpora import (
    documents,
    generate_text,
    read_column,
    split,
    with_edge_cases,
)
from tillcast.llm import language_model, queries
from tillcast.llm.blocks import ShardRouter
from tillcast.llm.language_model import score_texts
from tillcast.llm.seating import sample_table_counts, log_stirling

FAST_SAMPLER_OPTIONS = {"burn_in": 0, "samples": 2}
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokens_of(text: str | None) -> list[str | None]:
    return [*split((text or "").translate(ASCII_LOWERCASE_TABLE)), None]


class ReferenceCRPSampler:
    """Reference Chinese restaurant process sampler that tracks tables and seats one customer at a time."""

    def __init__(self, parent, discount: float, strength: float, rng: random.Random):
        self.parent = parent
        self.discount = discount
        self.strength = strength
        self.draw = rng
        self.tables = defaultdict(list)
        self.n_tables = 0
        self.customers = 0

    def weight_of_new_table(self, token) -> float:
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(token)
        )
        return (self.strength + self.discount * self.n_tables) * parent_prob

    def probability(self, token) -> float:
        discounted_count = sum(size - self.discount for size in self.tables[token])
        return (discounted_count + self.weight_of_new_table(token)) / (
            self.strength + self.customers
        )

    def change(self, token, delta: int) -> None:
        """Add a customer for `token` if `delta` is 1, or remove a random one if it is -1."""
        tables = self.tables[token]
        seating_weights = [
            *(size - self.discount for size in tables),
            self.weight_of_new_table(token),
        ]
        weights = seating_weights if delta > 0 else tables
        (table_index,) = self.draw.choices(range(len(weights)), weights)
        sizes = [*tables, 0]
        sizes[table_index] += delta
        self.tables[token] = [size for size in sizes if size]
        self.customers += delta
        if len(self.tables[token]) != len(tables):
            self.n_tables += delta
            if not isinstance(self.parent, float):
                self.parent.change(token, delta)


def test_stirling_numbers_match_known_values():
    assert np.exp(log_stirling(3, 0.25)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


@pytest.mark.parametrize("customers", [2, 7, 200, 300, 1_500])
@pytest.mark.parametrize("discount", [0.3, 0.85])
def test_sampled_table_counts_match_exact_distribution(customers, discount):
    stirling = log_stirling(customers, discount)[customers]
    table_counts = np.arange(customers + 1)
    for weight in (1e-4, 1.0, 40.0, 3_000.0, 1e9):
        logits = stirling + table_counts * math.log(weight)
        probs = np.exp(logits - np.logaddexp.reduce(logits))
        mean = probs @ table_counts
        std = math.sqrt(probs @ (table_counts - mean) ** 2)
        counts_and_weights = np.full(4_000, customers), np.full(4_000, weight)
        samples = sample_table_counts(
            *counts_and_weights, discount, np.random.default_rng(0)
        )
        assert 1 <= samples.min() and samples.max() <= customers
        assert samples.mean() == pytest.approx(mean, abs=0.2 * std + 0.01)
        assert samples.std() == pytest.approx(std, rel=0.1, abs=0.05)


def test_counts_are_exact_and_model_beats_unigram_baseline_on_holdout(
    spark, corpus_dir, small_data
):
    doc_tokens = {
        n: tokens_of(text)
        for n, text in read_column(corpus_dir, "documents", "text").items()
    }
    held_out = {n for n in doc_tokens if zlib.crc32(str(n).encode()) % 10 == 0}
    counts = Counter(
        token for n in doc_tokens.keys() - held_out for token in doc_tokens[n]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        {
            "doc_id": n,
            "held_out": n in held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.1) / total) for token in tokens
            ),
        }
        for n, tokens in doc_tokens.items()
    ]
    scored_df = queries.language_model_scores(spark, corpus_dir)
    assert_same_rows(scored_df.select(*expected[0]), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())
    if corpus_dir == small_data:
        assert (
            sum(
                row.score - row.base_score
                for row in scored_df.filter("held_out").collect()
            )
            > 0
        )


def test_scores_match_reference_sampler(spark):
    rng, texts = random.Random(0), []
    for _ in range(110):
        word, words = 0, []
        for _ in range(rng.randint(10, 40)):
            word = (
                (3 * word + 1) % 60
                if rng.random() < 0.4
                else int(rng.paretovariate(0.7)) % 90
            )
            words.append(f"w{word}")
        texts.append(" ".join(words))
    doc_bigrams = [
        list(zip([None, *tokens], tokens)) for tokens in map(tokens_of, texts)
    ]
    train_bigrams = [bigram for bigrams in doc_bigrams[:100] for bigram in bigrams]

    root = ReferenceCRPSampler(
        1 / (len({word for _, word in train_bigrams}) + 1), 0.4, 2.0, rng
    )
    samplers = defaultdict(lambda: ReferenceCRPSampler(root, 0.6, 2.0, rng))
    mean_probs = Counter()
    for sweep in range(40):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                samplers[context].change(word, delta)
        for context, word in (
            {bigram for bigrams in doc_bigrams for bigram in bigrams}
            if sweep >= 20
            else ()
        ):
            mean_probs[context, word] += samplers[context].probability(word) / 20

    options = {"strength": 2.0, "discounts": (0.6, 0.4), "samples": 5}
    actual = collect_by_key(
        "doc_id", score_texts(documents(spark, texts), col("doc_id") < 100, **options)
    )
    for doc_id, bigrams in enumerate(doc_bigrams):
        expected_score = sum(math.log10(mean_probs[bigram]) for bigram in bigrams)
        row = actual[doc_id]
        assert row["score"] == pytest.approx(expected_score, rel=0.015)
        assert row["perplexity"] == pytest.approx(10 ** (-row["score"] / len(bigrams)))


def test_scores_are_independent_of_partitioning_and_shard_routing(spark, monkeypatch):
    texts = [
        f"{generate_text(15, n % 20)} the {generate_text(5, n)} of the"
        for n in range(60)
    ]
    expected = score_texts(
        documents(spark, texts, 1), col("doc_id") > 5, **FAST_SAMPLER_OPTIONS
    )
    monkeypatch.setattr(
        language_model, "plan_shards", lambda *_: ShardRouter(8, fanout=3)
    )
    assert_same_rows(
        score_texts(
            documents(spark, texts, 5), col("doc_id") > 5, **FAST_SAMPLER_OPTIONS
        ),
        expected,
    )


def test_handles_edge_cases_and_empty_training_set(spark):
    docs = with_edge_cases(
        documents(spark, [None, "", "a b"]), "trains", "score", "kind"
    )
    actual = collect_by_key(
        "doc_id", score_texts(docs, lit(None).cast("boolean"), **FAST_SAMPLER_OPTIONS)
    )
    counts = [(actual[n]["n_tokens"], actual[n]["n_known"]) for n in sorted(actual)]
    assert counts == [(1, 0), (1, 0), (3, 0)]
    assert all(
        row["score"] == pytest.approx(0) == row["unigram_score"]
        for row in actual.values()
    )
    assert score_texts(docs.limit(0), lit(True), **FAST_SAMPLER_OPTIONS).count() == 0
