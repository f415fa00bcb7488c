"""Score texts with a hierarchical Pitman-Yor bigram model, fitted by Gibbs sampling.

The model uses the Chinese restaurant process (CRP) representation. Each context word has a CRP
whose customers are the tokens that follow it. Each of its tables is a customer of a shared root
CRP, whose base distribution is uniform over the vocabulary plus one unknown word. A text's
probability is computed from predictions averaged over several Gibbs samples.

Neither the bigrams nor the vocabulary are ever collected on one node; both are partitioned across
shards. A Gibbs sweep takes two shuffles: bigram shards sample table counts and send them to the
shards that own their words, which sample the root table counts and send back updated weights.
Bigrams are partitioned by their rarer word, or by bigram hash if both words are frequent, so the
CRP of a frequent word is spread over all shards. Frequent bigrams are shuffled only as
pre-aggregated counts, and are scored map-side.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit

from tillcast.llm.arrays import (
    hash_in_chunks,
    mix_hash64,
    factorize,
    lookup_indices,
    find_runs,
    stable_argsort,
    sum_by_group,
)
from tillcast.llm.blocks import (
    BLOCK_SCHEMA,
    ColumnsByKind,
    ShardRouter,
    make_totals_batch,
    collect_records,
    collect_totals,
    filter_by_kind,
    plan_shards,
)
from tillcast.llm.corpus import (
    deduplicate_documents,
    map_texts,
    store,
    store_result,
    survey,
    iter_text_chunks,
)
from tillcast.llm.seating import sample_table_counts, sample_context_weights
from tillcast.llm.words import LOWERCASE_TABLE, split_words
from tillcast.settings import SEED
from tillcast.sources.scratch import scratch_scope

# A word's id is its rank if it is frequent, and otherwise its hash with this bit set.
_RARE = 1 << 63
_BOUNDARY = 0
_MAX_FREQUENT = 1 << 19
_FREQUENT_WORD_IN_SAMPLE = 2
_FREQUENT_PAIR_IN_SAMPLE = 8
_CHUNK_BYTES = 6 << 20
_SUMS = ("score", "unigram_score", "n_known")
_SUMS_SCHEMA = ", ".join(f"{name} double" for name in _SUMS)


@scratch_scope()
def score_texts(
    docs: DataFrame,
    is_training: Column,
    burn_in: int = 3,
    samples: int = 3,
    strength: float = 10.0,
    discounts: tuple[float, float] | None = None,
    smoothing: float = 0.1,
    shard_bytes: int = 12 << 20,
    seed: int = SEED,
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, and score all documents.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended; a null
    or empty text has only the end token. Returns, per document, ``n_tokens``, ``n_known`` (tokens
    seen in training), the log10 probability as ``score``, and the ``perplexity``. As a baseline,
    ``unigram_score`` is the log10 probability under a unigram model with additive ``smoothing``,
    fitted on ``train_tokens`` tokens. Without training text every token is unknown and scores 0.

    Predictions are averaged over ``samples`` sweeps, after ``burn_in`` initial sweeps.
    ``discounts`` holds the context and root discounts; by default they are estimated from how many
    bigrams and words occur once and twice. ``shard_bytes`` is the target text size per task.
    Sampling is deterministic for the same data, seed and number of shards.
    """
    if (
        samples < 1
        or burn_in < 0
        or strength <= 0
        or not all(0 < d < 1 for d in discounts or ())
    ):
        raise ValueError(
            "Needs a sample, a positive strength, and discounts between 0 and 1."
        )
    flagged_df = docs.select(
        "doc_id", "text", coalesce(is_training, lit(False)).alias("trains")
    )
    texts = deduplicate_documents(flagged_df, ["trains"])
    layout = _plan_layout(texts, shard_bytes)
    shards = layout.shards

    routed_df = texts.mapInArrow(layout.deal, BLOCK_SCHEMA)
    bigrams_df = store(shards.apply([routed_df], layout.count_pairs), "pairs")
    words_df = store(
        shards.apply([filter_by_kind(bigrams_df, "uses")], layout.count_words), "words"
    )
    n_tokens, vocab_size = collect_totals(words_df, "tokens", "distinct")
    discounts = discounts or (
        _estimate_discount(bigrams_df),
        _estimate_discount(words_df),
    )
    model = HierarchicalPitmanYor(
        shards, *discounts, strength, smoothing, n_tokens, vocab_size, seed
    )

    sample_dfs, weight_dfs, root = [], [], None
    for sweep in range(burn_in + samples):
        sample_bigram_tables = partial(model.seat_pairs, sweep, root)
        table_counts_df = shards.apply(
            [filter_by_kind(bigrams_df, "involved", "repeated"), *weight_dfs],
            sample_bigram_tables,
        )
        sample_root_tables = partial(model.seat_words, sweep, root)
        sweep_df = store(
            shards.apply(
                [filter_by_kind(words_df, "words"), table_counts_df], sample_root_tables
            ),
            "sweep",
        )
        root = RootCRPState(*collect_totals(sweep_df, *RootCRPState._fields))
        weight_dfs = [filter_by_kind(sweep_df, "weights")]
        if sweep >= burn_in:
            sample_dfs.append(sweep_df)
            model = replace(model, roots=(*model.roots, root))

    seating_dfs, table_dfs = (
        [filter_by_kind(sweep_df, kind) for sweep_df in sample_dfs]
        for kind in ("seated", "tables")
    )
    word_stats_df = shards.apply(
        [
            filter_by_kind(bigrams_df, "uses"),
            filter_by_kind(words_df, "words"),
            *seating_dfs,
        ],
        model.answer,
    )
    scoring_inputs = [
        filter_by_kind(bigrams_df, "pairs", "postings"),
        *table_dfs,
        word_stats_df,
    ]
    scored_df = store(shards.apply(scoring_inputs, model.predict), "scored")
    return store_result(
        _sum_by_document(texts, scored_df, layout, int(n_tokens)), "text-scores"
    )


class Tokens(NamedTuple):
    """The context (previous word) id, word id and text row index of each token in a batch."""

    contexts: np.ndarray
    words: np.ndarray
    rows: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        return _hash_bigrams(self.contexts, self.words)


@dataclass(frozen=True)
class ShardLayout:
    """The partitioning of bigrams and words, and the per-shard steps that count them."""

    shards: ShardRouter
    frequent_words: np.ndarray
    frequent_pairs: np.ndarray

    def deal(self, batches) -> Iterator[pa.RecordBatch]:
        """Route each token to its bigram's shard, pre-aggregating frequent bigrams per chunk."""
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            tokens = _tokenize(chunk["text"], self.frequent_words)
            is_training = chunk["trains"].to_numpy(zero_copy_only=False)[tokens.rows]
            bigram_idx = lookup_indices(self.frequent_pairs, tokens.pairs)
            rare = np.flatnonzero(bigram_idx < 0)
            frequent = np.flatnonzero(bigram_idx >= 0)
            # Sort by context so that each block's context column compresses well.
            rare = rare[stable_argsort(tokens.contexts[rare].astype(np.uint32))]
            doc_ids = chunk["doc_id"].to_numpy()[tokens.rows[rare]]
            yield self._send("tokens", tokens, rare, is_training[rare], doc_ids)

            token_idx = np.full(len(self.frequent_pairs), -1)
            token_idx[bigram_idx[frequent]] = frequent
            counts = sum_by_group(
                bigram_idx[frequent], is_training[frequent], len(token_idx)
            )
            yield self._send(
                "counts", tokens, token_idx[token_idx >= 0], counts[token_idx >= 0]
            )

    def count_pairs(
        self, shard: int, inputs: ColumnsByKind
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate this shard's bigrams and postings, and send partial counts to the word shards.

        Bigrams reference their words by index into the shard's sorted word ids.
        """
        empty = [
            np.empty(0, dtype) for dtype in (np.uint64, np.uint64, np.int64, np.int64)
        ]
        *rare, doc_ids = inputs.pop("tokens", empty)
        contexts, words, train_counts = map(
            np.concatenate, zip(rare, inputs.pop("counts", empty))
        )
        del rare
        ids, codes = factorize(np.concatenate((contexts, words)))
        del contexts, words
        codes = codes.reshape(2, -1)
        order = stable_argsort(codes[0].astype(np.int64) * len(ids) + codes[1])
        codes = codes.take(order, axis=1)
        starts, _ = find_runs(*codes)
        context_idx, word_idx = codes = codes.take(starts, axis=1)
        counts = np.add.reduceat(train_counts[order], starts)
        has_posting = order < len(doc_ids)

        send = self.shards.send
        is_singleton = counts == 1
        is_repeated = counts > 1
        posting_counts = np.add.reduceat(has_posting, starts, dtype=np.int32)
        yield send("pairs", shard, context_idx, word_idx, counts, posting_counts)
        yield send("postings", shard, doc_ids[order[has_posting]])
        repeated_word_idx, repeated_codes = factorize(codes[:, is_repeated].ravel())
        yield send("involved", shard, ids[repeated_word_idx])
        yield send(
            "repeated", shard, *repeated_codes.reshape(2, -1), counts[is_repeated]
        )
        partial_counts = [
            sum_by_group(idx, n, len(ids))
            for n in (counts, is_singleton)
            for idx in (context_idx, word_idx)
        ]
        source_shards = np.full(len(ids), shard, np.int32)
        yield send(
            "uses",
            self.shards.of(ids),
            ids,
            source_shards,
            np.column_stack(partial_counts),
        )
        yield make_totals_batch(once=is_singleton.sum(), twice=(counts == 2).sum())

    def count_words(
        self, shard: int, inputs: ColumnsByKind
    ) -> Iterator[pa.RecordBatch]:
        """Sum each word's counts as context and as target, over all bigrams and over singletons.

        A singleton bigram always has exactly one table, so the Gibbs sweeps skip it.
        """
        received_ids, _, partial_counts = inputs["uses"]
        ids, word_idx = factorize(received_ids)
        context_counts, counts, *singleton_counts = (
            sum_by_group(word_idx, column, len(ids)) for column in partial_counts.T
        )
        yield self.shards.send(
            "words", shard, ids, context_counts, counts, *singleton_counts
        )
        yield make_totals_batch(tokens=counts.sum(), distinct=(counts > 0).sum())
        yield make_totals_batch(once=(counts == 1).sum(), twice=(counts == 2).sum())

    def _send(
        self, kind: str, tokens: Tokens, indices: np.ndarray, *extra_columns
    ) -> pa.RecordBatch:
        contexts = tokens.contexts[indices]
        words = tokens.words[indices]
        rarer_ids = np.maximum(contexts, words)
        shard = self.shards.of(
            np.where(rarer_ids >= _RARE, rarer_ids, _hash_bigrams(contexts, words))
        )
        return self.shards.send(kind, shard, contexts, words, *extra_columns)


class RootCRPState(NamedTuple):
    """Root CRP totals after a sweep: customers, tables and the sum of the per-word gamma draws."""

    customers: float
    tables: float
    mass: float


@dataclass(frozen=True)
class HierarchicalPitmanYor:
    """Model parameters, sampled root states (``roots``), and per-shard sampling and scoring."""

    shards: ShardRouter
    discount: float
    root_discount: float
    strength: float
    smoothing: float
    tokens: float
    vocabulary: float
    seed: int
    roots: tuple[RootCRPState, ...] = ()

    def seat_pairs(
        self, sweep: int, root: RootCRPState | None, shard: int, inputs: ColumnsByKind
    ):
        """Sample this shard's bigram table counts. The first sweep initialises from a power law."""
        (ids,), (*codes, counts) = inputs["involved"], inputs["repeated"]
        if root is None:
            tables = np.rint(counts**self.discount).astype(np.int64)
        else:
            received_ids, weights = inputs["weights"]
            context_weights, word_weights = (
                weights.take(np.argsort(received_ids), axis=0).astype(np.float64).T
            )
            root_probs = word_weights / (root.mass + self._unseen_mass(root.tables))
            weights = context_weights[codes[0]] * root_probs[codes[1]]
            tables = sample_table_counts(
                counts, weights, self.discount, self._rng(sweep, shard, 0)
            )
        partial_counts = np.column_stack(
            [sum_by_group(idx, tables, len(ids)) for idx in codes]
        )
        source_shards = np.full(len(ids), shard, np.int32)
        yield self.shards.send(
            "served", self.shards.of(ids), ids, source_shards, partial_counts
        )
        yield self.shards.send("tables", shard, tables)

    def seat_words(
        self, sweep: int, root: RootCRPState | None, shard: int, inputs: ColumnsByKind
    ):
        """Sample root table counts for this shard's words, and send back updated weights."""
        if "tables" in inputs:
            yield self.shards.send("tables", shard, *inputs["tables"])
        if "words" not in inputs:
            return
        ids, _, _, context_tables, root_customers = inputs["words"]
        empty = ids[:0], np.empty(0, np.int32), np.empty((0, 2), np.int64)
        received_ids, source_shards, partial_counts = inputs.get("served", empty)
        word_idx = np.searchsorted(ids, received_ids)
        context_tables = context_tables + sum_by_group(
            word_idx, partial_counts[:, 0], len(ids)
        )
        root_customers = root_customers + sum_by_group(
            word_idx, partial_counts[:, 1], len(ids)
        )

        # There is a single root CRP, so all shards must sample the same weight for it.
        prev_root_tables = root.tables if root else self.vocabulary
        shared_rng = self._rng(sweep, 0, 1)
        rng = self._rng(sweep, shard, 2)
        root_weight = sample_context_weights(
            prev_root_tables, self.root_discount, self.strength, shared_rng
        )
        base_probs = np.full(len(ids), 1 / (self.vocabulary + 1))
        root_tables = sample_table_counts(
            root_customers, root_weight * base_probs, self.root_discount, rng
        )
        mass = rng.gamma(root_customers - self.root_discount * root_tables)
        word_weights = mass + self._unseen_mass(prev_root_tables) * base_probs
        context_weights = sample_context_weights(
            context_tables, self.discount, self.strength, rng
        )

        weights = np.column_stack((context_weights, word_weights)).astype(np.float32)
        yield self.shards.send(
            "weights", source_shards, received_ids, weights.take(word_idx, axis=0)
        )
        seating = np.column_stack((context_tables, root_customers, root_tables))
        yield self.shards.send(
            "seated", shard, np.full(len(ids), sweep, np.int32), seating
        )
        yield make_totals_batch(
            **RootCRPState(
                root_customers.sum(), root_tables.sum(), mass.sum()
            )._asdict()
        )

    def answer(self, _: int, inputs: ColumnsByKind):
        """Send each word's counts and sampled CRP seatings to the shards that reference it."""
        ids, context_counts, counts, *_ = inputs["words"]
        sweep, seating = inputs["seated"]
        seatings = seating.take(stable_argsort(sweep), axis=0).reshape(-1, len(ids), 3)
        received_ids, source_shards, _ = inputs["uses"]
        word_idx = lookup_indices(ids, received_ids)
        word_stats = (
            context_counts[word_idx],
            counts[word_idx],
            seatings.swapaxes(0, 1).take(word_idx, axis=0),
        )
        yield self.shards.send("facts", source_shards, received_ids, *word_stats)

    def predict(self, shard: int, inputs: ColumnsByKind):
        """Average bigram probabilities over the samples, and sum log probabilities by document."""
        order = np.argsort(inputs["facts"][0])
        ids, context_counts, counts, seatings = (
            column.take(order, axis=0) for column in inputs.pop("facts")
        )
        context_idx, word_idx, bigram_counts, posting_counts = inputs.pop("pairs")
        tables = np.minimum(bigram_counts, 1.0)
        if "tables" in inputs:
            tables[bigram_counts > 1] = (
                inputs["tables"][0].reshape(len(self.roots), -1).mean(axis=0)
            )

        mass = bigram_counts - self.discount * tables
        for root, (context_tables, root_customers, root_tables) in zip(
            self.roots, seatings.transpose(1, 2, 0)
        ):
            base_mass = self._unseen_mass(root.tables) / (self.vocabulary + 1)
            root_probs = root_customers - self.root_discount * root_tables + base_mass
            root_probs /= (self.strength + root.customers) * len(self.roots)
            mass += (self.strength + self.discount * context_tables)[
                context_idx
            ] * root_probs[word_idx]
        unigram_probs = (counts + self.smoothing) / (
            self.tokens + self.smoothing * (self.vocabulary + 1)
        )
        bigram_probs = mass / (self.strength + context_counts)[context_idx]
        metrics = (
            np.log10(bigram_probs),
            np.log10(unigram_probs)[word_idx],
            (counts > 0)[word_idx],
        )

        is_frequent = posting_counts == 0
        keys = _hash_bigrams(ids[context_idx[is_frequent]], ids[word_idx[is_frequent]])
        yield self.shards.send(
            "frequent", shard, keys, *(metric[is_frequent] for metric in metrics)
        )
        if "postings" in inputs:
            doc_ids, doc_idx = factorize(inputs["postings"][0])
            sums = (
                np.bincount(doc_idx, np.repeat(metric, posting_counts))
                for metric in metrics
            )
            yield self.shards.send("sums", self.shards.of(doc_ids), doc_ids, *sums)

    def _unseen_mass(self, root_tables: float) -> float:
        return self.strength + self.root_discount * root_tables

    def _rng(self, *place: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, *place])


def _plan_layout(texts: DataFrame, shard_bytes: int) -> ShardLayout:
    sample = survey(texts)
    words = sample.frequent_keys(
        lambda batch: split_words(batch, LOWERCASE_TABLE).hashes(),
        _FREQUENT_WORD_IN_SAMPLE,
        _MAX_FREQUENT,
    )
    bigrams = sample.frequent_keys(
        lambda batch: _tokenize(batch, words).pairs,
        _FREQUENT_PAIR_IN_SAMPLE,
        _MAX_FREQUENT,
    )
    return ShardLayout(
        plan_shards(texts.sparkSession, sample.corpus_bytes, shard_bytes),
        words,
        bigrams,
    )


def _tokenize(texts: pa.Array, frequent_words: np.ndarray) -> Tokens:
    """Tokenize texts. The boundary token ends each text and is also its first token's context."""
    words = split_words(texts, LOWERCASE_TABLE)
    hashes = words.hashes()
    rank = lookup_indices(frequent_words, hashes) + 1
    ids = np.where(rank > 0, rank.astype(np.uint64), hashes | _RARE)
    ids = np.insert(ids, words.bounds[1:], _BOUNDARY)
    return Tokens(
        np.roll(ids, 1), ids, np.repeat(np.arange(len(texts)), words.counts + 1)
    )


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return hash_in_chunks(
        len(words), lambda chunk: mix_hash64(contexts[chunk]) + words[chunk]
    )


def _estimate_discount(counts_df: DataFrame) -> float:
    """Estimate the discount following Ney, Essen and Kneser (1994), clipped away from 0 and 1."""
    n1, n2 = collect_totals(counts_df, "once", "twice")
    return min(max((n1 + 1) / (n1 + 2 * n2 + 2), 0.1), 0.95)


def _sum_by_document(
    texts: DataFrame, scored_df: DataFrame, layout: ShardLayout, trained: int
) -> DataFrame:
    """Aggregate the shards' partial sums and the frequent-bigram scores by document.

    The number of frequent bigrams is bounded, so their scores can be collected to the driver.
    """
    keys, *metrics = collect_records(scored_df, "frequent") or np.empty(
        (1 + len(_SUMS), 0), np.uint64
    )

    def sum_frequent_scores(chunk: pa.RecordBatch) -> list:
        tokens = _tokenize(chunk["text"], layout.frequent_words)
        bigram_idx = lookup_indices(keys, tokens.pairs)
        rows, bigram_idx = tokens.rows[bigram_idx >= 0], bigram_idx[bigram_idx >= 0]
        sums = (
            np.bincount(rows, metric[bigram_idx], len(chunk)).astype(float)
            for metric in metrics
        )
        return [np.bincount(tokens.rows), *sums]

    def merge_partial_sums(_: int, inputs: ColumnsByKind):
        received_ids, *columns = inputs["sums"]
        doc_ids, doc_idx = factorize(received_ids)
        sums = (np.bincount(doc_idx, column) for column in columns)
        yield pa.record_batch([doc_ids, *sums], ["doc_id", *_SUMS])

    frequent_df = map_texts(
        texts, sum_frequent_scores, f"n_tokens long, {_SUMS_SCHEMA}"
    )
    partial_sums_df = filter_by_kind(scored_df, "sums")
    rare_df = layout.shards.apply(
        [partial_sums_df], merge_partial_sums, f"doc_id long, {_SUMS_SCHEMA}"
    )
    combined_df = frequent_df.unionByName(rare_df, allowMissingColumns=True)
    totals_df = combined_df.groupBy("doc_id").agg(
        *(F.sum(n).alias(n) for n in ("n_tokens", *_SUMS))
    )
    return totals_df.select(
        "doc_id",
        "n_tokens",
        col("n_known").cast("long"),
        lit(trained).cast("long").alias("train_tokens"),
        "unigram_score",
        "score",
        exp(-math.log(10) * col("score") / col("n_tokens")).alias("perplexity"),
    )
