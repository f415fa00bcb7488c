"""Detect toxic passages as maximal-scoring segments of per-word log-odds.

1. Score each word by its log-odds ratio between toxic and clean documents. The Dirichlet prior is
   centred on the word's stem, so unseen inflections of a toxic word are still detected.
2. Find all maximal segments with the linear-time algorithm of Ruzzo and Tompa (1999), so that a
   single abusive passage is not diluted by a long, otherwise clean text.
3. Model the best segment score in clean text with a Gumbel distribution (Karlin and Altschul
   1990), fitted on held-out clean documents. This gives the number of segments expected by chance
   for a text of a given length, and hence the combined significance of the observed segments.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, log, pmod

from tillcast.llm.arrays import mix_hash64, lookup_indices, find_runs
from tillcast.llm.corpus import (
    resolve_binary_labels,
    deduplicate_documents,
    join_by_document,
    map_texts,
    sample_by_id,
    store,
    iter_text_chunks,
)
from tillcast.llm.shingles import hash_shingles_per_text
from tillcast.llm.words import Words, split_normalized_words
from tillcast.sources.scratch import scratch_scope

_RESULT_SCHEMA = (
    "score double, evidence double, passages array<struct<first_word: long, stop_word: long, "
    "log_odds: double, p_value: double, words: string>>"
)
_CALIBRATION_FOLDS = 4
_FINGERPRINT_WORDS = 5
_NEWTON_STEPS = 50


class Segment(NamedTuple):
    """A half-open word range ``[first, stop)`` and the sum of its word scores."""

    first: int
    stop: int
    score: float


@dataclass(frozen=True)
class Lexicon:
    """Scores for words and their ``stem_bytes`` prefixes. Unmatched words score ``-gap_cost``."""

    keys: np.ndarray
    scores: np.ndarray
    stem_bytes: tuple[int, ...]
    gap_cost: float

    def segments(self, words: Words) -> list[list[Segment]]:
        """Return each text's maximal segments, scoring words by their longest lexicon match."""
        scores = np.full(len(words.starts), -self.gap_cost)
        for keys in _hash_stems_and_words(words, self.stem_bytes):
            indices = lookup_indices(self.keys, keys)
            scores[indices >= 0] = self.scores[indices[indices >= 0]]
        return [
            find_maximal_segments(part) for part in np.split(scores, words.bounds[1:-1])
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity lexicon and its calibration parameters.

    Clean text is expected to have ``rate * exp(-decay * s)`` segments per word scoring at least
    ``s``. ``intercept`` and ``slope`` map evidence to the log-odds of a toxic label. The defaults
    are the calibration priors, which put the decision threshold at a p-value of about 0.001.
    """

    lexicon: Lexicon
    rate: float = 1e-3
    decay: float = 1.0
    intercept: float = -6.0
    slope: float = 3.0

    def log_expected(self, scores: np.ndarray, n_words: int) -> np.ndarray:
        """Return the log expected count of segments at or above each score in a clean text."""
        return math.log(self.rate * max(n_words, 1)) - self.decay * np.asarray(scores)

    def evidence(self, scores: Sequence[float], n_words: int) -> float:
        """Return the negative log tail probability of the top k segments, maximized over k.

        Segment counts are Poisson in clean text; the tail is approximated by its Chernoff bound.
        """
        log_expected = self.log_expected(sorted(scores, reverse=True), n_words)
        observed = np.arange(1, len(scores) + 1)
        expected = np.exp(log_expected)
        exponents = observed * (np.log(observed) - log_expected - 1) + expected
        return float(exponents.max(initial=0.0, where=expected < observed))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return _sigmoid(self.intercept + self.slope * np.log1p(evidence))


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 50_000,
    max_lexicon: int = 200_000,
    stem_bytes: Sequence[int] = (4, 6),
    prior_strength: float = 2.0,
    min_log_odds: float = 2.5,
    gap_cost: float = 0.1,
) -> ToxicityModel:
    """Fit a model on up to about ``max_training_docs`` of ``labels`` (``doc_id``, ``label``).

    ``prior_strength`` is the prior's pseudo-count in documents. Words below ``min_log_odds`` are
    treated as neutral, so weak topic or language signals cannot accumulate into a toxic score.
    The lexicon keeps the ``max_lexicon`` most frequent words and stems. Duplicate texts count
    once. If either class has no examples, the lexicon is empty and nothing is flagged as toxic.
    """
    examples = _select_training_texts(docs, labels, max_training_docs)
    counts = store(_count_words(examples, tuple(stem_bytes)), "word-counts")

    def build_lexicon(counts_df: DataFrame) -> Lexicon:
        entries = _compute_log_odds(
            counts_df, len(stem_bytes) + 1, prior_strength, min_log_odds
        )
        top = entries.orderBy(desc("docs"), "key").limit(max_lexicon).toArrow()
        keys = top["key"].to_numpy().astype(np.uint64)
        log_odds = top["log_odds"].to_numpy()
        scores = np.where(log_odds >= min_log_odds, log_odds, -gap_cost)
        return Lexicon(keys, scores, tuple(stem_bytes), gap_cost)

    train_lexicon = build_lexicon(counts.filter("NOT calibrating"))
    return replace(
        _calibrate(train_lexicon, examples.filter("calibrating")),
        lexicon=build_lexicon(counts),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    significance: float = 0.05,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each document's ``carry`` columns, ``score`` (0 to 1), ``evidence`` and ``passages``.

    ``passages`` lists all segments with a ``p_value`` of at most ``significance``, in text order.
    Null or empty texts, like texts without toxic words, get no passages and the minimum score.
    """
    carry = [
        name
        for name in carry
        if name not in ("doc_id", "score", "evidence", "passages")
    ]

    def extract_passages(
        segments: list[Segment], words: Words, row: int
    ) -> list[tuple]:
        starts, stops, scores = map(np.array, zip(*segments))
        n_words = words.bounds[row + 1] - words.bounds[row]
        p_values = -np.expm1(-np.exp(model.log_expected(scores, n_words)))
        passage_texts = words.passages(words.bounds[row] + starts, stops - starts)
        return [
            (*segment, p_value, b" ".join(text.split()).decode())
            for segment, p_value, text in zip(segments, p_values, passage_texts)
            if p_value <= significance
        ]

    def score_chunk(chunk: pa.RecordBatch) -> list:
        words = split_normalized_words(chunk["text"])
        evidence = np.zeros(len(chunk))
        passages = [[] for _ in range(len(chunk))]
        for row, (segments, n_words) in enumerate(
            zip(model.lexicon.segments(words), words.counts)
        ):
            if segments:
                evidence[row] = model.evidence(
                    [segment.score for segment in segments], n_words
                )
                passages[row] = extract_passages(segments, words, row)
        return [model.probability(evidence), evidence, passages]

    return map_texts(
        deduplicate_documents(docs, carry),
        score_chunk,
        _RESULT_SCHEMA,
        ["doc_id", *carry],
    )


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments in a single pass (Ruzzo-Tompa).

    Each candidate links to the nearest earlier candidate that starts at a lower prefix sum.
    Following these links instead of searching the whole list keeps the scan linear.
    """
    positives = np.flatnonzero(scores > 0)
    if not len(positives):
        return []
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    starts, stops, lows, highs, links = stacks = [], [], [], [], []
    for start, low, high in zip(
        positives.tolist(), sums[positives].tolist(), sums[positives + 1].tolist()
    ):
        stop, prev = start + 1, len(starts) - 1
        while True:
            while prev >= 0 and lows[prev] >= low:
                prev = links[prev]
            if prev < 0 or highs[prev] >= high:
                break
            start, low, merge_index, prev = starts[prev], lows[prev], prev, links[prev]
            for stack in stacks:
                del stack[merge_index:]
        for stack, value in zip(stacks, (start, stop, low, high, prev)):
            stack.append(value)
    return [
        Segment(*span, high - low)
        for *span, low, high in zip(starts, stops, lows, highs)
    ]


def _hash_stems_and_words(
    words: Words, stem_bytes: tuple[int, ...]
) -> list[np.ndarray]:
    """Return one hash array per stem length, shortest first, then one for the full words."""
    return [
        words.hashes(level, size)
        for level, size in enumerate((*sorted(stem_bytes), None))
    ]


def _select_training_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled texts, deduplicate by MinHash and label, and flag the calibration fold."""

    def compute_fingerprints(chunk: pa.RecordBatch) -> list:
        shingles = hash_shingles_per_text(
            split_normalized_words(chunk["text"]), _FINGERPRINT_WORDS
        )
        return [
            np.array(
                [hashes.view(np.int64).min(initial=2**63 - 1) for hashes in shingles]
            )
        ]

    labels = resolve_binary_labels(
        sample_by_id(labels, min(1.0, limit / max(labels.count(), 1)))
    )
    texts = join_by_document(
        deduplicate_documents(docs), store(labels, "toxicity-labels")
    )
    fingerprinted = map_texts(
        texts, compute_fingerprints, "fingerprint long", ["text", "label"]
    )
    examples = fingerprinted.groupBy("fingerprint", "label").agg(
        F.min("text").alias("text")
    )
    is_holdout = pmod("fingerprint", lit(_CALIBRATION_FOLDS)) == 0
    return store(
        examples.select("text", "label", is_holdout.alias("calibrating")), "examples"
    )


def _count_words(examples: DataFrame, stem_bytes: tuple[int, ...]) -> DataFrame:
    """Count total and toxic documents per fold and word, keyed by its stem and word hashes."""
    level_cols = [f"level_{i}" for i in range(len(stem_bytes) + 1)]

    def count_partition(batches):
        for chunk in iter_text_chunks(batches):
            words = split_normalized_words(chunk["text"])
            keys, rows = _hash_stems_and_words(words, stem_bytes), words.rows
            word_doc_keys = keys[-1] + mix_hash64(rows)
            order = np.argsort(word_doc_keys)
            unique_idx = order[find_runs(word_doc_keys[order])[0]]
            cols = {
                name: level[unique_idx].view(np.int64)
                for name, level in zip(level_cols, keys)
            }
            cols |= {
                name: chunk[name].take(rows[unique_idx])
                for name in ("calibrating", "label")
            }
            grouped = pa.table(cols).group_by(
                ["calibrating", *level_cols], use_threads=False
            )
            partial_counts = grouped.aggregate([("label", "count"), ("label", "sum")])
            names = ["calibrating", *level_cols, "docs", "toxic"]
            yield from partial_counts.rename_columns(names).to_batches()

    schema = ", ".join(
        ["calibrating boolean", *(f"{n} long" for n in (*level_cols, "docs", "toxic"))]
    )
    return _sum_counts(
        examples.mapInArrow(count_partition, schema), ["calibrating", *level_cols]
    )


def _sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
    )


def _compute_log_odds(
    counts: DataFrame, n_levels: int, prior_strength: float, min_log_odds: float
) -> DataFrame:
    """Compute smoothed log-odds for toxic words and stems, and for entries under a toxic stem.

    The latter are included so that harmless words do not fall back to their stem's score. An
    entry's prior is centred on its stem if the stem is toxic, and on the corpus rate otherwise.
    """
    total_count, toxic_count = _sum_counts(counts, []).first()
    if not toxic_count or toxic_count == total_count:
        return counts.sparkSession.createDataFrame(
            [], "key long, docs long, log_odds double"
        )
    base_rate = toxic_count / total_count
    smoothed_rate = (
        col("toxic") + prior_strength * coalesce("centre", lit(base_rate))
    ) / (col("docs") + prior_strength)
    odds = col("share") / greatest(1 - col("share"), lit(1 / total_count))
    log_odds = log(odds) - math.log(base_rate / (1 - base_rate))

    entries, toxic_stems = [], None
    for level in range(n_levels):
        key_cols = [f"level_{i}" for i in range(level + 1)]
        level_df = _sum_counts(counts, key_cols)
        if toxic_stems is None:
            level_df = level_df.withColumn("centre", lit(None).cast("double"))
        else:
            level_df = level_df.join(toxic_stems, key_cols[:-1], "left")
        level_df = level_df.withColumn("share", smoothed_rate).withColumn(
            "log_odds", log_odds
        )
        is_toxic = col("log_odds") >= min_log_odds
        toxic_stems = level_df.filter(is_toxic).select(
            *key_cols, col("share").alias("centre")
        )
        level_entries = level_df.filter(is_toxic | col("centre").isNotNull())
        entries.append(
            level_entries.select(col(key_cols[-1]).alias("key"), "docs", "log_odds")
        )
    return reduce(DataFrame.unionByName, entries)


def _calibrate(lexicon: Lexicon, holdout_df: DataFrame) -> ToxicityModel:
    """Fit the tail distribution of clean segment scores, then a logistic regression on evidence."""

    def score_segments(chunk: pa.RecordBatch) -> list:
        words = split_normalized_words(chunk["text"])
        return [
            words.counts,
            [[s.score for s in segments] for segments in lexicon.segments(words)],
        ]

    # Safe to collect: one small row per document of the bounded training sample.
    scored_df = map_texts(
        holdout_df, score_segments, "n_words long, scores array<double>", ["label"]
    )
    rows, model = sorted(scored_df.collect()), ToxicityModel(lexicon)
    clean_rows = [row for row in rows if not row.label]
    n_clean_words = sum(row.n_words for row in clean_rows)
    if not n_clean_words or not (lexicon.scores > 0).any():
        return model

    # No segment scores below the smallest positive word score. One pseudo-observation with the
    # theoretical decay of true log-odds, which is 1, keeps both estimates finite.
    min_score = lexicon.scores[lexicon.scores > 0].min()
    excess = np.array(
        [1.0, *(score - min_score for row in clean_rows for score in row.scores)]
    )
    decay = min(1.0, 1 / excess.mean())
    model = replace(
        model,
        decay=decay,
        rate=len(excess) * math.exp(decay * min_score) / n_clean_words,
    )

    inputs = np.array(
        [(1.0, math.log1p(model.evidence(row.scores, row.n_words))) for row in rows]
    )
    targets = np.array([row.label for row in rows])
    weights = prior = np.array([model.intercept, model.slope])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (predicted - targets) + weights - prior
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
    return replace(
        model, intercept=float(weights[0]), slope=max(float(weights[1]), 0.0)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
