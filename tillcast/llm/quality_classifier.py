"""Kernel classifier for text quality, trained on document statistics.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel with a fixed-size
linear model. Its normal equations are sums over rows, so they are aggregated across partitions and
the ridge fit uses all labelled rows. Scores are calibrated to probabilities by isotonic regression
on leave-one-out predictions.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop

from tillcast.llm.arrays import mix_hash64, find_runs, rolling_hashes
from tillcast.llm.blocks import sum_matrices
from tillcast.llm.corpus import (
    resolve_binary_labels,
    deduplicate_documents,
    map_texts,
    store,
)
from tillcast.llm.words import LOWERCASE_TABLE, concat_text_bytes, split_words
from tillcast.settings import SEED
from tillcast.sources.scratch import scratch_scope

_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#*$%&|<>=@\\^_`~{}[]",
    "line_break_share": b"\n",
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    "log_words",
    "brevity",
    "log_word_length",
    "short_word_share",
    "repeated_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    *_BYTE_CLASSES,
)

_SHORT_WORD_LENGTH = 3
_LINES_AS_WORDS = bytes.maketrans(b" \n", b"_ ")
_ROWS_PER_CHUNK = 2_048
_SCORE_BINS = 1_000


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose dot products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def of(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the feature matrix for a batch of statistics; the last column is a constant 1."""
        statistics = np.column_stack([batch[name].to_numpy() for name in STATISTICS])
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack((np.cos(angles), np.sin(angles))) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack((features, np.ones(len(features))))


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and an isotonic calibration from ``raw_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray


def document_statistics(docs: DataFrame) -> DataFrame:
    """Compute and store each document's ``STATISTICS``. Values are finite even for empty texts."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return store(
        map_texts(deduplicate_documents(docs), _compute_statistics, schema),
        "document-statistics",
    )


@scratch_scope()
def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    frequencies: int = 256,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = SEED,
) -> QualityModel:
    """Fit the model on ``labels`` (``doc_id``, ``label``) joined to their ``document_statistics``.

    ``bandwidth`` is the kernel width in standard deviations. With no labels, every document scores
    0.5. With a single class, every document is assigned that class.
    """
    examples = store(
        statistics.join(resolve_binary_labels(labels), "doc_id"), "quality-examples"
    )
    moments = examples.agg(
        *(f(name) for f in (avg, stddev_pop) for name in STATISTICS)
    ).first()
    mean, stddev = np.array([value or 0.0 for value in moments]).reshape(2, -1)
    directions = np.random.default_rng(seed).normal(size=(len(STATISTICS), frequencies))
    scale = bandwidth * np.where(stddev > 1e-9, stddev, 1.0)
    features = FourierFeatures(mean, directions / scale[:, None])

    def compute_normal_equations(batches):
        for batch in _slice_batches(batches):
            design = features.of(batch)
            yield design.T @ np.column_stack((design, batch["label"].to_numpy()))

    sums = sum_matrices(
        examples, compute_normal_equations, (features.size, features.size + 1)
    )
    inverse = np.linalg.inv(sums[:, :-1] + ridge * np.eye(features.size))
    weights = inverse @ sums[:, -1]

    def score_leave_one_out(batches):
        for batch in _slice_batches(batches):
            design = features.of(batch)
            label = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            raw = (design @ weights - leverage * label) / (1 - leverage)
            yield pa.record_batch({"raw": np.clip(raw, -1.0, 2.0), "label": label})

    loo_scores = examples.mapInArrow(score_leave_one_out, "raw double, label int")
    binned = loo_scores.groupBy(F.round(col("raw") * _SCORE_BINS) / _SCORE_BINS)
    bins = sorted(binned.agg(F.sum("label"), count("*")).collect())
    return QualityModel(features, weights, *fit_isotonic_curve(bins or [(0.0, 1, 2)]))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's probability of good quality (``score``) and ridge ``raw_score``.

    Identical texts get identical scores. The raw score breaks ties between equal probabilities.
    """

    def score_batches(batches):
        for batch in _slice_batches(batches):
            raw = (model.features.of(batch) * model.weights).sum(axis=1)
            probs = np.interp(raw, model.raw_scores, model.probabilities)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": probs, "raw_score": raw}
            )

    return statistics.mapInArrow(
        score_batches, "doc_id long, score double, raw_score double"
    )


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on (score, positives, count) bins sorted by ascending score.

    Returns the mean score and positive rate of each pool.
    """
    pools = []
    for score, positives, n_rows in bins:
        pool = np.array([score * n_rows, positives, n_rows], float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, positives, n_rows = np.array(pools).T
    return score_sums / n_rows, positives / n_rows


def _slice_batches(batches):
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield batch.slice(start, _ROWS_PER_CHUNK)


def _compute_statistics(chunk: pa.RecordBatch) -> list[np.ndarray]:
    """Compute ``STATISTICS``, taking the square root of fractions to stabilise their variance."""
    words, lines = (
        split_words(chunk["text"], table)
        for table in (LOWERCASE_TABLE, _LINES_AS_WORDS)
    )
    rows = words.rows
    lengths = words.ends - words.starts
    hashes = words.hashes()
    trigram_starts, trigram_rows = words.windows(3)
    n_words = np.maximum(words.counts, 1)

    def count_duplicates(values: np.ndarray, value_rows: np.ndarray) -> np.ndarray:
        keys = values + mix_hash64(value_rows)
        order = np.argsort(keys)
        starts, counts = find_runs(keys[order])
        return np.bincount(value_rows[order[starts]], counts - 1, len(chunk))

    fractions = [
        np.bincount(rows, lengths <= _SHORT_WORD_LENGTH, len(chunk)) / n_words,
        count_duplicates(hashes, rows) / n_words,
        count_duplicates(rolling_hashes(hashes, 3)[trigram_starts], trigram_rows)
        / n_words,
        count_duplicates(lines.hashes(), lines.rows) / np.maximum(lines.counts, 1),
        *_compute_byte_fractions(chunk["text"]),
    ]
    mean_word_length = np.bincount(rows, lengths, len(chunk)) / n_words
    length_stats = [
        np.log1p(words.counts),
        (1 + words.counts) ** -0.5,
        np.log1p(mean_word_length),
    ]
    return [*length_stats, *map(np.sqrt, fractions)]


def _compute_byte_fractions(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = concat_text_bytes(texts)
    table = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), start=1):
        table[list(class_bytes)] = class_id
    classes = np.frombuffer(data.translate(table.tobytes()), np.uint8)
    return [
        np.diff(np.searchsorted(np.flatnonzero(classes == class_id), offsets))
        / np.diff(offsets)
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]
