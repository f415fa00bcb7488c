"""Exact substring deduplication across documents, using super-k-mer partitioning.

Identical word windows have the same minimiser (the minimum hash of their word n-grams), so they
are shuffled to the same bucket. Consecutive windows usually share a minimiser and are sent as a
single string, a super-k-mer. Each bucket sorts its windows by hash and verifies matches byte by
byte. Two measures prevent skew when a passage appears in most documents:

- Each chunk of documents is deduplicated map-side, so a window is shuffled only for the first
  document in the chunk that contains it.
- N-grams that are frequent in a sample are never used as minimisers. A window that contains only
  frequent n-grams is partitioned by its own hash.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, get, size, sort_array, struct, zip_with

from tillcast.llm.arrays import lookup_indices, find_runs, rolling_hashes, rolling_min
from tillcast.llm.blocks import BLOCK_SCHEMA, ColumnsByKind, ShardRouter, plan_shards
from tillcast.llm.corpus import (
    deduplicate_documents,
    join_by_document,
    map_texts,
    store_result,
    survey,
    iter_text_chunks,
)
from tillcast.llm.words import VERBATIM_TABLE, Words, split_words
from tillcast.sources.scratch import scratch_scope

_CHUNK_BYTES = 6 << 20
_FREQUENT_RUN_THRESHOLD = 8
_MAX_FREQUENT_RUNS = 1 << 19
_NO_MINIMISER = np.iinfo(np.uint64).max


def deduplicate_substrings(
    docs_df: DataFrame,
    window: int = 50,
    minimiser_words: int = 5,
    bucket_bytes: int = 12 << 20,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every ``window``-word sequence also found in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Duplicates are detected on the
    original input, and repeats within a document are kept. ``minimiser_words`` and ``bucket_bytes``
    (the amount of text sorted per task) do not affect the result.

    Returns one row per document with ``doc_id``, the ``carry`` columns, the remaining ``text`` with
    its original whitespace, ``n_words`` before removal, ``n_removed``, and the ``removed`` spans as
    half-open word index ranges ``[first, stop)``. Null text stays null, and text shorter than a
    window is unchanged. Among other identical texts, only the lowest id retains any words.
    """
    if window < 1 or minimiser_words < 1:
        raise ValueError("A window and a minimiser need at least one word.")
    output_columns = ("doc_id", "text", "n_words", "n_removed", "removed")
    carry = [name for name in carry if name not in output_columns]
    texts_df = deduplicate_documents(docs_df, carry)
    spans_df = _find_duplicate_spans(
        texts_df, window, min(minimiser_words, window), bucket_bytes
    )
    schema = "text string, n_words long, n_removed long, removed array<struct<first:int,stop:int>>"
    return map_texts(
        join_by_document(texts_df, spans_df, "left"),
        _remove_spans,
        schema,
        ["doc_id", *carry],
    )


@scratch_scope()
def _find_duplicate_spans(
    texts_df: DataFrame, window: int, ngram_size: int, bucket_bytes: int
) -> DataFrame:
    """Return the disjoint duplicate spans, as ``removed``, for each document that has any."""

    def hash_ngrams(chunk: pa.Array) -> np.ndarray:
        words = split_words(chunk, VERBATIM_TABLE)
        return rolling_hashes(words.hashes(), ngram_size)[words.windows(ngram_size)[0]]

    sample = survey(texts_df)
    frequent_ngrams = sample.frequent_keys(
        hash_ngrams, _FREQUENT_RUN_THRESHOLD, _MAX_FREQUENT_RUNS
    )
    # On average, a random minimiser spans about half as many windows as a window has n-grams.
    expansion_factor = 1 + 2 * (window - 1) / (window - ngram_size + 2)
    router = plan_shards(
        texts_df.sparkSession, expansion_factor * sample.corpus_bytes, bucket_bytes
    )
    partitioner = SubstringPartitioner(router, window, ngram_size, frequent_ngrams)
    # Sort so that a retried task builds the same chunks and emits the same windows.
    sorted_df = texts_df.select("doc_id", "text").sortWithinPartitions("doc_id")
    blocks_df = sorted_df.mapInArrow(partitioner.deal, BLOCK_SCHEMA)
    spans_df = router.apply(
        [blocks_df], partitioner.settle, "doc_id long, first int, stop int"
    )
    return store_result(_merge_spans(spans_df), "repeated-spans")


@dataclass(frozen=True)
class SubstringPartitioner:
    """Splits texts into super-k-mers (map side) and finds duplicates per bucket (reduce side)."""

    shards: ShardRouter
    window: int
    run_words: int
    frequent_runs: np.ndarray

    def deal(self, batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            doc_ids = chunk["doc_id"].to_numpy()
            words = split_words(chunk["text"], VERBATIM_TABLE).single_spaced()
            positions, rows, is_duplicate = find_duplicate_windows(
                words, doc_ids, self.window
            )
            local_spans = self._spans(
                positions[is_duplicate], rows[is_duplicate], doc_ids, -words.bounds
            )
            yield self.shards.send(
                "spans", self.shards.of(local_spans[0]), *local_spans
            )

            positions = positions[~is_duplicate]
            rows = rows[~is_duplicate]
            minimisers = self._minimisers(words, positions)
            run_starts, run_lengths = find_runs(
                minimisers, rows, positions - np.arange(len(positions))
            )
            positions = positions[run_starts]
            rows = rows[run_starts]
            super_kmers = np.array(
                words.passages(positions, run_lengths + self.window - 1), object
            )
            word_offsets = (positions - words.bounds[rows]).astype(np.int32)
            bucket_ids = self.shards.of(minimisers[run_starts])
            yield self.shards.send(
                "strings", bucket_ids, doc_ids[rows], word_offsets, super_kmers
            )

    def settle(
        self, _: int, columns_by_kind: ColumnsByKind
    ) -> Iterator[pa.RecordBatch]:
        column_names = ["doc_id", "first", "stop"]
        if "spans" in columns_by_kind:
            yield pa.record_batch(columns_by_kind["spans"], column_names)
        if "strings" in columns_by_kind:
            doc_ids, word_offsets, super_kmers = columns_by_kind.pop("strings")
            words = split_words(pa.array(super_kmers, pa.binary()), VERBATIM_TABLE)
            positions, rows, is_duplicate = find_duplicate_windows(
                words, doc_ids, self.window
            )
            spans = self._spans(
                positions[is_duplicate],
                rows[is_duplicate],
                doc_ids,
                word_offsets - words.bounds[:-1],
            )
            yield pa.record_batch(spans, column_names)

    def _minimisers(self, words: Words, positions: np.ndarray) -> np.ndarray:
        word_hashes = words.hashes()
        ngram_hashes = rolling_hashes(word_hashes, self.run_words)
        ngram_hashes[lookup_indices(self.frequent_runs, ngram_hashes) >= 0] = (
            _NO_MINIMISER
        )
        min_hashes = rolling_min(ngram_hashes, self.window - self.run_words + 1)[
            positions
        ]
        return np.where(
            min_hashes == _NO_MINIMISER,
            rolling_hashes(word_hashes, self.window)[positions],
            min_hashes,
        )

    def _spans(self, positions, rows, doc_ids, row_offsets) -> list[np.ndarray]:
        """Merge consecutive windows into spans.

        ``row_offsets`` converts each row's positions to word indices within its document.
        """
        run_starts, run_lengths = find_runs(rows, positions - np.arange(len(positions)))
        span_starts = (positions[run_starts] + row_offsets[rows[run_starts]]).astype(
            np.int32
        )
        return [
            doc_ids[rows[run_starts]],
            span_starts,
            span_starts + (run_lengths + self.window - 1).astype(np.int32),
        ]


def find_duplicate_windows(
    words: Words, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each window's start position, its row, and whether a lower ``doc_id`` contains it.

    ``words`` must be single-spaced. On a hash collision, the search is retried with a new seed.
    """
    positions, rows = words.windows(window)
    is_duplicate = np.zeros(len(positions), bool)
    for seed in itertools.count() if len(positions) else ():
        hashes = rolling_hashes(words.hashes(seed), window)[positions]
        order = np.argsort(hashes)
        starts, counts = find_runs(hashes[order])
        order, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
        starts = np.cumsum(counts) - counts

        window_doc_ids = doc_ids[rows[order]]
        is_later_doc = window_doc_ids > np.repeat(
            np.minimum.reduceat(window_doc_ids, starts), counts
        )
        original_positions = np.minimum.reduceat(
            np.where(is_later_doc, len(words.starts), positions[order]), starts
        )
        source_positions = np.full(len(positions), -1)
        source_positions[order[is_later_doc]] = np.repeat(original_positions, counts)[
            is_later_doc
        ]
        is_duplicate = source_positions >= 0

        dup_positions, source_positions = (
            positions[is_duplicate],
            source_positions[is_duplicate],
        )
        starts, counts = find_runs(
            rows[is_duplicate],
            dup_positions - np.arange(len(dup_positions)),
            dup_positions - source_positions,
        )
        dup_ranges, source_ranges = (
            zip(
                words.starts[span_starts].tolist(),
                words.ends[span_starts + counts + window - 2].tolist(),
            )
            for span_starts in (dup_positions[starts], source_positions[starts])
        )
        if all(
            words.data[a:b] == words.data[c:d]
            for (a, b), (c, d) in zip(dup_ranges, source_ranges)
        ):
            break
    return positions, rows, is_duplicate


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Starts and stops are sorted separately. A gap occurs where a stop is less than the next start.
    """
    sorted_bounds = (
        sort_array(collect_list(bound)).alias(f"{bound}s")
        for bound in ("first", "stop")
    )
    last_index = size("stops") - 1
    merged_starts = F.filter(
        "firsts", lambda start, i: (i == 0) | (get("stops", i - 1) < start)
    )
    merged_stops = F.filter(
        "stops", lambda stop, i: (i == last_index) | (stop < get("firsts", i + 1))
    )
    merged_spans = zip_with(
        merged_starts,
        merged_stops,
        lambda a, b: struct(a.alias("first"), b.alias("stop")),
    )
    return (
        spans_df.groupBy("doc_id")
        .agg(*sorted_bounds)
        .select("doc_id", merged_spans.alias("removed"))
    )


def _remove_spans(chunk: pa.RecordBatch) -> list:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    words = split_words(chunk["text"], VERBATIM_TABLE)
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    spans_by_row = [spans or [] for spans in chunk["removed"].to_pylist()]
    for row, spans in enumerate(spans_by_row):
        if not spans:
            continue
        text = texts[row]
        word_starts = (
            words.starts[words.bounds[row] : words.bounds[row + 1]] - words.origins[row]
        )
        word_starts = np.append(word_starts, len(text))
        offsets = [
            0,
            *(
                word_starts[span[bound]]
                for span in spans
                for bound in ("first", "stop")
            ),
            None,
        ]
        remaining_text = b"".join(
            text[start:end] for start, end in zip(offsets[0::2], offsets[1::2])
        )
        texts[row] = (
            remaining_text.rstrip() if offsets[-2] == len(text) else remaining_text
        )
    n_removed = [
        sum(span["stop"] - span["first"] for span in spans) for spans in spans_by_row
    ]
    return [
        pa.array(texts, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
        spans_by_row,
    ]
