"""Detect benchmark contamination in a corpus, including paraphrased items.

Every document passage is projected into a latent semantic space and compared with the benchmark
passages. Candidates with high cosine similarity are verified against the surrounding text, which
must have either a long common subsequence with the item, or a shorter one plus the item's answer.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillcast.frames import estimate_table_bytes
from tillcast.llm.corpus import deduplicate_documents, map_texts, store, store_result
from tillcast.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    compute_idf,
    randomized_svd,
)
from tillcast.settings import SEED
from tillcast.sources.scratch import scratch_scope

_LEAKS = (
    "leaks array<struct<item_id: long, overlap: double, answer_found: boolean, cosine: double, "
    "first_word: long, stop_word: long>>"
)
_LEAST_FIT_BYTES = 8 << 20
_MOST_FIT_BYTES = 128 << 20
_COSINES_PER_STEP = 1 << 19
_STRETCH = 1.5
_LEAST_ANSWER_WORDS = 3


class LeakCriteria(NamedTuple):
    """Thresholds for selecting candidate passages and confirming them as leaks.

    Overlap is the fraction of an item's words that appear, in order, in a window 1.5 times the
    item's length. A leak requires ``min_overlap``, or ``min_paraphrase_overlap`` if the answer is
    found, meaning that ``min_answer_overlap`` of its words appear in or shortly after the window.
    In both cases at least ``min_words`` must match, so shorter items are never reported. Items
    longer than ``section_words`` are matched in overlapping sections of that size to catch excerpts.
    """

    min_cosine: float = 0.35
    min_overlap: float = 0.7
    min_paraphrase_overlap: float = 0.5
    min_answer_overlap: float = 0.75
    min_words: int = 10
    section_words: int = 64


class Leak(NamedTuple):
    item_id: int
    overlap: float
    answer_found: bool
    cosine: float
    first_word: int
    stop_word: int


@scratch_scope()
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 128,
    n_terms: int = 1 << 14,
    power_iterations: int = 1,
    block_bytes: int = 4 << 20,
    seed: int = SEED,
) -> DataFrame:
    """Return each document's ``contaminated`` flag and ``leaks``, with the best match per item.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. If an item has no answer,
    its last quarter is used. Items with no ID or no words never match, identical items are each
    reported, and null or empty documents are clean. Case and punctuation are ignored.

    IDF is computed over all documents. The latent space is fitted on the full benchmark and all
    documents, with both tables weighted equally. The benchmark is then split into blocks of about
    ``block_bytes``, and the documents are scanned once per block.
    """
    texts = deduplicate_documents(docs)
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    columns = col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    items = store(
        benchmark.select(*columns).dropna(subset="item_id").distinct(), "benchmark"
    )

    idf = compute_idf(texts, n_terms)
    training_texts = _with_weights(items).unionByName(_with_weights(texts))
    space = randomized_svd(training_texts, idf, rank, power_iterations, seed)

    num_blocks = max(1, math.ceil(estimate_table_bytes(items) / block_bytes))
    leak_dfs = []
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id"), lit(num_blocks)) == block_id
        ).toArrow()
        search = ItemSearch.of(block, space, criteria)
        leak_dfs.append(store(map_texts(texts, search.leaks_in, _LEAKS), "leaks"))
    leaks = sort_array(flatten(collect_list("leaks"))).alias("leaks")
    merged = reduce(DataFrame.unionByName, leak_dfs).groupBy("doc_id").agg(leaks)
    contaminated = (size("leaks") > 0).alias("contaminated")
    return store_result(merged.select("doc_id", contaminated, "leaks"), "contamination")


def _with_weights(rows: DataFrame) -> DataFrame:
    """Return the texts with a ``weight`` that makes tables of any size contribute equally."""
    texts = rows.select("text")
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = max(estimate_table_bytes(texts), 1)
    # Each task returns a terms-by-rank matrix, so give it enough text to amortize that cost.
    num_waves = math.ceil(size_bytes / _MOST_FIT_BYTES / num_cores)
    num_partitions = min(
        math.ceil(size_bytes / _LEAST_FIT_BYTES), num_waves * num_cores
    )
    return texts.withColumn("weight", lit(1e6 / size_bytes)).coalesce(num_partitions)


@dataclass(frozen=True)
class ItemSearch:
    """Search index for matching a block of benchmark items against chunks of documents.

    Each item passage has a column in ``probes`` and its section's start offset in ``sections``.
    """

    space: LatentSpace
    criteria: LeakCriteria
    item_ids: list[int]
    items: Passages
    answers: Passages
    probes: np.ndarray
    sections: np.ndarray

    @classmethod
    def of(
        cls, block: pa.Table, space: LatentSpace, criteria: LeakCriteria
    ) -> "ItemSearch":
        """Build an index of probes whose dot product with a passage is an item-relative cosine.

        Each probe is scaled so its own passage scores 1, regardless of the projection loss.
        """
        items, answers = (
            space.cut(block[name].combine_chunks()) for name in ("text", "answer")
        )
        vectors = space.project(items)
        probes = vectors / np.maximum((vectors**2).sum(axis=1, keepdims=True), 1e-6)
        centered_starts = items.offsets - (criteria.section_words - PASSAGE_WORDS) // 2
        max_starts = np.diff(items.bounds)[items.rows] - criteria.section_words
        sections = np.minimum(centered_starts, max_starts).clip(min=0)
        item_ids = block["item_id"].to_pylist()
        return cls(space, criteria, item_ids, items, answers, probes.T.copy(), sections)

    def leaks_in(self, chunk: pa.RecordBatch) -> list:
        passages = self.space.cut(chunk["text"])
        candidate_hits = defaultdict(list)
        for row, item, section, start, cosine in self.candidates(passages):
            candidate_hits[row, item, section].append((start, cosine))
        best_leaks = [{} for _ in range(len(chunk))]
        for (row, item, section), hits in candidate_hits.items():
            if leak := self._verify(passages.words_of(row), item, section, hits):
                best_leaks[row][leak.item_id] = max(
                    leak, best_leaks[row].get(leak.item_id, leak)
                )
        return [[list(map(tuple, leaks.values())) for leaks in best_leaks]]

    def candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (row, item, section, estimated section start, cosine) per similar passage pair."""
        vectors = self.space.project(passages)
        num_probes = max(1, self.probes.shape[1])
        batch_size = max(1, _COSINES_PER_STEP // num_probes)
        for offset in range(0, len(vectors), batch_size):
            cosines = (vectors[offset : offset + batch_size] @ self.probes).ravel()
            hit_idx = np.flatnonzero(cosines >= self.criteria.min_cosine)
            passage_idx = offset + hit_idx // num_probes
            probe_idx = hit_idx % num_probes
            items = self.items.rows[probe_idx]
            sections = self.sections[probe_idx]
            starts = (
                passages.offsets[passage_idx] - self.items.offsets[probe_idx] + sections
            )
            columns = (
                passages.rows[passage_idx],
                items,
                sections,
                starts,
                cosines[hit_idx].clip(max=1),
            )
            yield from zip(*(column.tolist() for column in columns))

    def _verify(
        self, text: np.ndarray, item: int, section: int, hits: list[tuple[int, float]]
    ) -> Leak | None:
        """Slide a window around each hit and check the best match against the leak criteria."""
        item_words = self.items.words_of(item)
        criteria = self.criteria
        words = item_words[section : section + criteria.section_words].tolist()
        min_fraction = min(criteria.min_overlap, criteria.min_paraphrase_overlap)
        min_length = max(1, criteria.min_words, min_fraction * len(words))
        matcher = LCSMatcher(words)
        width = math.ceil(_STRETCH * len(words))
        stride, starts = max(1, len(words) // 8), set()
        for hit, _ in hits:
            low = max(0, hit - PASSAGE_WORDS - width + len(words)) // stride * stride
            high = max(0, hit) + PASSAGE_WORDS + len(words) // 2
            if matcher.common_length(text[low : high + width].tolist()) >= min_length:
                starts.update(range(low, high + 1, stride))
        windows = {
            start: text[start : start + width].tolist() for start in sorted(starts)
        }
        lcs_lengths = {
            start: matcher.common_length(window) for start, window in windows.items()
        }
        start = max(lcs_lengths, key=lcs_lengths.get, default=None)
        if start is None or lcs_lengths[start] < min_length:
            return None

        match_end = start + matcher.end_of_match(windows[start])
        match_start = match_end - LCSMatcher(words[::-1]).end_of_match(
            text[start:match_end][::-1].tolist()
        )
        fallback_answer = item_words[
            -max(_LEAST_ANSWER_WORDS, len(words) // 4) :
        ].tolist()
        answer = self.answers.words_of(item).tolist() or fallback_answer
        context = text[
            match_start : match_end + 2 * len(answer) + PASSAGE_WORDS
        ].tolist()
        answer_found = LCSMatcher(answer).common_length(
            context
        ) >= criteria.min_answer_overlap * len(answer)
        overlap = lcs_lengths[start] / len(words)
        if overlap < (min_fraction if answer_found else criteria.min_overlap):
            return None
        return Leak(
            self.item_ids[item],
            overlap,
            answer_found,
            max(c for _, c in hits),
            match_start,
            match_end,
        )


class LCSMatcher:
    """Bit-parallel longest common subsequence (LCS) matcher for a fixed sequence (Hyyrö 2004)."""

    def __init__(self, words: Sequence[int]):
        self.size = len(words)
        self.places = defaultdict(int)
        for position, word in enumerate(words):
            self.places[word] |= 1 << position

    def common_length(self, other: Sequence[int]) -> int:
        return self._match(other)[0]

    def end_of_match(self, other: Sequence[int]) -> int:
        """Return the length of the shortest prefix of ``other`` with the same LCS length."""
        return self._match(other)[1]

    def _match(self, other: Sequence[int]) -> tuple[int, int]:
        """Return the LCS length and end offset. The LCS grows iff the addition overflows the row."""
        row = full_mask = (1 << self.size) - 1
        length = end = 0
        for position, word in enumerate(other, start=1):
            if word in self.places:
                matched = row & self.places[word]
                if row + matched > full_mask:
                    length, end = length + 1, position
                row = ((row + matched) | (row - matched)) & full_mask
        return length, end
