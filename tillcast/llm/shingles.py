"""Word shingling, Order MinHash sketches and edit distance between shingle sequences."""

import numpy as np

from tillcast.llm.arrays import (
    GOLDEN,
    mix_hash64,
    concat_ranges,
    find_runs,
    rolling_hashes,
)
from tillcast.llm.words import Words

_SKETCH_CELLS = 1 << 22
_COMPARISONS_PER_STEP = 512


def word_codes(words: Words) -> np.ndarray:
    """Return a 32-bit hash per word, which is enough to compare words at aligned positions."""
    return words.hashes().astype(np.uint32)


def hash_shingles(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash each ``width``-word shingle. A shorter text has one shingle; an empty text has none."""
    return rolling_hashes(mix_hash64(codes), max(1, min(width, len(codes))))


def hash_shingles_per_text(words: Words, width: int) -> list[np.ndarray]:
    codes = word_codes(words)
    all_hashes = rolling_hashes(mix_hash64(codes), width)
    bounds = words.bounds.tolist()
    return [
        (
            all_hashes[start : stop - width + 1]
            if stop - start >= width
            else hash_shingles(codes[start:stop], width)
        )
        for start, stop in zip(bounds, bounds[1:])
    ]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make shingles unique by rehashing each repeat with its occurrence number."""
    sorted_shingles = np.sort(shingles)
    if not (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        return shingles
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[np.argsort(shingles, kind="stable")] = concat_ranges(
        0, find_runs(sorted_shingles)[1]
    )
    return np.where(
        occurrence > 0, mix_hash64(shingles + occurrence * GOLDEN), shingles
    )


class OrderMinHash:
    """An order-aware MinHash for estimating edit similarity.

    Each sketch entry hashes, in text order, the ``shingles_per_entry`` lowest-ranked shingles under
    one random permutation. Two texts match on an entry only if those shingles have the same
    occurrence numbers and order in both, which links the collision probability to their edit
    similarity (Marçais, DeBlasio, Pandey and Kingsford 2019).
    """

    def __init__(self, sketch_size: int, shingles_per_entry: int):
        self.picks = shingles_per_entry
        self.salts = mix_hash64(np.arange(sketch_size))
        self.multipliers = (self.salts | 1).astype(np.uint32)[:, None]
        self.place_values = (
            mix_hash64(np.arange(sketch_size, sketch_size + shingles_per_entry)) | 1
        )

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.empty(0, np.int64)
        labelled = label_occurrences(shingles)
        hashes32 = labelled.astype(np.uint32)
        batch_size = max(1, _SKETCH_CELLS // len(hashes32))
        batch_starts = range(0, len(self.salts), batch_size)
        rank_batches = (
            self.multipliers[start : start + batch_size] * hashes32
            for start in batch_starts
        )
        positions = np.sort(
            np.concatenate([self._least(ranks) for ranks in rank_batches]), axis=1
        )
        entry_hashes = labelled[positions] @ self.place_values[: positions.shape[1]]
        return (entry_hashes + self.salts).view(np.int64)

    def _least(self, ranks: np.ndarray) -> np.ndarray:
        rows = np.arange(len(ranks))
        positions = np.empty((len(ranks), min(self.picks, ranks.shape[1])), np.intp)
        for min_positions in positions.T:
            min_positions[:] = ranks.argmin(axis=1)
            ranks[rows, min_positions] = 0xFFFFFFFF
        return positions


def max_allowed_edits(max_length, threshold: float):
    """Return the maximum edit distance that meets ``threshold``, given the longer text's length."""
    return np.floor((1 - threshold) * max_length + 1e-9).astype(np.int64)


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether edit similarity, ``1 - distance / max_length``, is at least ``threshold``."""
    max_length = max(len(left), len(right))
    max_edits = int(max_allowed_edits(max_length, threshold))
    # Only shared shingles can be aligned, so their count cheaply rejects most dissimilar pairs.
    shared = np.intersect1d(
        label_occurrences(left), label_occurrences(right), assume_unique=True
    )
    return (
        max_length - len(shared) <= max_edits
        and banded_distance(left, right, max_edits) is not None
    )


def banded_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> int | None:
    """Return the edit distance, or None if it exceeds ``max_edits``.

    Uses Ukkonen's (1985) algorithm, which tracks the furthest row reached on each diagonal for each
    edit count. Memory is linear in ``max_edits`` and time is quadratic in the distance.
    """
    target_diag = len(right) - len(left)
    if abs(target_diag) > max_edits:
        return None
    row_limits = np.minimum(
        len(left), len(right) - np.arange(-max_edits - 1, max_edits + 2)
    )
    furthest_rows = np.full(len(row_limits), -len(left) - len(right) - max_edits - 2)
    furthest_rows[max_edits + 1] = -1
    for edits in range(max_edits + 1):
        min_diag = max(-edits, target_diag - max_edits + edits, -len(left))
        max_diag = min(edits, target_diag + max_edits - edits, len(right))
        low = min_diag + max_edits + 1
        high = max_diag + max_edits + 2
        next_rows = (
            np.maximum(furthest_rows[low:high], furthest_rows[low + 1 : high + 1]) + 1
        )
        rows = np.minimum(
            np.maximum(next_rows, furthest_rows[low - 1 : high - 1]),
            row_limits[low:high],
        )
        furthest_rows[low:high] = _extend_diagonals(
            left, right, rows, min_diag, row_limits[low:high]
        )
        if furthest_rows[target_diag + max_edits + 1] == len(left):
            return edits
    return None


def _extend_diagonals(
    left, right, rows: np.ndarray, min_diag: int, row_limits: np.ndarray
) -> np.ndarray:
    """Advance ``rows`` in place along each diagonal while the two sequences match."""
    active = np.flatnonzero((rows >= 0) & (rows < row_limits))
    stride = 1
    start_rows = rows[active]
    active = active[left[start_rows] == right[start_rows + active + min_diag]]
    while len(active):
        stride = max(2 * stride, _COMPARISONS_PER_STEP // len(active))
        stride = min(stride, _SKETCH_CELLS // len(active) + 1)
        left_indices = rows[active, None] + np.arange(stride)
        right_values = right.take(
            left_indices + (active + min_diag)[:, None], mode="clip"
        )
        stop_mask = (left.take(left_indices, mode="clip") != right_values) | (
            left_indices >= row_limits[active, None]
        )
        has_stopped = stop_mask.any(axis=1)
        rows[active] += np.where(has_stopped, stop_mask.argmax(axis=1), stride)
        active = active[~has_stopped]
    return rows
