"""NumPy helpers for processing a task's documents as flat arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_VALUES_IN_CACHE = 16_000


def hash_in_chunks(count: int, hash_fn: Callable[[slice], np.ndarray]) -> np.ndarray:
    """Compute ``count`` hashes in chunks so that temporary arrays fit in the CPU cache."""
    hashes = np.empty(max(count, 0), np.uint64)
    for start in range(0, count, _VALUES_IN_CACHE):
        chunk = slice(start, start + _VALUES_IN_CACHE)
        hashes[chunk] = hash_fn(chunk)
    return hashes


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, in O(log width) passes."""

    def hash_windows(windows: slice) -> np.ndarray:
        combined = values = hashes[windows.start : windows.stop + width - 1]
        cur_width = 1
        for bit in f"{width:b}"[1:]:
            combined = (
                combined[:-cur_width] * pow(GOLDEN, cur_width, 1 << 64)
                + combined[cur_width:]
            )
            cur_width *= 2
            if bit == "1":
                combined = combined[:-1] * GOLDEN + values[cur_width:]
                cur_width += 1
        return mix_hash64(combined)

    return hash_in_chunks(len(hashes) - width + 1, hash_windows)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    cur_width = 1
    while cur_width < width:
        step = min(cur_width, width - cur_width)
        values = np.minimum(values[:-step], values[step:])
        cur_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive identical rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    If each key and its index fit in one int64, sorting the packed values is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    order = keys.astype(np.int64)
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << index_bits) - 1
    return order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices, sorting only the unique values."""
    encoded = pa.array(values).dictionary_encode()
    uniques = encoded.dictionary.to_numpy()
    order = np.argsort(uniques)
    ranks = np.empty(len(uniques), np.int32)
    ranks[order] = np.arange(len(order), dtype=np.int32)
    return uniques[order], ranks.take(encoded.indices.to_numpy())


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``keys``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(keys)).fill_null(-1).to_numpy()
    )


def sum_by_group(group_ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the integer values for each group ID in ``range(size)``."""
    return np.bincount(group_ids, values, size).astype(np.int64)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
