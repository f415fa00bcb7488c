"""Vectorized tokenization of text batches, without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.llm.arrays import (
    GOLDEN,
    hash_in_chunks,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
_WHITESPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Translation tables map each byte to its normalized form and each separator to a space.
VERBATIM_TABLE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
LOWERCASE_TABLE = VERBATIM_TABLE.lower()
ALPHANUMERIC_TABLE = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 4 * _LANE_BYTES


class Words(NamedTuple):
    """A tokenized batch of texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``j`` has words ``bounds[j]:bounds[j + 1]``.
    ``data`` holds the space-padded texts, and ``origins`` holds the byte offset of each text.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def hashes(self, seed: int = 0, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""

        def hash_chunk(chunk: slice) -> np.ndarray:
            lengths = self.ends[chunk] - self.starts[chunk]
            if max_bytes:
                lengths = np.minimum(lengths, max_bytes)
            return _hash_strings(self.data, self.starts[chunk], lengths, seed)

        return hash_in_chunks(len(self.starts), hash_chunk)

    def single_spaced(self) -> "Words":
        """Collapse repeated spaces so that equal word sequences have identical bytes."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != SPACE
        keep_mask[self.ends] = True
        offsets = 1 + lengths_to_offsets(self.ends - self.starts + 1)
        data = _padded(data[keep_mask])
        return Words(
            data, offsets[self.bounds], offsets[:-1], offsets[1:] - 1, self.bounds
        )

    def passages(self, first: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Return the bytes of each span of ``counts`` words (at least one) from index ``first``."""
        spans = zip(self.starts[first].tolist(), self.ends[first + counts - 1].tolist())
        return [self.data[start:end] for start, end in spans]


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize texts using a byte translation table, preserving byte offsets within each text."""
    data, text_offsets = concat_text_bytes(texts)
    return _find_words(data.translate(translation_table), text_offsets)


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts for content comparison, with Unicode lowercasing and punctuation removed."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        texts = pa.array([text.decode(errors="replace") for text in raw])
    data, text_offsets = concat_text_bytes(pc.utf8_lower(texts))
    normalized = np.frombuffer(bytearray(data.translate(ALPHANUMERIC_TABLE)), np.uint8)
    # In UTF-8, Latin-1 symbols start with C2; typographic spaces, dashes and quotes with E2 80.
    c2_starts = np.flatnonzero(normalized == 0xC2)
    e2_starts = np.flatnonzero(normalized == 0xE2)
    normalized[c2_starts[:, None] + np.arange(2)] = SPACE
    normalized[e2_starts[normalized[e2_starts + 1] == 0x80, None] + np.arange(3)] = (
        SPACE
    )
    return _find_words(normalized.tobytes(), text_offsets)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one space-padded buffer, with their start offsets and an end offset."""
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    return _padded(b" ".join(raw)), 1 + lengths_to_offsets(sizes + 1)


def _hash_strings(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Hash strings in vectorized 8-byte steps, falling back to xxHash for the rare long ones."""
    lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))
    salts = (lengths + (seed << 32)).astype(np.uint64) * GOLDEN
    hashes = mix_hash64(salts ^ lanes[starts] & _LANE_MASKS.take(lengths, mode="clip"))
    pending = np.flatnonzero(lengths > _LANE_BYTES)
    for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
        remaining = lengths[pending] - offset
        lane = lanes[starts[pending] + offset] & _LANE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix_hash64(hashes[pending] ^ lane)
        pending = pending[remaining > _LANE_BYTES]
    for index, start, length in zip(pending, starts[pending], lengths[pending]):
        hashes[index] = xxhash.xxh3_64_intdigest(data[start : start + length], seed)
    return hashes


def _padded(data) -> bytes:
    """Pad with spaces so that a full 8-byte lane can be read from the start of any word."""
    return b"".join((b" ", data, b" " * _LANE_BYTES))


def _find_words(data: bytes, text_offsets: np.ndarray) -> Words:
    in_word = np.frombuffer(data, np.uint8) != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
