"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tillcast.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tillcast.llm.corpus import deduplicate_documents, iter_text_chunks
from tillcast.llm.words import VERBATIM_TABLE, Words, split_words

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 23
_CHUNK_BYTES = 1 << 18
_PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœ"
_PROBE = f" It's  a\ttest,\n\n12 of\r\nthe\x0bÉté\x0cof The end. Why? Ja! One: {_PLAIN_LETTERS}; "
_IS_CAPITAL, _IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_uppercase, string.ascii_letters, ".,;:!?")
)
# Characters with a lower UTF-8 lead byte never combine with the preceding letter.
_FIRST_COMBINING_BYTE = 0xCC


def tokenize_pieces(
    docs_df: DataFrame, tokenizer_file: str, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, the piece's ``start`` token offset, its
    ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. Only a document's last
    piece can be shorter than ``capacity``. Null or empty text yields one piece containing only
    ``eos_id``. ``tokenizer_file`` only needs to exist on the driver.
    """
    if capacity < 1:
        raise ValueError("A piece must hold at least one token.")
    # Workers cache broadcast values across tasks, so an encoder stored in this dict is reused.
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_file).read_bytes()}
    )

    def tokenize_partition(batches):
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachedTokenizer(broadcast.value["json"])
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            ids, offsets = broadcast.value["encoder"].encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                capacity,
                np.repeat(token_counts, piece_counts) - piece_indices * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(chunk["doc_id"].to_numpy(), piece_counts),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    return deduplicate_documents(docs_df).mapInArrow(tokenize_partition, _PIECES)


def pretokenize(texts: pa.Array) -> Words:
    """Split into words, lowercasing initial ASCII capitals and separating trailing punctuation."""
    words = split_words(texts, VERBATIM_TABLE)
    data = np.frombuffer(bytearray(words.data), np.uint8)
    starts = words.starts
    ends = words.ends
    capital_offsets = starts[_IS_CAPITAL[data[starts]]]
    data[capital_offsets[data[capital_offsets + 1] < _FIRST_COMBINING_BYTE]] += ord(
        "a"
    ) - ord("A")
    split_indices = np.flatnonzero(_IS_MARK[data[ends - 1]])
    split_indices = split_indices[_IS_LETTER[data[ends[split_indices] - 2]]]
    punct_offsets = ends[split_indices] - 1
    starts = np.insert(starts, split_indices + 1, punct_offsets)
    ends = np.insert(ends, split_indices, punct_offsets)
    bounds = words.bounds + np.searchsorted(split_indices, words.bounds)
    return Words(data.tobytes(), words.origins, starts, ends, bounds)


class CachedTokenizer:
    """A tokenizer with a fixed-size cache of token ids for recent words from ``pretokenize``.

    Per-word caching is valid for a byte-level tokenizer that lowercases, drops whitespace and
    splits off punctuation. If per-word and full-text encoding differ on a probe string, the cache
    is bypassed and texts are encoded whole.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        to_byte_level = pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str
        self.spelling = {
            ord(letter): to_byte_level(letter)[0][0] for letter in _PLAIN_LETTERS
        }
        self.keys = np.zeros(_CACHE_SLOTS, np.uint64)
        self.spans = np.zeros((_CACHE_SLOTS, 2), np.int32)
        self.pool = array("I")
        self.by_word = self._encode_words(pa.array([_PROBE]))[
            0
        ].tolist() == self._ids_of(_PROBE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.by_word:
            return self._encode_words(texts)
        ids, offsets = array("I"), [0]
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
            ids.extend(self._ids_of(text.decode(errors="replace")))
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.pool) > _CACHE_IDS:
            self.keys[:], self.pool = 0, array("I")
        words = pretokenize(texts)
        keys = words.hashes()
        slots = (keys & (_CACHE_SLOTS - 1)).view(np.int64)
        spans = self.spans.take(slots, axis=0)
        cache_misses = np.flatnonzero(self.keys.take(slots) != keys)
        _, first_indices, inverse = np.unique(
            keys[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        spans[cache_misses] = self._add_to_pool(words.passages(unique_misses, 1))[
            inverse
        ]
        to_cache = unique_misses[np.unique(slots[unique_misses], return_index=True)[1]]
        self.keys[slots[to_cache]], self.spans[slots[to_cache]] = (
            keys[to_cache],
            spans[to_cache],
        )
        ids = np.frombuffer(self.pool, np.uint32).take(concat_ranges(*spans.T))
        return ids, lengths_to_offsets(spans[:, 1])[words.bounds]

    def _add_to_pool(self, words: list[bytes]) -> np.ndarray:
        """Append each word's token ids to the pool and return an (offset, length) pair per word.

        Words made up only of ``_PLAIN_LETTERS`` skip normalisation and pre-tokenization, which
        account for most of the tokenizer's runtime.
        """
        offsets = [len(self.pool)]
        for word in (word.decode(errors="replace") for word in words):
            if word.strip(_PLAIN_LETTERS):
                self.pool.fromlist(self._ids_of(word))
            else:
                tokens = self.model.tokenize(word.translate(self.spelling))
                self.pool.fromlist([token.id for token in tokens])
            offsets.append(len(self.pool))
        return np.column_stack((np.array(offsets)[:-1], np.diff(offsets)))

    def _ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids
