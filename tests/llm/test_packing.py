import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_column,
    with_edge_cases,
)
from tillcast.llm import queries, tokenizing
from tillcast.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from tillcast.llm.tokenizing import CachedTokenizer, tokenize_pieces


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_contiguous(pieces: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_report_matches_tokenizer_and_packs_near_optimally(spark, corpus_dir, ids_of):
    expected = []
    for doc_id, text in read_column(corpus_dir, "documents", "text").items():
        ids = np.array(ids_of(text), "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append((doc_id, piece, start, len(chunk), zlib.crc32(chunk)))
    packed = queries.sequence_packing(spark, corpus_dir).collect()
    assert sorted(tuple(row[:5]) for row in packed) == sorted(expected)
    min_sequences = math.ceil(sum(row.length for row in packed) / 4096)
    assert (
        assert_contiguous([row.asDict() for row in packed], 4096) <= min_sequences + 2
    )


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        None,
        "",
        *(generate_text(n, n) for n in range(1, 60)),
        generate_text(9, 9),
    ]
    docs = with_edge_cases(documents(spark, texts), "ids", "piece", "length")
    pieces_df = tokenize_pieces(docs, queries.default_tokenizer_file(), capacity=64)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS offset"), capacity=64, group_size=40
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert assert_contiguous(collect_rows(packed_df), 64) == len(sequences)

    restored = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        sequence = sequences[row.sequence_id]
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        ids = np.frombuffer(sequence.ids, "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in enumerate(texts)}
    empty_df = tokenize_pieces(docs.limit(0), queries.default_tokenizer_file())
    assert pack_pieces(empty_df).count() == 0


def test_each_placement_minimizes_sum_of_squares():
    lengths = random.Random(3).choices(range(1, 21), k=400)
    min_sequences, gaps = math.ceil(sum(lengths) / 20), []

    def placement_cost(sequence: int, length: int) -> int:
        new_gaps = [*gaps, 20]
        new_gaps[sequence] -= length
        return sum(n * n for gap, n in Counter(new_gaps).items() if 0 < gap < 20)

    for length, sequence, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        if len(gaps) < min_sequences or not candidates:
            candidates.append(len(gaps))
        assert sequence in candidates
        assert placement_cost(sequence, length) == min(
            placement_cost(n, length) for n in candidates
        )
        gaps += [20] * int(sequence == len(gaps))
        assert offset == 20 - gaps[sequence]
        gaps[sequence] -= length


def test_cached_tokenizer_matches_reference_on_mixed_case_punctuation_and_accents(
    ids_of,
):
    fragments = [
        *"JjAsé1.,!?' \n",
        "\u030c",
        "\u0301",
        "\u0338",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    encoder = CachedTokenizer(Path(queries.default_tokenizer_file()).read_bytes())
    ids, offsets = encoder.encode(pa.array(texts))
    assert [[*chunk, 1] for chunk in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_sum_of_squares([3, 9], 8)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_cache_overflow_preserves_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenizing, "_CACHE_IDS", 900)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    )
    encoder = CachedTokenizer(tokenizer.to_str().encode())
    assert encoder.by_word == by_word
    for seed in (1, 1, 2, 3, 1):
        texts = [*EDGE_CASE_TEXTS[:8], generate_text(200, seed)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == expected
