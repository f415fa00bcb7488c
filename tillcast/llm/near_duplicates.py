"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Documents with a matching sketch entry share a bucket, and are linked if alignment confirms their
similarity. The clusters are identical to those from aligning all pairs in every bucket, without
capping bucket sizes or materialising the pairs:

1. Deduplicate documents with identical words so that they share one sketch.
2. Align each document with a pivot, a central member of its buckets. This links most duplicates
   in linear time. Buckets reduced to a single connected component need no further work.
3. Prune documents that share too few shingles with other components. This eliminates buckets
   whose members only have boilerplate in common.
4. Compare the remaining members of each bucket in bounded-size tiles, across components only.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.arrays import to_binary_array, lengths_to_offsets
from tillcast.llm.components import EDGE_SCHEMA, connected_components
from tillcast.llm.corpus import (
    deduplicate_documents,
    join_by_document,
    join_by_key,
    map_texts,
    store,
    store_result,
)
from tillcast.llm.shingles import (
    OrderMinHash,
    max_allowed_edits,
    are_similar,
    hash_shingles,
    hash_shingles_per_text,
    word_codes,
)
from tillcast.llm.words import split_normalized_words
from tillcast.operators.skew import find_hot_groups
from tillcast.sources.scratch import scratch_scope


@scratch_scope()
def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    sketch_entries: int = 24,
    picks: int = 3,
    tile_words: int = 100_000,
) -> DataFrame:
    """Return each document's ``class_id`` (its cluster's smallest id) and ``is_duplicate`` flag.

    Similarity is ``1 - edit_distance / max_length`` over two shingle sequences, ignoring case and
    punctuation. ``threshold`` is inclusive; the default sketch misses about 1 in 5,000 pairs that
    are exactly at the threshold. Texts shorter than one shingle match only if their words are
    identical. Texts with no words match only identical text, with null treated as empty.
    ``tile_words`` bounds memory use per task and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = deduplicate_documents(docs)
    sketcher = OrderMinHash(sketch_entries, picks)
    sketches = store(_compute_sketches(texts, sketcher, shingle_words), "sketches")
    min_doc_id = F.min("doc_id").alias("doc_id")
    canonical = store(sketches.groupBy("digest").agg(min_doc_id), "originals")
    members = store(
        _find_candidate_buckets(join_by_document(sketches, canonical, "left_semi")),
        "members",
    )
    candidates = store(members.select("doc_id").distinct(), "candidates")
    codes = store(
        _encode_words(join_by_document(texts, candidates, "left_semi")), "word-codes"
    )

    clusters = connected_components(
        _align_with_pivots(members, codes, shingle_words, threshold)
    )
    component = coalesce("component", "doc_id").alias("component")
    members = members.join(clusters, "doc_id", "left").select(
        "doc_id", "bucket", component
    )
    members = _filter_cross_component_buckets(members)
    members = _filter_cross_component_buckets(
        _filter_by_shingle_overlap(members, codes, shingle_words, threshold)
    )
    tiles = (
        _tiles(members, tile_words)
        .join(codes, "doc_id")
        .groupBy("bucket", "row", "column")
    )
    edges = tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, shingle_words, threshold), EDGE_SCHEMA
    )

    linked = canonical.join(
        connected_components(clusters.unionByName(edges)), "doc_id", "left"
    )
    classes = linked.select("digest", coalesce("component", "doc_id").alias("class_id"))
    doc_classes = join_by_key(sketches.select("doc_id", "digest"), classes, "digest")
    is_duplicate = (col("doc_id") != col("class_id")).alias("is_duplicate")
    return store_result(
        doc_classes.select("doc_id", "class_id", is_duplicate), "near-duplicates"
    )


def _compute_sketches(
    texts: DataFrame, sketcher: OrderMinHash, width: int
) -> DataFrame:
    """Compute each document's ``sketch`` and a ``digest`` shared by texts with identical words."""

    def sketch_chunk(chunk: pa.RecordBatch) -> list:
        shingles = hash_shingles_per_text(split_normalized_words(chunk["text"]), width)
        raw = chunk["text"].cast(pa.binary()).fill_null(b"")
        contents = (
            hashes if len(hashes) else text.as_py()
            for hashes, text in zip(shingles, raw)
        )
        digests = [
            hashlib.blake2b(content, digest_size=16).digest() for content in contents
        ]
        return [digests, [sketcher.sketch(hashes) for hashes in shingles]]

    return map_texts(texts, sketch_chunk, "digest binary, sketch array<long>")


def _encode_words(texts: DataFrame) -> DataFrame:
    def encode_chunk(chunk: pa.RecordBatch) -> list:
        words = split_normalized_words(chunk["text"])
        return [to_binary_array(word_codes(words), words.bounds)]

    return map_texts(texts, encode_chunk, "codes binary")


def _decode_shingles(codes: pa.Scalar, width: int) -> np.ndarray:
    return hash_shingles(np.frombuffer(codes.as_py(), np.uint32), width)


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets. ``centrality`` sums a member's bucket sizes."""
    entries = sketches.select("doc_id", explode("sketch").alias("bucket"))
    entries = store(entries, "sketch-entries")
    shared = join_by_key(
        entries, entries.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    doc_buckets = shared.groupBy("doc_id").agg(
        F.sum("count").alias("centrality"), collect_list("bucket").alias("buckets")
    )
    return doc_buckets.select(
        "doc_id", "centrality", explode("buckets").alias("bucket")
    )


def _align_with_pivots(
    members: DataFrame, codes: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Align each document with its pivot, the member most often most central in its buckets."""
    most_central = F.max(struct("centrality", "doc_id")).alias("best")
    with_centres = join_by_key(
        members, members.groupBy("bucket").agg(most_central), "bucket"
    )
    votes = (
        with_centres.filter("doc_id != best.doc_id").groupBy("doc_id", "best").count()
    )
    top_pivot = max_by("best.doc_id", struct("count", "best")).alias("pivot")
    pairs = store(
        votes.groupBy("doc_id").agg(top_pivot).join(codes, "doc_id"), "pivot-pairs"
    )
    decode = partial(_decode_shingles, width=width)

    def align_pairs(batches):
        for batch in batches:
            decoded = zip(
                map(decode, batch["codes"]), map(decode, batch["pivot_codes"])
            )
            is_similar = pa.array(
                [are_similar(*pair, threshold) for pair in decoded], pa.bool_()
            )
            edges = batch.select(["doc_id", "pivot"]).filter(is_similar)
            yield edges.rename_columns(["doc_id", "component"])

    hot_pivots = find_hot_groups(pairs, ["pivot"])
    pivots = codes.toDF("pivot", "pivot_codes")
    return hot_pivots.join(pairs, pivots, spread_by=["doc_id"]).mapInArrow(
        align_pairs, EDGE_SCHEMA
    )


def _filter_cross_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span more than one connected component."""
    members = store(members, "members")
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = (
        members.groupBy("bucket").agg(is_mixed).filter("is_mixed").select("bucket")
    )
    return store(
        join_by_key(members, mixed_buckets, "bucket", "left_semi"), "open-members"
    )


def _filter_by_shingle_overlap(
    members: DataFrame, codes: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Keep members that share enough shingles with other components, and add their ``size``."""

    def append_shingles(batches):
        for batch in batches:
            shingles = [
                _decode_shingles(doc_codes, width) for doc_codes in batch["codes"]
            ]
            lists = pa.array(
                [hashes.view(np.int64) for hashes in shingles], pa.list_(pa.int64())
            )
            yield batch.select(["doc_id", "component"]).append_column("shingles", lists)

    candidates = members.select("doc_id", "component").distinct().join(codes, "doc_id")
    shingled = store(
        candidates.mapInArrow(append_shingles, f"{EDGE_SCHEMA}, shingles array<long>"),
        "shingles",
    )
    exploded = shingled.select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_contested")
    shared = (
        exploded.groupBy("shingle")
        .agg(is_shared)
        .filter("is_contested")
        .select("shingle")
    )
    overlap = (
        join_by_key(exploded, shared, "shingle", "left_semi").groupBy("doc_id").count()
    )
    counts = shingled.select("doc_id", size("shingles").alias("size")).join(
        overlap, "doc_id"
    )
    eligible = counts.filter(col("count") >= threshold * col("size") - 1e-6)
    return members.join(eligible.select("doc_id", "size"), "doc_id")


def _tiles(members: DataFrame, tile_words: int) -> DataFrame:
    """Hash-partition each bucket and replicate each ``block`` to its (``row``, ``column``) tiles.

    The bucket's largest component is assigned the last blocks, which need not be compared with
    each other. Buckets with identical members are deduplicated.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("size"), bit_xor(xxhash64("doc_id")).alias("roster")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(struct("size", "component")).alias("largest"),
        F.sum("size").alias("words"),
        bit_xor("roster").alias("roster"),
    )
    deduped = buckets.groupBy("roster", "words", "largest").agg(
        F.min("bucket").alias("bucket")
    )

    n_other = ceil((col("words") - col("largest.size")) / tile_words)
    n_largest = ceil(col("largest.size") / tile_words)
    doc_hash = xxhash64("doc_id")
    in_largest = col("component") == col("largest.component")
    blocks = join_by_key(members, deduped, "bucket").select(
        "doc_id",
        "component",
        "bucket",
        when(in_largest, n_other + pmod(doc_hash, n_largest))
        .otherwise(pmod(doc_hash, n_other))
        .alias("block"),
        explode(
            sequence(lit(0), n_other + when(in_largest, 0).otherwise(n_largest) - 1)
        ),
    )
    tile_coords = {"row": least("block", "col"), "column": greatest("block", "col")}
    return blocks.withColumns(tile_coords).drop("col")


def _find_tile_edges(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return edges for similar pairs across the tile's two blocks, skipping redundant edges."""
    shingles = [_decode_shingles(codes, width) for codes in tile["codes"]]
    sizes = np.array([len(hashes) for hashes in shingles])
    offsets = lengths_to_offsets(sizes)
    _, shingle_ids = np.unique(np.concatenate(shingles), return_inverse=True)
    component, block = (tile[name].to_numpy().copy() for name in ("component", "block"))
    is_pending = block == tile["column"][0].as_py()

    edges = []
    for left in np.flatnonzero(block == tile["row"][0].as_py()):
        is_pending[left] = False
        in_left = np.zeros(len(shingle_ids), bool)
        in_left[shingle_ids[offsets[left] : offsets[left + 1]]] = True
        max_sizes = np.maximum(sizes, sizes[left])
        unmatched = max_sizes - np.add.reduceat(
            in_left[shingle_ids], offsets[:-1], dtype=np.int64
        )
        candidates = np.flatnonzero(
            is_pending & (unmatched <= max_allowed_edits(max_sizes, threshold))
        )
        for right in candidates[np.argsort(unmatched[candidates])]:
            low, high = sorted(component[[left, right]])
            if low != high and are_similar(shingles[left], shingles[right], threshold):
                edges.append((high, low))
                component[component == high] = low
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "component"]
    )
