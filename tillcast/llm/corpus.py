"""Spark helpers shared by the corpus operators: loading, text mapping, sampling and joins."""

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.frames import broadcast_if_small, estimate_table_bytes
from tillcast.llm.arrays import lengths_to_offsets, find_runs
from tillcast.operators.skew import join_lookup
from tillcast.session import task_count
from tillcast.sources.scratch import materialize, outside_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

CHUNK_BYTES = 2 << 20
_SAMPLE_DOCUMENTS = 4_000
_SAMPLE_FRACTION = 0.001
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 5_500_000


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_documents(
    docs: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null ``doc_id``, with its ``text`` and ``passthrough_cols``.

    The duplicate check reads only the IDs. If they are unique, no text is shuffled.
    """
    extra_cols = [name for name in passthrough_cols if name not in ("doc_id", "text")]
    df = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )
    df = df.where(col("doc_id").isNotNull())
    max_rows_per_id = df.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    if (max_rows_per_id or 0) <= 1:
        return df
    max_row = F.max(struct("text", *extra_cols)).alias("row")
    return df.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")


def resolve_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are ignored; conflicts resolve to 1."""
    typed_labels = labels.select(col("doc_id").cast("long"), col("label").cast("int"))
    valid_labels = typed_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few MB for the rest of the session, unless a limit is already set.

    Spark's default is 64 MB, and a task holds several off-heap copies of each batch.
    """
    if spark.conf.get(_ARROW_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_LIMIT_CONF, str(_ARROW_BATCH_BYTES))


def release_free_memory() -> None:
    """Return unused memory to the OS, as reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into evenly sized chunks of at most ``chunk_bytes`` plus one text."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )
        num_chunks = math.ceil(offsets[-1] / chunk_bytes)
        for start, length in zip(
            *find_runs(offsets[:-1] * num_chunks // max(offsets[-1], 1))
        ):
            yield batch.slice(start, length)
    release_free_memory()


def map_texts(
    texts: DataFrame,
    chunk_fn: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` plus the ``schema`` columns ``chunk_fn`` computes per chunk."""
    output_schema = StructType(
        [
            *(texts.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(schema),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_chunks(batches):
        for chunk in iter_text_chunks(batches):
            columns = [*(chunk[name] for name in passthrough_cols), *chunk_fn(chunk)]
            yield pa.record_batch(columns, schema=arrow_schema)

    return texts.mapInArrow(map_chunks, output_schema)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a scratch table on shared storage, with upstream shuffle file cleanup enabled."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store_result(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``store``, but the table outlives the operator's scratch scope."""
    with outside_scope():
        return store(df, purpose)


def sample_by_id(df: DataFrame, fraction: float) -> DataFrame:
    """Deterministically sample about ``fraction`` of the rows by hashing ``doc_id``."""
    hash_bucket = pmod(xxhash64("doc_id", lit("sample")), lit(1 << 52))
    return df.where(hash_bucket < fraction * (1 << 52))


class CorpusSample(NamedTuple):
    """A corpus sample used to plan partitioning. It never affects which rows are processed."""

    sample: DataFrame
    corpus_bytes: int

    def frequent_keys(
        self, key_fn: Callable[[pa.Array], np.ndarray], min_count: int, limit: int
    ) -> np.ndarray:
        """Return up to ``limit`` of the sample's most frequent 64-bit keys, by descending count."""

        def count_keys(batches):
            for chunk in iter_text_chunks(batches):
                keys, counts = np.unique(key_fn(chunk["text"]), return_counts=True)
                yield pa.record_batch({"key": keys.view(np.int64), "n": counts})

        partial_counts = self.sample.mapInArrow(count_keys, "key long, n long")
        totals = (
            partial_counts.groupBy("key")
            .agg(F.sum("n").alias("n"))
            .where(col("n") >= min_count)
        )
        top_keys = totals.orderBy(desc("n"), "key").limit(limit).select("key").toArrow()
        return top_keys["key"].to_numpy().astype(np.uint64)


def survey(texts: DataFrame) -> CorpusSample:
    """Materialize a 0.1% sample (or a few thousand texts, if larger) and estimate corpus size."""
    fraction = min(
        1.0, max(_SAMPLE_FRACTION, _SAMPLE_DOCUMENTS / max(texts.count(), 1))
    )
    sampled_texts = sample_by_id(texts.select("doc_id", "text"), fraction)
    sample = store(
        sampled_texts.repartition(task_count(texts.sparkSession), "doc_id"), "survey"
    )
    sampled_bytes = sample.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 1)
    ).first()[0]
    return CorpusSample(sample, math.ceil((sampled_bytes or 0) / fraction))


def join_by_document(
    df: DataFrame, materialized: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``doc_id``, broadcasting ``materialized`` if small to avoid shuffling wide rows."""
    return df.join(
        broadcast_if_small(materialized, estimate_table_bytes(materialized)),
        "doc_id",
        how,
    )


def join_by_key(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Materialize and join a lookup table with one row per key, avoiding skew from hot keys."""
    return join_lookup(df, store(lookup, f"by-{key}"), [key], ["doc_id"], how)
