"""Helpers for starting streaming jobs and reading their file sources.

Every job stores its tables and its checkpoint under one ``output`` folder. Each write is
labelled with its micro-batch ID, so replaying a batch after a restart is idempotent.
No job uses a watermark: data may arrive weeks late and must still be processed.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.streaming import StreamingQuery

from tillcast.session import task_count
from tillcast.sources.scratch import materialize, scratch_scope
from tillcast.sources.tables import SCHEMAS

BatchHandler = Callable[[DataFrame, str], None]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_ROWS_PER_FILE = 250_000

# Deduplication state grows without bound, so keep it on disk in RocksDB rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession,
    table: str,
    landing_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``landing_path`` using the schema of ``table``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(landing_path)
    )


def start(
    feed: DataFrame, handler: BatchHandler, output: str, trigger: Mapping
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its write label."""
    writer = feed.writeStream.foreachBatch(
        lambda batch, batch_id: handler(batch, f"batch-{batch_id}")
    )
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_deduplicated(
    feed: DataFrame,
    id_column: str,
    handler: BatchHandler,
    output: str,
    trigger: Mapping,
) -> StreamingQuery:
    """Like ``start``, but deduplicate on ``id_column`` however late a duplicate arrives."""

    @pandas_udf("boolean")
    def is_first_in_arrow_batch(ids: pd.Series) -> pd.Series:
        """Flag first occurrences for map-side deduplication, which streaming dropDuplicates lacks.

        Only the IDs leave the JVM. A streaming aggregate would keep entire rows in its state.
        """
        return ~ids.duplicated()

    @scratch_scope()
    def materialize_and_process(batch: DataFrame, label: str) -> None:
        """Read the batch exactly once, even on replay, since reading it updates the state store."""
        handler(materialize(batch, "micro-batch"), label)

    spark = feed.sparkSession
    prefiltered = feed.where(is_first_in_arrow_batch.asNondeterministic()(id_column))
    deduplicated = prefiltered.dropDuplicates([id_column])
    settings = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_DEFAULTS.items()
    }
    # Each partition has a state store that must be opened and committed in every batch.
    settings["spark.sql.shuffle.partitions"] = str(task_count(spark))
    with _override_spark_conf(spark, settings):
        return start(deduplicated, materialize_and_process, output, trigger)


def backfill(
    history: DataFrame,
    arrival_column: str,
    landing_path: str,
    start_job: Callable[[], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay a full table through a streaming job, split into equal arrival-time intervals.

    After each chunk is written, the job resumes from its checkpoint, catches up and stops.
    """
    min_ts, max_ts = history.agg(F.min(arrival_column), F.max(arrival_column)).first()
    if min_ts is None:
        return
    interval = (max_ts - min_ts) / num_chunks + timedelta(seconds=1)
    for i in range(num_chunks):
        start_ts, end_ts = (
            f"timestamp_ntz'{min_ts + interval * n}'" for n in (i, i + 1)
        )
        chunk = history.where(
            f"{arrival_column} >= {start_ts} AND {arrival_column} < {end_ts}"
        )
        chunk.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
            landing_path, mode="append"
        )
        start_job().awaitTermination()


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A stream keeps the settings it starts with."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
