"""SparkSession setup and helpers. The library also works with any caller-provided session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffled sales rows are only a few bytes each, so the 1 MB default would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "tillcast", **settings: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **settings}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound rather than memory-bound work.

    Local mode has a fixed core count. A cluster may scale out, so use its shuffle partition count.
    """
    return (
        spark.sparkContext.defaultParallelism
        if is_local_mode(spark)
        else shuffle_partition_count(spark)
    )


def core_aligned_task_count(spark: SparkSession) -> int:
    """Round ``task_count`` down to a multiple of the core count.

    For long tasks of equal duration, this avoids idle cores in the final wave.
    """
    cores = spark.sparkContext.defaultParallelism
    return task_count(spark) // cores * cores


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs share the cluster."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
