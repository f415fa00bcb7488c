"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.files import hadoop_path, read_table, write_table

_tables_in_scope: ContextVar[list | None] = ContextVar("scratch_tables", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the folder that ``spark.checkpoint.dir`` names."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/tillcast/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, to avoid recomputing it on reuse.

    The table truncates the lineage, survives executor loss, and gives the optimizer accurate
    size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, prefix)
    write_table(df, folder)
    if (tables := _tables_in_scope.get()) is not None:
        tables.append((spark, folder))
    return read_table(spark, folder, df.schema)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created in this scope.

    Use as a context manager or decorator around a job that persists its results elsewhere.
    """
    tables = []
    token = _tables_in_scope.set(tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for spark, folder in tables:
            file_system, table_path = hadoop_path(spark, folder)
            file_system.delete(table_path, True)


@contextmanager
def outside_scope() -> Iterator[None]:
    """Exempt tables created in this block, such as job results, from ``scratch_scope`` cleanup."""
    token = _tables_in_scope.set(None)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_process_temp_folder()


@cache
def _get_process_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillcast-")
