"""Recursively read every file in a directory, regardless of name or size.

Spark's built-in readers skip empty files and names that begin with an underscore or a dot.
That suits tables, but not user upload directories. Tasks therefore list and read the files
through Arrow's file systems, which support shared mounts, HDFS and common object stores.
"""

import posixpath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillcast.session import task_count
from tillcast.sources.files import hadoop_path
from tillcast.sources.scratch import materialize

_ENTRIES_SCHEMA = "path string, is_folder boolean, modified_at timestamp_ntz"


def read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's relative ``path``, ``modified_at`` in UTC, and ``content``.

    The file listing is materialized at call time. Subdirectories are listed in parallel tasks.
    """
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        raise FileNotFoundError(f"There is no folder {folder}.")
    jvm_uri = file_system.makeQualified(jvm_path).toUri()
    scheme = jvm_uri.getScheme().replace("s3a", "s3")
    root_uri = f"{scheme}://{jvm_uri.getAuthority() or ''}{quote(jvm_uri.getPath())}"

    def make_lister(recursive: bool):
        def list_entries(batches):
            arrow_fs, root = fs.FileSystem.from_uri(root_uri)
            for batch in batches:
                yield batch.filter(
                    [not is_folder for is_folder in batch["is_folder"].to_pylist()]
                )
                for path in batch.filter(batch["is_folder"])["path"].to_pylist():
                    selector = fs.FileSelector(
                        posixpath.join(root, path), recursive=recursive
                    )
                    file_infos = arrow_fs.get_file_info(selector)
                    paths = [
                        posixpath.relpath(entry.path, root) for entry in file_infos
                    ]
                    folder_flags = [
                        entry.type == fs.FileType.Directory for entry in file_infos
                    ]
                    mtimes_us = [(entry.mtime_ns or 0) // 1_000 for entry in file_infos]
                    yield pa.record_batch(
                        [paths, folder_flags, mtimes_us], schema=batch.schema
                    )

        return list_entries

    def read_contents(batches):
        arrow_fs, root = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                with arrow_fs.open_input_file(posixpath.join(root, path)) as file:
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([file.read()])
                    )

    num_tasks = task_count(spark)
    root = spark.sql(
        "SELECT '' AS path, true AS is_folder, NULL::timestamp_ntz AS modified_at"
    )
    top_level = root.mapInArrow(
        make_lister(recursive=False), _ENTRIES_SCHEMA
    ).repartition(num_tasks, "path")
    entries = top_level.mapInArrow(make_lister(recursive=True), _ENTRIES_SCHEMA)
    files = materialize(entries.filter("NOT is_folder").drop("is_folder"), "file-list")
    schema = "path string, modified_at timestamp_ntz, content binary"
    return files.repartition(num_tasks, "path").mapInArrow(read_contents, schema)
