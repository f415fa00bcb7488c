"""Read and write tables as directories of Parquet, CSV or JSON files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    # By default this is the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

_WRITE_OPTIONS = {
    "parquet": {},
    # Multiline CSV files are not splittable, so keep them small.
    "csv": {**_CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": 1_000_000},
    "json": {"ignoreNullFields": False},
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_READ_OPTIONS, "lineSep": "\n", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


def write_table(
    rows: DataFrame, path: str, file_format: str = "parquet", **options
) -> None:
    """Write to a new directory, failing if it exists. See ``versions`` for replacing a table."""
    rows.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format], **options
    ).save(path)


def read_table(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read with an explicit schema, failing on malformed records or mismatched CSV headers."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
    )
    return reader.load(path if isinstance(path, str) else list(path))


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path
