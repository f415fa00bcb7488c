"""Parse uploaded CSV files with differing schemas into one table of string columns.

Spark's CSV reader assumes one schema for all files and silently repairs malformed quoting, so the
files are parsed with JVM regular expressions instead. A field that starts with a double quote
may contain commas, line breaks and doubled quotes; any other quote is a literal. Every
quantifier is possessive, which keeps matching linear and avoids stack overflows at any file size.
Text without quotes, the common case, is simply split on newlines and commas.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    forall,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from tillcast.session import task_count
from tillcast.sources.files import hadoop_path
from tillcast.sources.folders import read_all_files
from tillcast.sources.tables import COLUMN_BY_HEADER, load_table

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
# Matches an entire valid file once formatted with the number of delimiters in the header.
_VALID_CSV_PATTERN = (
    rf"\A(?:(?!\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,%d}}+(?:\r?\n|\z))*+\z"
)

_RECORDS_PER_CHUNK = 2_000


def load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads from ``<data_dir>/sales_uploads`` if it exists, else from the Parquet table."""
    file_system, folder = hadoop_path(spark, f"{data_dir}/sales_uploads")
    if file_system.exists(folder):
        return read_upload_folder(spark, f"{data_dir}/sales_uploads")
    return load_table(spark, data_dir, "sales_uploads")


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each file under ``<folder>/<retailer_id>/`` as a row of the uploads table.

    A file's path and modification time identify the upload, so a re-upload gets a new ID.
    Invalid UTF-8 becomes null. A file outside any retailer's directory has a null
    ``retailer_id``, and is rejected for that reason when the uploads are validated.
    """
    retailer_dir = regexp_extract("path", r"\A([0-9]+)/", 1)
    files = read_all_files(spark, folder).withColumn(
        "retailer_id", retailer_dir.try_cast("bigint")
    )
    relative_path = when(
        isnotnull("retailer_id"), regexp_replace("path", r"\A[0-9]+/", "")
    )
    return files.select(
        xxhash64("path", "modified_at").alias("upload_id"),
        "retailer_id",
        col("modified_at").alias("uploaded_at"),
        coalesce(relative_path, "path").alias("file_name"),
        try_validate_utf8(col("content").cast("string")).alias("csv_text"),
    )


def split_csv_records(uploads: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``header`` names and data ``records``, both null if unreadable.

    A file is unreadable if it has no records, an unterminated quote, or a record with more
    fields than the header. A byte-order mark (BOM) and empty lines are ignored.
    """
    text = col("csv_text")
    has_bom = text.startswith("\N{BYTE ORDER MARK}")
    has_quotes = col("has_quotes")
    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    files = (
        uploads.withColumn(
            "csv_text", when(has_bom, substr(text, lit(2))).otherwise(text)
        )
        .withColumn("has_quotes", text.contains('"'))
        .withColumn(
            "records",
            when(has_quotes, _extract_all(text, _RECORD_PATTERN)).otherwise(lines),
        )
        .withColumn("header", header_names(get("records", 0)))
    )
    field_count = size("header")
    is_readable = (
        when(isnull("header"), False)
        .when(
            has_quotes,
            regexp_like(text, format_string(_VALID_CSV_PATTERN, field_count - 1)),
        )
        .otherwise(
            forall("records", lambda line: _has_at_most_n_fields(field_count, line))
        )
    )
    files = files.withColumn("header", when(is_readable, col("header")))
    data_records = when(isnotnull("header"), F.slice("records", 2, size("records")))
    return files.withColumn("records", data_records).drop("csv_text", "has_quotes")


def file_cells(uploads: DataFrame) -> DataFrame:
    """Return one row per data record: upload metadata, ``header``, ``row_no`` and nine fields.

    A file without data records still yields one row, with a null ``row_no``. Records are
    repartitioned in chunks, so that a very large file is not parsed by a single task.
    """
    files = split_csv_records(uploads)
    metadata_cols = [name for name in files.columns if name != "records"]
    chunk_size = _RECORDS_PER_CHUNK
    chunk_starts = sequence(lit(1), greatest(size("records"), lit(1)), lit(chunk_size))
    chunked = transform(
        chunk_starts, lambda start: F.slice("records", start, chunk_size)
    )
    chunks = files.select(
        *metadata_cols, posexplode_outer(chunked).alias("chunk_no", "chunk")
    )
    chunks = chunks.repartition(
        task_count(uploads.sparkSession), "upload_id", "chunk_no"
    )

    positions = array(
        *(array_position("header", name).cast("int") for name in COLUMN_BY_HEADER)
    )
    records = chunks.withColumn("positions", positions).select(
        *metadata_cols,
        "chunk_no",
        "positions",
        posexplode_outer("chunk").alias("offset", "record"),
    )
    row_no = col("chunk_no").cast("long") * chunk_size + col("offset") + 1
    field_exprs = (
        expr(f"nullif(get(fields, positions[{index}] - 1), '') AS {column_name}")
        for index, column_name in enumerate(COLUMN_BY_HEADER.values())
    )
    with_fields = records.withColumn("fields", split_fields(col("record")))
    return with_fields.select(*metadata_cols, row_no.alias("row_no"), *field_exprs)


def is_complete_record(line: Column) -> Column:
    """Return whether a line has no unterminated quoted field."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def header_names(record: Column) -> Column:
    return transform(split_fields(record), _normalize_header)


def split_fields(record: Column) -> Column:
    terminated = concat(record, lit(","))
    parsed_fields = transform(
        _extract_all(terminated, rf"\G({_FIELD_PATTERN}),"), _unquote
    )
    return when(record.contains('"'), parsed_fields).otherwise(split(record, ","))


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 1)


def _has_at_most_n_fields(field_count: Column, line: Column) -> Column:
    return call_function("substring_index", line, lit(","), field_count) == line


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_CONTENT_PATTERN})"'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_replace(field, quoted_pattern, ""))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _normalize_header(field: Column) -> Column:
    return lower(regexp_replace(field, r"(?U)\A\s++|(?<!\s)\s++\z", ""))
