"""Sales CSV I/O: incoming retailer exports and the typed files passed between stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode_outer,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    try_validate_utf8,
)
from pyspark.sql.types import StructType

from tillcast.frames import broadcast_if_small, estimate_table_bytes
from tillcast.sources.files import CSV_READ_OPTIONS, read_table, write_table
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import CLEAN_SALES_SCHEMA, SALES_COLUMNS, SCHEMAS
from tillcast.sources.uploads import (
    header_names,
    is_complete_record,
    split_fields,
    split_csv_records,
)
from tillcast.sources.versions import VersionStore

# Header names are lowercased, so none can collide with this column.
RECORD_ORDER = "RECORD_ORDER"


class RejectedSales(ValueError):
    """Raised when a dataset fails validation. ``status`` is the matching upload status code."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status = status
        self.detail = detail


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header as strings, preserving leading zeros in IDs like 007.

    Applies the upload parsing rules and raises ``RejectedSales`` on a violation.
    ``RECORD_ORDER`` increases within each file. Files can be split across tasks unless a field
    spans multiple lines.
    """
    records = _read_records_by_line(spark, path) or _read_records_by_file(spark, path)
    has_extra_fields = size(split_fields(col("record"))) > size("header")
    layouts = (
        records.groupBy("header")
        .agg(count_if(has_extra_fields).alias("overlong"))
        .take(2)
    )
    if not layouts:
        raise RejectedSales("unreadable", "there is no header")
    if any(layout.header is None or layout.overlong for layout in layouts):
        raise RejectedSales(
            "unreadable", "an open quote, an overlong record, or not UTF-8"
        )
    if len(layouts) > 1:
        raise RejectedSales("unreadable", "the files have different headers")

    column_names = layouts[0].header
    parsed = records.filter("record IS NOT NULL").withColumn(
        "fields", split_fields(col("record"))
    )
    field_exprs = (
        f"nullif(get(fields, {index}), '')" for index in range(len(column_names))
    )
    return parsed.selectExpr(*field_exprs, "place").toDF(*column_names, RECORD_ORDER)


def read_typed_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, the nine sales columns and an optional trailing ``received_at``."""
    raw_schema = StructType.fromDDL(SCHEMAS["retail_sales"])
    has_raw_header = (
        spark.read.options(**CSV_READ_OPTIONS).csv(path).columns == raw_schema.names
    )
    reader = spark.read.options(**CSV_READ_OPTIONS, mode="FAILFAST")
    return reader.schema(raw_schema if has_raw_header else CLEAN_SALES_SCHEMA).csv(path)


def write_sales(sales: DataFrame, path: str) -> str:
    """Publish sales as CSV files sorted by SKU and date, replacing the previous version.

    Returns the output directory. The round trip is lossless except that empty strings become null.
    """
    sorted_df = sales.select("line_id", *SALES_COLUMNS).sortWithinPartitions(
        "sku_id", "sale_date"
    )
    with VersionStore(sales.sparkSession, path).publishing() as folder:
        write_table(sorted_df, folder, "csv")
    return folder


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published by ``write_sales``, failing on a header mismatch."""
    return read_table(
        spark, VersionStore(spark, path).current_folder(), CLEAN_SALES_SCHEMA, "csv"
    )


def _read_records_by_line(spark: SparkSession, path: str) -> DataFrame | None:
    """Read one ``record`` per line, with its sort key (``place``) and its file's ``header``.

    Returns None if any line is an incomplete record or invalid UTF-8.
    A header-only file still yields one row, with a null record.
    """
    record = regexp_replace(try_validate_utf8("value"), r"\r\z", "").alias("record")
    record_order = monotonically_increasing_id().alias("place")
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", record_order, record
    )
    lines = materialize(lines.filter("NOT record <=> ''"), "export-lines")
    if not lines.filter(
        isnull("record") | ~is_complete_record(col("record"))
    ).isEmpty():
        return None
    header = header_names(min_by("record", "place")).alias("header")
    headers = lines.groupBy("file_path").agg(
        header, F.min("place").alias("header_place")
    )
    headers = materialize(headers, "export-headers")
    joined = lines.join(
        broadcast_if_small(headers, estimate_table_bytes(headers)), "file_path"
    )
    return joined.withColumn("record", expr("if(place > header_place, record, NULL)"))


def _read_records_by_file(spark: SparkSession, path: str) -> DataFrame:
    """Read whole files and split them into records. A null ``header`` marks an unreadable file."""
    text = try_validate_utf8("value").alias("csv_text")
    files = spark.read.text(path, wholetext=True).select(text)
    records = split_csv_records(files).select(
        "header", explode_outer("records").alias("record")
    )
    numbered = records.withColumn("place", monotonically_increasing_id())
    return materialize(numbered, "export-records")
