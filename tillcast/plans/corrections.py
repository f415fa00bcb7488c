"""Merge corrections into stored sales without a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from tillcast.frames import join_on
from tillcast.operators.cleaning import filter_valid
from tillcast.sources.tables import CLEAN_SALES_SCHEMA, SALES_COLUMNS, SALES_KEY
from tillcast.sources.versions import KeyedTable


def corrected_sales_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the corrected sales table. Voids remain as tombstones to block older corrections."""
    schema = f"{CLEAN_SALES_SCHEMA}, correction_id bigint, issued_at timestamp_ntz, is_void boolean"
    return KeyedTable(spark, path, schema, SALES_KEY)


def load_sales(daily: DataFrame, table: KeyedTable) -> None:
    """Overwrite the table with cleaned sales."""
    correction_defaults = {
        "correction_id": lit(None).cast("bigint"),
        "issued_at": lit(None).cast("timestamp_ntz"),
        "is_void": lit(False),
    }
    table.replace(daily.withColumns(correction_defaults))


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per key: a 'void', or a 'put' with a valid sales row."""
    voids = corrections.filter("change_kind = 'void'").dropna(
        subset=["sale_date", "sku_id"]
    )
    valid = filter_valid(corrections.filter("change_kind = 'put'")).unionByName(voids)
    payload = struct(*(name for name in valid.columns if name not in SALES_KEY))
    latest = max_by(payload, struct("issued_at", "correction_id")).alias("latest")
    deduplicated = valid.groupBy(*SALES_KEY).agg(latest).select(*SALES_KEY, "latest.*")
    return deduplicated.withColumn("is_void", col("change_kind") == "void")


def merge_corrections(corrections: DataFrame, table: KeyedTable) -> None:
    """Upsert corrections that are newer than the stored row, so arrival order does not matter."""
    precedence = struct("issued_at", "correction_id")
    stored = table.read().select(*SALES_KEY, "line_id", precedence.alias("applied"))
    joined = join_on(get_latest_corrections(corrections), stored, SALES_KEY, "left")
    table.upsert(joined.filter(isnull("applied") | (col("applied") < precedence)))


def read_corrected_sales(table: KeyedTable) -> DataFrame:
    """Read the non-voided rows with their ``origin``: 'kept', 'replaced' or 'inserted'."""
    origin = (
        when(isnull("correction_id"), "kept")
        .when(isnull("line_id"), "inserted")
        .otherwise("replaced")
    )
    active_rows = table.read().filter("NOT is_void")
    return active_rows.select(
        *SALES_COLUMNS, origin.alias("origin"), "line_id", "correction_id"
    )
