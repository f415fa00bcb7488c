"""Parse raw string fields into the nine typed sales columns.

The same rules apply to single exports, multi-retailer uploads and till lines.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tillcast.frames import filter_without_pushdown
from tillcast.functions.parsing import parse_date, parse_number
from tillcast.functions.rounding import round2
from tillcast.operators.cleaning import is_valid_sale
from tillcast.settings import (
    DEFAULT_CATEGORY,
    DEFAULT_PRICE,
    DEFAULT_STORE,
    MIN_UPLOAD_ROWS,
)
from tillcast.sources.sales_files import RECORD_ORDER, RejectedSales
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import COLUMN_BY_HEADER, REQUIRED_HEADERS, SALES_COLUMNS

MAX_SHORT_SKUS_REPORTED = 5


class IngestResult(NamedTuple):
    sales: DataFrame
    profile: DataFrame


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Map headers to standard column names, ignoring case and surrounding whitespace.

    For duplicate headers, the first is used. Adds a ``line_id`` from ``RECORD_ORDER`` if that
    column is present, otherwise from the row order.
    """
    headers = [name.strip().lower() for name in raw.columns]
    missing = [name for name in REQUIRED_HEADERS if name not in headers]
    if missing:
        raise RejectedSales("missing_columns", ", ".join(missing))
    by_position = raw.toDF(*(f"field_{position}" for position in range(len(headers))))
    line_id = monotonically_increasing_id()
    if RECORD_ORDER in raw.columns:
        line_id = col(f"field_{raw.columns.index(RECORD_ORDER)}")
    return by_position.select(
        line_id.alias("line_id"),
        *(
            col(f"field_{headers.index(header)}").cast("string").alias(column)
            for header, column in COLUMN_BY_HEADER.items()
            if header in headers
        ),
    )


def missing_column_defaults() -> dict[str, Column]:
    """Return the defaults for descriptive columns that are missing from a file entirely."""
    return {
        "store_id": lit(DEFAULT_STORE),
        "sku_name": col("sku_id"),
        "category": lit(DEFAULT_CATEGORY),
    }


def apply_defaults(df: DataFrame) -> DataFrame:
    """Add missing optional columns. Missing numeric columns are filled with null strings."""
    defaults = missing_column_defaults()
    null_string = lit(None).cast("string")
    missing = (
        column for column in COLUMN_BY_HEADER.values() if column not in df.columns
    )
    return df.withColumns(
        {column: defaults.get(column, null_string) for column in missing}
    )


def parse_dates(df: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    return df.withColumn("sale_date", parse_date(col("date_text"), extra_formats))


def coerce_numerics(df: DataFrame) -> DataFrame:
    """Parse numeric columns. Invalid units become null, prices the default, and promo flags 0."""
    promo_flag = parse_number(col("promo_text")).try_cast("int")
    return df.withColumns(
        {
            "units_sold": parse_number(col("units_text")),
            "unit_price": coalesce(parse_number(col("price_text")), lit(DEFAULT_PRICE)),
            "promo_flag": coalesce(promo_flag, lit(0)),
        }
    )


def derive_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue`` to two decimals: the supplied value, falling back to units times price."""
    supplied = parse_number(col("revenue_text"))
    computed = col("units_sold") * col("unit_price")
    return df.withColumn("revenue", round2(coalesce(supplied, computed)))


def parse_sales_columns(
    df: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Add the typed sales columns and ``problem``: 'bad_date', 'bad_units' or null."""
    parsed = derive_revenue(coerce_numerics(parse_dates(df, extra_date_formats)))
    problem = when(isnull("sale_date"), "bad_date").when(
        isnull("units_sold"), "bad_units"
    )
    return parsed.withColumn("problem", problem)


def parse_till_lines(till_lines: DataFrame) -> DataFrame:
    """Deduplicate and parse till lines. Redelivered lines are identical in every column."""
    return parse_sales_columns(
        till_lines.select("till_line_id", *COLUMN_BY_HEADER.values()).distinct()
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    return filter_without_pushdown(parsed, is_valid_sale())


def select_sales_columns(
    parsed: DataFrame, id_columns: Sequence[str] = ()
) -> DataFrame:
    return parsed.select(*id_columns, *SALES_COLUMNS)


def validate_values(parsed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count all rows, rows with an invalid date and rows with invalid units."""
    return parsed.groupBy(*scope).agg(
        count("*").alias("row_count"),
        count_if(isnull("sale_date")).alias("bad_dates"),
        count_if(isnull("units_sold")).alias("bad_units"),
    )


def short_history(
    sales: DataFrame, scope: Sequence[str] = (), min_rows: int = MIN_UPLOAD_ROWS
) -> DataFrame:
    """Return the SKUs with fewer than the ``min_rows`` rows required to accept a dataset."""
    by_sku = sales.filter("sku_id IS NOT NULL").groupBy(*scope, "sku_id")
    return by_sku.agg(count("*").alias("row_count")).filter(col("row_count") < min_rows)


def ingest_profile(sales: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return sales.groupBy(*scope).agg(
        count("*").alias("row_count"),
        count_distinct("sku_id").alias("skus"),
        F.min("sale_date").alias("date_min"),
        F.max("sale_date").alias("date_max"),
    )


def ingest(raw: DataFrame, extra_date_formats: Sequence[str] = ()) -> IngestResult:
    """Ingest a whole dataset, or raise ``RejectedSales`` on the first failed check.

    Accepted rows get a ``line_id`` that increases in row order within each input file.
    """
    if raw.isEmpty():
        raise RejectedSales("empty", "there are no data rows")
    parsed = parse_sales_columns(
        apply_defaults(normalize_columns(raw)), extra_date_formats
    )
    sales = materialize(select_sales_columns(parsed, ["line_id"]), "typed-sales")

    counts = validate_values(sales).first()
    for status in ("bad_dates", "bad_units"):
        if counts[status]:
            raise RejectedSales(status, f"{counts[status]} of {counts.row_count} rows")
    short_skus = short_history(sales).orderBy("sku_id").take(MAX_SHORT_SKUS_REPORTED)
    if short_skus:
        raise RejectedSales(
            "short_history", ", ".join(row.sku_id for row in short_skus)
        )
    return IngestResult(sales, ingest_profile(sales))
