"""Validation of sales files uploaded by retailers. A file is accepted or rejected as a whole."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from tillcast.frames import filter_without_pushdown
from tillcast.operators.cleaning import clean_sales, plan_store_ordering
from tillcast.operators.intake import (
    MAX_SHORT_SKUS_REPORTED,
    missing_column_defaults,
    parse_sales_columns,
)
from tillcast.operators.ordering import Lags, plan_ordering
from tillcast.operators.skew import find_hot_groups
from tillcast.settings import MIN_UPLOAD_ROWS
from tillcast.sources.tables import (
    COLUMN_BY_HEADER,
    OPTIONAL_HEADERS,
    REQUIRED_HEADERS,
    SALES_COLUMNS,
    SALES_KEY,
)
from tillcast.sources.uploads import file_cells, split_csv_records

UPLOAD_ORDER = ("uploaded_at", "upload_id")
_FILE_COLUMNS = ("upload_id", "retailer_id", "uploaded_at", "file_name")


def parse_upload_rows(uploads: DataFrame) -> DataFrame:
    """Parse the data rows of every readable file into string columns, matched by header name."""
    rows = file_cells(uploads).filter("row_no IS NOT NULL")
    return rows.select("upload_id", "row_no", *COLUMN_BY_HEADER.values())


def unreadable_uploads(uploads: DataFrame) -> DataFrame:
    """Return the files that ``parse_upload_rows`` skips because they cannot be read as CSV."""
    return filter_without_pushdown(split_csv_records(uploads), isnull("header")).select(
        *_FILE_COLUMNS
    )


def header_report(uploads: DataFrame) -> DataFrame:
    """Report the missing required, defaulted and dropped columns of each readable file."""
    return filter_without_pushdown(
        split_csv_records(uploads), isnotnull("header")
    ).select(
        "upload_id",
        col("header").alias("header_names"),
        _missing_columns(REQUIRED_HEADERS).alias("missing_required"),
        _missing_columns(OPTIONAL_HEADERS).alias("defaulted"),
        sort_array(array_except("header", lit(list(COLUMN_BY_HEADER)))).alias(
            "dropped"
        ),
        size("records").cast("long").alias("row_count"),
    )


def find_bad_records(uploads: DataFrame) -> DataFrame:
    """Return records whose invalid date or units get a file rejected, with their raw values."""
    parsed = parse_sales_columns(file_cells(uploads).filter("row_no IS NOT NULL"))
    is_bad = isnotnull("problem") & (size(_missing_columns(REQUIRED_HEADERS)) == 0)
    return filter_without_pushdown(parsed, is_bad).selectExpr(
        "upload_id",
        "row_no",
        "retailer_id",
        "sku_id",
        "date_text",
        "units_text",
        "sale_date IS NULL AS bad_date",
        "units_sold IS NULL AS bad_units",
    )


def parse_typed_records(uploads: DataFrame) -> DataFrame:
    """Parse all records into the canonical schema, with the metadata needed to validate them.

    ``missing`` lists the absent required columns and is null for an unreadable file.
    """
    cells = file_cells(uploads)
    defaulted = {
        name: when(array_contains("header", name), col(name)).otherwise(default)
        for name, default in missing_column_defaults().items()
    }
    missing = (when(~array_contains("header", name), name) for name in REQUIRED_HEADERS)
    return parse_sales_columns(cells.withColumns(defaulted)).select(
        *_FILE_COLUMNS,
        when(isnotnull("header"), concat_ws(", ", *missing)).alias("missing"),
        "row_no",
        *SALES_COLUMNS,
    )


def upload_verdicts(records: DataFrame) -> DataFrame:
    """Validate the output of ``parse_typed_records``.

    Returns one row per upload with its status and, if accepted, its profile.
    """
    file_columns = (*_FILE_COLUMNS, "missing")
    per_sku = records.groupBy(*file_columns, "sku_id").agg(
        count("row_no").alias("row_count"),
        count("sale_date").alias("dated"),
        count("units_sold").alias("counted"),
        F.min("sale_date").alias("date_min"),
        F.max("sale_date").alias("date_max"),
    )
    short_sku = when(col("row_count") < MIN_UPLOAD_ROWS, col("sku_id"))
    upload_window = Window.partitionBy("upload_id").orderBy(short_sku.asc_nulls_last())
    reported_sku = when(
        row_number().over(upload_window) <= MAX_SHORT_SKUS_REPORTED, short_sku
    )
    per_file = (
        per_sku.withColumn("named", reported_sku)
        .groupBy(*file_columns)
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", "dated", "counted")),
            count("sku_id").alias("skus"),
            F.min("date_min").alias("date_min"),
            F.max("date_max").alias("date_max"),
            sort_array(collect_list("named")).alias("short_skus"),
        )
    )

    is_csv = coalesce(col("file_name").rlike(r"(?i)\.csv\z"), lit(False))
    status = (
        when(isnull("retailer_id"), "no_retailer")
        .when(~is_csv, "not_csv")
        .when(isnull("missing"), "unreadable")
        .when(col("row_count") == 0, "empty")
        .when(col("missing") != "", "missing_columns")
        .when(col("dated") < col("row_count"), "bad_dates")
        .when(col("counted") < col("row_count"), "bad_units")
        .when(size("short_skus") > 0, "short_history")
        .otherwise("accepted")
    )
    detail = when(col("status") == "missing_columns", col("missing")).when(
        col("status") == "short_history", array_join("short_skus", ", ")
    )
    saved_as = concat(
        date_format("uploaded_at", "yyyyMMdd_HHmmss_"),
        substring_index("file_name", "/", -1),
    )
    profile_columns = (
        when(col("status") == "accepted", col(name)).alias(name)
        for name in ("row_count", "skus", "date_min", "date_max", "saved_as")
    )
    return per_file.withColumns({"status": status, "saved_as": saved_as}).select(
        "upload_id",
        "retailer_id",
        "uploaded_at",
        "status",
        detail.alias("detail"),
        *profile_columns,
    )


def summarize_retailer_uploads(validation_results: DataFrame) -> DataFrame:
    """Return each retailer's upload counts and its earliest and latest accepted upload."""
    accepted = when(col("status") == "accepted", struct(*UPLOAD_ORDER))
    return validation_results.groupBy("retailer_id").agg(
        count("*").alias("uploads"),
        count(accepted).alias("accepted"),
        F.min(accepted)["upload_id"].alias("earliest_upload_id"),
        F.max(accepted)["upload_id"].alias("latest_upload_id"),
    )


def upload_changes(records: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Count the keys that each accepted upload added, removed, restated and left unchanged.

    Every key is emitted twice, as new for its own upload and as old for the next one, so a
    single aggregation can compare the two. Both inputs are read several times.
    """
    accepted = validation_results.filter("status = 'accepted'").select(
        "retailer_id", *UPLOAD_ORDER
    )
    lags = Lags("upload_id", 1)
    upload_pairs = (
        plan_ordering(accepted, ["retailer_id"], UPLOAD_ORDER)
        .scan(accepted, lags=lags)
        .select(
            "upload_id", "retailer_id", col(lags.names[0]).alias("previous_upload_id")
        )
    )
    diff_sides = upload_pairs.selectExpr(
        "upload_id AS compared_in",
        "stack(2, upload_id, true, previous_upload_id, false) AS (upload_id, is_new)",
    )
    cleaned = clean_sales(
        records, plan_store_ordering(records, ["upload_id"]), order_by="row_no"
    )
    tagged = find_hot_groups(records, ["upload_id"]).join(
        cleaned, diff_sides, spread_by=["row_no"]
    )
    diff = tagged.groupBy(col("compared_in").alias("upload_id"), *SALES_KEY).agg(
        expr("max(units_sold) FILTER (WHERE is_new) AS new"),
        expr("max(units_sold) FILTER (WHERE NOT is_new) AS old"),
    )
    change_conditions = {
        "added": "old IS NULL",
        "removed": "new IS NULL",
        "restated": "new != old",
        "unchanged": "new = old",
    }
    counts = diff.groupBy("upload_id").agg(
        *(count_if(expr(sql)).alias(name) for name, sql in change_conditions.items())
    )
    return upload_pairs.join(counts, "upload_id", "left").fillna(
        0, subset=list(change_conditions)
    )


def _missing_columns(names: Sequence[str]) -> Column:
    return array_except(lit(sorted(names)), "header")
