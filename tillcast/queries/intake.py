"""Ingestion queries for raw text sales data: retailer file uploads and till lines."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import intake, uploads
from tillcast.operators.skew import join_lookup
from tillcast.operators.summaries import aggregate_daily
from tillcast.plans import reports, retailers
from tillcast.plans.retailers import RETAILER_KEY, RetailerStore
from tillcast.queries.inputs import published
from tillcast.sources.scratch import materialize, scratch_folder
from tillcast.sources.tables import SALES_COLUMNS, load_table
from tillcast.sources.uploads import load_uploads


def read_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable uploads into records of string fields, regardless of file layout.

    Unreadable files are quarantined in a separate table.
    """
    files = load_uploads(spark, data_dir)
    published(uploads.unreadable_uploads(files), "unreadable-uploads")
    return uploads.parse_upload_rows(files)


def upload_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, defaulted and dropped columns of each readable upload."""
    return uploads.header_report(load_uploads(spark, data_dir))


def upload_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with invalid dates or units so that senders can fix them."""
    return published(
        uploads.find_bad_records(load_uploads(spark, data_dir)), "upload-quarantine"
    )


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all uploads, archive accepted ones and return each upload's verdict and profile."""
    return (
        _ingest_into_store(spark, data_dir)
        .verdicts.read()
        .select(
            "upload_id",
            "retailer_id",
            "status",
            "detail",
            "row_count",
            "skus",
            "date_min",
            "date_max",
            "saved_as",
        )
    )


def replace_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads and return each retailer's sales from its latest accepted upload."""
    return _ingest_into_store(spark, data_dir).current.read()


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each accepted upload's inserts, deletes and updates against the one it replaced."""
    records = materialize(
        uploads.parse_typed_records(load_uploads(spark, data_dir)), "upload-records"
    )
    verdicts = materialize(uploads.upload_verdicts(records), "upload-verdicts")
    return uploads.upload_changes(records, verdicts)


def upload_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and publish a forecast per retailer, then return an overview."""
    store = RetailerStore(spark, scratch_folder(spark, "retailers"))
    retailers.upload_to_forecast(load_uploads(spark, data_dir), store)
    return retailers.retailer_overview(store)


def upload_to_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each retailer's planning board and restock advice from its new forecast."""
    store = RetailerStore(spark, scratch_folder(spark, "retailers"))
    published_reports = reports.upload_to_planning(load_uploads(spark, data_dir), store)
    advice = published_reports.answers.filter("intent = 'restock'").drop("category")
    advice = advice.join(store.published.read(), list(RETAILER_KEY))
    return join_lookup(
        published_reports.board, advice, RETAILER_KEY, ["sku_id"]
    ).selectExpr(
        "retailer_id",
        "sku_id",
        "upload_id",
        "place",
        "sku_name",
        "category",
        "unit_price",
        "history.units AS history_units",
        "points[0].sale_date AS first_forecast_date",
        "points.units AS forecast_units",
        "total_units",
        "forecast_revenue",
        "mae",
        "trend",
        "sku_ids AS restock_sku_ids",
        "figure AS overall_mae",
        "answer AS restock_answer",
    )


def restore_baseline_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads, restore each retailer's baseline and return the rebuilt SKU summary."""
    store = _ingest_into_store(spark, data_dir)
    retailers.restore_baseline(store)
    return store.sku_summary.read()


def type_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse till lines into typed sales rows, each with its validation error, if any."""
    return _load_till_lines(spark, data_dir).select(
        "till_line_id", *SALES_COLUMNS, "problem"
    )


def aggregate_till_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid till lines into the daily sales table."""
    daily = aggregate_daily(
        intake.filter_valid_lines(_load_till_lines(spark, data_dir))
    )
    return published(daily, "daily-sales")


def validate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count till lines, invalid dates and invalid units per store."""
    return intake.validate_values(_load_till_lines(spark, data_dir), scope=["store_id"])


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store's till lines: row count, distinct SKUs and date range."""
    return intake.ingest_profile(_load_till_lines(spark, data_dir), scope=["store_id"])


def short_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every SKU with too few records in its upload. A verdict lists only the first five."""
    rows = uploads.parse_upload_rows(load_uploads(spark, data_dir))
    return intake.short_history(rows, scope=["upload_id"])


def _load_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.parse_till_lines(load_table(spark, data_dir, "till_lines"))


def _ingest_into_store(spark: SparkSession, data_dir: str) -> RetailerStore:
    store = RetailerStore(spark, scratch_folder(spark, "retailers"))
    retailers.receive_uploads(load_uploads(spark, data_dir), store)
    return store
