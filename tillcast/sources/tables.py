"""Input tables and their explicit schemas. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

SALES_TYPES = {
    "sale_date": "date",
    "store_id": "string",
    "sku_id": "string",
    "sku_name": "string",
    "category": "string",
    "unit_price": "double",
    "units_sold": "double",
    "revenue": "double",
    "promo_flag": "int",
}
SALES_COLUMNS = tuple(SALES_TYPES)
SALES_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in SALES_TYPES.items())
CLEAN_SALES_SCHEMA = f"line_id bigint, {SALES_SCHEMA}"
SALES_KEY = ("sku_id", "store_id", "sale_date")

# Maps each sales file header name to its raw string column.
COLUMN_BY_HEADER = {
    "date": "date_text",
    "store_id": "store_id",
    "sku_id": "sku_id",
    "sku_name": "sku_name",
    "category": "category",
    "unit_price": "price_text",
    "units_sold": "units_text",
    "revenue": "revenue_text",
    "promo_flag": "promo_text",
}
REQUIRED_HEADERS = ("date", "sku_id", "units_sold")
OPTIONAL_HEADERS = tuple(
    name for name in COLUMN_BY_HEADER if name not in REQUIRED_HEADERS
)

POINTS_TYPE = "array<struct<sale_date: date, units: double>>"

SCHEMAS = {
    "retail_sales": f"{CLEAN_SALES_SCHEMA}, received_at timestamp_ntz",
    "sales_uploads": (
        "upload_id bigint, retailer_id bigint, uploaded_at timestamp_ntz, "
        "file_name string, csv_text string"
    ),
    "till_lines": (
        "till_line_id bigint, date_text string, store_id string, sku_id string, sku_name string, "
        "category string, price_text string, units_text string, revenue_text string, "
        "promo_text string, received_at timestamp_ntz"
    ),
    "sales_corrections": (
        f"correction_id bigint, issued_at timestamp_ntz, change_kind string, {SALES_SCHEMA}"
    ),
    "issued_forecasts": (
        "record_id bigint, run_date date, sku_id string, sku_name string, category string, "
        f"unit_price double, points {POINTS_TYPE}, holdout_errors array<double>"
    ),
    "planner_questions": (
        "question_id bigint, asked_at timestamp_ntz, question string, tagged_intent string"
    ),
    "open_questions": (
        "question_id bigint, asked_at timestamp_ntz, question string, model_reply string, "
        "model_error string"
    ),
    "sku_lookups": "lookup_id bigint, requested_at timestamp_ntz, sku_id string",
    "model_weights": (
        "model_name string, tensor_name string, dims array<int>, weights array<double>"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table from the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
