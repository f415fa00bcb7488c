"""Sales queries: cleaning, features, summaries and table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import demand_patterns, features, sketches, summaries
from tillcast.operators.cleaning import audit_dropped_lines
from tillcast.plans import corrections, incremental
from tillcast.plans.etl import run_etl, write_sku_summary
from tillcast.queries.inputs import daily_sales, published, load_raw_sales
from tillcast.sources.sales_files import read_sales, write_sales
from tillcast.sources.scratch import materialize, scratch_folder
from tillcast.sources.tables import load_table


def etl_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job and return its stored features."""
    return run_etl(
        load_raw_sales(spark, data_dir), scratch_folder(spark, "etl")
    ).features


def etl_sku_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per product and price, and also write them as CSV.

    CSV cannot distinguish empty strings from nulls, so the result is not read back from it.
    """
    summary = materialize(
        summaries.sku_summary(daily_sales(spark, data_dir)), "sku-totals"
    )
    write_sku_summary(summary, scratch_folder(spark, "sku-summary"))
    return summary


def etl_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an ETL run's row counts and date range as JSON, and read them back."""
    profile = summaries.etl_profile(
        load_raw_sales(spark, data_dir), daily_sales(spark, data_dir)
    )
    return published(profile, "etl-profile", "json")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line dropped during cleaning, with its rejection reason."""
    return published(
        audit_dropped_lines(load_raw_sales(spark, data_dir)), "sales-quarantine"
    )


def sales_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip cleaned sales through the CSV format used between stages."""
    path = scratch_folder(spark, "sales-handoff")
    write_sales(daily_sales(spark, data_dir), path)
    return read_sales(spark, path)


def store_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features per store and SKU."""
    return features.store_features(daily_sales(spark, data_dir)).select(
        "line_id",
        "sale_date",
        "store_id",
        "sku_id",
        "units_sold",
        *features.TRAILING_FEATURES,
        "gap_days",
    )


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily demand per SKU, with features over calendar days instead of rows."""
    return features.calendar_day_features(daily_sales(spark, data_dir))


def top_sellers_recent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by revenue, with their cumulative share and recent demand."""
    return summaries.top_sellers(daily_sales(spark, data_dir))


def weekly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly sales by category and store, with subtotals."""
    return summaries.weekly_rollup(daily_sales(spark, data_dir))


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand uplift from promotions for each SKU."""
    return demand_patterns.promo_uplift(daily_sales(spark, data_dir))


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of each store and SKU, with the demand in each period."""
    return demand_patterns.price_periods(daily_sales(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers against the previous seven observations of the same store and SKU."""
    return demand_patterns.detect_demand_spikes(daily_sales(spark, data_dir))


def merge_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned sales, merge all corrections into them, and return the result."""
    table = corrections.corrected_sales_table(
        spark, scratch_folder(spark, "corrected-sales")
    )
    corrections.load_sales(daily_sales(spark, data_dir), table)
    corrections.merge_corrections(
        load_table(spark, data_dir, "sales_corrections"), table
    )
    return corrections.read_corrected_sales(table)


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally, one batch per arrival month, and return it."""
    table = incremental.feature_table(spark, scratch_folder(spark, "features"))
    incremental.refresh_by_month(load_raw_sales(spark, data_dir), table)
    return table.read()


def approx_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SKU, store and series counts in the raw feed, per week and overall."""
    return sketches.sales_profile(load_raw_sales(spark, data_dir))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of store demand per category and weekday."""
    return sketches.demand_quantiles(daily_sales(spark, data_dir))


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: SKUs that account for at least 1% of their category's lines."""
    return sketches.find_heavy_hitter_skus(load_raw_sales(spark, data_dir))
