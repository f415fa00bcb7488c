"""Queries that prepare sales time series for modeling."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import series
from tillcast.queries.inputs import (
    daily_sales,
    pooled_training_set,
    published,
    load_raw_sales,
    sku_windows,
)


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which SKUs meet the minimum row counts for ingestion, training and forecasting."""
    return series.series_eligibility(load_raw_sales(spark, data_dir))


def series_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's earliest name, category and price, its date range and its mean demand."""
    return series.series_attributes(daily_sales(spark, data_dir))


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a scaler per SKU, which lets products of any volume share a model."""
    return published(series.fit_scalers(daily_sales(spark, data_dir)), "scalers")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize units sold with per-SKU scalers, for SKUs with enough rows to train on."""
    daily_df, ordering = series.prepare_series(load_raw_sales(spark, data_dir))
    standardized = series.standardize(
        daily_df, series.fit_scalers(daily_df), ordering.hot_groups
    )
    return standardized.select("line_id", "sku_id", "sale_date", "units_sold", "z")


def history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's last 60 observations, or all of them if it has fewer."""
    return series.history_tail(daily_sales(spark, data_dir))


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding windows of 14 scaled values per SKU, with the next value as the target."""
    return sku_windows(spark, data_dir).select(
        "line_id", "sku_id", "pos", "sale_date", "x", "y"
    )


def split_windows_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all windows globally and flag the first 80% for training."""
    split = pooled_training_set(spark, data_dir).split
    return split.select("line_id", "sku_id", "pos", "pooled_pos", "is_train")


def split_windows_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a temporal train/test split of each SKU's windows and return the split boundaries."""
    split = series.split_windows_temporal(sku_windows(spark, data_dir))
    windows_df = split.select(
        "line_id", "sku_id", "pos", "sale_date", "x", "y", "is_train"
    )
    return series.split_boundaries(published(windows_df, "split-windows"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each SKU's last 14 rows as holdout and standardize with a scaler fit on the rest."""
    daily_df, ordering = series.prepare_series(load_raw_sales(spark, data_dir))
    split = series.holdout_split(daily_df, ordering)
    standardized = series.standardize_without_holdout(split, ordering)
    return standardized.select(
        "line_id", "sku_id", "pos", "units_sold", "is_holdout", "z"
    )
