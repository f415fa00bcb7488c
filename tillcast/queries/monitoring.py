"""Queries that compare issued forecast runs with actual sales and with each other."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import monitoring
from tillcast.queries.inputs import daily_sales, issued_forecasts


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecast's realized error with its holdout error."""
    return monitoring.forecast_vs_actual(*_load_forecasts_and_sales(spark, data_dir))


def error_by_step_and_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast error by horizon step and promotion status."""
    return monitoring.error_by_step_and_promo(
        *_load_forecasts_and_sales(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's forecasts for overlapping dates between consecutive runs."""
    return monitoring.forecast_revisions(issued_forecasts(spark, data_dir))


def safety_buffer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the forecast plus an MAE safety buffer would have covered demand."""
    return monitoring.safety_buffer_coverage(
        *_load_forecasts_and_sales(spark, data_dir)
    )


def revenue_at_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each forecast at the latest selling price before its run date."""
    return monitoring.revenue_at_latest_price(
        *_load_forecasts_and_sales(spark, data_dir)
    )


def allocate_forecast_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each SKU's forecast to stores in proportion to their recent sales."""
    return monitoring.allocate_to_stores(*_load_forecasts_and_sales(spark, data_dir))


def _load_forecasts_and_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return issued_forecasts(spark, data_dir), daily_sales(spark, data_dir)
