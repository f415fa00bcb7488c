"""Forecast and backtest queries that use the stored networks."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillcast.models.store import load_model, load_networks, save_model
from tillcast.operators import evaluation, forecasting
from tillcast.operators.series import (
    STORE_ORDERING,
    fit_scalers,
    history_tail,
    prepare_series,
    series_profiles,
    split_windows,
)
from tillcast.plans import refresh
from tillcast.queries.inputs import (
    daily_sales,
    load_live_network,
    published,
    load_raw_sales,
    sku_windows,
)
from tillcast.session import task_count
from tillcast.settings import MIN_FORECAST_ROWS, WEEK, WINDOW
from tillcast.sources.files import write_table
from tillcast.sources.scratch import materialize, scratch_folder
from tillcast.sources.tables import SALES_KEY, load_table


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live network's one-step-ahead prediction for every window."""
    windows = sku_windows(spark, data_dir, task_count(spark))
    scored = forecasting.score_windows(windows, load_live_network(spark, data_dir))
    return scored.select("line_id", "sku_id", "y", "y_hat", "predicted_units")


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each SKU's next 14 days, feeding every prediction back as input."""
    return forecasting.forecast(
        _load_profiles(spark, data_dir), load_live_network(spark, data_dir)
    )


def recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recursive forecast against actuals over each SKU's last 14 rows."""
    return forecasting.backtest(
        _load_profiles(spark, data_dir), load_live_network(spark, data_dir)
    )


def sku_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live network's backtest error per SKU."""
    profiles = series_profiles(
        daily_sales(spark, data_dir), also=evaluation.product_aggregates()
    )
    records = forecasting.build_forecast_records(
        profiles, load_live_network(spark, data_dir)
    )
    return evaluation.sku_metrics(records)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live network's overall error metrics to JSON and read them back."""
    daily, ordering = prepare_series(load_raw_sales(spark, data_dir))
    daily = materialize(daily.select(*SALES_KEY, "units_sold"), "clean-sales")
    network = load_live_network(spark, data_dir)
    training = split_windows(daily, ordering)
    eligible_scalers = training.scalers.filter(col("row_count") >= MIN_FORECAST_ROWS)
    profiles = eligible_scalers.join(
        history_tail(daily, rows=MIN_FORECAST_ROWS), "sku_id"
    )
    records = forecasting.build_forecast_records(profiles, network)
    summary = evaluation.model_summary(records, training, network, "live")
    return published(summary, "metrics", "json")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload all networks and scalers, then predict one step ahead for each SKU."""
    daily = daily_sales(spark, data_dir)
    folder = scratch_folder(spark, "models")
    networks = load_networks(load_table(spark, data_dir, "model_weights"))
    save_model(networks, fit_scalers(daily), folder)
    reloaded = load_model(spark, folder)
    profiles = reloaded.scalers.join(history_tail(daily, rows=WINDOW), "sku_id")
    return forecasting.predict_next_units_by_model(profiles, reloaded.networks).select(
        "model_name", "sku_id", "mean_units", "scale", "next_units", "weight_count"
    )


def store_level_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a separate 14-day forecast for each store and SKU."""
    profiles = series_profiles(daily_sales(spark, data_dir), STORE_ORDERING.keys)
    forecasts = forecasting.build_forecast_arrays(
        profiles, load_live_network(spark, data_dir)
    )
    return forecasts.select(
        *STORE_ORDERING.keys, "first_forecast_date", "units", "total_units"
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each store-level series from multiple forecast origins."""
    daily = daily_sales(spark, data_dir)
    return evaluation.rolling_origin_backtest(daily, load_live_network(spark, data_dir))


def compare_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all stored networks and two naive baselines on each SKU's holdout."""
    networks = load_networks(load_table(spark, data_dir, "model_weights"))
    return evaluation.compare_forecasters(_load_profiles(spark, data_dir), networks)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily forecast with an 80% prediction interval."""
    network = load_live_network(spark, data_dir)
    records = forecasting.build_forecast_records(
        _load_profiles(spark, data_dir), network
    )
    return evaluation.forecast_intervals(records)


def publish_forecast_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the live network's result bundle and return its nested forecasts section."""
    sales = load_raw_sales(spark, data_dir)
    network = load_live_network(spark, data_dir)
    bundle = refresh.publish_forecasts(
        sales, network, "live", scratch_folder(spark, "refresh")
    )
    return bundle.forecasts.drop("holdout_errors")


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh failing partway through its forecast write, then rerun it twice.

    Returns a per-SKU summary of the stored output and the attempt that wrote it.
    """
    sales = load_raw_sales(spark, data_dir)
    network = load_live_network(spark, data_dir)
    run_refresh = partial(
        refresh.resume_refresh, sales, network, scratch_folder(spark, "refresh")
    )
    with suppress(InterruptedError):
        run_refresh(attempt=1, write_forecasts=_write_half_and_stop)
    run_refresh(attempt=2)
    features, forecasts = run_refresh(attempt=3)

    feature_stats = features.groupBy("sku_id").agg(
        count("*").alias("feature_rows"), F.max("attempt").alias("features_attempt")
    )
    forecast_stats = forecasts.groupBy("sku_id").agg(
        count("*").alias("forecast_rows"),
        F.sum("units").alias("total_units"),
        F.min("attempt").alias("forecasts_attempt"),
    )
    summary = feature_stats.join(forecast_stats, "sku_id", "left").fillna(
        0, ["forecast_rows"]
    )
    return summary.select(
        "sku_id",
        "feature_rows",
        "forecast_rows",
        "total_units",
        "features_attempt",
        "forecasts_attempt",
    )


def _write_half_and_stop(forecasts: DataFrame, folder: str) -> None:
    write_table(forecasts.filter(col("step") <= WEEK), folder)
    raise InterruptedError("Stopped on purpose, to rehearse recovery.")


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_profiles(daily_sales(spark, data_dir))
