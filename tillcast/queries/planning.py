"""Planning reports over the issued forecast runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators import planning
from tillcast.operators.runs import run_dates
from tillcast.operators.series import prepare_series
from tillcast.plans.serving import publish_runs, serving_table
from tillcast.queries.inputs import issued_forecasts, load_raw_sales
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.tables import load_table


def planning_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's SKUs by forecast revenue, overall and within their category."""
    return planning.planning_board(_load_forecast_metrics(spark, data_dir))


def restock_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top three SKUs by forecast units, with the recommended safety buffer."""
    return planning.restock_priorities(_load_forecast_metrics(spark, data_dir))


def revenue_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top SKU by forecast revenue and its share of the total."""
    return planning.revenue_leader(_load_forecast_metrics(spark, data_dir))


def planning_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format summary lines for each run's top three SKUs by forecast revenue."""
    return planning.planning_brief(_load_forecast_metrics(spark, data_dir))


def trend_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each forecast as rising, softening or stable and add a one-sentence summary."""
    return planning.trend_insight(issued_forecasts(spark, data_dir)).select(
        "run_date", "sku_id", "delta", "trend", "typical_error", "insight"
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's change from week 1 to week 2 and label it up, down or flat."""
    return planning.week_over_week(issued_forecasts(spark, data_dir)).select(
        "run_date", "sku_id", "week_1_mean", "week_2_mean", "pct", "direction"
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs per run."""
    return planning.portfolio_kpis(_load_forecast_metrics(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's KPIs as four labelled dashboard cards."""
    return planning.kpi_cards(_load_forecast_metrics(spark, data_dir))


def category_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's forecasts by category, with trend counts and the top SKU."""
    return planning.category_outlook(_load_forecast_metrics(spark, data_dir))


def forecast_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each run as a text summary with one numbered row per line."""
    lines = planning.forecast_context(_load_forecast_metrics(spark, data_dir))
    return lines.select("run_date", "line_no", "sku_id", "line_text")


def demand_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each SKU's chart series for the latest run: recent sales, then the forecast."""
    records = issued_forecasts(spark, data_dir)
    latest_run = records.filter(
        col("run_date") == max(run_dates(records), default=None)
    )
    daily, ordering = prepare_series(load_raw_sales(spark, data_dir))
    return planning.demand_timeline(daily, latest_run, ordering.hot_groups)


def sku_detail_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each SKU detail lookup from the latest run as of the request time."""
    lookups = load_table(spark, data_dir, "sku_lookups")
    return planning.serve_lookups(lookups, issued_forecasts(spark, data_dir))


def upsert_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs one at a time and return the resulting serving table."""
    table = serving_table(spark, scratch_folder(spark, "serving"))
    publish_runs(issued_forecasts(spark, data_dir), table)
    return table.read()


def _load_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.with_metrics(issued_forecasts(spark, data_dir))
