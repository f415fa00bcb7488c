"""Planning reports built from published forecasts, without retraining.

``scope`` lists the columns that distinguish forecasts within a bundle, such as the retailer key.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillcast.operators import planning
from tillcast.operators.questions import possible_answers
from tillcast.plans.bundle import Bundle
from tillcast.plans.retailers import RETAILER_KEY, RetailerStore, upload_to_forecast
from tillcast.session import run_concurrently
from tillcast.settings import UPLOAD_EPOCHS
from tillcast.sources.files import read_table, write_table
from tillcast.sources.scratch import materialize, scratch_scope
from tillcast.sources.versions import VersionStore


class Reports(NamedTuple):
    """Planning report tables. ``answers`` holds the answer for each question intent."""

    board: DataFrame
    kpis: DataFrame
    outlook: DataFrame
    charts: DataFrame
    answers: DataFrame


def build_planning_reports(bundle: Bundle, scope: Sequence[str] = ()) -> Reports:
    """Build a bundle's reports. The board includes each SKU's price, history and daily forecast."""
    forecasts = bundle.forecasts.withColumnRenamed("forecast", "points").drop("place")
    if not scope:
        scope = ["forecast_no"]
        forecasts = forecasts.withColumn("forecast_no", lit(1))
    metrics = materialize(planning.with_metrics(forecasts), "published-figures")
    return Reports(
        board=planning.planning_board(
            metrics, scope, also=["unit_price", "history", "points"]
        ),
        kpis=planning.portfolio_kpis(metrics, scope),
        outlook=planning.category_outlook(metrics, scope),
        charts=planning.chart_series(metrics, scope),
        answers=possible_answers(metrics, scope=scope),
    )


@scratch_scope()
def publish_reports(
    bundle: Bundle, output_path: str, scope: Sequence[str] = ()
) -> Reports:
    """Publish all reports as one version, replacing the last, and return the stored tables."""
    spark = bundle.forecasts.sparkSession
    reports = build_planning_reports(bundle, scope)._asdict()
    with VersionStore(spark, output_path).publishing() as folder:
        writes = (
            partial(write_table, df, f"{folder}/{name}") for name, df in reports.items()
        )
        run_concurrently(spark, *writes)
    stored = (
        read_table(spark, f"{folder}/{name}", df.schema) for name, df in reports.items()
    )
    return Reports(*stored)


def upload_to_planning(
    uploads: DataFrame, store: RetailerStore, epochs: int = UPLOAD_EPOCHS
) -> Reports:
    """Run the end-to-end pipeline from uploads to reports for every retailer with a forecast."""
    upload_to_forecast(uploads, store, epochs)
    return publish_retailer_reports(store)


def publish_retailer_reports(store: RetailerStore) -> Reports:
    return publish_reports(
        store.published_bundle(), f"{store.folder}/reports", RETAILER_KEY
    )
