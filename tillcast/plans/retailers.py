"""Multi-retailer pipeline from uploaded sales files to per-retailer forecasts.

All retailers share one set of tables and one set of Spark jobs, with no per-retailer loop.
Each job writes its completion marker table last. If a job is interrupted, the next run
picks up the same pending work and retries the upserts, which are idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, lit

from tillcast.models.store import explode_tensors
from tillcast.models.training import Averaging, fit_forecaster_per_group
from tillcast.operators.cleaning import clean_sales
from tillcast.operators.features import calendar_features, trailing_features
from tillcast.operators.series import (
    SCALERS_SCHEMA,
    plan_series_ordering,
    split_windows,
)
from tillcast.operators.skew import find_hot_groups
from tillcast.operators.summaries import (
    ETL_PROFILE_SCHEMA,
    SKU_SUMMARY_SCHEMA,
    etl_profile,
    sku_summary,
)
from tillcast.operators.uploads import (
    summarize_retailer_uploads,
    parse_typed_records,
    upload_verdicts,
)
from tillcast.plans.bundle import SECTION_SCHEMAS, Bundle, forecast_bundle
from tillcast.plans.etl import DERIVED_COLUMNS_SCHEMA
from tillcast.session import run_concurrently
from tillcast.settings import UPLOAD_EPOCHS
from tillcast.sources.scratch import materialize, scratch_scope
from tillcast.sources.tables import SALES_SCHEMA
from tillcast.sources.versions import KeyedTable

RETAILER_KEY = ("retailer_id",)

_RECORDS_SCHEMA = f"upload_id bigint, row_no bigint, {SALES_SCHEMA}"
_TENSORS_SCHEMA = "tensor_name string, dims array<int>, weights array<float>"
_VERDICTS_SCHEMA = (
    "upload_id bigint, uploaded_at timestamp_ntz, status string, detail string, row_count bigint, "
    "skus bigint, date_min date, date_max date, saved_as string"
)


class NoForecast(LookupError):
    pass


class RetailerStore:
    """Retailer tables under one root folder, each with ``retailer_id`` as its first column."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(
            name, schema, keys=RETAILER_KEY, file_format="parquet"
        ) -> KeyedTable:
            schema = f"retailer_id bigint, {schema}"
            return KeyedTable(spark, f"{folder}/{name}", schema, keys, file_format)

        self.spark, self.folder = spark, folder
        self.verdicts = make_table("verdicts", _VERDICTS_SCHEMA, keys=["upload_id"])
        self.archive = make_table(
            "archive", f"saved_as string, {_RECORDS_SCHEMA}", keys=["upload_id"]
        )
        self.baseline = make_table("baseline_sales", _RECORDS_SCHEMA)
        self.current = make_table("current_sales", _RECORDS_SCHEMA)

        self.features = make_table(
            "daily_features", f"{_RECORDS_SCHEMA}, {DERIVED_COLUMNS_SCHEMA}"
        )
        self.sku_summary = make_table(
            "sku_summary", f"upload_id bigint, {SKU_SUMMARY_SCHEMA}"
        )
        self.profile = make_table("profile", ETL_PROFILE_SCHEMA, file_format="json")
        self.model_weights = make_table("model_weights", _TENSORS_SCHEMA)
        self.scalers = make_table("scalers", SCALERS_SCHEMA)
        self.bundle = {
            section: make_table(f"bundle/{section}", schema, file_format="json")
            for section, schema in SECTION_SCHEMAS.items()
        }
        self.published = make_table("published", "upload_id bigint")

    def published_bundle(self, retailer_id: int | None = None) -> Bundle:
        """Return the latest bundle for one retailer, or for all retailers by default.

        Raises ``NoForecast`` if the requested retailer has no forecast.
        """
        predicate = None if retailer_id is None else col("retailer_id") == retailer_id
        bundle = Bundle(
            **{name: table.read(predicate) for name, table in self.bundle.items()}
        )
        if retailer_id is not None and bundle.forecasts.isEmpty():
            raise NoForecast(f"Retailer {retailer_id} has no forecast yet.")
        return bundle


def upload_to_forecast(
    uploads: DataFrame,
    store: RetailerStore,
    epochs: int = UPLOAD_EPOCHS,
    averaging: Averaging = Averaging(),
) -> None:
    """Run the end-to-end pipeline from uploaded files to published forecasts."""
    receive_uploads(uploads, store)
    refresh_retailers(store, epochs, averaging)


@scratch_scope()
def receive_uploads(uploads: DataFrame, store: RetailerStore) -> None:
    """Validate new uploads, record their verdicts and archive the accepted ones.

    A retailer's latest accepted upload replaces its current sales, and its earliest is kept
    as the baseline. Uploads may arrive out of order.
    """
    existing_verdicts = store.verdicts.read()
    new_uploads = uploads.join(existing_verdicts, "upload_id", "left_anti")
    records = materialize(parse_typed_records(new_uploads), "upload-records")
    verdicts, hot_uploads = run_concurrently(
        store.spark,
        lambda: materialize(upload_verdicts(records), "upload-verdicts"),
        lambda: find_hot_groups(records, ["upload_id"]),
    )
    upload_summary = summarize_retailer_uploads(existing_verdicts.unionByName(verdicts))
    accepted = verdicts.filter("status = 'accepted'").select("upload_id", "saved_as")

    def archive_accepted() -> None:
        rows = hot_uploads.join(records, accepted, spread_by=["row_no"])
        sorted_rows = rows.orderBy("upload_id", "sku_id", "sale_date", "row_no")
        store.archive.replace_groups(accepted, sorted_rows)

    def replace_sales(table: KeyedTable, upload_column: str) -> None:
        selected = upload_summary.select(
            *RETAILER_KEY, col(upload_column).alias("upload_id")
        )
        selected = selected.join(accepted, "upload_id", "left_semi")
        rows = hot_uploads.join(
            records, selected, spread_by=["row_no"], how="left_semi"
        )
        table.replace_groups(selected, rows)

    def update_baseline_then_current() -> None:
        replace_sales(store.baseline, "earliest_upload_id")
        replace_sales(store.current, "latest_upload_id")

    run_concurrently(store.spark, archive_accepted, update_baseline_then_current)
    store.verdicts.append(verdicts)


def restore_baseline(
    store: RetailerStore,
    retailers: DataFrame | None = None,
    epochs: int = UPLOAD_EPOCHS,
) -> None:
    """Reset ``retailers`` (default: all) to their baseline sales and rebuild derived tables."""
    baseline = store.baseline.read()
    if retailers is not None:
        hot_retailers = find_hot_groups(baseline, RETAILER_KEY)
        baseline = hot_retailers.join(
            baseline, retailers, spread_by=["row_no"], how="left_semi"
        )
    store.current.replace_groups(baseline.select(*RETAILER_KEY).distinct(), baseline)
    refresh_retailers(store, epochs)


@scratch_scope()
def refresh_retailers(
    store: RetailerStore,
    epochs: int = UPLOAD_EPOCHS,
    averaging: Averaging = Averaging(),
) -> None:
    """Rebuild derived tables for retailers whose current upload is not the published one.

    A retailer with insufficient history gets empty results, which overwrite its previous ones.
    """
    current = store.current.read()
    uploads = current.select(*RETAILER_KEY, "upload_id").distinct()
    stale = materialize(
        uploads.join(store.published.read(), uploads.columns, "left_anti"), "stale"
    )
    if stale.isEmpty():
        return
    if store.published.versions.find():
        # Invalidate the published marker first: partially rebuilt tables match no upload,
        # so they must stay stale even if a baseline reset restores the last published one.
        store.published.upsert(stale.withColumn("upload_id", lit(None).cast("bigint")))

    ordering, hot_retailers = run_concurrently(
        store.spark,
        lambda: plan_series_ordering(current, (*RETAILER_KEY, "sku_id")),
        lambda: find_hot_groups(current, RETAILER_KEY),
    )
    sales = hot_retailers.join(current, stale, spread_by=["row_no"], how="left_semi")
    daily = clean_sales(sales, ordering, order_by="row_no")
    daily = materialize(
        calendar_features(trailing_features(daily, ordering)), "features"
    )
    etl_outputs = [
        (store.features, daily),
        (store.sku_summary, sku_summary(daily, (*RETAILER_KEY, "upload_id"))),
        (store.profile, etl_profile(sales, daily, RETAILER_KEY)),
    ]

    def train_and_publish() -> None:
        training = split_windows(daily, ordering, RETAILER_KEY).stored(
            *RETAILER_KEY, "pool_size"
        )
        sizes = (
            stale.select(*RETAILER_KEY)
            .join(training.sizes, list(RETAILER_KEY), "left")
            .fillna(0)
        )
        model = fit_forecaster_per_group(
            training.split, hot_retailers, epochs, averaging
        )
        bundle = forecast_bundle(
            daily, training._replace(sizes=sizes), model, "trained", RETAILER_KEY
        )
        outputs = [
            (store.model_weights, explode_tensors(model.networks)),
            (store.scalers, training.scalers),
            *(
                (store.bundle[name], section)
                for name, section in bundle._asdict().items()
            ),
        ]
        _replace_outputs(stale, outputs)

    run_concurrently(
        store.spark, partial(_replace_outputs, stale, etl_outputs), train_and_publish
    )
    store.published.upsert(stale)


def retailer_overview(store: RetailerStore) -> DataFrame:
    """Return one row per retailer with its published data, training and forecast metrics."""
    profile = store.profile.read().selectExpr(
        *RETAILER_KEY, "rows_read AS row_count", "feature_rows"
    )
    summary = (
        store.bundle["summary"]
        .read()
        .select(
            *RETAILER_KEY,
            "train_windows",
            "test_windows",
            "skus",
            "overall_mae",
            "overall_rmse",
        )
    )
    forecasts = store.bundle["forecasts"].read().groupBy(*RETAILER_KEY)
    totals = forecasts.agg(bround(F.sum("total_units"), 2).alias("total_units"))
    join_keys = list(RETAILER_KEY)
    return (
        store.published.read()
        .join(profile, join_keys)
        .join(summary, join_keys)
        .join(totals, join_keys, "left")
    )


def _replace_outputs(
    retailers: DataFrame, outputs: list[tuple[KeyedTable, DataFrame]]
) -> None:
    writes = (partial(table.replace_groups, retailers, df) for table, df in outputs)
    run_concurrently(retailers.sparkSession, *writes)
