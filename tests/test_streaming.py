"""Tests for streaming jobs with out-of-order input, duplicates and mid-batch failures."""

import random

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    random_weights,
    read_rows,
    make_sale,
    make_sales_csv,
    make_upload,
    weekly_pattern,
    make_weight_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from tillcast.operators.planning import with_metrics
from tillcast.plans.retailers import RetailerStore
from tillcast.queries import forecasts, intake_sql, streams, streams_sql
from tillcast.sources.tables import POINTS_TYPE, load_table
from tillcast.streaming import sales, tills, uploads
from tillcast.streaming.runner import read_landing_stream


@pytest.fixture
def run_roughly(spark, tmp_path, awkward_data, stop_before_publishing):
    """Stream shuffled rows in three batches, restarting after the second fails in ``failing_sink``."""

    def run(table: str, failing_sink: str, start_job, *static_inputs) -> str:
        rows = read_rows(awkward_data, table)
        landing_dir = tmp_path / "landing"
        random.Random(1).shuffle(rows)
        landing_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                make_arrow_table(table, rows[batch_id::3]),
                landing_dir / f"{batch_id}.parquet",
            )
        stream_df = read_landing_stream(
            spark, table, str(landing_dir), files_per_batch=1
        )
        output_dir = str(tmp_path / "out")
        with stop_before_publishing(f"{failing_sink}/v00000002-batch-1"):
            start_job(stream_df, *static_inputs, output_dir).awaitTermination()
        start_job(stream_df, *static_inputs, output_dir).awaitTermination()
        return output_dir

    return run


def test_clean_sales(spark, awkward_data, run_roughly):
    output_dir = run_roughly("retail_sales", "clean_sales", sales.start_clean_sales)
    expected = run_sql(streams_sql.STREAM_CLEAN_SALES, awkward_data)
    assert_same_rows(sales.read_clean_sales(spark, output_dir), expected)


def test_latest_features(spark, awkward_data, run_roughly):
    output_dir = run_roughly(
        "retail_sales", "latest_features", sales.start_latest_features
    )
    expected = run_sql(streams_sql.STREAM_LATEST_FEATURES, awkward_data)
    assert_same_rows(sales.read_latest_features(spark, output_dir), expected)


def test_streaming_forecasts_match_batch_for_large_values(spark, tmp_path):
    sales_rows = [
        make_sale(offset, 1e9 + units, store_id=store)
        for seed, store in enumerate(["north", "south", "west"])
        for offset, units in enumerate(
            weekly_pattern(20 + 15 * seed, 40 + 20 * seed, seed)
        )
    ]
    weights = make_weight_rows("live", random_weights(1))
    data_dir = write_tables(tmp_path, retail_sales=sales_rows, model_weights=weights)
    batch_df = forecasts.recursive_forecast(spark, data_dir).orderBy("step")
    expected = [row.units for row in batch_df.collect()]
    actual = streams.stream_forecast_refresh(spark, data_dir).first().units
    assert actual == pytest.approx(expected, abs=0.001)


def test_forecast_error(spark, awkward_data, run_roughly):
    forecasts_df = load_table(spark, awkward_data, "issued_forecasts")
    output_dir = run_roughly(
        "retail_sales", "daily_errors", sales.start_forecast_error, forecasts_df
    )
    expected = run_sql(streams_sql.STREAM_FORECAST_ERROR, awkward_data)
    assert_same_rows(sales.forecast_errors_table(spark, output_dir).read(), expected)


def test_till_totals_and_quarantine(spark, awkward_data, run_roughly):
    original_conf = spark.conf.getAll
    output_dir = run_roughly("till_lines", "quarantine", tills.start_till_totals)
    assert spark.conf.getAll == original_conf
    expected = run_sql(streams_sql.STREAM_TILL_DAILY_TOTALS, awkward_data)
    assert_same_rows(tills.store_totals_table(spark, output_dir).read(), expected)
    invalid_sql = f"SELECT till_line_id, problem FROM ({intake_sql.TYPE_TILL_LINES}) WHERE problem NOT NULL"
    quarantined_df = (
        tills.quarantine_table(spark, output_dir)
        .read()
        .select("till_line_id", "problem")
    )
    assert_same_rows(quarantined_df, run_sql(invalid_sql, awkward_data))


def test_late_arriving_upload_does_not_overwrite_newer_data(spark, tmp_path):
    newer_upload = make_upload(1, make_sales_csv({"tea": [2] * 30}), offset=5)
    late_uploads = [
        make_upload(2, make_sales_csv({"tea": [1] * 40})),
        make_upload(3, "junk", offset=9),
        newer_upload,
    ]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for batch_id, rows in enumerate([[newer_upload], late_uploads]):
        pq.write_table(
            make_arrow_table("sales_uploads", rows), landing_dir / f"{batch_id}.parquet"
        )
        stream_df = read_landing_stream(spark, "sales_uploads", str(landing_dir))
        uploads.start_upload_ingest(stream_df, output_dir).awaitTermination()
    assert uploads.summarize_upload_status(RetailerStore(spark, output_dir)).first()[
        :6
    ] == (1, 3, 2, 1, 30, 60)


def test_scores_only_changed_days_with_forecasts(spark, tmp_path, monkeypatch):
    scored_counts = []
    original_daily_actuals = sales.daily_actuals

    def daily_actuals_spy(sales_df):
        scored_counts.append(sales_df.count())
        return original_daily_actuals(sales_df)

    monkeypatch.setattr(sales, "daily_actuals", daily_actuals_spy)
    north_rows = [make_sale(offset, 2, store_id="north") for offset in range(30)]
    late_rows = [
        make_sale(11, 1, store_id="south"),
        make_sale(25, 1, store_id="south"),
        north_rows[10],
    ]
    points = [(row["sale_date"], 5.0) for row in north_rows[10:12]]
    forecasts_df = spark.createDataFrame(
        [(north_rows[9]["sale_date"], north_rows[9]["sku_id"], "Dairy", points)],
        f"run_date date, sku_id string, category string, points {POINTS_TYPE}",
    )
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for batch_id, rows in enumerate([north_rows, late_rows]):
        pq.write_table(
            make_arrow_table("retail_sales", rows), landing_dir / f"{batch_id}.parquet"
        )
        stream_df = read_landing_stream(spark, "retail_sales", str(landing_dir))
        sales.start_forecast_error(
            stream_df, forecasts_df, output_dir
        ).awaitTermination()
    assert scored_counts == [2, 2]
    assert sales.forecast_errors_table(spark, output_dir).read().first()[2:6] == (
        2,
        10,
        5,
        2.5,
    )
