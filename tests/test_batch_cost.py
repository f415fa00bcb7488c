"""Tests that read and shuffle costs scale with the rows a batch affects rather than with table size."""

import pytest
from pyspark.sql.functions import expr, lit, size

from tests.builders import START_DATE, make_dataframe, make_sale
from tillcast.operators.ordering import Ordering
from tillcast.operators.series import SERIES_ORDER, SKU
from tillcast.plans.incremental import apply_batch, feature_table
from tillcast.streaming import sales, series_state, tills
from tillcast.streaming.totals import add_to_totals

ROW_COUNT = 200_000


@pytest.fixture
def history(spark):
    return spark.range(ROW_COUNT).selectExpr(
        "id AS line_id",
        f"date_add(DATE '{START_DATE}', int(id % 4)) AS sale_date",
        "'north' AS store_id",
        "string(id div 4) AS sku_id",
        "1d AS units_sold",
    )


def make_single_row_update(spark, sku_id: str):
    """Return a one-row batch that replaces an existing sales row."""
    return make_dataframe(
        spark, "retail_sales", [make_sale(2, 9, sku_id=sku_id, line_id=-1)]
    )


def test_single_row_upsert_avoids_full_scan_of_sales_and_states(
    spark, tmp_path, history, traffic
):
    sales_table = sales.units_table(spark, str(tmp_path))
    states_table = sales.series_states_table(spark, str(tmp_path))

    def ingest_batch(batch_df, label: str) -> None:
        sales.upsert_clean_sales(batch_df, sales_table, label)
        states_table.upsert(
            series_state.compute_updated_states(states_table, sales_table, label), label
        )

    ingest_batch(history, "history")
    for sku_id in ("17", "18"):
        rows_read, rows_shuffled = traffic(
            lambda: ingest_batch(make_single_row_update(spark, sku_id), sku_id)
        )
        assert 0 < rows_read < ROW_COUNT / 5 and rows_shuffled < 200
        moments_df = states_table.changes(sku_id).select("row_count", "mean", "spread")
        assert moments_df.collect() == [(4, 3, 48)]
        sales_table.compact()
        states_table.compact()


def test_single_row_upsert_avoids_full_scan_of_features(
    spark, tmp_path, history, traffic
):
    table = feature_table(spark, str(tmp_path))
    ordering = Ordering(SKU, SERIES_ORDER)
    apply_batch(history.withColumn("batch_month", lit(START_DATE)), table, ordering)
    for sku_id in ("17", "18"):
        update_df = make_single_row_update(spark, sku_id).withColumn(
            "batch_month", lit(START_DATE)
        )
        rows_read, rows_shuffled = traffic(
            lambda: apply_batch(update_df, table, ordering, sku_id)
        )
        assert (
            0 < rows_read < ROW_COUNT / 20
            and rows_shuffled < 200
            and table.changes(sku_id).count() == 2
        )
        table.compact()


def test_single_row_increment_avoids_full_scan_of_totals(
    spark, tmp_path, history, traffic
):
    table = tills.store_totals_table(spark, str(tmp_path))
    initial_df = history.selectExpr(
        "sale_date",
        "sku_id AS store_id",
        "1L AS line_count",
        "units_sold",
        "1d AS revenue",
        "0 AS promo_flag",
        "0L AS late_lines",
    )
    add_to_totals(table, initial_df, "history", ["promo_flag"])
    increment_df = spark.createDataFrame(initial_df.take(1), initial_df.schema)
    rows_read, rows_shuffled = traffic(
        lambda: add_to_totals(table, increment_df, "one", ["promo_flag"])
    )
    assert (
        0 < rows_read < ROW_COUNT / 20
        and rows_shuffled < 200
        and table.changes("one").first().line_count == 2
    )


def test_append_evaluates_input_once(spark, tmp_path, history):
    row_counter = spark.sparkContext.accumulator(0)
    table = sales.units_table(spark, str(tmp_path))

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    input_df = history.withColumn("stored_units", lit(0.0))
    table.append(input_df.mapInArrow(count_rows, input_df.schema))
    assert row_counter.value == table.read().count() == ROW_COUNT


def test_large_batch_shuffles_once_for_upsert_and_once_for_aggregation(
    spark, tmp_path, history, traffic
):
    sales_table = sales.units_table(spark, str(tmp_path))
    states_table = sales.series_states_table(spark, str(tmp_path))
    sales_df = history.withColumns(
        {
            "sku_id": expr("string(line_id % 500)"),
            "sale_date": expr(f"date_add(DATE '{START_DATE}', int(line_id div 500))"),
        }
    )
    sales.upsert_clean_sales(sales_df.filter("line_id < 50000"), sales_table, "first")
    states_table.upsert(
        series_state.compute_updated_states(states_table, sales_table, "first"), "first"
    )

    batch_df = sales_df.filter("line_id >= 49000 AND sku_id != '7'")
    _, upsert_shuffle_rows = traffic(
        lambda: sales.upsert_clean_sales(batch_df, sales_table, "second")
    )
    updated_states_df = series_state.compute_updated_states(
        states_table, sales_table, "second"
    )
    _, agg_shuffle_rows = traffic(
        lambda: states_table.upsert(updated_states_df, "second")
    )
    assert max(upsert_shuffle_rows, agg_shuffle_rows) < 1.1 * batch_df.count()
    assert sales_table.read().count() == ROW_COUNT - 300
    change_counts_df = (
        states_table.changes("second").groupBy("row_count", size("recent")).count()
    )
    assert change_counts_df.collect() == [(400, 14, 499)]


def test_batch_with_only_null_dates_is_noop(spark, tmp_path):
    sales_table = sales.units_table(spark, str(tmp_path))
    update_df = make_single_row_update(spark, "17")
    sales.upsert_clean_sales(update_df, sales_table, "dated")
    sales.upsert_clean_sales(
        update_df.withColumn("sale_date", lit(None).cast("date")),
        sales_table,
        "undated",
    )
    assert sales_table.changes("undated").isEmpty() and sales_table.read().count() == 1
