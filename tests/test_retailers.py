"""Tests for the per-retailer upload-to-forecast pipeline."""

from collections import defaultdict

import pytest
from tests.builders import make_dataframe, make_sales_csv, make_upload, weekly_pattern
from tests.comparing import assert_same_rows, collect_by_key
from tillcast.plans import retailers
from tillcast.plans.retailers import RetailerStore
from tillcast.queries import intake

TEA_UNITS = weekly_pattern(60)
TEA = make_sales_csv({"tea": TEA_UNITS})
JAM_CSV = make_sales_csv(
    {"jam": weekly_pattern(31, seed=1), "egg": weekly_pattern(30, seed=2)}
)
MOSTLY_RETURNS_CSV = make_sales_csv({"tea": [-1] * 25 + [1] * 5})


def uploads(spark, *rows):
    return make_dataframe(spark, "sales_uploads", rows)


def get_current_uploads(store: RetailerStore) -> dict:
    return dict(
        store.current.read().select("retailer_id", "upload_id").distinct().collect()
    )


def test_retailer_lifecycle(spark, tmp_path):
    store = RetailerStore(spark, str(tmp_path))
    retailers.upload_to_forecast(
        uploads(spark, make_upload(1, TEA), make_upload(2, JAM_CSV, retailer=2)), store
    )
    initial_overview = collect_by_key("retailer_id", retailers.retailer_overview(store))
    count_columns = (
        "row_count",
        "feature_rows",
        "train_windows",
        "test_windows",
        "skus",
    )
    assert [[initial_overview[r][name] for name in count_columns] for r in (1, 2)] == [
        [60, 60, 36, 10, 1],
        [61, 61, 26, 7, 2],
    ]

    later_uploads_df = uploads(
        spark,
        make_upload(3, MOSTLY_RETURNS_CSV, offset=1),
        make_upload(4, "junk", retailer=2, offset=1),
    )
    retailers.upload_to_forecast(later_uploads_df, store)
    updated_overview = collect_by_key("retailer_id", retailers.retailer_overview(store))
    assert updated_overview[2] == initial_overview[2]
    assert list(updated_overview[1].values()) == [
        1,
        3,
        30,
        5,
        0,
        0,
        0,
        None,
        None,
        None,
    ]
    for table in (store.model_weights, store.scalers, store.bundle["forecasts"]):
        assert table.read().filter("retailer_id = 1").isEmpty()

    for _ in range(2):
        retailers.restore_baseline(store)
        assert_same_rows(
            retailers.retailer_overview(store), list(initial_overview.values())
        )
    assert store.current.read().count() == store.features.read().count() == 121
    assert store.archive.read().count() == 151


def test_receive_uploads_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, stop_before_publishing
):
    store = RetailerStore(spark, str(tmp_path))
    retailers.receive_uploads(uploads(spark, make_upload(1, TEA)), store)
    all_uploads_df = uploads(spark, make_upload(1, TEA), make_upload(2, JAM_CSV))
    with stop_before_publishing("/current_sales/"):
        retailers.receive_uploads(all_uploads_df, store)
    assert get_current_uploads(store) == {1: 1}

    for _ in range(2):
        retailers.receive_uploads(all_uploads_df, store)
    assert get_current_uploads(store) == {1: 2}
    assert (store.current.read().count(), store.baseline.read().count()) == (61, 60)
    assert store.verdicts.read().count() == 2
    archived = store.archive.read().collect()
    assert len(archived) == 121 and len({row.saved_as for row in archived}) == 1
    second_upload_keys = [
        (row.sku_id, row.sale_date) for row in archived if row.upload_id == 2
    ]
    assert second_upload_keys == sorted(second_upload_keys)


def test_restore_baseline_rolls_back_interrupted_rebuild(
    spark, tmp_path, stop_before_publishing
):
    store = RetailerStore(spark, str(tmp_path))
    retailers.upload_to_forecast(uploads(spark, make_upload(1, TEA)), store)
    with stop_before_publishing("/scalers/"):
        retailers.upload_to_forecast(uploads(spark, make_upload(2, JAM_CSV)), store)
    assert {row.sku_id for row in store.features.read().collect()} == {"jam", "egg"}
    retailers.restore_baseline(store)
    for table in (store.features, store.scalers, store.bundle["forecasts"]):
        assert {row.sku_id for row in table.read().collect()} == {"tea"}


def test_planning_boards_reconcile_with_forecasts_on_sample_data(spark, small_data):
    overview = collect_by_key(
        "retailer_id", intake.upload_to_forecast(spark, small_data)
    )
    boards = defaultdict(list)
    for row in intake.upload_to_planning(spark, small_data).orderBy("place").collect():
        boards[row.retailer_id].append(row)
    assert boards and boards.keys() == {
        retailer_id for retailer_id, row in overview.items() if row["skus"]
    }
    for retailer_id, board in boards.items():
        summary = overview[retailer_id]
        assert [row.place for row in board] == list(range(1, summary["skus"] + 1))
        assert board == sorted(
            board, key=lambda row: (-row.forecast_revenue, row.sku_id)
        )
        assert sum(sum(row.forecast_units) for row in board) == pytest.approx(
            summary["total_units"]
        )
        top_skus_by_units = [
            row.sku_id for row in sorted(board, key=lambda row: -row.total_units)[:3]
        ]
        for row in board:
            assert (row.upload_id, row.overall_mae) == (
                summary["upload_id"],
                summary["overall_mae"],
            )
            assert (
                row.restock_sku_ids == top_skus_by_units
                and 28 <= len(row.history_units) <= 60
            )
            assert all(sku_id in row.restock_answer for sku_id in top_skus_by_units)
