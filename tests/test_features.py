"""Tests for features, scalers and splits on series small enough to verify by hand."""

import pytest

from tests.builders import make_dataframe, series, weekly_pattern
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tillcast.operators import series as ops
from tillcast.operators.skew import HotGroups


def sales(spark, rows):
    return make_dataframe(spark, "retail_sales", rows)


def test_series_length_determines_training_and_forecast_eligibility(spark):
    daily_df = sales(
        spark, [row for n in (19, 20, 27, 28) for row in series(str(n), [0.1] * n)]
    )
    assert {
        sku_id: row["scale"]
        for sku_id, row in collect_by_key("sku_id", ops.fit_scalers(daily_df)).items()
    } == {
        "20": 1,
        "27": 1,
        "28": 1,
    }
    assert (
        ops.filter_eligible_series(daily_df, HotGroups(ops.SKU)).count() == 20 + 27 + 28
    )
    assert list(collect_by_key("sku_id", ops.series_profiles(daily_df))) == ["28"]


@pytest.mark.parametrize(
    ("mode", "sizes"), [("pooled", (243, 61)), ("temporal", (240, 64))]
)
def test_split_sizes(spark, mode, sizes):
    sales_df = sales(
        spark, [row for sku_id in "abcd" for row in series(sku_id, weekly_pattern(90))]
    )
    training = ops.split_windows(*ops.prepare_series(sales_df), mode=mode)
    assert tuple(training.sizes.first()) == sizes
    assert dict(training.split.groupBy("is_train").count().collect()) == dict(
        zip([True, False], sizes)
    )


def test_strict_holdout_does_not_leak_into_scalers_or_windows(spark):
    def build_training_set(holdout: list[float]):
        sales_df = sales(spark, series("tea", weekly_pattern(30) + holdout))
        return ops.split_windows(
            *ops.prepare_series(sales_df), mode="none", strict_holdout=True
        )

    baseline = build_training_set([1] * 14)
    with_outliers = build_training_set([9_999] * 14)
    assert len(collect_rows(baseline.split)) == 16
    assert_same_rows(baseline.split, with_outliers.split)
    assert_same_rows(baseline.scalers, with_outliers.scalers)
