"""Tests for the physical plan properties that determine query scalability."""

from unittest.mock import Mock

import pytest

from tillcast.operators import cleaning, ordering, skew
from tillcast.queries import forecasts, planning, sales, series


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        sales.store_series_features,
        sales.price_periods,
        sales.demand_spikes,
        series.holdout_split,
    ],
)
def test_cleaning_and_windows_share_one_shuffle_without_python_udfs(
    spark, small_data, query
):
    plan = get_executed_plan(query(spark, small_data))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "sku_name" not in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_forecast_pushes_down_window_limit_and_runs_inference_once(spark, small_data):
    plan = get_executed_plan(forecasts.recursive_forecast(spark, small_data))
    assert "row_number(), 28, Partial" in plan
    assert plan.count("demand_network(") == 1
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        sales.top_sellers_recent_demand,
        series.split_windows_pooled,
        planning.planning_board,
    ],
)
def test_rankings_avoid_single_partition_exchange(
    spark, small_data, eager_splitting, query
):
    plan = get_executed_plan(query(spark, small_data))
    assert "_segment_" in plan
    assert not any(
        keyword in plan for keyword in ("SinglePartition", "Cartesian", "NestedLoop")
    )


def test_score_windows_shuffles_sales_once(spark, small_data):
    plan = get_executed_plan(forecasts.score_windows(spark, small_data))
    assert plan.count("Exchange ") == 1 and "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize(
    "query", [forecasts.model_summary, series.standardize, planning.demand_timeline]
)
def test_query_samples_and_deduplicates_sales_once(
    spark, small_data, monkeypatch, query
):
    sample_spy = Mock(wraps=ordering.sample_for_splitting)
    dedupe_spy = Mock(wraps=cleaning.dedupe_sales)
    monkeypatch.setattr(ordering, "sample_for_splitting", sample_spy)
    monkeypatch.setattr(skew, "sample_for_splitting", sample_spy)
    monkeypatch.setattr(cleaning, "dedupe_sales", dedupe_spy)
    query(spark, small_data)
    assert (
        sum("line_id" in call.args[0].columns for call in sample_spy.call_args_list)
        == 1
    )
    assert dedupe_spy.call_count == 1
