"""Tests for the linear, regression, clustering and intent models, and the sketches."""

import bisect
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force as slow
from tests.builders import make_dataframe, question, read_rows, series
from tests.comparing import collect_by_key, collect_rows
from tillcast.models.clustering import cluster_profiles
from tillcast.models.regressor import build_demand_examples, build_examples_from_sales
from tillcast.operators.sketches import find_heavy_hitter_skus
from tillcast.queries import sales
from tillcast.queries.inputs import daily_sales, load_raw_sales


@pytest.mark.parametrize(("rare_shapes", "clusters"), [(0, 1), (2, 3), (3, 4), (5, 4)])
def test_rare_profiles_form_additional_clusters(spark, rare_shapes, clusters):
    peak_days = [0] * 300 + list(range(1, rare_shapes + 1))
    rows = [
        dict(sku_id=str(n), profile=7 * np.eye(7)[day])
        for n, day in enumerate(peak_days)
    ]
    clustered_df = cluster_profiles(
        make_dataframe(spark, "sku_id string, profile array<double>", rows)
    )
    assert {row.cluster_no for row in clustered_df.collect()} == set(range(clusters))


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    pairs_by_week = defaultdict(list)
    for row in read_rows(data_dir, "retail_sales"):
        if day := row["sale_date"]:
            for week in (day - timedelta(day.weekday()), None):
                pairs_by_week[week].append((row["sku_id"], row["store_id"]))
    profile = collect_by_key("week_start", sales.approx_sales_profile(spark, data_dir))
    assert {week: row["row_count"] for week, row in profile.items()} == {
        w: len(p) for w, p in pairs_by_week.items()
    }
    for week, pairs in pairs_by_week.items():
        exact_counts = [len(set(ids) - {None}) for ids in zip(*pairs)] + [
            len({p for p in pairs if None not in p})
        ]
        estimates = [
            profile[week][f"approx_{name}"] for name in ("skus", "stores", "series")
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    units_by_group = defaultdict(list)
    for row in slow.clean(read_rows(data_dir, "retail_sales")).values():
        bisect.insort(
            units_by_group[row["category"], row["sale_date"].isoweekday() % 7 + 1],
            row["units_sold"],
        )
    estimates = collect_rows(sales.approx_demand_quantiles(spark, data_dir))
    assert len(estimates) == len(units_by_group)
    for row in estimates:
        units = units_by_group[row["category"], row["dow"]]
        assert (row["row_count"], row["max_units"]) == (len(units), units[-1])
        for percentile in (50, 90, 99):
            ranks = [
                n
                for n, value in enumerate(units, start=1)
                if value == row[f"p{percentile}"]
            ]
            assert (
                min(abs(rank - percentile / 100 * len(units)) for rank in ranks)
                <= 0.005 * len(units) + 1
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sku_expr = "CASE WHEN draw < 300 THEN '' WHEN draw < 311 THEN 'big' WHEN draw < 315 THEN 'small' END"
    sales_df = spark.range(400_000).selectExpr("id", "pmod(hash(id), 1000) AS draw")
    sales_df = sales_df.selectExpr(
        "string(NULL) AS category", f"coalesce({sku_expr}, string(id)) AS sku_id"
    )
    exact_counts = dict(
        sales_df.groupBy("sku_id").count().filter("count > 1").collect()
    )
    heavy_hitters = collect_by_key("sku_id", find_heavy_hitter_skus(sales_df))
    assert heavy_hitters.keys() == {"", "big"}
    for sku_id, row in heavy_hitters.items():
        assert row["category_rows"] == 400_000
        assert row["approx_rows"] == pytest.approx(
            exact_counts[sku_id], abs=0.0025 * 400_000
        )


def test_heavy_hitters_agree_with_exact_counts(spark, medium_data):
    sales_rows = [
        row
        for row in read_rows(medium_data, "retail_sales")
        if row["sku_id"] is not None
    ]
    category_counts = Counter(row["category"] for row in sales_rows)
    result_rows = sales.approx_heavy_skus(spark, medium_data).collect()
    heavy_hitters = {(row.category, row.sku_id): row for row in result_rows}
    for key, count in Counter(
        (row["category"], row["sku_id"]) for row in sales_rows
    ).items():
        total = category_counts[key[0]]
        if key in heavy_hitters:
            assert count >= 0.005 * total and heavy_hitters[key].category_rows == total
            assert heavy_hitters[key].approx_rows == pytest.approx(
                count, abs=0.005 * total
            )
        else:
            assert count < 0.01 * total


def test_example_partition_count_scales_with_input_size(spark, data_dir):
    sales_df = load_raw_sales(spark, data_dir)
    examples_df = build_examples_from_sales(
        sales_df, lines_per_task=sales_df.count() // 20
    )
    assert examples_df.rdd.getNumPartitions() >= 20
    assert collect_by_key("line_id", examples_df) == collect_by_key(
        "line_id", build_demand_examples(daily_sales(spark, data_dir))
    )
