"""Test that segmenting and salting skewed groups redistributes work without changing results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tests.builders import make_dataframe, make_sale, series
from tests.comparing import assert_same_rows
from tillcast.frames import join_on
from tillcast.operators.cleaning import clean_sales, plan_store_ordering
from tillcast.operators.ordering import Lags, Ordering, plan_ordering
from tillcast.operators.skew import find_hot_groups

SCHEMA = "category string, moment int, store_id string, value double"
ORDER_COLUMNS = ("moment", "store_id")


def make_skewed_rows() -> list[dict]:
    rng = random.Random(3)
    sizes = {"hot": 40, None: 15, "": 2, "single": 1}
    return [
        dict(
            category=category,
            moment=time_step,
            store_id=store,
            value=rng.choice([None, time_step / 3]),
        )
        for category, size in sizes.items()
        for time_step in range(size)
        for store in (None, "", 'a"\\', "\U0001f3ea")[: min(size, 4)]
    ]


def scan(ordering: Ordering, df):
    return ordering.scan(
        df,
        position="pos",
        lags=Lags("value", 9),
        running={"so_far": coalesce("value", lit(0.0))},
        totals={"largest": F.max("value"), "size": count("*")},
    )


@pytest.mark.parametrize(
    ("keys", "order"),
    [(("category",), ORDER_COLUMNS), ((), ("category", *ORDER_COLUMNS))],
)
def test_segments_shorter_than_max_lag_match_unsegmented_window(
    spark, eager_splitting, keys, order
):
    df = make_dataframe(spark, SCHEMA, make_skewed_rows())
    ordering = plan_ordering(df, keys, order)
    assert len(ordering.cuts) > 20
    assert_same_rows(scan(ordering, df), scan(Ordering(keys, order), df))


def test_boundaries_planned_on_different_data_preserve_results(spark, eager_splitting):
    df = make_dataframe(spark, SCHEMA, make_skewed_rows())
    ordering = plan_ordering(df.filter("moment > 5"), ["category"], ORDER_COLUMNS)
    sparse_df = df.filter("moment IN (0, 1, 12, 30, 31)")
    assert_same_rows(
        scan(ordering, sparse_df),
        scan(Ordering(("category",), ORDER_COLUMNS), sparse_df),
    )


def test_skewed_group_is_split_into_balanced_segments(spark):
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id div 100) AS sku", "id"
    )
    ordering = plan_ordering(df, ["sku"], ["id"])
    assert len(ordering.hot_groups.pieces) == 1
    segment_sizes_df = (
        ordering.segmented(df).groupBy("sku", ordering.segment_column).count()
    )
    assert segment_sizes_df.agg(F.max("count")).first()[0] < 150_000


def test_small_groups_are_not_split_or_salted(spark):
    df = make_dataframe(spark, SCHEMA, make_skewed_rows())
    assert not plan_ordering(df, ["category"], ORDER_COLUMNS).cuts
    assert not find_hot_groups(df, ["category"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, eager_splitting, how):
    fact_df = make_dataframe(spark, SCHEMA, make_skewed_rows())
    lookup_rows = [
        dict(category=c, note=n)
        for n, c in enumerate(["hot", "hot", None, "single", "x"])
    ]
    lookup_df = make_dataframe(spark, "category string, note int", lookup_rows)
    hot_groups = find_hot_groups(fact_df, ["category"])
    assert len(hot_groups.pieces) >= 2
    salted_df = hot_groups.join(fact_df, lookup_df, spread_by=ORDER_COLUMNS, how=how)
    assert_same_rows(salted_df, join_on(fact_df, lookup_df, ["category"], how))


def test_heavily_duplicated_key_is_aggregated_before_shuffle(spark, eager_splitting):
    rows = series("tea", [4, 5]) + [make_sale(2, units) for units in range(6, 300)]
    sales_df = make_dataframe(spark, "retail_sales", reversed(rows))
    assert plan_store_ordering(sales_df).crowded_places
    assert_same_rows(clean_sales(sales_df), rows[:3])
