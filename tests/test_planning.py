"""Tests for planning metrics and answers, using synthetic questions."""

import io
import json
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_dataframe, question, record
from tests.comparing import collect_by_key, run_sql
from tillcast import frames
from tillcast.models.chat import ChatEndpoint, get_configured_endpoint
from tillcast.operators import planning
from tillcast.operators.mentions import join_anchors, question_sku_mentions
from tillcast.queries import planning as reports
from tillcast.queries import planning_sql


@pytest.fixture(scope="module")
def run(spark):
    records = [
        record("curd", 10, unit_price=100.0),
        record("milk", [50] * 7 + [40] * 7, unit_price=2.0),
        record("rusk", 1, sku_name=None, category="Bakery"),
    ]
    return planning.with_metrics(make_dataframe(spark, "issued_forecasts", records))


def make_questions_df(spark, *texts: str, offset: float = 1):
    rows = [question(text, offset, question_id=n) for n, text in enumerate(texts)]
    return make_dataframe(spark, "planner_questions", rows)


def test_trend_and_direction_at_threshold_boundaries(spark):
    expected_labels = {
        (100, 106): ("stable", "up"),
        (100, 108): ("stable", "up"),
        (0.25, 0.27): ("stable", "flat"),
        (100, 92): ("stable", "down"),
        (100, 91): ("softening", "down"),
        (20, 21): ("stable", "flat"),
        (0, 0): ("stable", "flat"),
        (0, 0.04): ("rising", "flat"),
    }
    records = [
        record(str(weeks), [weeks[0]] * 7 + [weeks[1]] * 7) for weeks in expected_labels
    ]
    rows = collect_by_key(
        "sku_id",
        planning.week_over_week(make_dataframe(spark, "issued_forecasts", records)),
    )
    for (week1, week2), expected in expected_labels.items():
        row = rows[str((week1, week2))]
        assert (row["trend"], row["direction"]) == expected
        assert row["delta"] == pytest.approx((week2 - week1) / max(week1, 1e-6))


def test_sku_detail_uses_exact_match(run):
    (milk,) = planning.sku_detail(run, "milk").collect()
    assert (milk.total_units, milk.forecast_revenue, milk.typical_error) == (
        630,
        1260,
        1.5,
    )
    assert all(
        fact in milk.insight for fact in ("Milk", "softening", "1.5", "promotion")
    )
    assert planning.sku_detail(run, "Milk").isEmpty()


def test_kpi_cards_with_and_without_forecasts(run):
    def get_card_values(forecasts_df) -> list[str]:
        return [
            card.value
            for card in sorted(planning.kpi_cards(forecasts_df, scope=()).collect())
        ]

    assert get_card_values(run) == ["784", "₹15,274", "1.5", "Curd"]
    assert get_card_values(run.filter("false")) == ["0", "₹0", "—", "—"]


@pytest.mark.parametrize("broadcast_limit", [frames.MAX_BROADCAST_BYTES, 0])
def test_sku_mentions_match_substring_search(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(2)
    texts = ["".join(rng.choices("aAb İ🌶", k=rng.randint(3, 60))) for _ in range(60)]
    names = [
        text[start : start + rng.randint(1, 20)] for text in texts for start in (0, 7)
    ]
    forecasts_df = make_dataframe(
        spark,
        "issued_forecasts",
        [record(str(n), 1, sku_name=s) for n, s in enumerate(names)],
    )
    mentions = question_sku_mentions(
        make_questions_df(spark, *texts), planning.with_metrics(forecasts_df)
    ).collect()
    assert sorted((row.question_id, int(row.sku_id)) for row in mentions) == [
        (q, n)
        for q, text in enumerate(texts)
        for n, name in enumerate(names)
        if name.strip(" ") and name.strip(" ").lower() in text.lower()
    ]


def test_skewed_anchor_is_distributed_across_partitions(
    spark, monkeypatch, eager_splitting, settings
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    settings(
        {"autoBroadcastJoinThreshold": -1, "adaptive.coalescePartitions.enabled": False}
    )
    positions_df = spark.range(30_000).selectExpr(
        "id AS question_id", "1 AS start", "xxhash64(if(id % 3 = 0, id, 0)) AS anchor"
    )
    anchors_df = spark.range(3_000).selectExpr("xxhash64(id) AS anchor")
    counts_df = (
        join_anchors(positions_df, anchors_df, 3_000)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert (
        sum(partition_sizes) == 21_000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_insights_and_kpi_cards_match_sql_on_sample_data(spark, small_data):
    board = run_sql(planning_sql.PLANNING_BOARD, small_data)
    insights = reports.trend_insight(spark, small_data).collect()
    insights = {(row.run_date, row.sku_id): row for row in insights}
    assert len(insights) == len(board)
    for row in board:
        actual = insights[row["run_date"], row["sku_id"]]
        assert actual.trend == row["trend"] and f"is {row['trend']}," in actual.insight
        assert actual.typical_error == pytest.approx(row["mae"], abs=0.0051)

    cards = reports.kpi_cards(spark, small_data).collect()
    cards = {(row.run_date, row.card_no): row.value for row in cards}
    for row in run_sql(planning_sql.PORTFOLIO_KPIS, small_data):
        units, revenue, mae, top_sku = (
            cards.pop((row["run_date"], n)) for n in range(1, 5)
        )
        assert (units, revenue, top_sku) == (
            row["units_text"],
            row["revenue_text"],
            row["top_sku"],
        )
        assert float(mae) == row["overall_mae"]
    assert not cards


def test_endpoint_uses_chat_completions_api(spark, monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": "Order more."}}]})
        )

    # The URL, API key and response are fake; no network request is made.
    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv("ASSISTANT_KEY", "made-up")
    endpoint = ChatEndpoint(
        "https://chat.invalid/v1/chat/completions", "small", "ASSISTANT_KEY"
    )
    assert endpoint("facts", "question") == "Order more."
    assert [m["content"] for m in json.loads(sent_requests[0].data)["messages"]] == [
        "facts",
        "question",
    ]
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up"
    assert get_configured_endpoint(spark) is None
