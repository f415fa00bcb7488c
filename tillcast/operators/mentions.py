"""Exact substring matching of product names in questions, without a cross join.

Each name is indexed by a hash of its prefix (its anchor). The text at each position of a question
is looked up in this index to get the possible name lengths. Substrings of those lengths are then
equi-joined with the names. The cost per question depends on its length, not on how many names
share a prefix. If the anchors are too large to broadcast, a fixed-size Bloom filter drops most
positions before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    trim,
    when,
)

from tillcast.frames import broadcast_if_small
from tillcast.operators.skew import find_hot_groups, apply_bloom_filter
from tillcast.operators.subjects import answerable_questions
from tillcast.session import task_count
from tillcast.sources.scratch import materialize

# Anchor prefix widths. Each name uses the largest one that does not exceed its length.
_ANCHOR_WIDTHS = (12, 6, 3, 1)
_ANCHOR_BYTES = 40

_NAME_JOIN_KEYS = ("run_date", "name")


def question_sku_mentions(questions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return forecast metrics for each SKU named in a question, ignoring word boundaries."""
    texts = answerable_questions(questions, metrics).withColumn(
        "text", lower("question")
    )
    candidates = materialize(_find_candidate_names(texts, metrics), "named-products")
    metric_cols = ("total_units", "forecast_revenue", "mae")
    skus = metrics.select("run_date", _normalized_name(), "sku_id", *metric_cols)
    mentions = find_hot_groups(candidates, _NAME_JOIN_KEYS).join(
        candidates, skus, ["question_id"]
    )
    return mentions.select("question_id", "sku_id", "run_date", *metric_cols)


def join_anchors(
    positions: DataFrame, anchors: DataFrame, anchor_count: int
) -> DataFrame:
    """Join text positions to the materialized anchors, handling skew from common phrases."""
    hinted_anchors = broadcast_if_small(anchors, anchor_count * _ANCHOR_BYTES)
    if hinted_anchors is not anchors:
        return positions.join(hinted_anchors, "anchor")
    filtered = apply_bloom_filter(positions, col("anchor"), anchors.select("anchor"))
    filtered = materialize(filtered, "text-positions")
    return find_hot_groups(filtered, ["anchor"]).join(
        filtered, anchors, ["question_id", "start"]
    )


def _normalized_name() -> Column:
    return lower(trim("sku_name")).alias("name")


def _find_candidate_names(texts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each question's distinct substrings that match a name's anchor and length."""
    anchors = materialize(_build_anchors(metrics), "name-anchors")
    counts_by_width = dict(anchors.groupBy("width").count().collect())

    texts = texts.repartition(task_count(texts.sparkSession), "question_id")
    widths = array(*map(lit, counts_by_width)).cast("array<int>")
    positions = (
        texts.withColumn("width", explode(widths))
        .filter("length(text) >= width")
        .withColumn("start", expr("explode(sequence(1, length(text) - width + 1))"))
        .selectExpr(
            "question_id", "start", "xxhash64(substr(text, start, width)) AS anchor"
        )
    )
    matches = join_anchors(positions, anchors, sum(counts_by_width.values()))
    matches = matches.select("question_id", "start", "length")
    substrings = texts.join(matches, "question_id").selectExpr(
        "question_id", "run_date", "substr(text, start, length) AS name"
    )
    return substrings.distinct()


def _build_anchors(metrics: DataFrame) -> DataFrame:
    length = col("length")
    width = coalesce(*(when(length >= width, width) for width in _ANCHOR_WIDTHS))
    return (
        metrics.select(_normalized_name())
        .withColumn("length", F.length("name"))
        .filter(length > 0)
        .withColumn("width", width)
        .selectExpr("xxhash64(left(name, width)) AS anchor", "width", "length")
        .distinct()
    )
