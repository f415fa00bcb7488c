"""Tests for the quality classifier and the adaptive quality rules."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    read_column,
    run_sql,
    with_edge_cases,
)
from tillcast.llm import quality_rules, queries, queries_sql
from tillcast.llm.corpus import load_table
from tillcast.llm.quality_classifier import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality,
    fit_isotonic_curve,
    score_quality,
)
from tillcast.llm.quality_rules import Rule, apply_quality_rules

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(scale=0.25, size=(20, len(STATISTICS)))
    frequencies = rng.normal(size=(len(STATISTICS), 8_000))
    feature_map = FourierFeatures(np.zeros(len(STATISTICS)), frequencies)
    features = feature_map.of(pa.record_batch(list(points.T), STATISTICS))[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_calibration_pools_only_non_monotonic_bins():
    scores, positive_rates = fit_isotonic_curve(
        [(0.0, 0, 2), (1.0, 3, 4), (2.0, 1, 4), (3.0, 2, 2)]
    )
    assert (scores.tolist(), positive_rates.tolist()) == (
        [0.0, 1.5, 3.0],
        [0.0, 0.5, 1.0],
    )


def test_distributed_fit_matches_local_ridge_regression(spark, small_data):
    stats_df = document_statistics(load_table(spark, small_data, "documents"))
    labels_df = load_table(spark, small_data, "labels").withColumnRenamed(
        "quality", "label"
    )
    model = fit_quality(
        stats_df.repartition(5), labels_df.union(labels_df), frequencies=20, ridge=0.5
    )
    (batch,) = (
        stats_df.join(labels_df, "doc_id").toArrow().combine_chunks().to_batches()
    )
    design_matrix = np.vstack((model.features.of(batch), np.sqrt(0.5) * np.eye(41)))
    expected = np.linalg.lstsq(
        design_matrix, np.concatenate((batch["label"], np.zeros(41)))
    )[0]
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_classifier_is_accurate_on_held_out_documents(spark, medium_data):
    labels = read_column(medium_data, "labels", "quality")
    scored = collect_by_key("doc_id", queries.quality_classifier(spark, medium_data))
    assert scored.keys() == read_column(medium_data, "documents", "text").keys()
    for label in (0, 1):
        held_out = [
            scored[n] for n in labels if labels[n] == label and scored[n]["held_out"]
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9
        assert np.mean([abs(row["score"] - label) for row in held_out]) <= 0.1


def test_classifier_scores_edge_cases_with_single_class_or_no_labels(spark):
    docs = with_edge_cases(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(40_000, 1)]),
        "label",
        "log_words",
    )
    stats_df = document_statistics(docs)
    labels_df = spark.createDataFrame(
        [(0, 1), (3, 1), (4, None), (None, 0)], "doc_id long, label int"
    )
    for train_labels_df, expected_score in [
        (labels_df, 1.0),
        (labels_df.limit(0), 0.5),
    ]:
        actual = collect_by_key(
            "doc_id", score_quality(stats_df, fit_quality(stats_df, train_labels_df))
        )
        assert [row["score"] for row in actual.values()] == [expected_score] * (
            len(EDGE_CASE_TEXTS) + 1
        )
        assert actual[0]["raw_score"] == pytest.approx(actual[1]["raw_score"])
    empty_df = document_statistics(docs.limit(0))
    assert score_quality(empty_df, fit_quality(empty_df, labels_df)).count() == 0


def test_text_statistics_match_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.TEXT_STATISTICS, corpus_dir)
    assert_same_rows(
        queries.quality_rules(spark, corpus_dir).select(*expected[0]), expected
    )


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, medium_data):
    labels = read_column(medium_data, "labels", "quality")
    actual = collect_by_key("doc_id", queries.quality_rules(spark, medium_data))
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())
    for label in (0, 1):
        class_rows = [
            actual[n]
            for n in labels
            if labels[n] == label and not actual[n]["base_failed"]
        ]
        assert np.mean([row["kept"] == label for row in class_rows]) >= 0.97


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_thresholds_adapt_to_language_and_source(
    spark, eager_splitting, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tillcast.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    baseline = [(generate_text(40, n), "en", "news") for n in range(150)]
    baseline += [("% ".join(generate_words(40, n)), "en", None) for n in range(20)]
    baseline += [
        ("% ".join(generate_words(40, n)), None, f"site{n}") for n in range(20)
    ]
    symbol_text = "% ".join(generate_words(40, 999))
    duplicates = [(symbol_text, "en", "news")] * 500
    probes = [
        (symbol_text, "en", None),
        (symbol_text, None, "new"),
        (symbol_text, "en", "new"),
        (symbol_text, "fr", "new"),
    ]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate([*baseline, *duplicates, *probes])
    ]
    actual = collect_by_key(
        "doc_id",
        apply_quality_rules(spark.createDataFrame(rows, DOCUMENT_SCHEMA), min_group=15),
    )
    expected = [
        *[True] * len(baseline),
        *[False] * len(duplicates),
        True,
        True,
        False,
        False,
    ]
    assert [actual[n]["kept"] for n in range(len(rows))] == expected
    assert actual[len(rows) - 1]["failed_rules"] == ["symbols"]


def test_merged_sketches_match_full_sketch_and_approximate_quartiles(spark):
    rules = [Rule("value", "value", 0.0)]
    values_df = spark.range(1, 1_001).selectExpr(
        "'en' AS lang", "'web' AS source", "id * id AS value"
    )
    subsets = (values_df.where(col("value") % 3 == n) for n in (0, 1))
    merged_df = quality_rules.merge_sketches(
        *(quality_rules.sketch_measures(df, rules) for df in subsets)
    )
    assert_same_rows(merged_df, quality_rules.sketch_measures(values_df, rules))
    (actual,) = quality_rules.estimate_quartiles(merged_df, []).collect()
    assert (actual.n, actual.q1, actual.q3) == pytest.approx(
        (1_000, 250**2, 750**2), rel=0.011
    )


def test_rules_handle_edge_cases_without_python_udfs(spark):
    docs = with_edge_cases(
        documents(spark, [None, "", generate_text(30, 1)]), "words", "kept", "limits"
    )
    actual = collect_by_key("doc_id", apply_quality_rules(docs))
    assert [(actual[n]["base_failed"], actual[n]["kept"]) for n in sorted(actual)] == [
        (True, False),
        (True, False),
        (False, True),
    ]
    assert apply_quality_rules(docs.limit(0)).count() == 0
    plan = (
        quality_rules.text_statistics(docs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
