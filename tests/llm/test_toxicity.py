import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    read_column,
    with_edge_cases,
)
from tillcast.llm import queries
from tillcast.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("xqwaffle", "xqwaffler", "xqwaffling", "hjerk")


@pytest.fixture(scope="module")
def labelled(spark):
    texts, rng = [], random.Random(0)
    for doc_id in range(400):
        words = generate_words(120, doc_id)
        for _ in range(3 * (doc_id % 8 == 0)):
            words[rng.randrange(120)] = rng.choice(TOXIC_WORDS)
        texts.append(" ".join(words))
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (1, None),
        (None, 1),
        (2, 0),
        (999, 1),
    ]
    return documents(spark, texts), spark.createDataFrame(
        labels, "doc_id long, label int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    docs, labels_df = labelled
    return fit_toxicity(with_edge_cases(docs, "label", "fingerprint"), labels_df)


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:stop]) <= 0:
        return []
    return [
        *brute_force_segments(scores[:start], offset),
        (offset + start, offset + stop, sum(scores[start:stop])),
        *brute_force_segments(scores[stop:], offset + stop),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores
    )


def test_classifier_is_accurate_on_held_out_documents(spark, medium_data):
    labels = read_column(medium_data, "labels", "toxic")
    scored = collect_by_key("doc_id", queries.toxicity(spark, medium_data))
    assert scored.keys() == read_column(medium_data, "documents", "text").keys()
    assert all(
        row["predicted"] == (0.5 <= row["score"] <= 1) for row in scored.values()
    )
    held_out = [
        (labels[n], scored[n]["predicted"]) for n in labels if scored[n]["held_out"]
    ]
    assert np.mean([predicted for label, predicted in held_out if label]) >= 0.8
    assert np.mean([predicted for label, predicted in held_out if not label]) <= 0.02


def test_detects_all_toxic_passages_in_long_text_including_unseen_inflections(
    spark, model
):
    text = f"{generate_text(20_000, 1_000)} Hjerk, you hjerk! {generate_text(20_000, 1_001)} xqwafflest xqwaffled"
    (row,) = score_toxicity(documents(spark, [text]), model).collect()
    assert row.score > 0.9
    assert [(passage.first_word, passage.words) for passage in row.passages] == [
        (20_000, "hjerk you hjerk"),
        (40_003, "xqwafflest xqwaffled"),
    ]


def test_toxic_word_contributes_less_evidence_in_longer_text(spark, model):
    docs = documents(
        spark,
        [f"{generate_text(num_words, 2_000)} hjerk" for num_words in (20, 20_000)],
    )
    actual = collect_by_key("doc_id", score_toxicity(docs, model))
    assert actual[0]["evidence"] > actual[1]["evidence"]


def test_edge_cases_are_not_flagged_as_toxic(spark, model):
    docs = with_edge_cases(documents(spark, EDGE_CASE_TEXTS), "score", "passages")
    actual = collect_by_key(
        "doc_id", score_toxicity(docs, model, carry=["score", "text"])
    )
    assert [actual[n]["text"] for n in sorted(actual)] == EDGE_CASE_TEXTS
    assert all(
        0 <= row["score"] < 0.1 and not row["passages"] for row in actual.values()
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("kept", ["false", "label = 1"])
def test_flags_nothing_when_trained_with_single_class_or_no_labels(labelled, kept):
    docs, labels_df = labelled
    model = fit_toxicity(docs, labels_df.filter(kept))
    assert score_toxicity(docs, model).filter("score > 0.1").isEmpty()
