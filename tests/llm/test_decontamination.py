import random

import numpy as np
import pyarrow as pa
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
from tillcast.llm import decontamination, queries
from tillcast.llm.corpus import load_table
from tillcast.llm.decontamination import LeakCriteria, LCSMatcher, find_contamination
from tillcast.llm.latent_space import split_passages, compute_idf, randomized_svd
from tillcast.llm.words import split_normalized_words

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def common_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for j, right_token in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_token == right_token
                else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def collect_leaks(result) -> set[tuple[int, int]]:
    return {
        (row.doc_id, leak.item_id) for row in result.collect() for leak in row.leaks
    }


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=80)] * 2)
def test_lcs_matches_dynamic_programming_reference(left, right):
    length = LCSMatcher(left).common_length(right)
    end = LCSMatcher(left).end_of_match(right)
    assert length == common_length(left, right) == common_length(left, right[:end])
    assert end == 0 or common_length(left, right[: end - 1]) < length


def test_randomized_svd_approximates_exact_singular_values(spark):
    rng = random.Random(0)
    topics = [generate_words(12, topic) for topic in range(6)]
    texts = [
        " ".join(rng.choices(topics[n % 6] + generate_words(3, n), k=70))
        for n in range(6, 96)
    ]
    docs = documents(spark, texts).selectExpr("text", "1d AS weight")
    idf = compute_idf(docs, 512)
    passages = split_passages(pa.array(texts), 512)
    rows, terms, counts = passages.term_counts()
    matrix = np.zeros((len(passages.rows), 512))
    matrix[rows, terms] = counts
    assert idf[1:] == pytest.approx(
        np.log((len(matrix) + 2) / ((matrix > 0).sum(0) + 1))[1:]
    )

    matrix = matrix * idf / np.linalg.norm(matrix * idf, axis=1, keepdims=True)
    latent_space = randomized_svd(docs, idf, rank=6, power_iterations=1, seed=1)
    singular_values = np.linalg.norm(latent_space.project(passages), axis=0)
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:6], rel=0.01
    )


def test_report_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_data
):
    def normalize_texts(texts: dict) -> dict:
        return {
            n: split_normalized_words(pa.array([t])).single_spaced().data[:-8]
            for n, t in texts.items()
        }

    items = normalize_texts(read_column(medium_data, "benchmark", "text")).values()
    texts = normalize_texts(read_column(medium_data, "documents", "text"))
    actual = collect_by_key("doc_id", queries.decontamination(spark, medium_data))
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    assert {
        doc_id: row["n_items"] for doc_id, row in actual.items()
    } == expected and any(expected.values())
    assert all(row["contaminated"] == (row["overlap"] == 1) for row in actual.values())


def test_cosine_search_has_high_recall_against_exhaustive_search(spark, medium_data):
    items = read_column(medium_data, "benchmark", "text")
    rng = random.Random(1)
    base_docs = read_column(medium_data, "documents", "text").values()
    texts = []
    for base_doc, item in zip(base_docs, [*items.values()] * 2):
        base_doc = base_doc.split()[:80]
        paraphrase = [
            rng.choice(base_doc) if rng.random() < 0.3 else word
            for word in item.split()
        ]
        texts.append(" ".join(base_doc[:37] + paraphrase + base_doc[37:]))
    docs = documents(spark, texts)
    benchmark = load_table(spark, medium_data, "benchmark")
    exhaustive_leaks = collect_leaks(
        find_contamination(docs, benchmark, LeakCriteria(min_cosine=-np.inf))
    )
    cosine_leaks = collect_leaks(find_contamination(docs, benchmark, rank=32))
    assert len(exhaustive_leaks) > 40 and len(
        cosine_leaks & exhaustive_leaks
    ) >= 0.9 * len(exhaustive_leaks)


def test_paraphrase_is_flagged_only_when_answer_is_present(spark):
    item = generate_words(40, 1)
    paraphrase = " ".join(
        f"new{n}" if n % 5 in (1, 3) else word for n, word in enumerate(item)
    )
    snippets = [
        f"{paraphrase} The answer: forty-two!",
        f"{paraphrase} Nobody knows.",
        " ".join(random.Random(0).sample(item, 40)) + " forty two",
        " ".join(item[:8]) + " forty two",
        ", ".join(item).upper(),
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(90, 2)} {snippet} {generate_text(90, 3)}"
            for snippet in snippets
        ],
    )
    benchmark = spark.createDataFrame(
        [(7, " ".join(item), "Forty two")], BENCHMARK_SCHEMA
    )
    actual = collect_by_key("doc_id", find_contamination(docs, benchmark))
    assert [actual[doc_id]["contaminated"] for doc_id in range(5)] == [
        True,
        False,
        False,
        False,
        True,
    ]
    leak_fields = ("overlap", "answer_found", "first_word", "stop_word")
    assert [
        [actual[doc_id]["leaks"][0][name] for name in leak_fields] for doc_id in (0, 4)
    ] == [
        [0.6, True, 90, 130],
        [1.0, False, 90, 130],
    ]


def test_excerpt_of_long_item_is_flagged_at_any_offset(spark):
    item = [f"term{n}" for n in range(500)]
    excerpts = [
        *(item[start : start + 46] for start in range(0, 455, 13)),
        item[200:230],
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(70, 2)} {' '.join(excerpt)} {generate_text(9, 3)}"
            for excerpt in excerpts
        ],
    )
    benchmark = spark.createDataFrame([(7, " ".join(item), None)], BENCHMARK_SCHEMA)
    actual = collect_by_key("doc_id", find_contamination(docs, benchmark))
    leaks = [actual[doc_id]["leaks"] for doc_id in sorted(actual)]
    spans = [
        [(leak["first_word"], leak["stop_word"]) for leak in doc_leaks]
        for doc_leaks in leaks
    ]
    assert spans == [*[[(70, 116)]] * (len(excerpts) - 1), []]


def test_handles_edge_cases_in_both_inputs_with_multi_block_benchmark(spark):
    short_text = generate_text(15, 1)
    long_text = generate_text(400, 2)
    items = [
        (1, short_text),
        (1, short_text),
        (2, short_text),
        (3, long_text),
        (4, None),
        (5, "one"),
        (None, long_text),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(40_000, 3)} {short_text}", long_text]
    docs = with_edge_cases(documents(spark, texts), "leaks", "weight", "item_id")
    result = find_contamination(docs, benchmark, block_bytes=1_200)
    assert collect_leaks(result) == {
        (10, 1),
        (10, 2),
        (11, 3),
    } and result.count() == len(texts)
    empty_benchmark_result = find_contamination(docs, benchmark.limit(0))
    assert empty_benchmark_result.filter("NOT contaminated").count() == len(texts)
    assert find_contamination(docs.limit(0), benchmark.limit(0)).count() == 0


def test_latent_space_is_fitted_on_all_documents_and_items(spark, monkeypatch):
    input_counts = []

    def svd_spy(texts, *args):
        input_counts.append(texts.count())
        return randomized_svd(texts, *args)

    monkeypatch.setattr(decontamination, "randomized_svd", svd_spy)
    docs = spark.range(3_000).selectExpr("id AS doc_id", "concat('word', id) AS text")
    find_contamination(
        docs, spark.createDataFrame([(7, generate_text(20, 1), None)], BENCHMARK_SCHEMA)
    )
    assert input_counts == [3_001]


def test_add_to_terms_matches_dense_matrix_product():
    passages = split_passages(
        pa.array(["again " * 3_000, None, generate_text(900, 1), "one"]), 64
    )
    rows, terms, counts = passages.term_counts()
    matrix = np.zeros((len(passages.rows), 64))
    totals = np.zeros((64, 3))
    matrix[rows, terms] = counts * (terms > 0)
    vectors = np.random.default_rng(0).normal(size=(len(matrix), 3))
    passages.add_to_terms(vectors, totals)
    assert totals == pytest.approx(matrix.T @ vectors)
