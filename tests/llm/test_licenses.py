import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.corpora import (
    documents,
    generate_text,
    run_sql,
    with_edge_cases,
    write_corpus,
)
from tillcast.llm import queries, queries_sql
from tillcast.llm.license_rules import RULES, parse_rules
from tillcast.llm.licenses import scan_licenses

# Synthetic license notices mapped to their expected unsuppressed labels.
NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "This work is licensed under the GNU General Public License, version 3.": {
        "gpl-3.0"
    },
    "See the GNU Lesser General Public License v2.1": {"lgpl-2.1"},
    "the GNU Affero General Public License": {"agpl"},
    "Licensed under CC BY-NC 4.0. All rights reserved.": {
        "cc-by-nc",
        "all-rights-reserved",
    },
    "Creative Commons Attribution-NonCommercial-ShareAlike": {"cc-by-nc-sa"},
    "// SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2.0"},
    "SPDX-License-Identifier: MIT-0": {"mit-0"},
    "https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
    "Uses the 3-clause BSD licence": {"bsd-3-clause"},
    "Tous droits réservés.": {"all-rights-reserved"},
    "This is not released under the MIT License.": set(),
    "Mit dem Zug; a permit license; general public licensee": set(),
}


def get_unsuppressed_labels(row: dict) -> set[str]:
    return {
        detection["label"]
        for detection in row["detections"]
        if not detection["suppressed"]
    }


def test_baseline_phrase_detection_matches_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.LICENSE_PHRASES, corpus_dir)
    assert any(row["n_base"] for row in expected)
    assert_same_rows(
        queries.license_scan(spark, corpus_dir).select(*expected[0]), expected
    )


def test_selects_most_specific_rule(spark):
    actual = collect_by_key("doc_id", scan_licenses(documents(spark, list(NOTICES))))
    assert {
        text: get_unsuppressed_labels(actual[n]) for n, text in enumerate(NOTICES)
    } == NOTICES
    assert all(
        bool(get_unsuppressed_labels(row)) == (0.5 < row["score"] <= 1)
        for row in actual.values()
    )


def test_report_includes_baseline_and_specific_labels(spark, tmp_path):
    data_dir = write_corpus(tmp_path, ["Apache License 2.0 or MIT License", "none"])
    actual = collect_by_key("doc_id", queries.license_scan(spark, data_dir))
    assert [actual[n]["labels"] for n in range(2)] == ["apache,apache-2.0,mit", ""]


def test_resolves_overlaps_by_priority_and_keeps_ties(spark):
    rules = [
        *parse_rules("low", 1, 0.5, "left b a b\nright b b c\ninner c c\nfar e d e"),
        *parse_rules("high", 2, 0.5, "top e e f"),
    ]
    (row,) = collect_by_key(
        "doc_id", scan_licenses(documents(spark, ["a b c d e f"]), rules)
    ).values()
    assert get_unsuppressed_labels(row) == {"left", "right", "top"} and row[
        "score"
    ] == pytest.approx(0.875)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 20))
def test_every_match_contains_a_rule_keyword(first, data):
    for rule in RULES[first : first + 20]:
        example = data.draw(st.from_regex(re.compile(rule.pattern), fullmatch=True))
        assert set(rule.keywords) & set(example.split(" ")), rule


def test_detects_notice_at_end_of_long_text_and_handles_edge_cases(spark):
    texts = [
        None,
        "",
        f"{generate_text(50_000, 1)}\n(Übrigens:  MIT\tLicense)",
        "mit",
        "license",
    ]
    docs = with_edge_cases(documents(spark, texts), "score", "detections")
    actual = collect_by_key("doc_id", scan_licenses(docs))
    assert [len(actual[n]["detections"]) for n in sorted(actual)] == [0, 0, 1, 0, 0]
    assert actual[0] == {"doc_id": 0, "n_words": 0, "score": 0.0, "detections": []}
    (detection,) = actual[2]["detections"]
    assert (detection["first_word"], detection["excerpt"]) == (50_001, "MIT\tLicense")
    assert scan_licenses(docs.limit(0)).count() == 0
