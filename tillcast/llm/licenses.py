"""Detect licence statements using prioritised regex rules.

A vectorised keyword lookup prefilters the texts. Each regex runs only on texts that contain one
of its keywords, so evaluating hundreds of rules costs little more than evaluating a few.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import lookup_indices
from tillcast.llm.corpus import deduplicate_documents, map_texts
from tillcast.llm.license_rules import RULES, Rule
from tillcast.llm.words import ALPHANUMERIC_TABLE, Words, split_words

_RESULT_SCHEMA = (
    "n_words long, score double, detections array<struct<label: string, kind: string, "
    "first_word: long, stop_word: long, excerpt: string, suppressed: boolean>>"
)


class Match(NamedTuple):
    """A rule match over the half-open word index range ``[first, stop)``."""

    first: int
    stop: int
    rule: Rule


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each document's ``n_words``, ``detections`` in text order and ``score`` in [0, 1].

    Words are runs of ASCII letters, digits and non-ASCII characters. Each detection contains the
    rule's ``label`` and ``kind``, the word range, the original ``excerpt`` and a ``suppressed``
    flag. The score is the probability that at least one rule with an unsuppressed match is
    correct. Null or empty texts have no words, no detections and a score of 0.
    """
    rules_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rules_by_keyword[keyword].append(rule_id)
    keyword_rule_ids = list(rules_by_keyword.values())
    keywords = split_words(
        pa.array(list(rules_by_keyword), pa.string()), ALPHANUMERIC_TABLE
    )
    if (keywords.counts != 1).any():
        raise ValueError("Every keyword must be a single word.")
    keyword_hashes = keywords.hashes()
    patterns = [f" (?:{rule.pattern})(?= )".encode() for rule in rules]

    def scan_chunk(chunk: pa.RecordBatch) -> list:
        raw_words = split_words(chunk["text"], ALPHANUMERIC_TABLE)
        words = raw_words.single_spaced()
        keyword = lookup_indices(keyword_hashes, words.hashes())
        hits = np.flatnonzero(keyword >= 0)
        candidate_rules = defaultdict(set)
        for row, keyword_id in set(
            zip(words.rows[hits].tolist(), keyword[hits].tolist())
        ):
            candidate_rules[row].update(keyword_rule_ids[keyword_id])

        scores = np.zeros(len(chunk))
        detections = [[] for _ in range(len(chunk))]
        for row, rule_ids in candidate_rules.items():
            matches = [
                Match(
                    *np.searchsorted(words.starts, regex_match.span()).tolist(),
                    rules[rule_id],
                )
                for rule_id in sorted(rule_ids)
                for regex_match in re.compile(patterns[rule_id]).finditer(
                    words.data, words.origins[row] - 1, words.origins[row + 1]
                )
            ]
            accepted = resolve_overlaps(matches)
            error_probs = sorted(
                1 - rule.confidence for rule in {match.rule for match in accepted}
            )
            scores[row] = 1 - math.prod(error_probs)
            detections[row] = [
                _build_detection(
                    match, match not in accepted, chunk["text"][row], raw_words, row
                )
                for match in sorted(matches, key=lambda match: match[:2])
                if match.rule.label
            ]
        return [words.counts, scores, detections]

    return map_texts(deduplicate_documents(docs), scan_chunk, _RESULT_SCHEMA)


def resolve_overlaps(matches: Sequence[Match]) -> set[Match]:
    """Return the unsuppressed matches, resolving overlaps by priority, length, then input order.

    A match is suppressed if an accepted match contains it, or overlaps it with a higher priority.
    """
    accepted = set()
    accepted_by_word = defaultdict(list)
    for match in sorted(matches, key=lambda m: (-m.rule.priority, m.first - m.stop)):
        span = range(match.first, match.stop)
        if not any(
            other.rule.priority > match.rule.priority
            or (other.first <= match.first and match.stop <= other.stop)
            for word_idx in span
            for other in accepted_by_word[word_idx]
        ):
            accepted.add(match)
            for word_idx in span:
                accepted_by_word[word_idx].append(match)
    return accepted


def _build_detection(
    match: Match, suppressed: bool, text: pa.Scalar, words: Words, row: int
) -> dict:
    start = words.starts[match.first]
    end = words.ends[match.stop - 1]
    excerpt = (
        text.as_buffer().slice(start - words.origins[row], end - start).to_pybytes()
    )
    return {
        "label": match.rule.label,
        "kind": match.rule.kind,
        "first_word": match.first - words.bounds[row],
        "stop_word": match.stop - words.bounds[row],
        "excerpt": excerpt.decode(errors="replace"),
        "suppressed": suppressed,
    }
