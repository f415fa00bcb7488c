"""Quality rules with adaptive thresholds per language and source, evaluated entirely in the JVM.

Each text measure is summarised per language and source in a quantile sketch: a histogram with
geometrically growing buckets (DDSketch; Masson, Rim and Lee 2019). The sketches have bounded size
and relative error, and are merged by summing counts, so merge order does not matter. A document
is rejected when a measure falls outside its group's interquartile range (IQR) fences. Unlike a
percentile cutoff, these reject nothing in a group that contains only clean documents.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillcast.frames import broadcast_if_small, join_on, estimate_table_bytes
from tillcast.llm.corpus import deduplicate_documents, join_by_key, store, store_result
from tillcast.sources.scratch import scratch_scope

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_UPPERCASE_PATTERN = r"\p{Lu}+"
_REPEAT_WINDOW = 5

_BUCKET_GROWTH = 1.02
_BUCKET_OFFSET = 0.001


class Rule(NamedTuple):
    """A rule that rejects high outliers of ``measure``, a SQL expression over the text statistics.

    ``least_spread`` is a lower bound on the IQR, needed because most clean texts score exactly
    zero on some measures. A ``two_sided`` rule also rejects low outliers.
    """

    name: str
    measure: str
    least_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", 0.6, two_sided=True),
    Rule("symbols", "n_symbols / n_words", 0.03),
    Rule("capitals", "n_capitals / word_chars", 0.05),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.1),
    Rule("repeated_words", "n_repeat_words / n_words", 0.06),
)


@scratch_scope()
def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_scale: float = 3.0,
    min_group: int = 100,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Return each document's ``text_statistics``, ``base_failed``, ``failed_rules`` and ``kept``.

    Texts with fewer than ``min_words`` words (including null or empty texts) or more repeated
    words than ``max_repeat_percent`` fail the base checks. Thresholds are estimated from the
    remaining texts after deduplication, and a measure equal to its threshold passes. A null
    language or source is treated as a distinct value.
    """
    too_short = col("n_words") < max(min_words, 1)
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    statistics = store(text_statistics(docs), "text-statistics")
    statistics = statistics.withColumn("base_failed", too_short | repetitive)

    valid_stats = statistics.filter("NOT base_failed").drop("doc_id").distinct()
    sketches = store(sketch_measures(valid_stats, rules), "sketches")
    join_key = struct("lang", "source").alias("origin")
    limits = compute_adaptive_thresholds(sketches, rules, iqr_scale, min_group).select(
        join_key, "limits"
    )
    result = join_by_key(statistics.select("*", join_key), limits, "origin", "left")

    def flag_violation(rule: Rule) -> Column:
        low, high = (col("limits")[rule.name][bound] for bound in ("low", "high"))
        is_outlier = when(~col("base_failed"), ~expr(rule.measure).between(low, high))
        return when(is_outlier, rule.name)

    failed_rules = array_compact(
        array(*map(flag_violation, rules)).cast("array<string>")
    )
    result = result.select(
        *statistics.columns, failed_rules.alias("failed_rules")
    ).drop("text_hash")
    is_valid = ~col("base_failed") & (size("failed_rules") == 0)
    return store_result(result.withColumn("kept", is_valid), "quality-rules")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute word, character and line counts per document, splitting words on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by any 5-gram that occurs more than once in the text.
    """
    texts = deduplicate_documents(docs, ("lang", "source"))
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_columns = {
        "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": length(text) - length(regexp_replace(text, _SYMBOL_PATTERN, "")),
        "n_capitals": length(text)
        - length(regexp_replace(text, _UPPERCASE_PATTERN, "")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    statistics = (
        texts.fillna("", ["text"])
        .withColumns(split_columns)
        .select(
            "doc_id",
            col("lang").cast("string"),
            col("source").cast("string"),
            xxhash64(text).alias("text_hash"),
            *(count.cast("long").alias(name) for name, count in counts.items()),
            words,
        )
    )
    return _count_repeated_words(statistics)


def sketch_measures(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build quantile sketches as ``lang, source, rule, bucket, n`` rows. Texts must have words."""

    def assign_bucket(rule: Rule) -> Column:
        position = log1p(expr(rule.measure) / _BUCKET_OFFSET) / math.log(_BUCKET_GROWTH)
        return struct(
            lit(rule.name).alias("rule"), floor(position + 0.5).alias("bucket")
        )

    buckets = statistics.select(
        "lang", "source", inline(array(*map(assign_bucket, rules)))
    )
    return buckets.groupBy(*buckets.columns).agg(F.count("*").alias("n"))


def merge_sketches(
    *sketches: DataFrame, keys: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """Merge sketches from multiple batches of a corpus, or roll them up to fewer ``keys``."""
    unioned = reduce(DataFrame.unionByName, sketches)
    return unioned.groupBy(*keys, "rule", "bucket").agg(F.sum("n").alias("n"))


def estimate_quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and estimated quartiles ``q1`` and ``q3`` for each key and rule."""
    window = Window.partitionBy(*keys, "rule")
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    merged = merge_sketches(sketches, keys=keys).withColumn("reached", cdf)
    value = _BUCKET_OFFSET * (F.pow(_BUCKET_GROWTH, col("bucket")) - 1)
    q1, q3 = (
        F.min(when(col("reached") >= quantile, value)) for quantile in (0.25, 0.75)
    )
    return merged.groupBy(*keys, "rule").agg(
        F.sum("n").alias("n"), q1.alias("q1"), q3.alias("q3")
    )


def compute_adaptive_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_scale: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Compute rule ``limits`` per ``lang`` and ``source``, ``iqr_scale`` IQRs beyond the quartiles.

    Groups with fewer than ``min_group`` texts fall back to language limits, then to corpus limits.
    """

    def compute_bounds(rule: Rule) -> Column:
        margin = iqr_scale * greatest(col("q3") - col("q1"), lit(rule.least_spread))
        low = col("q1") - margin if rule.two_sided else lit(-math.inf)
        bounds = struct(low.alias("low"), (col("q3") + margin).alias("high"))
        return F.max(when(col("rule") == rule.name, bounds)).alias(rule.name)

    def compute_limits(keys: Sequence[str], name: str, min_count: int) -> DataFrame:
        limits = when(
            F.max("n") >= min_count, struct(*map(compute_bounds, rules))
        ).alias(name)
        return estimate_quartiles(sketches, keys).groupBy(*keys).agg(limits)

    by_lang = store(
        compute_limits(["lang"], "of_language", min_group), "language-thresholds"
    )
    by_lang = broadcast_if_small(by_lang, estimate_table_bytes(by_lang))
    by_group = compute_limits(["lang", "source"], "own", min_group)
    corpus_limits = compute_limits([], "of_corpus", 0).scalar()
    limits = coalesce("own", "of_language", corpus_limits).alias("limits")
    return join_on(by_group, by_lang, ["lang"], "left", ["lang"]).select(
        "lang", "source", limits
    )


def _count_repeated_words(df: DataFrame) -> DataFrame:
    """Replace ``words`` with ``n_repeat_words``, sorting n-grams to make duplicates adjacent."""
    words, ngrams, sorted_ngrams, starts = map(
        col, ("words", "windows", "ranked", "starts")
    )

    def build_ngram(_: Column, i: Column) -> Column:
        return concat_ws(" ", *(words[i + offset] for offset in range(_REPEAT_WINDOW)))

    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_ngram, next_ngram = (
            get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

    def count_new_words(start: Column, i: Column) -> Column:
        return least(start - get(starts, i - 1), lit(_REPEAT_WINDOW))

    indexed = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("at"))
    )
    has_repeats = size(array_distinct(ngrams)) < size(ngrams)
    n_covered = aggregate(
        transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
    )
    start_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    return (
        df.withColumn("windows", transform(start_words, build_ngram))
        .withColumn("ranked", when(has_repeats, sort_array(indexed)))
        .withColumn("starts", sort_array(F.filter(sorted_ngrams, is_duplicate)["at"]))
        .withColumn("n_repeat_words", coalesce(n_covered, lit(0)).cast("long"))
        .drop("words", "windows", "ranked", "starts")
    )
