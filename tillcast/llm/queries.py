"""Predefined corpus reports, each running one operator with its production configuration.

The input directory contains the ``documents``, ``labels`` and ``benchmark`` tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tillcast.llm.corpus import load_table
from tillcast.llm.decontamination import find_contamination
from tillcast.llm.language_model import score_texts
from tillcast.llm.license_rules import FAMILY_KIND
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.near_duplicates import near_duplicate_classes
from tillcast.llm.packing import pack_pieces
from tillcast.llm.quality_classifier import (
    document_statistics,
    fit_quality,
    score_quality,
)
from tillcast.llm.quality_rules import apply_quality_rules
from tillcast.llm.sharding import assign_shards
from tillcast.llm.substrings import deduplicate_substrings
from tillcast.llm.tokenizing import tokenize_pieces
from tillcast.llm.toxicity import fit_toxicity, score_toxicity

DECISION_THRESHOLD = 0.5


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's placement and checksum."""
    pieces = tokenize_pieces(
        load_table(spark, data_dir, "documents"), default_tokenizer_file()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document.

    The ``base`` columns cover all plain MIT, Apache and GPL phrases, even suppressed ones, as an
    audit trail. ``labels`` also includes unsuppressed detections from the more specific rules.
    """
    scanned = scan_licenses(load_table(spark, data_dir, "documents"))
    base = F.filter("detections", lambda detection: detection["kind"] == FAMILY_KIND)
    accepted = F.filter("detections", lambda detection: ~detection["suppressed"])

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base["first_word"]).alias("first_word"),
        array_max(base["first_word"]).alias("last_word"),
        format_labels(base).alias("base_labels"),
        format_labels(concat(base, accepted)).alias("labels"),
        "score",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of labels for evaluation."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(docs, _load_labels(spark, data_dir, "toxic").filter(~held_out))
    n_passages = size("passages").cast("long").alias("n_passages")
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out), "evidence", n_passages
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark item count and highest-overlap item."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    top_position = array_position("leaks.overlap", array_max("leaks.overlap"))
    top_leak = get("leaks", top_position.cast("int") - 1)
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        *(
            top_leak[name].alias(name)
            for name in ("item_id", "cosine", "overlap", "answer_found")
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, flagging all but the smallest id in each as duplicates."""
    return near_duplicate_classes(load_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    statistics = document_statistics(load_table(spark, data_dir, "documents"))
    held_out = _assign_fold(3) == 1
    model = fit_quality(
        statistics, _load_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(statistics, model).select(
        *_prediction_columns(held_out), "raw_score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes its language and source's rules."""
    return apply_quality_rules(load_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("failed_rules", ",").alias("failed_rules")),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a language model trained on 90% of the corpus and a unigram baseline."""
    held_out = _assign_fold(10) == 0
    return score_texts(load_table(spark, data_dir, "documents"), ~held_out).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens"),
        *(col("unigram_score").alias("base_score"), "score", "perplexity"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards balanced by byte size.

    ``grown_shard`` is null because adding a shard moves every boundary when balancing by bytes.
    """
    return assign_shards(load_table(spark, data_dir, "documents"), shards=24).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduped = deduplicate_substrings(
        load_table(spark, data_dir, "documents"), window=50
    )
    single_spaced = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _load_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return load_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return ["doc_id", held_out.alias("held_out"), "score", predicted]
