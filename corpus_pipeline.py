"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last return the ``documents`` columns and ignore extra
input columns. Rows with a null ID are dropped, rows are deduplicated by ID, other nulls are
preserved, and empty input produces empty output. The stages reduce the session's Arrow batch size,
and that setting must still be in effect when their results are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillcast.llm.corpus import (
    DOCUMENT_COLUMNS,
    deduplicate_documents,
    join_by_document,
    limit_arrow_batches,
    load_table,
    store,
    store_result,
)
from tillcast.llm.decontamination import find_contamination
from tillcast.llm.near_duplicates import near_duplicate_classes
from tillcast.llm.packing import pack_pieces
from tillcast.llm.queries import DECISION_THRESHOLD, default_tokenizer_file
from tillcast.llm.substrings import deduplicate_substrings
from tillcast.llm.tokenizing import tokenize_pieces
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.sources.scratch import scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep empty texts."""
    limit_arrow_batches(spark)
    labels = load_table(spark, sf_dir, "labels").select(
        "doc_id", col("toxic").alias("label")
    )
    model = fit_toxicity(load_table(spark, sf_dir, "documents"), labels)
    scored_docs = score_toxicity(docs, model, carry=DOCUMENT_COLUMNS)
    return scored_docs.filter(col("score") < DECISION_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    limit_arrow_batches(spark)
    return _exclude_documents(docs, near_duplicate_classes(docs).filter("is_duplicate"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word."""
    limit_arrow_batches(spark)
    deduplicated_docs = deduplicate_substrings(docs, carry=DOCUMENT_COLUMNS)
    remaining_docs = deduplicated_docs.filter("n_removed = 0 OR n_removed < n_words")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return remaining_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or paraphrased."""
    limit_arrow_batches(spark)
    contamination_df = find_contamination(docs, load_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, contamination_df.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a training sequence."""
    limit_arrow_batches(spark)
    return pack_pieces(tokenize_pieces(docs, default_tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sequence_packing", pack_sequences),
]


@scratch_scope()
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing to Parquet between stages."""
    docs = load_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return store_result(last_stage(spark, docs, sf_dir), last_name)


def _exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    deduplicated_docs = deduplicate_documents(docs, DOCUMENT_COLUMNS)
    return join_by_document(
        deduplicated_docs, rejected_docs.select("doc_id"), "left_anti"
    )
