"""Intent classifier trained on labelled questions, for phrasings the keyword rules miss."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillcast.operators.questions import INTENTS

_HASH_BUCKETS = 1 << 14
_TEST_SPLIT_MODULUS = 5
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def assign_splits(questions: DataFrame) -> DataFrame:
    """Add ``data_role``: 'test' for every fifth id, else 'train'; 'unlabelled' if no valid tag."""
    split = when(col("question_id") % _TEST_SPLIT_MODULUS == 0, "test").otherwise(
        "train"
    )
    is_labelled = col("tagged_intent").isin(*INTENTS)
    return questions.withColumn(
        "data_role", when(is_labelled, split).otherwise("unlabelled")
    )


def fit_intent_classifier(train_df: DataFrame) -> PipelineModel | None:
    """Fit Naive Bayes on the unigrams and bigrams of ``text``. Return None for empty input.

    Training takes a single pass, and feature hashing makes model size independent of vocabulary.
    """
    train_df = train_df.select("text", "tagged_intent")
    indexer = StringIndexer(inputCol="tagged_intent", outputCol="label").fit(train_df)
    if not indexer.labels:
        return None
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=_WORD_PATTERN, gaps=False
        ),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(
            inputCol="words",
            outputCol="word_set",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        HashingTF(
            inputCol="pairs",
            outputCol="pair_set",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        VectorAssembler(inputCols=["word_set", "pair_set"], outputCol="features"),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="predicted_intent", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))


def predict_intents(questions: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_intent``, falling back to the keyword-based intent if ``model`` is None."""
    if model is None:
        return questions.withColumn("predicted_intent", col("intent"))
    return model.transform(questions).select(*questions.columns, "predicted_intent")
