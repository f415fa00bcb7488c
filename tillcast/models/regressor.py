"""One-step-ahead store demand regression on lag, calendar, price and promotion features.

The network uses only past units sold, so this model measures what the other features add. All
units are normalized by the series' recent level, so one linear model fits products of any
volume, and weekday and promotion effects are multiplicative rather than additive.
"""

import math
from dataclasses import replace
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dayname, expr, isnotnull, lit

from tillcast.operators.cleaning import clean_sales, plan_store_ordering
from tillcast.operators.features import with_mean_and_deviation
from tillcast.operators.ordering import Lags
from tillcast.operators.series import STORE_ORDERING
from tillcast.operators.summaries import is_promoted
from tillcast.session import task_count
from tillcast.settings import HOLDOUT, WEEK

_LEVEL_ROWS = 4 * WEEK
_SAME_WEEKDAYS = 8
_LAG_FEATURES = [f"relative_lag_{lag}" for lag in range(1, WEEK + 1)]
_NUMERIC_FEATURES = [
    *_LAG_FEATURES,
    "relative_std",
    "relative_weekday",
    "smallness",
    "promo",
    "log_price",
]
_HASHED_FEATURES = ["weekday", "category_weekday", "category_promo"]
_HASH_BUCKETS = 256
_RIDGE_PENALTY = 1e-4


def build_examples_from_sales(
    sales: DataFrame, lines_per_task: int = 250_000
) -> DataFrame:
    """Clean raw sales and run ``build_demand_examples``, scaling partitions with the row count.

    Each task sorts its rows three times, so it needs many times their shuffle size in memory.
    """
    ordering = plan_store_ordering(sales)
    min_tasks = math.ceil(sales.count() / lines_per_task)
    if min_tasks <= 1:
        return build_demand_examples(clean_sales(sales, ordering))
    n_tasks = max(min_tasks, task_count(sales.sparkSession))
    daily = clean_sales(sales, replace(ordering, tasks=n_tasks))
    return build_demand_examples(
        daily.repartition(n_tasks, *STORE_ORDERING.keys) if ordering.cuts else daily
    )


def build_demand_examples(daily: DataFrame) -> DataFrame:
    """Build features without target leakage for rows that have at least a week of prior rows."""
    lags = Lags("units_sold", WEEK)
    by_date = Window.partitionBy(*STORE_ORDERING.keys).orderBy("sale_date")
    by_weekday = Window.partitionBy(*STORE_ORDERING.keys, "weekday").orderBy(
        "sale_date"
    )
    covariates = {
        "weekday": dayname("sale_date"),
        "promo": is_promoted().cast("double"),
    }
    df = STORE_ORDERING.scan(daily.withColumns(covariates), lags=lags).withColumns(
        {
            # Add one to keep the level positive for products with no sales.
            "level": avg("units_sold").over(by_date.rowsBetween(-_LEVEL_ROWS, -1)) + 1,
            "weekday_mean": avg("units_sold").over(
                by_weekday.rowsBetween(-_SAME_WEEKDAYS, -1)
            ),
        }
    )
    df = df.filter(isnotnull(lags.names[-1]))
    return with_mean_and_deviation(
        df, lags.names, "prior_mean", "prior_std"
    ).selectExpr(
        "line_id",
        *STORE_ORDERING.keys,
        "sale_date",
        "units_sold AS actual",
        f"{lags.names[0]} AS lag_1",
        "level",
        *(
            f"float({lag} / level) AS {name}"
            for lag, name in zip(lags.names, _LAG_FEATURES)
        ),
        "float(prior_std / level) AS relative_std",
        "float(coalesce(weekday_mean, prior_mean) / level) AS relative_weekday",
        "float(1 / level) AS smallness",
        "promo",
        "float(log1p(greatest(unit_price, 0))) AS log_price",
        "weekday",
        "concat_ws('/', category, weekday) AS category_weekday",
        "if(promo = 1, category, NULL) AS category_promo",
    )


def flag_test_period(
    examples: DataFrame, sales: DataFrame, days: int = HOLDOUT
) -> DataFrame:
    """Add ``is_test``, marking the last ``days`` days up to the latest date in ``sales``."""
    last_date = sales.agg(F.max("sale_date")).first()[0]
    is_test = (
        col("sale_date") > last_date - timedelta(days) if last_date else lit(False)
    )
    return examples.withColumn("is_test", is_test)


def fit_feature_regressor(examples: DataFrame) -> PipelineModel | None:
    """Fit a weighted ridge regression in a single pass. Return None for empty input."""
    if examples.isEmpty():
        return None
    stages = [
        FeatureHasher(
            inputCols=_HASHED_FEATURES, outputCol="hashed", numFeatures=_HASH_BUCKETS
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "hashed"], outputCol="features"),
        LinearRegression(weightCol="level", regParam=_RIDGE_PENALTY, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", expr("actual / level"))
    )


def predict_demand(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted`` units, falling back to the series' recent mean if ``model`` is None."""
    if model is None:
        return examples.withColumn("predicted", col("level") - 1)
    predicted_units = expr("greatest(prediction * level, 0)")
    return model.transform(examples).withColumn("predicted", predicted_units)
