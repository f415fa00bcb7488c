"""Evaluate forecast accuracy against historical sales."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    arrays_zip,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline_outer,
    lit,
    posexplode_outer,
    row_number,
    struct,
)

from tillcast.frames import merge_on_keys
from tillcast.functions import arrays
from tillcast.functions.rounding import exact_mean2
from tillcast.models.matrices import to_matrix
from tillcast.models.network import predict_autoregressive
from tillcast.models.scoring import Forecaster, Network, repartition_for_scoring
from tillcast.operators.forecasting import (
    recursive_rollout,
    unscale_predictions,
    one_step_rollout,
)
from tillcast.operators.ordering import plan_ordering
from tillcast.operators.planning import overall_errors, with_errors
from tillcast.operators.series import (
    STORE_ORDERING,
    TrainingSet,
    attribute_aggregates,
    scaler_moments,
    with_scale,
)
from tillcast.session import core_aligned_task_count
from tillcast.settings import HOLDOUT, HORIZON, TOLERANCE, WEEK, WINDOW
from tillcast.sources.scratch import materialize

_ERROR_SUMS_SCHEMA = (
    "epoch int, trained bigint, tested bigint, train_squares double, test_squares double, "
    "test_distances double, zero_squares double, last_value_squares double"
)


def product_aggregates() -> list[Column]:
    """Return the aggregates that ``series_profiles`` must add for ``sku_metrics``."""
    return [
        *attribute_aggregates(),
        exact_mean2(col("units_sold")).alias("avg_daily_units"),
    ]


def sku_metrics(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each SKU's backtest MAE and RMSE in units, along with its mean demand."""
    return with_errors(records).select(
        *scope, "sku_id", "sku_name", "category", "mae", "rmse", "avg_daily_units"
    )


def model_summary(
    records: DataFrame,
    training: TrainingSet,
    model: Forecaster,
    model_name: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Summarize window counts, the one-step test error and the mean backtest errors.

    ``overall_mae`` and ``overall_rmse`` weight all SKUs equally, regardless of volume.
    """
    test_windows = training.split.filter("NOT is_train").select(*scope, "x", "y")
    scored = model.apply(test_windows, {"y_hat": one_step_rollout(col("x"))})
    summaries = [
        training.sizes,
        with_errors(records)
        .groupBy(*scope)
        .agg(count("*").alias("skus"), *overall_errors()),
        scored.groupBy(*scope).agg(expr("avg(abs(y - y_hat[0])) AS test_mae")),
    ]
    return merge_on_keys(summaries, scope).select(
        *scope,
        lit(model_name).alias("model_name"),
        lit(WINDOW).alias("window_size"),
        lit(HORIZON).alias("horizon_days"),
        "train_windows",
        "test_windows",
        coalesce("skus", lit(0)).alias("skus"),
        "overall_mae",
        "overall_rmse",
        coalesce(bround("test_mae", 4), lit(0.0)).alias("scaled_test_mae"),
    )


def one_step_errors(split: DataFrame, networks: Mapping[int, Network]) -> DataFrame:
    """Compute train MSE, test MSE and test MAE for each epoch's network.

    All networks are scored in one pass. ``zero_mse`` and ``last_value_mse`` are the test
    errors of two baselines: predicting the series mean, and repeating the last value.
    """
    weights_by_epoch = {epoch: network.weights for epoch, network in networks.items()}

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield error sums per batch and network, to avoid returning every prediction to Spark."""
        for batch in filter(len, batches):
            x = to_matrix(batch["x"])
            y = batch["y"].to_numpy()
            is_train = batch["is_train"].to_numpy(zero_copy_only=False)
            is_test = ~is_train
            for epoch, weights in weights_by_epoch.items():
                errors = (
                    predict_autoregressive(weights, x, np.zeros(len(x)), steps=1)[:, 0]
                    - y
                )
                batch_sums = {
                    "epoch": np.int32(epoch),
                    "trained": is_train.sum(),
                    "tested": is_test.sum(),
                    "train_squares": np.square(errors[is_train]).sum(),
                    "test_squares": np.square(errors[is_test]).sum(),
                    "test_distances": np.abs(errors[is_test]).sum(),
                    "zero_squares": np.square(y[is_test]).sum(),
                    "last_value_squares": np.square(y[is_test] - x[is_test, -1]).sum(),
                }
                yield pa.RecordBatch.from_pylist([batch_sums])

    # Hash partitioning avoids the sort of all windows that round-robin partitioning requires.
    partitioned = split.repartition(
        core_aligned_task_count(split.sparkSession), "sku_id", "pos"
    )
    error_sums = partitioned.select("is_train", "x", "y").mapInArrow(
        sum_errors, _ERROR_SUMS_SCHEMA
    )
    return error_sums.groupBy("epoch").agg(
        expr("try_divide(sum(train_squares), sum(trained)) AS train_mse"),
        expr("try_divide(sum(test_squares), sum(tested)) AS test_mse"),
        expr("try_divide(sum(test_distances), sum(tested)) AS test_mae"),
        expr("try_divide(sum(zero_squares), sum(tested)) AS zero_mse"),
        expr("try_divide(sum(last_value_squares), sum(tested)) AS last_value_mse"),
    )


def compare_forecasters(
    profiles: DataFrame, networks: Mapping[str, Network]
) -> DataFrame:
    """Compute holdout MAE per SKU for each network and two naive baselines, and flag the best."""
    units = col("history.units")
    rollout = recursive_rollout(units, HOLDOUT, holding_out=HOLDOUT)
    predictions = [
        *(
            (name, unscale_predictions(network.column(rollout)))
            for name, network in networks.items()
        ),
        ("last_value", _seasonal_naive_forecast(units, 1)),
        ("last_week", _seasonal_naive_forecast(units, WEEK)),
    ]
    scores = (
        struct(
            lit(name).alias("forecaster"), _holdout_mae(predicted, units).alias("mae")
        )
        for name, predicted in predictions
    )
    return (
        repartition_for_scoring(profiles)
        .select("sku_id", array(*scores).alias("scores"))
        .select(
            "sku_id", array_min("scores.mae").alias("lowest"), inline_outer("scores")
        )
        .withColumn("is_best", col("mae") <= col("lowest") + TOLERANCE)
        .drop("lowest")
    )


def holdout_comparison(profiles: DataFrame, model: Forecaster) -> DataFrame:
    """Add ``actual`` and ``predicted`` holdout values, plus the model and last-value MAE."""
    units = col("history.units")
    scored = model.apply(
        profiles, {"predicted": recursive_rollout(units, HOLDOUT, holding_out=HOLDOUT)}
    )
    return scored.withColumn(
        "predicted", unscale_predictions(col("predicted"))
    ).withColumns(
        {
            "actual": arrays.take_last(units, HOLDOUT),
            "mae": _holdout_mae(col("predicted"), units),
            "last_value_mae": _holdout_mae(_seasonal_naive_forecast(units, 1), units),
        }
    )


def rolling_origin_backtest(daily: DataFrame, model: Forecaster) -> DataFrame:
    """Backtest each store and SKU series with an origin every 14 rows back from its end.

    Each fold forecasts using only the rows up to its origin.
    """
    by_date = Window.partitionBy(*STORE_ORDERING.keys).orderBy("sale_date")
    full_window = by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expanding_window = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = scaler_moments(col("units_sold"))
    df = daily.select(
        *STORE_ORDERING.keys,
        col("sale_date").alias("origin_date"),
        row_number().over(by_date).alias("known_rows"),
        (count("*").over(full_window) - row_number().over(by_date)).alias("later_rows"),
        collect_list("units_sold")
        .over(by_date.rowsBetween(1 - WINDOW, HOLDOUT))
        .alias("units"),
        *(
            moment.over(expanding_window).alias(name)
            for name, moment in moments.items()
        ),
    )
    origins = df.filter(
        f"known_rows >= {WINDOW} AND later_rows > 0 AND later_rows % {HOLDOUT} = 0"
    )

    units = col("units")
    rollout = recursive_rollout(units, HOLDOUT, holding_out=HOLDOUT)
    errors = arrays.difference(
        unscale_predictions(col("predicted")), arrays.take_last(units, HOLDOUT)
    )
    folds = model.apply(with_scale(origins), {"predicted": rollout}).withColumn(
        "errors", errors
    )
    return folds.select(
        *STORE_ORDERING.keys,
        (col("later_rows") / HOLDOUT).cast("int").alias("fold"),
        "origin_date",
        arrays.mean_absolute(col("errors")).alias("mae"),
        arrays.root_mean_square(col("errors")).alias("rmse"),
    )


def forecast_intervals(records: DataFrame, tail_percent: int = 10) -> DataFrame:
    """Compute a prediction interval per forecast day from the scaled backtest errors of all SKUs.

    The bounds are exact order statistics of each step's residuals, excluding ``tail_percent``
    of them in each tail.
    """
    pairs = posexplode_outer(arrays_zip("points", "holdout_errors")).alias(
        "offset", "pair"
    )
    steps = records.select("sku_id", "scale", pairs).selectExpr(
        "sku_id",
        "offset + 1 AS step",
        "pair.points.*",
        "scale",
        "-pair.holdout_errors / scale AS residual",
    )
    steps = materialize(steps, "forecast-steps")
    ranked = plan_ordering(steps, ["step"], ["residual", "sku_id"]).scan(
        steps, position="rank", totals={"skus": count("*")}
    )
    percentiles = {"low": tail_percent, "high": 100 - tail_percent}
    bounds = ranked.groupBy("step").agg(
        *(
            expr(
                f"max(residual) FILTER (WHERE rank = ({percent} * skus + 99) div 100) AS {name}"
            )
            for name, percent in percentiles.items()
        )
    )
    # Safe to broadcast: there is only one row of bounds per horizon step.
    return steps.join(broadcast(bounds), "step").selectExpr(
        "sku_id",
        "step",
        "sale_date",
        "units",
        "greatest(units + low * scale, 0) AS lower_units",
        "greatest(units + high * scale, 0) AS upper_units",
    )


def _seasonal_naive_forecast(units: Column, period: int) -> Column:
    last_season = arrays.take_last(units, period, skipping=HOLDOUT)
    return flatten(array_repeat(last_season, HOLDOUT // period))


def _holdout_mae(predicted: Column, units: Column) -> Column:
    return arrays.mean_absolute(
        arrays.difference(predicted, arrays.take_last(units, HOLDOUT))
    )
