"""One-step and recursive multi-step forecasts from a demand network.

Recursive forecasting is sequential in time but parallel across series. All steps of a series
run in one task, on the single row that ``series.series_profiles`` produces for it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    date_add,
    element_at,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
)

from tillcast.functions import arrays
from tillcast.functions.rounding import round2
from tillcast.models.scoring import (
    Forecaster,
    Network,
    Rollout,
    repartition_for_scoring,
)
from tillcast.operators.series import SKU, scaled, unscaled
from tillcast.settings import HOLDOUT, HORIZON, WINDOW


def one_step_rollout(scaled_windows: Column) -> Rollout:
    return Rollout(scaled_windows, floor=lit(0.0), steps=1)


def recursive_rollout(units: Column, steps: int, holding_out: int = 0) -> Rollout:
    """Build a rollout from ``units``, excluding the last ``holding_out`` values.

    The input window is scaled with the row's scaler.
    """
    window = arrays.take_last(units, WINDOW, skipping=holding_out)
    return Rollout(transform(window, scaled), floor=scaled(lit(0.0)), steps=steps)


def unscale_predictions(predictions: Column) -> Column:
    return transform(predictions, unscaled)


def score_windows(windows: DataFrame, network: Network) -> DataFrame:
    """Add the one-step prediction as ``y_hat`` (scaled) and ``predicted_units`` (unscaled).

    Windows are many times larger than the source sales rows, so they are scored without a shuffle.
    """
    scored = windows.withColumn("y_hat", network.column(one_step_rollout(col("x")))[0])
    return scored.withColumn("predicted_units", unscaled(col("y_hat")))


def build_forecast_records(
    profiles: DataFrame, model: Forecaster, horizon: int = HORIZON
) -> DataFrame:
    """Add each series' forecast and backtest, in the format of an issued forecast.

    ``points`` holds the forecast dates and units, rounded to two decimals. ``replayed`` holds the
    recursive forecast of the holdout period, and ``holdout_errors`` is that minus actual units.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least one day.")
    units = col("history.units")
    rollouts = {
        "points": recursive_rollout(units, horizon),
        "replayed": recursive_rollout(units, HOLDOUT, holding_out=HOLDOUT),
    }
    last_date = element_at("history", -1)["sale_date"]

    def build_point(prediction: Column, offset: Column) -> Column:
        day = date_add(last_date, offset + 1)
        return struct(
            day.alias("sale_date"), round2(unscaled(prediction)).alias("units")
        )

    records = model.apply(profiles, rollouts).withColumns(
        {
            "points": transform("points", build_point),
            "replayed": unscale_predictions(col("replayed")),
        }
    )
    errors = arrays.difference(col("replayed"), arrays.take_last(units, HOLDOUT))
    return records.withColumn("holdout_errors", errors)


def forecast(
    profiles: DataFrame,
    model: Forecaster,
    keys: Sequence[str] = SKU,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return one forecast row per series and ``step``, dated from that series' last sale."""
    records = build_forecast_records(profiles, model, horizon)
    steps = records.select(*keys, posexplode_outer("points").alias("offset", "point"))
    return steps.selectExpr(*keys, "offset + 1 AS step", "point.*")


def build_forecast_arrays(profiles: DataFrame, model: Forecaster) -> DataFrame:
    """Return one row per series with ``first_forecast_date``, daily ``units`` and their total."""
    records = build_forecast_records(profiles, model).withColumns(
        {
            "first_forecast_date": col("points")[0]["sale_date"],
            "units": col("points.units"),
        }
    )
    return records.withColumn("total_units", round2(arrays.total(col("units"))))


def backtest(
    profiles: DataFrame, model: Forecaster, keys: Sequence[str] = SKU
) -> DataFrame:
    """Return actual and predicted units per series and holdout step. Actuals are never fed back."""
    holdout = arrays.take_last(col("history"), HOLDOUT).alias("sold")
    pairs = posexplode_outer(arrays_zip(holdout, "replayed")).alias("offset", "pair")
    return (
        build_forecast_records(profiles, model)
        .select(*keys, pairs)
        .selectExpr(
            *keys,
            "offset + 1 AS step",
            "pair.sold.sale_date",
            "pair.sold.units AS actual",
            "pair.replayed AS predicted",
        )
    )


def predict_next_units_by_model(
    profiles: DataFrame, networks: Mapping[str, Network]
) -> DataFrame:
    """Return one row per series and network, with that network's one-step prediction."""
    rollout = recursive_rollout(col("history.units"), steps=1)
    predictions = (
        struct(
            lit(name).alias("model_name"),
            unscaled(network.column(rollout)[0]).alias("next_units"),
            lit(network.weights.size).cast("long").alias("weight_count"),
        )
        for name, network in networks.items()
    )
    return repartition_for_scoring(profiles).select("*", inline(array(*predictions)))
