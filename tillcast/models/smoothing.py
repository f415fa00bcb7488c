"""Simple exponential smoothing per SKU. Needs only one day of sales, so it suits new products."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, count, sort_array, struct

from tillcast.settings import TOLERANCE

ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))


def fit_sku_smoothing(daily: DataFrame) -> DataFrame:
    """Return each SKU's ``alpha`` with the lowest squared error, and its final level.

    Ties go to the smallest alpha. Sales are summed across stores first, so each SKU's collected
    array holds at most one value per day.
    """
    daily_totals = daily.groupBy("sku_id", "sale_date").agg(
        F.sum("units_sold").alias("units")
    )
    units_by_date = sort_array(collect_list(struct("sale_date", "units")))["units"]
    skus = daily_totals.groupBy("sku_id").agg(
        count("*").alias("day_count"), units_by_date.alias("units")
    )
    fit_udf = arrow_udf(
        _fit_best_alpha, "alpha double, sse double, forecast_units double"
    )
    return skus.withColumn("fit", fit_udf("units")).select(
        "sku_id", "day_count", "fit.*"
    )


def _fit_best_alpha(series: pa.Array) -> pa.Array:
    """Grid-search alpha for each series, vectorizing each day's update over series and alphas."""
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    alphas = np.array(ALPHAS)
    levels = np.repeat(values[offsets, None], len(alphas), axis=1)
    squared_errors = np.zeros_like(levels)
    for day in range(1, lengths.max()):
        active = np.flatnonzero(lengths > day)
        errors = values[offsets[active] + day, None] - levels[active]
        squared_errors[active] += errors * errors
        levels[active] += alphas * errors

    is_near_min = (
        squared_errors <= squared_errors.min(axis=1, keepdims=True) + TOLERANCE
    )
    alpha_idx = is_near_min.argmax(axis=1)
    best_idx = np.arange(len(series)), alpha_idx
    fields = {
        "alpha": alphas[alpha_idx],
        "sse": squared_errors[best_idx],
        "forecast_units": levels[best_idx],
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
