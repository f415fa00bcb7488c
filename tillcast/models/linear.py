"""Linear baseline forecaster, trained on the same windows as the network."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tillcast.models.matrices import to_list_array, to_matrix
from tillcast.settings import WINDOW

COEFFICIENTS_SCHEMA = (
    "lag_rows int, coefficient double, train_mse double, test_mse double"
)

# Terms per window: the intercept, the lagged values (most recent first) and the target.
_TERM_COUNT = WINDOW + 2
# Singular values below this fraction of the largest are rounding noise and are treated as zero.
_RANK_TOLERANCE = 1e-12


def fit_linear_forecaster(windows: DataFrame) -> DataFrame:
    """Fit minimum-norm least squares on the ``is_train`` windows.

    ``lag_rows`` 0 is the intercept. A single pass accumulates the train and test Gram matrices,
    which are enough to compute the coefficients and the MSE of both splits.
    """
    partial = windows.select("is_train", "x", "y").mapInArrow(
        _sum_products, "sums array<double>"
    )
    entries = partial.select(posexplode("sums")).groupBy("pos").sum("col").collect()
    gram_matrices = np.zeros((2, _TERM_COUNT, _TERM_COUNT))
    for position, value in entries:
        gram_matrices.flat[position] = value
    train, test = gram_matrices
    if train[0, 0] == 0:
        return windows.sparkSession.createDataFrame([], COEFFICIENTS_SCHEMA)

    coefficients = np.linalg.lstsq(
        train[:-1, :-1], train[:-1, -1], rcond=_RANK_TOLERANCE
    )[0]
    residual_coefs = np.append(coefficients, -1)
    errors = {
        name: (
            max(residual_coefs @ gram @ residual_coefs / gram[0, 0], 0.0)
            if gram[0, 0]
            else None
        )
        for name, gram in (("train_mse", train), ("test_mse", test))
    }
    rows = [
        {"lag_rows": lag, "coefficient": c, **errors}
        for lag, c in enumerate(coefficients)
    ]
    return windows.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows), COEFFICIENTS_SCHEMA
    )


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram_matrices = np.zeros((2, _TERM_COUNT, _TERM_COUNT))
    for batch in batches:
        lags = to_matrix(batch["x"])[:, ::-1]
        terms = np.column_stack([np.ones(len(batch)), lags, batch["y"].to_numpy()])
        is_train = batch["is_train"].to_numpy(zero_copy_only=False)
        for gram, split_terms in zip(
            gram_matrices, (terms[is_train], terms[~is_train])
        ):
            gram += split_terms.T @ split_terms
    yield pa.record_batch({"sums": to_list_array(gram_matrices.reshape(1, -1))})
