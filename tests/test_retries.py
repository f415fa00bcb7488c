"""Test that task failures and lost cached blocks do not affect results."""

import numpy as np
from pyspark import TaskContext

from tests.comparing import assert_same_rows
from tillcast.operators.series import prepare_series, split_windows, training_windows
from tillcast.sources.tables import load_table


def inject_task_failure(df):
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retries_produce_identical_training_windows(
    spark, awkward_data, eager_splitting
):
    sales_df = load_table(spark, awkward_data, "retail_sales")
    expected_df, retried_df = (
        training_windows(*prepare_series(df)).select("line_id", "pos", "x", "y")
        for df in (sales_df, inject_task_failure(sales_df.repartition(3)))
    )
    assert_same_rows(inject_task_failure(retried_df), expected_df)
