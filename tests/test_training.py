"""Tests for the network's numerical correctness and distributed training on Spark."""

import statistics
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pytest

from tests import brute_force as slow
from tests.builders import make_dataframe, random_weights, series, weekly_pattern
from tests.comparing import collect_by_key
from tillcast.models import network
from tillcast.models.scoring import Network
from tillcast.operators.evaluation import one_step_errors
from tillcast.operators.series import prepare_series, split_windows
from tillcast.session import core_aligned_task_count


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        row
        for n in range(6)
        for row in series(f"sku-{n}", weekly_pattern(80, 10 + n, seed=n))
    ]
    return make_dataframe(spark, "retail_sales", rows)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = random_weights(4)
    windows = rng.normal(size=(5, 14))
    targets = rng.normal(size=5)
    loss, gradient = network.loss_and_gradient(
        weights, windows, targets, network.allocate_buffers(windows)
    )

    def reference_loss(params):
        return np.mean(
            [
                (slow.forward_pass(network.unpack_weights(params), x) - y) ** 2
                for x, y in zip(windows, targets)
            ]
        )

    assert loss == pytest.approx(reference_loss(weights))
    for name, shape in network.TENSOR_SHAPES.items():
        perturbation = np.zeros_like(weights)
        network.unpack_weights(perturbation)[name][:] = rng.normal(size=shape) * 1e-7
        loss_delta = reference_loss(weights + perturbation) - reference_loss(
            weights - perturbation
        )
        assert 2 * gradient @ perturbation == pytest.approx(loss_delta, rel=1e-5), name


def test_batches_reuse_buffers_without_leaking_state():
    weights = random_weights(4).astype(np.float32)
    first_batch, second_batch = (
        np.random.default_rng(0).normal(size=(2, 64, 14)).astype(np.float32)
    )
    buffers = network.allocate_buffers(first_batch)
    _, expected_grad = network.loss_and_gradient(
        weights, second_batch, second_batch[:, 0], buffers
    )
    network.loss_and_gradient(weights, first_batch, first_batch[:, 0], buffers)
    tracemalloc.start()
    _, actual_grad = network.loss_and_gradient(
        weights, second_batch, second_batch[:, 0], buffers
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        np.array_equal(expected_grad, actual_grad) and peak_bytes < 2 * weights.nbytes
    )


@pytest.mark.parametrize("partitions, tasks", [(5, 12), (32, 24), (200, 192)])
def test_training_task_count_is_multiple_of_cluster_cores(partitions, tasks):
    mock_spark = Mock(sparkContext=Mock(master="yarn", defaultParallelism=12))
    mock_spark.conf.get.return_value = str(partitions)
    assert core_aligned_task_count(mock_spark) == tasks


def test_one_step_errors_match_reference_without_explode_or_repartition(spark, sales):
    split_df = split_windows(*prepare_series(sales)).stored().split
    weights_by_epoch = {epoch: random_weights(epoch) for epoch in (1, 2)}
    errors_df = one_step_errors(
        split_df.filter("NOT is_train"),
        {epoch: Network(weights) for epoch, weights in weights_by_epoch.items()},
    )
    test_rows = split_df.filter("NOT is_train").select("x", "y").collect()
    actual = collect_by_key("epoch", errors_df)
    for epoch, weights in weights_by_epoch.items():
        residuals = np.array(
            [
                slow.forward_pass(network.unpack_weights(weights), x) - y
                for x, y in test_rows
            ]
        )
        expected = {
            "epoch": epoch,
            "test_mse": np.mean(residuals**2),
            "test_mae": np.mean(abs(residuals)),
            "zero_mse": np.mean([y**2 for _, y in test_rows]),
            "last_value_mse": np.mean([(y - x[-1]) ** 2 for x, y in test_rows]),
        }
        assert actual[epoch].pop("train_mse") is None
        assert actual[epoch] == pytest.approx(expected, rel=1e-9)
    plan = errors_df._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "RoundRobinPartitioning" not in plan
