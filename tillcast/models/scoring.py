"""Vectorized inference of demand networks on DataFrames, one Arrow batch at a time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql.functions import arrow_udf, expr, pmod, xxhash64

from tillcast.models.matrices import to_list_array, to_matrix
from tillcast.models.network import predict_autoregressive
from tillcast.operators.skew import HotGroups
from tillcast.session import task_count


class Rollout(NamedTuple):
    """Inputs for an autoregressive forecast of ``steps`` values from scaled ``windows``.

    Predictions are clipped to a minimum of ``floor`` before being fed back as input.
    """

    windows: Column
    floor: Column
    steps: int


class Forecaster(Protocol):
    def apply(self, df: DataFrame, rollouts: Mapping[str, Rollout]) -> DataFrame:
        """Add an array column of scaled predictions for each rollout, named after its key."""


@dataclass(frozen=True)
class Network:
    """A single network for all rows. At a fixed 19,009 weights, it is copied to every task."""

    weights: np.ndarray

    def apply(self, df: DataFrame, rollouts: Mapping[str, Rollout]) -> DataFrame:
        return repartition_for_scoring(df).withColumns(
            {n: self.column(r) for n, r in rollouts.items()}
        )

    def column(self, rollout: Rollout) -> Column:
        weights, steps = self.weights, rollout.steps

        @arrow_udf("array<double>")
        def demand_network(windows: pa.Array, floors: pa.Array) -> pa.Array:
            return to_list_array(
                predict_autoregressive(
                    weights, to_matrix(windows), floors.to_numpy(), steps
                )
            )

        return demand_network(rollout.windows, rollout.floor)


@dataclass(frozen=True)
class NetworkPerGroup:
    """One network per group (e.g. retailer), from a table of ``weights`` and ``shards`` counts.

    The table grows with the number of groups, so it is cogrouped with the input instead of
    broadcast. Large groups are split into shards, each with its own copy of the network.
    """

    networks: DataFrame
    groups: HotGroups

    def apply(self, df: DataFrame, rollouts: Mapping[str, Rollout]) -> DataFrame:
        steps = {name: rollout.steps for name, rollout in rollouts.items()}
        floors = {f"_{name}_floor": rollout.floor for name, rollout in rollouts.items()}
        # The alias creates a new attribute; the two sides of a cogroup must not share one.
        shard_counts = self.networks.selectExpr(*self.groups.keys, "shards AS shards")
        df = (
            self.groups.join(df, shard_counts, spread_by=df.columns)
            .withColumn("shard", pmod(xxhash64(*df.columns), "shards"))
            .withColumns(
                {name: rollout.windows for name, rollout in rollouts.items()} | floors
            )
        )

        def score_shard(shard_rows: pa.Table, network: pa.Table) -> pa.Table:
            for name in steps if shard_rows.num_rows else ():
                predictions = predict_autoregressive(
                    to_matrix(network["weights"])[0],
                    to_matrix(shard_rows[name]),
                    shard_rows[f"_{name}_floor"].to_numpy(),
                    steps[name],
                )
                column_index = shard_rows.schema.get_field_index(name)
                column = to_list_array(predictions).cast(shard_rows[name].type)
                shard_rows = shard_rows.set_column(column_index, name, column)
            return shard_rows

        cogrouped = cogroup_by_shard(df, self.networks, self.groups.keys)
        return cogrouped.applyInArrow(score_shard, df.schema).drop(
            "shards", "shard", *floors
        )


def cogroup_by_shard(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Replicate each row of ``group_df`` per ``shard`` and cogroup it with that shard of ``df``."""
    replicated = group_df.withColumn("shard", expr("explode(sequence(0L, shards - 1))"))
    shard_keys = (*keys, "shards", "shard")
    num_tasks = task_count(df.sparkSession)
    left, right = (
        side.repartition(num_tasks, *shard_keys).groupBy(*shard_keys)
        for side in (df, replicated)
    )
    return left.cogroup(right)


def repartition_for_scoring(df: DataFrame) -> DataFrame:
    """Repartition for parallelism: Spark sizes tasks by bytes, but inference is CPU-bound."""
    return df.repartition(task_count(df.sparkSession))
