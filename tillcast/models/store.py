"""Save and load networks as tables of named tensors, together with their scalers."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.models.network import TENSOR_SHAPES, WEIGHT_COUNT, unpack_weights
from tillcast.models.scoring import Network
from tillcast.operators.series import SCALER_COLUMNS, SCALERS_SCHEMA
from tillcast.sources.files import read_table, write_table
from tillcast.sources.tables import SCHEMAS

# Maximum networks loaded onto the driver at once (150 KB each). Use NetworkPerGroup for more.
MAX_LOADED_NETWORKS = 256


class SavedModel(NamedTuple):
    networks: dict[str, Network]
    scalers: DataFrame


def load_networks(model_weights: DataFrame) -> dict[str, Network]:
    """Load networks, keyed by model name, from a table with one row per model and tensor."""
    row_limit = MAX_LOADED_NETWORKS * len(TENSOR_SHAPES)
    rows = model_weights.take(row_limit + 1)
    if len(rows) > row_limit:
        raise ValueError(
            f"Cannot load more than {MAX_LOADED_NETWORKS} networks at once."
        )
    rows_by_key = {(row.model_name, row.tensor_name): row for row in rows}

    networks = {}
    for model_name in sorted({row.model_name for row in rows}):
        weights = np.empty(WEIGHT_COUNT)
        for name, tensor in unpack_weights(weights).items():
            row = rows_by_key.get((model_name, name))
            if row is None or tuple(row.dims) != tensor.shape:
                raise ValueError(
                    f"Model {model_name!r} lacks {name} of shape {tensor.shape}."
                )
            tensor[:] = np.reshape(row.weights, tensor.shape)
        networks[model_name] = Network(weights)
    return networks


def load_network(model_weights: DataFrame, name: str = "live") -> Network:
    networks = load_networks(model_weights.filter(col("model_name") == name))
    if not networks:
        raise ValueError(f"There is no stored model named {name!r}.")
    return networks[name]


def explode_tensors(networks: DataFrame) -> DataFrame:
    """Explode each flat ``weights`` array into one row per tensor, with its name and shape."""
    tensor_exprs = (
        f"named_struct('tensor_name', '{name}', 'dims', array({', '.join(map(str, indices.shape))}),"
        f" 'weights', slice(weights, {indices.min()}, {indices.size}))"
        for name, indices in unpack_weights(np.arange(1, WEIGHT_COUNT + 1)).items()
    )
    id_columns = (name for name in networks.columns if name != "weights")
    return networks.selectExpr(*id_columns, f"inline(array({', '.join(tensor_exprs)}))")


def save_model(
    networks: Mapping[str, Network], scalers: DataFrame, model_dir: str
) -> None:
    """Write ``model_weights.parquet`` and ``scalers.parquet`` into ``folder``."""
    weights = [network.weights.astype(np.float64) for network in networks.values()]
    weights_table = pa.table({"model_name": list(networks), "weights": weights})
    tensors = explode_tensors(scalers.sparkSession.createDataFrame(weights_table))
    write_table(tensors, f"{model_dir}/model_weights.parquet")
    write_table(
        scalers.select("sku_id", *SCALER_COLUMNS), f"{model_dir}/scalers.parquet"
    )


def load_model(spark: SparkSession, model_dir: str) -> SavedModel:
    weights = read_table(
        spark, f"{model_dir}/model_weights.parquet", SCHEMAS["model_weights"]
    )
    scalers = read_table(spark, f"{model_dir}/scalers.parquet", SCALERS_SCHEMA)
    return SavedModel(load_networks(weights), scalers)
