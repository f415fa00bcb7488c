"""Connected components of a document graph, with a bounded number of edges per task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from tillcast.llm.corpus import join_by_key, store

EDGE_SCHEMA = "doc_id long, component long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to the minimum ID in its ``component``.

    The minimum ID itself has no output row. Each iteration contracts the edges within every
    partition, then applies pointer jumping, which halves the longest path.
    Edges are partitioned by their larger ID, so the hub of a large star does not cause skew.
    """
    edges = store(edges.toDF("doc_id", "component"), "links")
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        edges = store(
            edges.repartition(num_partitions, "doc_id").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            ),
            "stars",
        )
        if _is_star_forest(edges):
            return edges
        parents = (
            edges.groupBy("doc_id").agg(F.min("component")).toDF("component", "next")
        )
        joined = join_by_key(edges, parents, "component", "left")
        edges = joined.select(
            "doc_id", coalesce("next", "component").alias("component")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every source vertex has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(
        posexplode(array("component", "doc_id")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("n")
    )
    return degrees.filter("points = 1 AND n > 1").count() == 0


def _contract_edges(batches):
    """Map each document to the minimum ID it is connected to within this partition."""
    pairs = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not pairs:
        return
    ids, edges = np.unique(np.concatenate(pairs), return_inverse=True)
    root = np.arange(len(ids))
    while (unmerged := root[edges[:, 0]] != root[edges[:, 1]]).any():
        edges = root[edges[unmerged]]
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
    non_root = root != np.arange(len(ids))
    yield pa.record_batch({"doc_id": ids[non_root], "component": ids[root[non_root]]})
