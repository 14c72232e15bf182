"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.joins import attach
from roadlake.session import materialize, materialize_to_table

EDGES_PER_TASK = 250_000
LABELS_SCHEMA = "node bigint, component bigint"


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node ID in their component."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        edge_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node ID reachable through one partition's edges."""
    edge_arrays = [
        np.column_stack([batch["left"], batch["right"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, index = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = nodes[label_local_components(len(nodes), index[0::2], index[1::2])]
        yield pa.record_batch({"node": nodes, "component": roots})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node in ``edges`` (``left``, ``right``) with its component's smallest node ID.

    Returns ``node`` and ``component``. Nodes with only self-loops are omitted.

    Edges are range-partitioned into about ``edges_per_task`` rows each, which also splits
    high-degree nodes, and each task contracts its partition. Different labels assigned to the same
    node form the edges of a smaller graph, which is solved recursively. Edges are emitted in both
    directions, so nodes are co-located with their neighbours and long paths halve in every round.
    """
    edges = materialize_to_table(
        edges.select("left", "right").filter(F.col("left") != F.col("right"))
    )
    num_partitions = math.ceil(2 * edges.count() / edges_per_task)
    if num_partitions <= 1:
        return edges.coalesce(1).mapInArrow(_contract_edges, LABELS_SCHEMA)

    contracted = materialize(
        edges.union(edges.select("right", "left"))
        .repartitionByRange(num_partitions, "left", "right")
        .mapInArrow(_contract_edges, LABELS_SCHEMA)
    )
    labels = contracted.groupBy("node").agg(F.min("component").alias("label"))
    label_edges = (
        attach(contracted, labels, ["node"])
        .select(F.col("component").alias("left"), F.col("label").alias("right"))
        .distinct()
    )
    merged = connected_components(label_edges, edges_per_task).withColumnRenamed(
        "node", "label"
    )
    return materialize(
        attach(labels, merged, ["label"], "left").select(
            "node", F.coalesce("component", "label").alias("component")
        )
    )
