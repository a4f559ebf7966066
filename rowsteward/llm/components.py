"""Connected components of an undirected graph, by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into its lowest-ranked neighbour under a random ranking, which shrinks even a long
chain by a constant factor. Iterations are materialized in the shared directory. Once the edge count is within the
per-task limit, a single task labels the remaining graph.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rowsteward.operators.joins import salted_join
from rowsteward.plans.checkpoints import write_scratch_table, scratch_table_and_count
from rowsteward.settings import TASK_GRAPH_EDGES


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given two columns of integer ids, label each linked ``node`` with its smallest reachable id as ``component``."""
    max_task_edges = TASK_GRAPH_EDGES.of(edge_list.sparkSession)
    edges, edge_count = _materialize_edges(edge_list)
    hub_mappings = []
    while edge_count > max_task_edges:
        hub_mappings.append(
            write_scratch_table(_assign_hubs(edges, seed=len(hub_mappings)))
        )
        for endpoint in edges.columns:
            with_hubs = salted_join(
                edges, hub_mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = with_hubs.drop(endpoint).withColumnRenamed("hub", endpoint)
        edges, edge_count = _materialize_edges(edges)
    labels = write_scratch_table(
        edges.coalesce(1).mapInArrow(_label_partition, "node bigint, component bigint")
    )
    if not hub_mappings:
        return labels
    for hub_mapping in reversed(hub_mappings):
        joined = salted_join(
            hub_mapping, labels.withColumnRenamed("node", "hub"), ["hub"], "left"
        )
        labels = write_scratch_table(
            joined.select("node", coalesce("component", "hub").alias("component"))
        )
    min_node_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return salted_join(labels, min_node_ids, ["component"]).select(
        "node", col("smallest").alias("component")
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list, and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.select(
        least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
    )
    return scratch_table_and_count(
        normalized.filter(col("low") < col("high")).distinct(), lit(True)
    )


def _assign_hubs(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``hub``: whichever of itself and its neighbours has the lowest seeded hash."""

    def rank_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
        )

    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        least(rank_key("low"), rank_key("high")),
    )
    return (
        candidates.toDF("node", "offer")
        .groupBy("node")
        .agg(F.min("offer")["id"].alias("hub"))
    )


def _label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy().astype(np.int64)
            for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(local_connected_components(*endpoints)), names=["node", "component"]
        )
