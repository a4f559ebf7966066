"""Distributed algorithms for a single graph of any size, as iterative joins over distinct ``source``, ``target`` rows.

Each iteration is materialized to shared storage, and only counts are collected to the driver. Pointer jumping
lets a chain of n nodes converge in about log n iterations. Joins on high-degree nodes are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from rowsteward.operators.joins import salted_join
from rowsteward.plans.checkpoints import (
    checkpoint_and_measure,
    write_scratch_table,
    scratch_table_and_count,
)
from rowsteward.plans.shaping import run_concurrently, union_all


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the shortest path length, in ``steps``, for every reachable pair of distinct nodes.

    Each iteration doubles the search depth by extending paths of exactly the current depth with a known path.
    """
    is_not_self_loop = col("source") != col("target")
    paths, max_steps = checkpoint_and_measure(
        edges.filter(is_not_self_loop).withColumn("steps", lit(1)), F.max("steps")
    )
    depth = 1
    while max_steps == depth:
        frontier = paths.filter(col("steps") == depth).select(
            "source", col("target").alias("via")
        )
        extended = salted_join(
            frontier, paths.withColumnRenamed("source", "via"), ["via"]
        ).filter(is_not_self_loop)
        candidates = paths.union(
            extended.select("source", "target", col("steps") + depth)
        )
        shortest = candidates.groupBy("source", "target").agg(
            F.min("steps").alias("steps")
        )
        paths, max_steps = checkpoint_and_measure(shortest, F.max("steps"))
        depth *= 2
    return paths


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected ``component`` of every ``node`` on a cycle, plus some singleton components.

    Each node is labelled with its minimum ancestor and minimum descendant. If the two match, that node is the
    component ID. Edges between nodes with different labels cannot be on a cycle, so they are dropped before the
    next iteration. Converges quickly when node IDs are in random order.
    """
    components = []
    has_edges = True
    while has_edges:
        labels = _label_upstream_and_downstream(edges)
        is_resolved = col("upstream") == col("downstream")
        components.append(
            labels.filter(is_resolved).select(
                "node", col("upstream").alias("component")
            )
        )
        unresolved = labels.filter(~is_resolved)
        edges, has_edges = scratch_table_and_count(
            _filter_same_label_edges(edges, unresolved).select("source", "target"),
            lit(True),
        )
    return union_all(components)


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the edges whose endpoints are in the same strongly connected ``component``."""
    is_self_loop = col("source") == col("target")
    cycle_edges = _filter_same_label_edges(
        edges.filter(~is_self_loop), strong_components(edges.filter(~is_self_loop))
    )
    return cycle_edges.unionByName(
        edges.filter(is_self_loop).withColumn("component", col("source"))
    )


def reach_from_roots(edges: DataFrame) -> DataFrame:
    """Count the ``nodes`` at each shortest-path ``distance`` from each ``root``.

    A node with in-degree 1 is only reachable through its parent. Such nodes are assigned to an *anchor*, their
    nearest upstream root or junction (in-degree > 1), so shortest paths are only computed between anchors.
    """
    parent_links = edges.select(
        col("target").alias("node"), col("source").alias("parent")
    )
    nodes = write_scratch_table(
        union_all([parent_links, edges.select(col("source").alias("node"))])
        .groupBy("node")
        .agg(count("parent").alias("parents"), F.min("parent").alias("parent"))
    )
    anchors = _find_anchors(nodes)
    junctions = nodes.filter(col("parents") > 1).select(col("node").alias("target"))
    junction_in_edges = salted_join(edges, junctions, ["target"])
    anchor_edges = (
        salted_join(
            junction_in_edges,
            anchors.withColumnRenamed("node", "source"),
            ["source"],
            like=edges,
        )
        .groupBy("anchor", "target")
        .agg((F.min("offset") + 1).alias("length"))
    )
    roots = nodes.filter(col("parents") == 0).select(col("node").alias("root"))
    distances = _compute_anchor_distances(roots, write_scratch_table(anchor_edges))
    return (
        salted_join(distances, anchors.groupBy("anchor", "offset").count(), ["anchor"])
        .groupBy("root", (col("distance") + col("offset")).alias("distance"))
        .agg(F.sum("count").alias("nodes"))
        .filter(col("distance") > 0)
    )


def _filter_same_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep edges whose endpoints match on every ``labels`` column except ``node``, and add those columns."""
    labelled_edges = salted_join(
        edges, labels.withColumnRenamed("node", "source"), ["source"]
    )
    target_labels = labels.withColumnRenamed("node", "target")
    return salted_join(labelled_edges, target_labels, target_labels.columns)


def _label_upstream_and_downstream(edges: DataFrame) -> DataFrame:
    reversed_edges = edges.select(
        col("target").alias("source"), col("source").alias("target")
    )
    upstream, downstream = run_concurrently(
        edges.sparkSession,
        lambda: _find_min_ancestors(edges),
        lambda: _find_min_ancestors(reversed_edges),
    )
    return write_scratch_table(
        upstream.toDF("node", "upstream").join(
            downstream.toDF("node", "downstream"), "node"
        )
    )


def _find_min_ancestors(edges: DataFrame) -> DataFrame:
    """Find each node's minimum ancestor, including the node itself, by label propagation."""
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    labels = nodes.withColumn("label", col("node"))
    changed = True
    while changed:
        # Propagate labels from each node's predecessors and, to skip along chains, from its current minimum ancestor.
        jump_edges = labels.select(
            col("label").alias("source"), col("node").alias("target")
        )
        messages = salted_join(
            edges.union(jump_edges),
            labels.select(col("node").alias("source"), "label"),
            ["source"],
        )
        candidates = union_all(
            [
                labels.withColumn("before", col("label")),
                messages.select(col("target").alias("node"), "label"),
            ]
        )
        min_labels = candidates.groupBy("node").agg(
            F.min("label").alias("label"), F.min("before").alias("before")
        )
        labels, changed = scratch_table_and_count(
            min_labels, col("label") != col("before")
        )
    return labels.select("node", "label")


def _find_anchors(nodes: DataFrame) -> DataFrame:
    """Return each node's ``anchor`` and ``offset`` from it. Nodes whose parent chain loops with no anchor are dropped."""
    is_anchor = col("parents") != 1
    pointers = nodes.select(
        "node",
        when(is_anchor, col("node")).otherwise(col("parent")).alias("anchor"),
        when(is_anchor, 0).otherwise(1).alias("offset"),
        is_anchor.alias("is_tied"),
    )
    previous_count, resolved_count = -1, 0
    while resolved_count > previous_count:
        next_pointers = pointers.toDF("anchor", "next_anchor", "next_offset", "is_tied")
        jumped = (
            salted_join(pointers.drop("is_tied"), next_pointers, ["anchor"])
            .select(
                "node", "next_anchor", col("offset") + col("next_offset"), "is_tied"
            )
            .toDF(*pointers.columns)
        )
        previous_count = resolved_count
        pointers, resolved_count = scratch_table_and_count(jumped, col("is_tied"))
    return pointers.filter("is_tied").drop("is_tied")


def _compute_anchor_distances(roots: DataFrame, anchor_edges: DataFrame) -> DataFrame:
    is_improved = ~col("distance").eqNullSafe(col("before"))
    distances = roots.select(
        "root",
        col("root").alias("anchor"),
        lit(0).alias("distance"),
        lit(None).cast("int").alias("before"),
    )
    changed = True
    while changed:
        candidates = salted_join(
            distances.filter(is_improved), anchor_edges, ["anchor"]
        ).select(
            "root",
            col("target").alias("anchor"),
            (col("distance") + col("length")).alias("distance"),
        )
        min_distances = (
            union_all([distances.withColumn("before", col("distance")), candidates])
            .groupBy("root", "anchor")
            .agg(F.min("distance").alias("distance"), F.min("before").alias("before"))
        )
        distances, changed = scratch_table_and_count(min_distances, is_improved)
    return distances.drop("before")
