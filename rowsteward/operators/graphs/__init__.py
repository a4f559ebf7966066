"""Graph algorithms over many directed graphs at once, such as one wait-for graph per snapshot.

Each edge row has graph key columns, a ``source`` and a ``target``. Edges are first counted per graph. Graphs within
the per-task edge limit are solved in a single task, which costs one shuffle regardless of path length. Larger
graphs are solved with iterative joins, which give the same result.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsteward.operators.graphs import by_joins, in_task
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.ordered import assign_row_numbers
from rowsteward.plans.checkpoints import checkpoint_and_measure, write_scratch_table
from rowsteward.settings import TASK_GRAPH_EDGES

_EDGE_COLUMNS = ("source", "target")


def strongly_connected_components(
    edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Label each ``node`` with its strongly connected ``component``.

    Nodes in singleton components may be omitted.
    """
    node_type = _node_type(edges)
    small, large = _split_by_size(edges, graph_keys)
    small_result = _solve_in_tasks(
        small,
        graph_keys,
        in_task.strong_components,
        f"node {node_type}, component {node_type}",
    )
    if large is None:
        return small_result
    large_result = large.decode(
        by_joins.strong_components(large.edges), "node", "component"
    )
    return small_result.unionByName(large_result)


def count_reachable_from_roots(
    edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Count the ``nodes`` at each shortest-path ``distance`` from each ``root`` (a node with no incoming edges)."""
    small, large = _split_by_size(edges, graph_keys)
    result_ddl = f"root {_node_type(edges)}, distance int, nodes bigint"
    small_result = _solve_in_tasks(
        small, graph_keys, in_task.reach_from_roots, result_ddl
    )
    if large is None:
        return small_result
    return small_result.unionByName(
        large.decode(by_joins.reach_from_roots(large.edges), "root")
    )


def find_cycles(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each cycle as a ``path`` starting at its smallest node. Every node must have out-degree at most one."""
    result_ddl = f"path array<{_node_type(edges)}>"
    small, large = _split_by_size(edges, graph_keys)
    small_result = _solve_in_tasks(small, graph_keys, in_task.cycles, result_ddl)
    if large is None:
        return small_result
    # Grouping by component makes each group a single cycle, which is no larger than its own output row.
    cycle_edges = large.decode(by_joins.find_cycle_edges(large.edges), *_EDGE_COLUMNS)
    return small_result.union(
        _solve_in_tasks(
            cycle_edges, [*graph_keys, "component"], in_task.cycles, result_ddl
        ).drop("component")
    )


def compute_path_length_bounds(
    edges: DataFrame, graph_keys: Sequence[str], start_node: object
) -> DataFrame:
    """Return the shortest (``fewest``) and longest (``most``) path length to each ``node`` reachable from ``start_node``.

    ``most`` is null for nodes in or downstream of a cycle. Intended for graphs that each come from a single row and
    are therefore known to fit in one task. Runs in linear time.
    """
    result_ddl = f"node {_node_type(edges)}, fewest int, most int"
    return _solve_in_tasks(
        edges, graph_keys, partial(in_task.step_ranges, start_node), result_ddl
    )


def _node_type(edges: DataFrame) -> str:
    return edges.schema["source"].dataType.simpleString()


class _NumberedGraph:
    """Disjoint union of several graphs, with integer node ids in pseudo-random order. Integer keys make joins cheap."""

    def __init__(self, edges: DataFrame, graph_keys: Sequence[str]):
        self._graph = list(graph_keys)
        nodes = edges.select(
            *graph_keys, explode(array(*_EDGE_COLUMNS)).alias("_id")
        ).distinct()
        numbered, _ = assign_row_numbers(
            nodes, [xxhash64(*nodes.columns), *nodes.columns], "_number"
        )
        self._nodes = write_scratch_table(numbered)
        for endpoint in _EDGE_COLUMNS:
            joined = lookup_join(
                edges.withColumnRenamed(endpoint, "_id"), self._nodes, nodes.columns
            )
            edges = joined.drop("_id").withColumnRenamed("_number", endpoint)
        self.edges = write_scratch_table(edges.select(*_EDGE_COLUMNS).distinct())

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map the integer ids in ``columns`` back to the original node ids and add the graph key columns."""
        for name in columns:
            joined = lookup_join(
                df.drop(*self._graph).withColumnRenamed(name, "_number"),
                self._nodes,
                ["_number"],
            )
            df = joined.drop("_number").withColumnRenamed("_id", name)
        return df


def _split_by_size(
    edges: DataFrame, graph_keys: Sequence[str]
) -> tuple[DataFrame, _NumberedGraph | None]:
    """Return the edges of graphs that fit in one task, and the oversized graphs (None if there are none)."""
    max_edges = TASK_GRAPH_EDGES.of(edges.sparkSession)
    edges, num_edges = checkpoint_and_measure(edges, count("*"))
    if num_edges <= max_edges:
        return edges, None
    oversized = (
        edges.groupBy(*graph_keys).count().where(col("count") > max_edges).drop("count")
    )
    oversized, num_oversized = checkpoint_and_measure(oversized, count("*"))
    if not num_oversized:
        return edges, None
    large = _NumberedGraph(
        write_scratch_table(lookup_join(edges, oversized, graph_keys, "left_semi")),
        graph_keys,
    )
    return lookup_join(edges, oversized, graph_keys, "left_anti"), large


def _solve_in_tasks(
    edges: DataFrame, graph_keys: Sequence[str], solver: Callable, result_ddl: str
) -> DataFrame:
    """Run ``solver`` on each graph via ``mapInArrow``, sending many graphs per columnar batch."""
    sorted_edges = (
        edges.select(*graph_keys, *_EDGE_COLUMNS)
        .repartition(*graph_keys)
        .sortWithinPartitions(*graph_keys)
    )
    schema = StructType(
        [*sorted_edges.schema[: len(graph_keys)], *StructType.fromDDL(result_ddl)]
    ).toNullable()
    return sorted_edges.mapInArrow(
        partial(in_task.solve_each, solver, to_arrow_schema(schema)), schema
    )
