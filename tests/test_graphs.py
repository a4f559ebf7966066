"""Test the single-task and join-based graph algorithms against brute-force results."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from rowsteward import settings
from rowsteward.operators import graphs
from rowsteward.operators.graphs import by_joins, in_task
from tests.support import collect_sorted

NODES = st.integers(0, 6)
EDGES = st.lists(st.tuples(NODES, NODES), min_size=1, max_size=12)
HYPOTHESIS_SETTINGS = hypothesis_settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def compute_walk_lengths(edges: list) -> dict[tuple, set[int]]:
    """Return the walk lengths for each reachable node pair, up to twice the number of nodes."""
    lengths, frontier = defaultdict(set), set(edges)
    for length in range(1, 2 * len({node for edge in edges for node in edge}) + 1):
        for pair in frontier:
            lengths[pair].add(length)
        frontier = {
            (start, end)
            for (start, middle), (source, end) in product(frontier, edges)
            if middle == source
        }
    return dict(lengths)


def expected_components(edges: list) -> set[frozenset]:
    pairs = compute_walk_lengths(edges)
    components = {
        frozenset(
            end for start, end in pairs if start == node and (end, start) in pairs
        )
        for node, _ in edges
    }
    return {component for component in components if len(component) > 1}


def expected_reach(edges: list) -> list[tuple]:
    targets = {target for _, target in edges}
    counts = Counter(
        (start, min(lengths))
        for (start, _), lengths in compute_walk_lengths(edges).items()
        if start not in targets
    )
    return sorted((*key, count) for key, count in counts.items())


def group_by_component(node_labels: list[tuple]) -> set[frozenset]:
    components = {
        frozenset(node for node, label in node_labels if label == component_id)
        for _, component_id in node_labels
    }
    return {component for component in components if len(component) > 1}


@HYPOTHESIS_SETTINGS
@given(EDGES)
def test_single_task_components_and_reachability_match_brute_force(edges):
    assert group_by_component(
        in_task.strong_components(*zip(*edges))
    ) == expected_components(edges)
    assert sorted(in_task.reach_from_roots(*zip(*edges))) == expected_reach(edges)


def test_path_length_bounds_match_brute_force(spark):
    rng = Random(2)
    cases = [
        [(rng.randrange(7), rng.randrange(7)) for _ in range(rng.randrange(13))]
        for _ in range(300)
    ]
    cases += [
        [tuple(sorted(edge)) for edge in edges if edge[0] != edge[1]] for edges in cases
    ]
    cases += [[(node, node + 1) for node in range(length)] for length in (1, 40)]
    expected = [
        (
            graph_id,
            end,
            min(lengths),
            max(lengths) if max(lengths) < len({*sum(edges, ())}) else None,
        )
        for graph_id, edges in enumerate(cases)
        for (start, end), lengths in sorted(compute_walk_lengths(edges).items())
        if start == 0
    ]
    graphs_df = spark.createDataFrame(
        enumerate(cases), "number int, edges array<struct<source int, target int>>"
    )
    assert (
        collect_sorted(
            graphs.compute_path_length_bounds(
                graphs_df.select("number", inline("edges")), ["number"], 0
            )
        )
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.dictionaries(NODES, NODES, min_size=1))
def test_single_task_cycle_detection(successor):
    paths = [
        path for (path,) in in_task.cycles(list(successor), list(successor.values()))
    ]
    assert sorted(sum(paths, [])) == sorted(
        start
        for start, end in compute_walk_lengths(list(successor.items()))
        if start == end
    )
    assert all(
        path[0] == min(path)
        and [successor[node] for node in path] == [*path[1:], path[0]]
        for path in paths
    )


@pytest.fixture
def as_edges(spark, tune):
    """Return an edge DataFrame factory, with the per-task edge limit lowered so all but the smallest graphs use joins."""
    tune(settings.TASK_GRAPH_EDGES.key, 3)
    return lambda cases: spark.createDataFrame(
        [(graph_id, *edge) for graph_id, edges in enumerate(cases) for edge in edges],
        "number int, source int, target int",
    )


def make_sample_graphs() -> list[list]:
    rng = Random(1)
    random_graphs = [
        [(rng.randrange(7), rng.randrange(7)) for _ in range(9)] for _ in range(12)
    ]
    return [
        [(0, 1), (1, 2), (2, 1)],
        [(node, (node + 1) % 12) for node in range(12)],
        *random_graphs,
    ]


def test_join_based_components_match_brute_force(as_edges):
    cases = make_sample_graphs()
    actual = collect_sorted(
        graphs.strongly_connected_components(as_edges(cases), ["number"])
    )
    for graph_id, edges in enumerate(cases):
        assert group_by_component(
            [row[1:] for row in actual if row[0] == graph_id]
        ) == expected_components(edges)


def test_join_based_reachability_matches_brute_force(as_edges):
    cases = make_sample_graphs()
    expected = [
        (graph_id, *row)
        for graph_id, edges in enumerate(cases)
        for row in expected_reach(edges)
    ]
    assert (
        collect_sorted(graphs.count_reachable_from_roots(as_edges(cases), ["number"]))
        == expected
    )


def test_join_based_cycle_detection(as_edges):
    cases = [[(1, 2), (2, 1)], [(5, 3), (3, 4), (4, 5), (6, 5), (7, 7), (8, 7), (9, 1)]]
    assert collect_sorted(graphs.find_cycles(as_edges(cases), ["number"])) == [
        (0, [1, 2]),
        (1, [3, 4, 5]),
        (1, [7]),
    ]


def test_long_chain_converges_in_few_iterations(as_edges, monkeypatch):
    calls = []
    materialize = by_joins.scratch_table_and_count
    monkeypatch.setattr(
        by_joins,
        "scratch_table_and_count",
        lambda *args: calls.append(1) or materialize(*args),
    )
    reachable_df = graphs.count_reachable_from_roots(
        as_edges([[(node, node + 1) for node in range(1000)]]), ["number"]
    )
    assert collect_sorted(reachable_df) == [
        (0, 0, distance, 1) for distance in range(1, 1001)
    ]
    assert len(calls) < 15


def test_single_task_handles_graphs_spanning_arrow_batches(as_edges, tune):
    tune(settings.TASK_GRAPH_EDGES.key, 1000)
    tune("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    cases = make_sample_graphs()
    expected = [
        (graph_id, *row)
        for graph_id, edges in enumerate(cases)
        for row in expected_reach(edges)
    ]
    assert (
        collect_sorted(graphs.count_reachable_from_roots(as_edges(cases), ["number"]))
        == expected
    )
