"""In-memory algorithms for a small graph, given as parallel lists of edge sources and targets. Runs on executors."""

import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Nodes = Sequence[Hashable]

_RESULTS_PER_BATCH = 10_000


def solve_each(
    solve: Callable, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``solve`` to each graph. Batches hold the graph key columns, source and target, sorted by graph key."""
    results = (
        (*graph_key, *result)
        for graph_key, *endpoints in _iter_graphs(batches)
        for result in solve(*endpoints)
    )
    for rows in batched(results, _RESULTS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), schema)


def strong_components(sources: Nodes, targets: Nodes) -> list[tuple]:
    """Return (node, component) for strongly connected components of two or more nodes, using Kosaraju's algorithm."""
    predecessors = _build_adjacency(targets, sources)
    visited: set = set()
    results = []
    for leader in reversed(_dfs_postorder(_build_adjacency(sources, targets))):
        if leader not in visited:
            members = [
                node
                for level in _bfs_levels(predecessors, [leader], visited)
                for node in level
            ]
            if len(members) > 1:
                results.extend((node, leader) for node in members)
    return results


def reach_from_roots(sources: Nodes, targets: Nodes) -> list[tuple]:
    """Return (root, distance, node count) for each shortest-path distance from each root.

    The subtree of single-parent nodes below a junction (in-degree > 1) is traversed once and cached across roots.
    Roots with the same successors share a single search.
    """
    successors = _build_adjacency(sources, targets)
    predecessors = _build_adjacency(targets, sources)
    junctions = {node for node, parents in predecessors.items() if len(parents) > 1}
    tree_children = {
        node: children - junctions for node, children in successors.items()
    }

    @cache
    def summarize_subtree(anchor: Hashable) -> list[tuple[int, set]]:
        """Return the node count and successor junctions for each level of the subtree rooted at ``anchor``."""
        levels = _bfs_levels(tree_children, [anchor], set())
        return [
            (
                len(level),
                junctions
                & {target for node in level for target in successors.get(node, ())},
            )
            for level in levels
        ]

    roots_by_successors = defaultdict(list)
    for root in successors.keys() - predecessors.keys():
        roots_by_successors[frozenset(successors[root])].append(root)
    results = []
    for roots in roots_by_successors.values():
        node_counts, pending, visited = (
            Counter(),
            defaultdict(set, {0: {roots[0]}}),
            set(),
        )
        distance = 0
        while pending:
            for anchor in pending.pop(distance, set()) - visited:
                visited.add(anchor)
                for depth, (size, next_junctions) in enumerate(
                    summarize_subtree(anchor), start=distance
                ):
                    node_counts[depth] += size
                    pending[depth + 1] |= next_junctions
            distance += 1
        results += [
            (root, distance, size)
            for distance, size in node_counts.items()
            if distance
            for root in roots
        ]
    return results


def cycles(sources: Nodes, targets: Nodes) -> list[tuple]:
    """Return (path,) for each cycle. Every source must have exactly one outgoing edge."""
    unvisited_edges = dict(zip(sources, targets))
    results = []
    for node in sources:
        path = []
        while node in unvisited_edges:
            path.append(node)
            node = unvisited_edges.pop(node)
        if node in path:
            cycle = path[path.index(node) :]
            min_index = cycle.index(min(cycle))
            results.append((cycle[min_index:] + cycle[:min_index],))
    return results


def step_ranges(start: Hashable, sources: Nodes, targets: Nodes) -> list[tuple]:
    """Return (node, min, max) path lengths from ``start``. The max is None on or downstream of a cycle."""
    successors = _build_adjacency(sources, targets)
    levels = _bfs_levels(successors, successors.get(start, ()), set())
    min_steps = {
        node: steps for steps, level in enumerate(levels, start=1) for node in level
    }
    # Topological order (Kahn's algorithm): visit a node only after all of its predecessors.
    in_degree = Counter(
        target for node in {start, *min_steps} for target in successors.get(node, ())
    )
    max_steps, frontier, steps = {}, [] if start in min_steps else [start], 0
    while frontier:
        max_steps |= dict.fromkeys(frontier, steps)
        reached = [target for node in frontier for target in successors.get(node, ())]
        in_degree.subtract(reached)
        frontier, steps = {
            target for target in reached if not in_degree[target]
        }, steps + 1
    return [
        (node, distance, max_steps.get(node)) for node, distance in min_steps.items()
    ]


def _iter_graphs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, list, list]]:
    current_key, sources, targets = None, [], []
    for batch in filter(len, batches):
        *keys, batch_sources, batch_targets = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        boundaries = (
            np.flatnonzero(np.logical_or.reduce([key[1:] != key[:-1] for key in keys]))
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            if (graph_key := tuple(key.item(start) for key in keys)) != current_key:
                if sources:
                    yield current_key, sources, targets
                current_key, sources, targets = graph_key, [], []
            sources += batch_sources[start:end].tolist()
            targets += batch_targets[start:end].tolist()
    if sources:
        yield current_key, sources, targets


def _build_adjacency(sources: Nodes, targets: Nodes) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for source, target in zip(sources, targets):
        adjacency[source].add(target)
    return dict(adjacency)


def _bfs_levels(
    adjacency: dict[Hashable, set], start_nodes: Iterable, visited: set
) -> Iterator[set]:
    """Yield breadth-first levels from ``start_nodes``, skipping ``visited`` nodes and updating that set in place."""
    level = set(start_nodes)
    while level:
        visited |= level
        yield level
        level = {
            target
            for node in level
            for target in adjacency.get(node, ())
            if target not in visited
        }


def _dfs_postorder(adjacency: dict[Hashable, set]) -> list:
    postorder, visited = [], set()
    stack = [(node, False) for node in adjacency]
    while stack:
        node, is_explored = stack.pop()
        if is_explored:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((target, False) for target in adjacency.get(node, ()))
    return postorder
