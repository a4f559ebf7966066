import numpy as np
import pytest

from rowsteward.llm.range_search import Grid, iter_neighbourhoods
from rowsteward.llm.similar_vectors import CELL_VECTORS

# Standard deviation and search radius for a block of 8 out of 64 dimensions at a cosine similarity of 0.98.
DEVIATION, RADIUS = 2000, 1135


def make_random_points(count: int, axes: int = 8) -> np.ndarray:
    return np.rint(
        np.random.default_rng(1).standard_normal((count, axes)) * DEVIATION
    ).astype(np.int16)


def pairwise_within_radius(points: np.ndarray) -> np.ndarray:
    return ((points[:, None].astype(np.int64) - points) ** 2).sum(axis=2) <= RADIUS**2


@pytest.mark.parametrize(
    ("vectors", "most_copies"), [(5000, 1), (10**6, 1.3), (10**7, 3.2), (10**8, 7)]
)
def test_cell_size_and_replication_factor_are_bounded(vectors, most_copies):
    points = make_random_points(50_000)
    indices, cells = Grid(8, DEVIATION, RADIUS, vectors, CELL_VECTORS).cells_in_reach(
        points
    )
    assert len(indices) <= most_copies * len(points)
    assert np.bincount(cells).max() / len(points) * vectors <= 1.1 * CELL_VECTORS


def test_both_points_of_close_pair_are_assigned_to_midpoint_cell():
    points = make_random_points(800, axes=3)
    grid = Grid(3, DEVIATION, RADIUS, 800, 4)
    assignments = set(zip(*grid.cells_in_reach(points)))
    left, right = np.nonzero(pairwise_within_radius(points))
    assert (
        len(grid.borders[0]) > 2
        and set(zip(left, grid.midpoint_cells(points, left, right))) <= assignments
    )


def test_grid_is_not_partitioned_when_all_points_are_within_radius():
    assert Grid(8, RADIUS // 10, RADIUS, 10**9, CELL_VECTORS).borders == []


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_each_close_pair_appears_in_exactly_one_neighbourhood(size):
    points = np.vstack([make_random_points(400, axes=3), np.zeros((40, 3), np.int16)])
    indices = np.arange(len(points))
    pair_counts = np.zeros((len(points), len(points)), int)
    for left, right in iter_neighbourhoods(points, indices, indices, RADIUS, size):
        assert max(len(left), len(right)) <= size
        pair_counts[np.ix_(left, right)] += 1
        pair_counts[np.ix_(right, left)] += left is not right
    assert pair_counts.max() == 1 and pair_counts[pairwise_within_radius(points)].all()


def test_prunes_most_pairs_in_large_tile():
    points = make_random_points(100_000)
    indices = np.arange(100_000)
    n_comparisons = sum(
        len(left) * len(right)
        for left, right in iter_neighbourhoods(points, indices, indices, RADIUS, 1024)
    )
    assert n_comparisons < 0.03 * len(points) ** 2
