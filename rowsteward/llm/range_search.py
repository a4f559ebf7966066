"""Spatial partitioning for low-dimensional integer range joins: a grid across tasks and median splits within a task.

Grid partitioning replicates points near a boundary to the cells on both sides, so the grid is only as fine as needed
for a cell to fit in a task. Comparisons are pruned within each task instead, which requires no shuffle.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# Target fraction of cell capacity, leaving headroom for points that are not normally distributed.
_TARGET_FILL_FACTOR = 0.8


class Grid:
    """A grid that partitions ``num_points`` points centred on the origin into cells of the given ``capacity``.

    Axes are split round-robin into equal-probability intervals. Tiling an oversized cell replicates its points by the
    same factor as it reduces the task size, so splitting stops once it is no more efficient than tiling.
    """

    def __init__(
        self, axes: int, deviation: int, radius: float, num_points: int, capacity: int
    ):
        self.reach = radius / 2
        bin_counts = [1] * axes
        load = num_points
        margin = self.reach / max(deviation, 1)
        while load > _TARGET_FILL_FACTOR * capacity:
            min_bins = min(bin_counts)
            replication_growth = _replication_factor(
                min_bins + 1, margin
            ) / _replication_factor(min_bins, margin)
            load_reduction = (min_bins + 1) / min_bins / replication_growth
            if load_reduction <= replication_growth:
                break
            bin_counts[bin_counts.index(min_bins)] += 1
            load /= load_reduction
        self.borders = [
            np.rint(np.multiply(_normal_quantiles(count), deviation))
            for count in bin_counts
            if count > 1
        ]

    def cells_in_reach(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and cell IDs for every cell within half the radius of each point.

        This assigns both points of a matching pair to the cell that contains their midpoint.
        """
        rows = np.arange(len(points))
        cells = np.zeros(len(points), np.int64)
        sq_dists = np.zeros(len(points))
        for axis, borders in enumerate(self.borders):
            values = points[rows, axis, None]
            deltas = values - np.clip(
                values, [-math.inf, *borders], [*borders, math.inf]
            )
            sq_dists = sq_dists[:, None] + deltas**2
            matches, bins = np.nonzero(sq_dists <= self.reach**2)
            rows = rows[matches]
            cells = cells[matches] * (len(borders) + 1) + bins
            sq_dists = sq_dists[matches, bins]
        return rows, cells

    def midpoint_cells(
        self, points: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        cells = np.zeros(len(left_rows), np.int64)
        for axis, borders in enumerate(self.borders):
            sums = np.add(
                points[left_rows, axis], points[right_rows, axis], dtype=np.int64
            )
            cells = cells * (len(borders) + 1) + np.searchsorted(2 * borders, sums)
        return cells


class _Side(NamedTuple):
    """One side of a join: row indices and their coordinates, stored one axis per row to avoid repeated gathers."""

    rows: np.ndarray
    axes: np.ndarray

    def at(self, indices: np.ndarray) -> "_Side":
        return _Side(self.rows.take(indices), self.axes.take(indices, axis=1))


def iter_neighbourhoods(
    points: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    radius: float,
    max_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield neighbourhoods as pairs of row index arrays, with at most ``max_size`` rows per side.

    Every pair of points within ``radius`` appears in exactly one neighbourhood. Pass the same object as both sides
    for a self-join. The larger side is split at the median of its highest-variance axis. When the sides differ, each
    is pruned to the points within ``radius`` of the other's bounding box.
    """
    first, second = (
        _Side(rows, np.ascontiguousarray(points[rows].T)) for rows in (left, right)
    )
    stack = [(first, first if left is right else second)]
    while stack:
        first, second = stack.pop()
        if first is not second:
            first = _filter_by_bounding_box(first, second, radius)
            second = _filter_by_bounding_box(second, first, radius)
        smaller, larger = sorted((first, second), key=lambda side: len(side.rows))
        if not len(smaller.rows):
            continue
        if len(larger.rows) <= max_size:
            yield first.rows, second.rows
            continue
        low, high = _split_at_median(larger)
        stack += (
            [(low, low), (high, high), (low, high)]
            if first is second
            else [(smaller, low), (smaller, high)]
        )


def _normal_quantiles(num_bins: int) -> list[float]:
    return [NormalDist().inv_cdf(i / num_bins) for i in range(1, num_bins)]


def _replication_factor(num_bins: int, margin: float) -> float:
    """Return the expected number of bins on an axis within ``margin`` standard deviations of a point."""
    return 1 + sum(
        NormalDist().cdf(q + margin) - NormalDist().cdf(q - margin)
        for q in _normal_quantiles(num_bins)
    )


def _filter_by_bounding_box(side: _Side, other: _Side, radius: float) -> _Side:
    if not len(other.rows):
        return side.at(other.rows)
    box_min = other.axes.min(axis=1, keepdims=True)
    box_max = other.axes.max(axis=1, keepdims=True)
    deltas = np.subtract(
        side.axes, np.minimum(np.maximum(side.axes, box_min), box_max), dtype=np.float64
    )
    return side.at(np.flatnonzero(np.einsum("ij,ij->j", deltas, deltas) <= radius**2))


def _split_at_median(side: _Side) -> tuple[_Side, _Side]:
    # A sample of a few hundred points is enough to choose an axis. Integer sums are deterministic across machines.
    sample = side.axes[:, :: len(side.rows) // 256 + 1].astype(np.int64)
    axis = np.argmax(
        sample.shape[1] * (sample**2).sum(axis=1) - sample.sum(axis=1) ** 2
    )
    order = np.argsort(side.axes[axis], kind="stable")
    middle = (len(side.rows) + 1) // 2
    return side.at(order[:middle]), side.at(order[middle:])
