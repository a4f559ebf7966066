"""Per-segment contributions to a circular block bootstrap. Runs on executors.

A replicate's blocks can start anywhere in the series, but each task sees only one segment. The block count is therefore
split recursively between halves of the segment range by binomial draws, down to that segment. Each split's seed
depends on the series and range rather than the task, so all segments agree on it without coordination. Together they
draw exactly what a single task with the whole series would.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Segment(NamedTuple):
    """Segment ``number`` out of ``segments`` in a series of ``size`` values, resampled with block length ``block``.

    Each segment has ``width`` values, and the last also takes the remainder. ``values`` includes the next ``block - 1``
    values, wrapping around at the end of the series. ``stream`` identifies the series' random number stream.
    """

    stream: int
    size: int
    block: int
    width: int
    segments: int
    number: int
    values: list[float]


def compute_mean_contributions(
    segment: Segment, replicates: int, seed: int
) -> np.ndarray:
    """Return the contribution of the blocks starting in this segment to each replicate's mean."""

    def make_rng(low: int, high: int) -> np.random.Generator:
        return np.random.default_rng(
            [low, high, segment.stream % (1 << 64), seed % (1 << 64)]
        )

    def count_values(low: int, high: int) -> int:
        return (
            segment.size if high == segment.segments else high * segment.width
        ) - low * segment.width

    full_blocks, remainder = divmod(segment.size, segment.block)
    counts = np.tile([[full_blocks], [int(remainder > 0)]], replicates)
    low, high = 0, segment.segments
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = make_rng(low, high).binomial(
            counts, count_values(low, middle) / count_values(low, high)
        )
        low, high, counts = (
            (low, middle, left_counts)
            if segment.number < middle
            else (middle, high, counts - left_counts)
        )

    prefix_sums = np.cumsum([0.0, *segment.values])
    rng = make_rng(low, high)
    totals = np.zeros(replicates)
    for block_length, count in zip((segment.block, remainder), counts):
        starts = rng.integers(count_values(low, high), size=count.sum())
        block_sums = prefix_sums[starts + block_length] - prefix_sums[starts]
        totals += np.bincount(
            np.arange(replicates).repeat(count), block_sums, replicates
        )
    return totals / segment.size


def resample(
    replicates: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``parts`` (signed segments) with ``shares``, the signed sum of their contributions."""

    def sum_contributions(parts: list[dict]) -> np.ndarray:
        return sum(
            part["sign"]
            * compute_mean_contributions(Segment(**part["segment"]), replicates, seed)
            for part in parts
        )

    chunk_size = max((1 << 20) // replicates, 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            contributions = pa.array(
                [sum_contributions(parts.as_py()) for parts in chunk["parts"]],
                pa.list_(pa.float64()),
            )
            yield chunk.drop_columns(["parts"]).append_column("shares", contributions)
