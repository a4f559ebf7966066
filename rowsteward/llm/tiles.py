"""Run pairwise comparisons within skewed groups, where one group may hold a third of all rows.

A group too large for one task is hash-partitioned into slices, and each pair of slices is a *tile*. Every pair of
members belongs to exactly one tile. A task processes a tile in memory and returns rows per member, never per pair.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rowsteward.llm.words import mark_run_starts, map_text_batches
from rowsteward.operators.joins import lookup_join

Tile = dict[str, np.ndarray]

# Together with the group keys, these columns identify a tile.
TILE_KEYS = ("low_slice", "high_slice")

_TILES_PER_BATCH = 256
_RESULTS_PER_BATCH = 32


def cut_into_tiles(
    df: DataFrame,
    group: Sequence[str],
    id_column: str,
    load: Column,
    capacity: int,
    part: str | None = None,
    min_members: int = 2,
) -> DataFrame:
    """Replicate each row to every tile it belongs to, adding ``TILE_KEYS`` and the row's own ``slice``.

    The integer ``load`` of a slice's rows sums to about ``capacity``. Rows with the same ``part`` value need not be
    compared: a single-part group produces no tiles, and the slices of an oversized part are not paired with each other.
    Groups smaller than ``min_members`` produce no tiles either. ``df`` is read more than once, so materialise it first.
    """
    load = least(load, lit(capacity))
    if part is None:
        group_stats_df = df.groupBy(*group).agg(
            count("*").alias("parts"), F.sum(load).alias("load")
        )
        skewed_load = lit(0)
        in_skewed_part = lit(False)
    else:
        part_loads_df = df.groupBy(*group, part).agg(F.sum(load).alias("load"))
        group_stats_df = part_loads_df.groupBy(*group).agg(
            count("*").alias("parts"),
            F.sum("load").alias("load"),
            F.max(struct("load", part)).alias("bulk"),
        )
        skewed_load = when(col("bulk.load") > capacity, col("bulk.load")).otherwise(0)
        in_skewed_part = (skewed_load > 0) & (col(part) == col("bulk")[part])
    num_slices = ceil((col("load") - skewed_load) / capacity)
    num_skewed_slices = ceil(skewed_load / capacity)
    id_hash = xxhash64(id_column)
    slice_id = when(
        in_skewed_part, num_slices + pmod(id_hash, num_skewed_slices)
    ).otherwise(pmod(id_hash, num_slices))
    partner_slices = sequence(
        lit(0), num_slices - 1 + when(in_skewed_part, 0).otherwise(num_skewed_slices)
    )
    return (
        lookup_join(df, group_stats_df.filter(col("parts") >= min_members), group)
        .select(
            *df.columns,
            slice_id.alias("slice"),
            explode(partner_slices).alias("partner"),
        )
        .withColumns(
            {
                TILE_KEYS[0]: least("slice", "partner"),
                TILE_KEYS[1]: greatest("slice", "partner"),
            }
        )
        .drop("partner")
    )


def map_tiles(
    df: DataFrame,
    group: Sequence[str],
    func: Callable[[Tile], Tile],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each tile with more than one row, and concatenate the integer ``columns`` of the results.

    Most tiles are tiny, so they are sent to Python workers in shared Arrow batches instead of one batch per group.
    """
    keys = [*group, *TILE_KEYS]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            func(tile)
            for tile in _iter_tiles(batches, keys)
            if len(tile[TILE_KEYS[0]]) > 1
        )
        arrays = (
            np.array([result[name] for name in columns], np.int64) for result in results
        )
        for chunk in batched(arrays, _TILES_PER_BATCH):
            yield pa.record_batch(list(np.hstack(chunk)), names=list(columns))

    schema = ", ".join(f"{name} bigint" for name in columns)
    return map_text_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def flat_map_tiles(
    df: DataFrame,
    group: Sequence[str],
    func: Callable[[Tile], Iterable[Tile]],
    columns: Sequence[str],
) -> DataFrame:
    """Like ``map_tiles``, but for tiles of any size with multiple results each. Scalar columns are repeated per row.

    There are few large tiles, so hash partitioning would cause skew. Range partitioning balances their rows instead.
    """
    keys = [*group, *TILE_KEYS]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            result for tile in _iter_tiles(batches, keys) for result in func(tile)
        )
        arrays = (
            np.array(np.broadcast_arrays(*map(result.get, columns)), np.int64)
            for result in results
        )
        for chunk in batched(arrays, _RESULTS_PER_BATCH):
            yield pa.record_batch(list(np.hstack(chunk)), names=list(columns))

    schema = ", ".join(f"{name} bigint" for name in columns)
    return map_text_batches(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )


def get_tile_sides(tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices of a tile, and a mask of the pairs that belong to it."""
    low, high = (tile[name][0] for name in TILE_KEYS)
    left = np.flatnonzero(tile["slice"] == low)
    right = np.flatnonzero(tile["slice"] == high)
    return left, right, (left[:, None] < right) | (low != high)


def take_rows(tile: Tile, indexer: np.ndarray | slice) -> Tile:
    return {name: column[indexer] for name, column in tile.items()}


def binary_to_matrix(column: np.ndarray, dtype: type) -> np.ndarray:
    """Decode a column of equal-length binary values into a matrix with one row per value."""
    return np.frombuffer(b"".join(column), dtype).reshape(len(column), -1)


def _iter_tiles(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Tile]:
    partial_tile = None
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if partial_tile:
            columns = {
                name: np.concatenate([partial_tile[name], column])
                for name, column in columns.items()
            }
        starts = np.flatnonzero(mark_run_starts(*(columns[key] for key in keys)))
        yield from (
            take_rows(columns, slice(start, end)) for start, end in pairwise(starts)
        )
        partial_tile = take_rows(columns, slice(starts[-1], None))
    if partial_tile:
        yield partial_tile
