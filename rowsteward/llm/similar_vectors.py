"""Group near-duplicate embeddings with an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``c`` are within a squared distance of ``2 - 2c``. After a rotation,
their coordinates are split into blocks, and each block gets a share of that distance budget proportional to its size.
A similar pair cannot exceed the budget in every block, so per-block range joins find all similar pairs. Such a pair
also has a block that is within budget both alone and combined with the next (Qin and Xiao, 2018), a condition that
eliminates nearly all false positives.

1. Each label's vectors are packed per block. Only labels too large for one task are partitioned by a grid, which
   replicates vectors near cell boundaries. Oversized or dense cells are split into tiles.
2. Each task range-joins a tile by recursively splitting it into small neighbourhoods, pruning most comparisons.
3. Only candidates are joined back to their full embeddings, and each neighbourhood is verified in double precision.

Each pair is assigned to its first matching block and to the cell containing its midpoint, so links are counted without
being materialised. Rotated coordinates are quantised to integers so that this assignment is consistent across tasks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache, partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rowsteward.llm.components import connected_components, local_connected_components
from rowsteward.llm.range_search import Grid, iter_neighbourhoods
from rowsteward.llm.tiles import (
    TILE_KEYS,
    Tile,
    cut_into_tiles,
    flat_map_tiles,
    map_tiles,
    get_tile_sides,
    binary_to_matrix,
)
from rowsteward.llm.words import mark_run_starts, mix64
from rowsteward.operators.joins import lookup_join, salted_join
from rowsteward.plans.checkpoints import write_scratch_table

BLOCK_DIMENSIONS = 8

# A packed vector takes 40 bytes, so this is 40 MiB for each side of a tile.
CELL_VECTORS = 1 << 20
_PACK_VECTORS = 2048

# Load multiplier for a pack made up entirely of near-duplicates, which median splits cannot separate.
_DENSE_REGION_WEIGHT = 32

# The length of a unit vector in quantised coordinates. The difference of two such vectors fits in 16 bits.
_QUANTIZATION_SCALE = 16_000

# Upper bound on the float32 rounding error in the squared distance between two quantised chains.
_FLOAT32_ERROR_BOUND = 1 << 14

# Number of points per chunk in the distance prefilter, sized to stay in the CPU cache.
_STRIP_POINTS = 128

# A space is all vectors with the same label and dimension. Their count and per-axis standard deviation define its grid.
_GRID_COLUMNS = ("dimensions", "vectors", "deviation")
_CELL_KEYS = ("space", *_GRID_COLUMNS, "block", "cell")
_NEIGHBOURHOOD_KEYS = (*_CELL_KEYS, "tile", "neighbourhood")


class Block:
    """A subspace and its grid. Its *chain* is its own axes plus those of the next block, wrapping around at the end."""

    def __init__(
        self,
        own_axes: range,
        next_axes: range,
        axis_budget: float,
        vectors: int,
        deviation: int,
        capacity: int,
    ):
        self.size = len(own_axes)
        self.chain = [*own_axes, *next_axes]
        # Pad each radius by the maximum quantisation error.
        self.radius, self.chain_radius = (
            math.sqrt(num_axes) * (_QUANTIZATION_SCALE * math.sqrt(axis_budget) + 1) + 1
            for num_axes in (self.size, len(self.chain))
        )
        self.grid = Grid(self.size, deviation, self.radius, vectors, capacity)
        self.entry = np.dtype(
            [("vec_id", np.int64), ("chain", np.int16, (len(self.chain),))]
        )

    def finds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the chain pairs that are within both the block radius and the chain radius."""
        pair_mask = _is_within_radius(
            left[:, : self.size], right[:, : self.size], self.radius
        )
        has_match = pair_mask.any(axis=1)
        pair_mask[has_match] &= _is_within_radius(
            left[has_match], right, self.chain_radius
        )
        return pair_mask


BlockFactory = Callable[..., list[Block]]


def find_similar_vector_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    tile_vectors: int = 1024,
    cell_vectors: int = CELL_VECTORS,
) -> DataFrame:
    """Link vectors that have the same ``label`` and a cosine similarity of at least ``min_cosine``.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest ID in its connected component)
    and ``kept``. A vector has no links if its label is null, or if it is null, empty, zero or has a null or non-finite
    element. Vectors of different dimensions are never linked. Rows are deduplicated by ID, keeping the greatest, and
    rows with a null ID are dropped. The threshold is inclusive, and empty input returns no rows. Each task searches
    about ``cell_vectors`` vectors per side and compares at most ``tile_vectors`` per side at once. Neither setting
    affects the result.
    """
    deduplicated_df = write_scratch_table(_deduplicate_by_id(vectors))
    duplicate_groups = deduplicated_df.dropna(subset=["fingerprint"]).groupBy(
        "fingerprint", "label", "embedding"
    )
    distinct_df = write_scratch_table(
        duplicate_groups.agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
    )
    gridded_df = _with_grid(distinct_df, cell_vectors).select(
        "vec_id", "space", *_GRID_COLUMNS, "embedding", "centre"
    )
    grid_schema = ", ".join(
        f"{name} bigint" for name in ("vec_id", "space", *_GRID_COLUMNS)
    )
    rotated_df = write_scratch_table(
        gridded_df.mapInArrow(_rotate, f"{grid_schema}, point binary")
    )

    blocks = partial(blocks_of, min_cosine, cell_vectors)
    pack_schema = (
        f"{grid_schema}, block bigint, cell bigint, weight bigint, entries binary"
    )
    packs_df = write_scratch_table(
        rotated_df.mapInArrow(
            partial(_pack_by_cell, blocks, min(_PACK_VECTORS, cell_vectors)),
            pack_schema,
        )
    )
    tiled_df = cut_into_tiles(
        packs_df, _CELL_KEYS, "vec_id", col("weight"), cell_vectors, min_members=1
    )
    range_join = partial(_range_join, blocks, tile_vectors)
    candidates_df = flat_map_tiles(
        tiled_df,
        _CELL_KEYS,
        range_join,
        [*_NEIGHBOURHOOD_KEYS, *TILE_KEYS, "slice", "vec_id"],
    )
    embeddings_df = distinct_df.drop("fingerprint").join(
        rotated_df.select("vec_id", "point"), "vec_id"
    )
    verify = partial(_verify_tile, blocks, min_cosine)
    links_df = write_scratch_table(
        map_tiles(
            candidates_df.join(embeddings_df, "vec_id"),
            _NEIGHBOURHOOD_KEYS,
            verify,
            ["vec_id", "to", "links"],
        )
    )

    components_df = connected_components(
        links_df.select("vec_id", "to")
    ).withColumnRenamed("node", "vec_id")
    fingerprint_stats_df = (
        distinct_df.join(
            links_df.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(components_df, "vec_id", "left")
        .select(
            "fingerprint",
            "copies",
            "links",
            coalesce("component", "vec_id").alias("component"),
        )
    )
    component_id = coalesce("component", "vec_id")
    return salted_join(
        deduplicated_df.select("vec_id", "fingerprint"),
        fingerprint_stats_df,
        ["fingerprint"],
        "left",
    ).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return one row per ID, with a 128-bit ``fingerprint`` of its label and embedding if both are valid."""
    max_row = F.max(struct("label", "embedding")).alias("row")
    deduplicated_df = (
        vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(max_row)
        .select("vec_id", "row.*")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hashes = (
        xxhash64(lit(salt), "label", "embedding").alias(salt)
        for salt in ("low", "high")
    )
    return deduplicated_df.dropna(subset=["vec_id"]).withColumn(
        "fingerprint", when(is_valid, struct(*hashes))
    )


def _with_grid(distinct_df: DataFrame, cell_vectors: int) -> DataFrame:
    """Add each space's ``_GRID_COLUMNS`` and unit-vector centroid (``centre``), dropping single-vector spaces.

    Statistics are skipped for a space that fits in one cell: its centre is null, and ``vectors`` and ``deviation``
    are zero.
    """
    dimensions = size("embedding").cast("bigint")
    space_keys = ["space", "dimensions"]
    keyed_df = distinct_df.withColumns(
        {"space": xxhash64("label", dimensions), "dimensions": dimensions}
    )
    counts_df = write_scratch_table(
        keyed_df.groupBy(*space_keys).count().filter(col("count") > 1)
    )
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    centroids_df = (
        lookup_join(keyed_df, counts_df.filter(col("count") > cell_vectors), space_keys)
        .withColumn("norm", sqrt(squared_norm))
        .select(
            *space_keys, "count", "norm", posexplode("embedding").alias("axis", "value")
        )
        .groupBy(*space_keys, "count", "axis")
        .agg(zeroifnull(avg(try_divide("value", "norm"))).alias("mean"))
        .groupBy(*space_keys, col("count").alias("vectors"))
        .agg(
            sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"),
            ceil(
                _QUANTIZATION_SCALE
                * sqrt(F.abs(1 - F.sum(F.pow("mean", 2))) / count("*"))
            ).alias("deviation"),
        )
    )
    # Materialise the grids, because a recomputed floating-point mean may round differently.
    grids_df = write_scratch_table(
        counts_df.select(*space_keys)
        .join(centroids_df, space_keys, "left")
        .fillna(0, ["vectors", "deviation"])
    )
    return lookup_join(keyed_df, grids_df, space_keys)


@lru_cache(maxsize=256)
def blocks_of(
    min_cosine: float, cell_vectors: int, dimensions: int, vectors: int, deviation: int
) -> list[Block]:
    axis_ranges = [
        range(dimensions)[start : start + BLOCK_DIMENSIONS]
        for start in range(0, dimensions, BLOCK_DIMENSIONS)
    ]
    axis_budget = (2 - 2 * min_cosine) / dimensions
    return [
        Block(*chain, axis_budget, vectors, deviation, cell_vectors)
        for chain in zip(axis_ranges, [*axis_ranges[1:], axis_ranges[0]])
    ]


def _batch_by_grid(
    batches: Iterable[pa.RecordBatch], batch_size: int = 512
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches of at most ``batch_size`` vectors that share a grid, each with its grid parameters."""
    for batch in batches:
        grids, grid_ids = np.unique(
            np.column_stack([batch[name] for name in _GRID_COLUMNS]),
            axis=0,
            return_inverse=True,
        )
        for grid_id, grid in enumerate(grids.tolist()):
            grid_batch = batch.filter(grid_ids == grid_id)
            yield from (
                (grid_batch.slice(start, batch_size), grid)
                for start in range(0, len(grid_batch), batch_size)
            )


def _to_binary_array(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialise ``rows`` to a binary array, beginning a new value at each index in ``starts``."""
    offsets = (np.append(starts, len(rows)) * rows[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())],
    )


def _rotate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre, rotate and quantise each embedding into a ``point``. The rotation spreads variance across all blocks."""

    @cache
    def get_rotation_matrix(dimensions: int) -> np.ndarray:
        q, r = np.linalg.qr(
            np.random.RandomState(0).standard_normal((dimensions, dimensions))
        )
        return q * np.sign(np.diag(r))

    for batch, (dimensions, num_vectors, _) in _batch_by_grid(batches):
        normalised = _l2_normalise(
            batch["embedding"].flatten().to_numpy().reshape(-1, dimensions)
        )
        if num_vectors:
            centroids = batch["centre"].flatten().to_numpy().reshape(-1, dimensions)
            normalised -= centroids / np.maximum(
                np.linalg.norm(centroids, axis=1, keepdims=True), 1
            )
        points = _to_binary_array(
            np.rint(
                normalised @ get_rotation_matrix(dimensions) * _QUANTIZATION_SCALE
            ).astype(np.int16),
            np.arange(len(normalised)),
        )
        yield batch.drop_columns(["embedding", "centre"]).append_column("point", points)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pack_by_cell(
    blocks: BlockFactory, pack_vectors: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and cell, with the cell's vectors packed into ``entries`` and the first vector's ID."""
    for batch, grid in _batch_by_grid(batches, pack_vectors):
        points = binary_to_matrix(
            batch["point"].to_numpy(zero_copy_only=False), np.int16
        )
        ids = batch["vec_id"].to_numpy()
        spaces = batch["space"].to_numpy()
        for block_id, block in enumerate(blocks(*grid)):
            chains = points[:, block.chain]
            rows, cells = block.grid.cells_in_reach(chains)
            order = np.lexsort((mix64(ids[rows].view(np.uint64)), cells, spaces[rows]))
            rows, cells, entries = (
                rows[order],
                cells[order],
                np.empty(len(rows), block.entry),
            )
            entries["vec_id"], entries["chain"] = ids[rows], chains[rows]
            starts = np.flatnonzero(mark_run_starts(spaces[rows], cells))
            yield (
                batch.drop_columns("point")
                .take(rows[starts])
                .append_column("block", np.full(len(starts), block_id))
                .append_column("cell", cells[starts])
                .append_column(
                    "weight", _estimate_pack_weights(block, entries["chain"], starts)
                )
                .append_column("entries", _to_binary_array(entries, starts))
            )


def _estimate_pack_weights(
    block: Block, chains: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each pack's size plus a penalty for dense clusters.

    Points are in random order, so density is estimated from how many consecutive points are within the block radius.
    """
    deltas = np.diff(chains[:, : block.size].astype(np.int64), axis=0, prepend=0)
    is_near_previous = (deltas**2).sum(axis=1) <= block.radius**2
    is_near_previous[starts] = False
    sizes = np.diff(starts, append=len(chains))
    dense_counts = np.sqrt(
        np.add.reduceat(is_near_previous, starts, dtype=np.int64) * sizes
    )
    return sizes + ((_DENSE_REGION_WEIGHT - 1) * dense_counts).astype(np.int64)


def _is_within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    """Return a mask of the point pairs within ``radius``. Float64 sums are exact for these integer coordinates."""
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    products = np.column_stack([left, np.ones(len(left))]) @ np.vstack(
        [-2 * right.T, (right**2).sum(axis=1)]
    )
    return products <= math.floor(radius**2) - (left**2).sum(axis=1, keepdims=True)


def _may_have_neighbour(
    left: np.ndarray, right: np.ndarray, radius: float, is_two_sided: bool
) -> np.ndarray:
    """Prefilter ``left`` in float32 for points with a neighbour within ``radius``. There are no false negatives."""
    left = left.astype(np.float32)
    right = right.astype(np.float32)
    left_augmented = np.column_stack([np.ones(len(left), np.float32), left])
    right_augmented = np.column_stack([np.einsum("ij,ij->i", right, right), -2 * right])
    min_products = np.full(len(left), np.inf, np.float32)
    for start in range(0, len(right), _STRIP_POINTS):
        products = right_augmented[start : start + _STRIP_POINTS] @ left_augmented.T
        if not is_two_sided:
            np.fill_diagonal(products[:, start:], np.inf)
        np.minimum(min_products, products.min(axis=0), out=min_products)
    return (
        min_products + np.einsum("ij,ij->i", left, left)
        <= radius**2 + _FLOAT32_ERROR_BOUND
    )


def _filter_pairs_by_midpoint(
    tile: Tile,
    block: Block,
    chains: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pair_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of the pairs in ``pair_mask`` whose midpoint lies in the tile's cell."""
    left_rows, right_rows = (
        side[index] for side, index in zip((left, right), np.nonzero(pair_mask))
    )
    in_cell = (
        block.grid.midpoint_cells(chains, left_rows, right_rows) == tile["cell"][0]
    )
    return left_rows[in_cell], right_rows[in_cell]


def _get_blocks_through_current(blocks: BlockFactory, tile: Tile) -> list[Block]:
    return blocks(*(int(tile[name][0]) for name in _GRID_COLUMNS))[
        : tile["block"][0] + 1
    ]


def _range_join(blocks: BlockFactory, side_vectors: int, tile: Tile) -> Iterator[Tile]:
    """Yield the candidate vectors in each neighbourhood of a tile, numbering its sides like a tile's slices."""
    block = _get_blocks_through_current(blocks, tile)[-1]
    # Sort so that a retried task produces the same neighbourhoods.
    order = np.argsort(tile["vec_id"])
    entries = np.frombuffer(b"".join(tile["entries"][order]), block.entry)
    slices = np.repeat(
        tile["slice"][order],
        [len(pack) // block.entry.itemsize for pack in tile["entries"][order]],
    )
    low, high = (tile[name][0] for name in TILE_KEYS)
    sides = {side: np.flatnonzero(slices == side) for side in (low, high)}
    chains = np.ascontiguousarray(entries["chain"])
    points = chains[:, : block.size]
    key_columns = {name: tile[name][0] for name in _CELL_KEYS} | {
        "tile": low << 32 | high,
        TILE_KEYS[0]: 0,
    }
    for neighbourhood_id, (left, right) in enumerate(
        iter_neighbourhoods(points, sides[low], sides[high], block.radius, side_vectors)
    ):
        is_two_sided = left is not right
        # In a large tile, most points have a false-positive match on the block, but very few do on the full chain.
        side_chains = (chains.take(rows, axis=0) for rows in (left, right))
        left = left[_may_have_neighbour(*side_chains, block.chain_radius, is_two_sided)]
        if not len(left):
            continue
        pair_mask = block.finds(chains[left], chains[right]) & (left[:, None] != right)
        left_matched = pair_mask.any(axis=1)
        right_matched = pair_mask.any(axis=0)
        left_rows = left[left_matched]
        right_rows = right[right_matched]
        # Filter by midpoint only when matches are sparse, since it prunes little in dense clusters.
        if np.count_nonzero(pair_mask) <= len(left) + len(right):
            left_rows, right_rows = _filter_pairs_by_midpoint(
                tile,
                block,
                chains,
                left_rows,
                right_rows,
                pair_mask[left_matched][:, right_matched],
            )
        if len(rows := np.union1d(left_rows, right_rows)):
            slice_columns = {
                TILE_KEYS[1]: is_two_sided,
                "slice": np.isin(rows, right_rows) & is_two_sided,
            }
            yield key_columns | slice_columns | {
                "neighbourhood": neighbourhood_id,
                "vec_id": entries["vec_id"][rows],
            }


def _verify_tile(blocks: BlockFactory, min_cosine: float, tile: Tile) -> Tile:
    """Return each linked row's ``links`` count in this tile (including duplicates) and its component root, ``to``."""
    *previous_blocks, block = _get_blocks_through_current(blocks, tile)
    points, (left, right, pair_mask) = binary_to_matrix(
        tile["point"], np.int16
    ), get_tile_sides(tile)

    def match_pairs(subspace: Block) -> np.ndarray:
        return subspace.finds(
            points[np.ix_(left, subspace.chain)], points[np.ix_(right, subspace.chain)]
        )

    pair_mask &= match_pairs(block)
    for previous_block in takewhile(lambda _: pair_mask.any(), previous_blocks):
        pair_mask &= ~match_pairs(previous_block)
    left_rows, right_rows = _filter_pairs_by_midpoint(
        tile, block, points[:, block.chain], left, right, pair_mask
    )
    normalised = _l2_normalise(np.stack(tile["embedding"]))
    is_link = ((normalised @ normalised.T)[left_rows, right_rows] >= min_cosine) & (
        tile["label"][left_rows] == tile["label"][right_rows]
    )
    left_rows = left_rows[is_link]
    right_rows = right_rows[is_link]
    link_counts = np.zeros(len(normalised), np.int64)
    np.add.at(
        link_counts,
        np.concatenate([left_rows, right_rows]),
        tile["copies"][np.concatenate([right_rows, left_rows])],
    )
    rows, roots = local_connected_components(left_rows, right_rows)
    return {
        "vec_id": tile["vec_id"][rows],
        "to": tile["vec_id"][roots],
        "links": link_counts[rows],
    }
