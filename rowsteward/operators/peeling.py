"""Peeling decoder that recovers differing rows from an invertible Bloom lookup table (IBLT). Runs on executors.

The table has ``LANES`` subtables (lanes), and each row hashes to one cell per lane. A cell stores a signed row count
and the row hashes, combined so that rows present on both sides cancel out. Distinct rows are combined with XOR.
Rows that may have duplicates are summed instead, so a cell holding only copies of one row can be decoded by division.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from operator import sub, xor

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANES, LANE_BITS = 4, 7
LANE_CELLS = 1 << LANE_BITS
SHARD_CELLS = LANES * LANE_CELLS

# A checksum is a product of residues modulo these primes. Unlike a hash, it is nonlinear under both XOR and addition.
KEY_PRIME = 2_147_483_647
ROW_PRIME = 2_147_483_629

# Hashes are summed in digits of this width so that a cell can hold 2**41 rows without overflow.
DIGIT_BITS = 22
DIGIT_MASK = (1 << DIGIT_BITS) - 1

Cells = Iterable[list[int]]


def peel_distinct(cells: Cells) -> list[list[int]] | None:
    """Decode each row's count, key hash, row hash, checksum and extra values. Return None if the IBLT is overloaded."""

    def decode_pure_cell(
        count: int, key_hash: int, row_hash: int, checksum: int, *_: int
    ) -> int | None:
        return (
            row_hash
            if abs(count) == 1
            and checksum == (key_hash % KEY_PRIME) * (row_hash % ROW_PRIME)
            else None
        )

    decoded = _peel_cells(cells, decode_pure_cell, xor)
    return None if decoded is None else sorted(content for _, content in decoded)


def peel_keys(cells: Cells) -> list[int] | None:
    decoded = peel_distinct(cells)
    return (
        None if decoded is None else sorted({key_hash for _, key_hash, *_ in decoded})
    )


def peel_copies(cells: Cells) -> list[int] | None:
    """Decode row hashes from cells holding a count, three hash digits and two checksums. Return None on failure."""

    def decode_pure_cell(count: int, *sums: int) -> int | None:
        if not count or any(total % count for total in sums):
            return None
        low, middle, high, *checksums = (total // count for total in sums)
        row_hash = (high << 2 * DIGIT_BITS) + (middle << DIGIT_BITS) + low
        expected = [
            (row_hash % prime) ** 2 >> DIGIT_BITS & DIGIT_MASK
            for prime in (KEY_PRIME, ROW_PRIME)
        ]
        return row_hash if checksums == expected else None

    decoded = _peel_cells(cells, decode_pure_cell, sub)
    return None if decoded is None else sorted({row_hash for row_hash, _ in decoded})


def peel_shards(
    peel: Callable[[Cells], list | None],
    kind: pa.DataType,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoded = pa.array([peel(cells.as_py()) for cells in batch["cells"]], kind)
        yield pa.record_batch({"_shard": batch["_shard"], "found": decoded})


def _peel_cells(
    cells: Cells,
    decode_pure_cell: Callable[..., int | None],
    subtract: Callable[[int, int], int],
) -> list[tuple[int, list[int]]] | None:
    """Decode an IBLT from its non-empty cells, each given as an index followed by its content.

    A cell with a matching checksum is pure: it holds a single distinct row. Removing that row from all of its cells
    exposes more pure cells, until the table is empty. Return None if it cannot be emptied.
    """
    table = {index: content for index, *content in cells}
    decoded, pending = [], sorted(table)
    while pending and len(decoded) <= SHARD_CELLS:
        content = table[pending.pop()]
        if (row_hash := decode_pure_cell(*content)) is not None:
            decoded.append((row_hash, content))
            for lane in range(LANES):
                index = lane * LANE_CELLS + (row_hash >> lane * LANE_BITS) % LANE_CELLS
                count, *sums = table.get(index, [0] * len(content))
                table[index] = [count - content[0], *map(subtract, sums, content[1:])]
                pending.append(index)
    return None if any(map(any, table.values())) else decoded
