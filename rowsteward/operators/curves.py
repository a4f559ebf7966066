"""Cluster a table along a Hilbert curve to enable file skipping on either of two keys.

A lexicographic sort only helps filters on the leading key. A Hilbert curve preserves locality in both dimensions,
so a narrow range filter on either key reads about sqrt(n) of n files.

Keys are mapped to their rank in a bounded-size sample. This supports any orderable type and is robust to skew:
a value that accounts for a third of the rows spans a third of its axis.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from rowsteward.functions.arrays import bind_once
from rowsteward.operators.ordered import with_bisect_right
from rowsteward.plans.checkpoints import checkpoint
from rowsteward.sources.inputs import source_row_id

_AXIS_BITS = 12
_SAMPLES_PER_RANK = 16


def cluster_by_hilbert_curve(
    scan: DataFrame, keys: Sequence[str], num_files: int
) -> DataFrame:
    """Range-partition and sort a Parquet scan by the Hilbert index of two keys into ``num_files`` balanced partitions."""
    num_ranks = 1 << _AXIS_BITS
    df = scan.withColumn("_origin", source_row_id())
    # Break ties with a per-axis hash to spread equal values across their ranks.
    axes = {
        axis: struct(key, F.hash("_origin", lit(axis)).alias("_tie"))
        for axis, key in zip(("_x", "_y"), keys, strict=True)
    }
    sample = df.filter(
        pmod("_origin", lit(scan.count() // (num_ranks * _SAMPLES_PER_RANK) + 1)) == 0
    )
    boundaries = checkpoint(
        sample.agg(
            *(
                _quantile_boundaries(value, num_ranks).alias(axis)
                for axis, value in axes.items()
            )
        )
    )
    for axis, value in axes.items():
        with_boundaries = df.withColumns(
            {"_cuts": boundaries.select(axis).scalar(), "_value": value}
        )
        df = with_bisect_right(
            with_boundaries, axis, col("_cuts"), col("_value"), num_ranks - 1
        )
    indexed = with_hilbert_index(df, "_place", col("_x"), col("_y"), _AXIS_BITS)
    return (
        indexed.repartitionByRange(num_files, "_place", "_origin")
        .sortWithinPartitions("_place")
        .select(*scan.columns)
    )


def with_hilbert_index(
    df: DataFrame, output_col: str, x: Column, y: Column, bits: int
) -> DataFrame:
    """Add the Hilbert index of each point (x, y) in a square grid with side length ``2**bits``."""
    transitions = lit([_hilbert_step(*args) for args in product((0, 1), repeat=4)])
    # The state packs the quadrants chosen so far, with the next square's orientation in the lowest two bits.
    state = lit(0).cast("bigint")
    for level in reversed(range(bits)):
        lookup_index = (
            4 * state.bitwiseAND(3) + 2 * getbit(x, lit(level)) + getbit(y, lit(level))
        )
        df = df.withColumn(
            output_col,
            shiftleft(shiftright(state, 2), 4)
            + get(transitions, lookup_index.cast("int")),
        )
        state = col(output_col)
    return df.withColumn(output_col, shiftright(state, 2))


def _hilbert_step(is_swapped: int, is_flipped: int, x: int, y: int) -> int:
    """Return a point's quadrant index under the given orientation, packed with that quadrant's own orientation."""
    x, y = x ^ is_flipped, y ^ is_flipped
    if is_swapped:
        x, y = y, x
    if y == 0:
        is_swapped = is_swapped ^ 1
        is_flipped = is_flipped ^ x
    return 4 * (3 * x ^ y) + 2 * is_swapped + is_flipped


def _quantile_boundaries(value: Column, num_buckets: int) -> Column:
    """Aggregate values into the boundaries of ``num_buckets`` equal-frequency buckets."""

    def select_boundaries(sorted_values: Column) -> Column:
        indices = sequence(lit(1), lit(num_buckets - 1))
        return transform(
            indices,
            lambda i: get(
                sorted_values, (i / num_buckets * size(sorted_values)).cast("int")
            ),
        )

    return bind_once(sort_array(collect_list(value)), select_boundaries)
