"""Order-dependent operations that stay parallel when group sizes are skewed.

A window processes each group in a single task. This module samples the data to find oversized groups and
splits them into contiguous slices. Each slice runs its own window, and the result is combined with a carry-in
from the preceding slices, computed from a summary with one row per slice.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    floor,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rowsteward.plans.checkpoints import (
    checkpoint,
    checkpoint_and_measure,
    write_scratch_table,
)
from rowsteward.plans.sampling import sample_for_skew
from rowsteward.plans.shaping import with_pushdown_barrier
from rowsteward.plans.sizes import is_plain_scan, row_bytes
from rowsteward.settings import broadcast_limit, shuffle_partitions

# monotonically_increasing_id stores the row index in its lower 33 bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True, eq=False)
class LastNonNull:
    """The last non-null ``value`` among the preceding rows."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(window)

    def of_slice(self, position: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), position))

    @staticmethod
    def combine(earlier: Column, later: Column) -> Column:
        return coalesce(later, earlier)


@dataclass(frozen=True, eq=False)
class RunningSum:
    """The sum of ``value`` over the preceding rows, or zero if there are none."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return coalesce(F.sum(self.value).over(window), lit(0))

    def of_slice(self, position: Column) -> Column:
        return F.sum(self.value)

    @staticmethod
    def combine(earlier: Column, later: Column) -> Column:
        return coalesce(earlier + later, later)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    aggregates: Mapping[str, LastNonNull | RunningSum],
    like: DataFrame | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows of the same group.

    ``order_by`` is ascending and must be unique within a group. ``like`` is a cheaper DataFrame with similar
    keys and ordering, such as ``df`` before deduplication; it is only used to choose split points.

    With ``drop_copies``, tied rows are treated as duplicates and one is kept, with no extra shuffle of full rows.
    All duplicates of a row land in the same task, so callers should deduplicate within partitions first.
    """

    def apply_aggregates(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        deduplicated = (
            _deduplicate_ties(input_df, partition_by, order_by)
            if drop_copies
            else input_df
        )
        return deduplicated.withColumns(
            {
                name: agg.over(_preceding_window(partition_by, order_by))
                for name, agg in aggregates.items()
            }
        )

    position = struct(*order_by)
    group_hash = xxhash64(*keys)
    split_points, max_splits = _compute_split_points(
        df if like is None else like, group_hash, position
    )
    if not max_splits:
        return apply_aggregates(df, keys)

    # Safe to broadcast: there is one split point per slice, and the session determines the number of slices.
    joined = df.join(broadcast(split_points), group_hash == col("_group"), "left")
    sliced = with_bisect_right(
        joined, "_slice", col("_cuts"), position, max_splits
    ).drop("_cuts")
    if not is_plain_scan(df):
        sliced = write_scratch_table(sliced)
    skewed = sliced.filter(col("_group").isNotNull())
    if drop_copies:
        skewed = skewed.withColumn("_position", position).dropDuplicates(
            [*keys, "_position"]
        )
    summaries = skewed.groupBy(*keys, "_slice").agg(
        *(agg.of_slice(position).alias(name) for name, agg in aggregates.items())
    )
    preceding_slices = _preceding_window(keys, ["_slice"])
    carry_in = summaries.select(
        struct(*keys, "_slice").alias("_carried_to"),
        *(
            type(agg)(col(name)).over(preceding_slices).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    carry_in, size_bytes = checkpoint_and_measure(carry_in, F.sum(row_bytes(carry_in)))
    if (size_bytes or 0) <= broadcast_limit(df.sparkSession):
        carry_in = broadcast(carry_in)
    return (
        apply_aggregates(sliced, [*keys, "_slice"])
        .join(carry_in, struct(*keys, "_slice") == col("_carried_to"), "left")
        .select(
            *df.columns,
            *(
                agg.combine(col(f"_carried_{name}"), col(name)).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the group's preceding row, or null for the first row."""
    return with_running_aggregates(
        df, keys, order_by, {"previous": LastNonNull(struct(*columns))}
    )


def with_bisect_right(
    df: DataFrame,
    output_column: str,
    sorted_array: Column,
    value: Column,
    max_length: int,
) -> DataFrame:
    """Add the number of elements in ``sorted_array`` that are at most ``value``, using binary search."""
    index = lit(0)
    for power in reversed(range(max_length.bit_length())):
        step = 1 << power
        df = df.withColumn(
            output_column,
            index
            + when(get(sorted_array, index + (step - 1)) <= value, step).otherwise(0),
        )
        index = col(output_column)
    return with_pushdown_barrier(df, output_column, index)


def assign_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_column: str,
    after: int = 0,
    most_partitions: float = math.inf,
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers by ``order_by``, starting at ``after + 1``. Also return the last number used.

    The result stays range-partitioned and sorted, so writing it produces files in that order.
    """
    partition_args = (
        [most_partitions]
        if shuffle_partitions(df.sparkSession) > most_partitions
        else []
    )
    ordered = df.repartitionByRange(*partition_args, *order_by).sortWithinPartitions(
        *order_by
    )
    # Range boundaries are resampled on every action; checkpoint so that both passes see the same partitions.
    indexed = checkpoint(
        ordered.withColumns(
            {
                "_partition": spark_partition_id(),
                output_column: row_index_in_partition(),
            }
        )
    )
    row_counts = dict(indexed.groupBy("_partition").count().collect())
    offsets = list(
        accumulate(
            (
                row_counts.get(index, 0)
                for index in range(max(row_counts, default=0) + 1)
            ),
            initial=after,
        )
    )
    offset = get(
        expr(f"array({', '.join(f'{value}L' for value in offsets)})"), col("_partition")
    )
    return (
        indexed.withColumn(output_column, offset + col(output_column) + 1).drop(
            "_partition"
        ),
        offsets[-1],
    )


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _deduplicate_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    flagged = df.withColumn(
        "_is_first", row_number().over(window) == rank().over(window)
    )
    return flagged.filter("_is_first").drop("_is_first")


def _compute_split_points(
    df: DataFrame, group_hash: Column, position: Column
) -> tuple[DataFrame | None, int]:
    """Return the sorted split points of each skewed group, and the maximum number of split points per group."""
    sample, rows_per_slice = sample_for_skew(
        df, group_hash.alias("_group"), position.alias("cut")
    )
    if sample is None:
        return None, 0
    row_index = row_number().over(Window.partitionBy("_group").orderBy("cut")) - 1
    split_points = (
        sample.withColumn("slice", floor(row_index / rows_per_slice))
        .filter(col("slice") > 0)
        .groupBy("_group", "slice")
        .agg(F.min("cut").alias("cut"))
        .groupBy("_group")
        .agg(sort_array(collect_set("cut")).alias("_cuts"))
    )
    split_points, max_splits = checkpoint_and_measure(
        split_points, F.max(size("_cuts"))
    )
    return split_points, max_splits or 0
