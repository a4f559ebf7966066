"""Column statistics that can be stored per partition, merged, and intersected with those of another table.

Each statistics row has a ``scope_name``, a ``column_name``, exact row and null counts, and a Theta ``sketch`` of the
distinct values. Unlike HyperLogLog, Theta sketches can be intersected. They are exact up to 65,536 values; beyond
that they stay at 512 KiB, with a standard error of 0.4%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField

from rowsteward.plans.shaping import limit_partitions

_LG_NOMINAL_ENTRIES = 16


def compute_column_statistics(df: DataFrame, scope: Column) -> DataFrame:
    """Compute statistics for every column, grouped by ``scope``, in one scan. Only sketches are shuffled."""

    def build_stats_struct(field: StructField) -> Column:
        value = (
            col(field.name).cast("bigint")
            if isinstance(field.dataType, IntegralType)
            else col(field.name)
        )
        # Hash the values first, because Theta sketches support few types and ignore empty strings.
        value_hash = when(value.isNotNull(), xxhash64(value))
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            theta_sketch_agg(value_hash, _LG_NOMINAL_ENTRIES).alias("sketch"),
        )

    column_stats = array(*map(build_stats_struct, df.schema)).alias("columns")
    return (
        limit_partitions(df)
        .groupBy(scope.alias("scope_name"))
        .agg(column_stats)
        .select("scope_name", inline("columns"))
    )


def merged(stats_df: DataFrame) -> DataFrame:
    """Merge statistics computed over disjoint sets of rows into one row per scope and column."""
    return stats_df.groupBy("scope_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        union_sketches().alias("sketch"),
    )


def union_sketches() -> Column:
    """Return an aggregate expression that unions sketches. Empty input yields an empty sketch."""
    return theta_union_agg("sketch", _LG_NOMINAL_ENTRIES)


def estimate_distinct_count() -> Column:
    return least(theta_sketch_estimate("sketch"), col("row_count") - col("null_count"))


def estimate_intersection_count(other_sketch: Column) -> Column:
    """Estimate the number of distinct values shared with ``other_sketch``, or return null if it is null."""
    intersection_count = theta_sketch_estimate(
        theta_intersection("sketch", other_sketch)
    )
    return when(
        other_sketch.isNotNull(), least(intersection_count, estimate_distinct_count())
    )
