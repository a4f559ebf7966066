"""Exact and approximate table statistics, each computed in one table scan."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, TimestampType

from rowsteward.functions.times import format_utc_timestamp
from rowsteward.plans.shaping import limit_partitions

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# The frequent-items sketch's count error is below 3.5 * row count / tracked items.
_TRACKED_ITEMS_PER_SHARE = 100
_MAX_TRACKED_ITEMS = 1_000_000

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts, and its min and max as strings.

    Values are counted map-side before the shuffle, so a frequent value costs only one row per task.
    """
    fields = df.schema.fields
    # Unpivot into one slot column per data type, so that every column keeps its native sort order.
    slots_by_type = {
        data_type: f"slot_{i}"
        for i, data_type in enumerate(dict.fromkeys(field.dataType for field in fields))
    }
    column_structs = [
        struct(
            lit(column_no).alias("column_no"),
            *(
                (
                    col(field.name)
                    if data_type == field.dataType
                    else lit(None).cast(data_type)
                ).alias(slot)
                for data_type, slot in slots_by_type.items()
            ),
        )
        for column_no, field in enumerate(fields)
    ]
    value_counts_df = (
        df.select(inline(array(*column_structs)))
        .groupBy("column_no", *slots_by_type.values())
        .count()
    )
    is_not_null = greatest(
        lit(False), *(col(slot).isNotNull() for slot in slots_by_type.values())
    )
    return (
        value_counts_df.groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_not_null, 0).otherwise(col("count"))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            coalesce(
                *(
                    _cast_to_string(F.min(slot), data_type)
                    for data_type, slot in slots_by_type.items()
                )
            ).alias("min_value"),
            coalesce(
                *(
                    _cast_to_string(F.max(slot), data_type)
                    for data_type, slot in slots_by_type.items()
                )
            ).alias("max_value"),
        )
        .join(_column_names_df(df), "column_no", "right")
        .select(
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "min_value",
            "max_value",
        )
        .fillna(0)
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and null counts, and a HyperLogLog estimate of its distinct count."""
    column_stats = []
    for name in df.columns:
        sketch = hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _HLL_BITS)
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(name)).alias("null_count"),
                least(hll_sketch_estimate(sketch), count(name)).alias(
                    "distinct_estimate"
                ),
            )
        )
    return (
        limit_partitions(df)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def compute_equi_depth_bounds(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Compute the ``num_bins + 1`` bounds of a column's equi-depth histogram. The first and last are exact."""
    fractions = expr(
        f"array({', '.join(f'{i / num_bins!r}D' for i in range(num_bins + 1))})"
    )
    quantiles_df = limit_partitions(df).agg(
        F.min(column).alias("lowest"),
        F.max(column).alias("highest"),
        percentile_approx(column, fractions, QUANTILE_ACCURACY).alias("bounds"),
    )
    bound_no = col("bound_no")
    bound = (
        when(bound_no == 0, col("lowest"))
        .when(bound_no == num_bins, col("highest"))
        .otherwise(col("bound"))
    )
    return quantiles_df.select(
        "*", posexplode("bounds").alias("bound_no", "bound")
    ).select(bound_no, bound.alias("bound"))


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that occur in at least ``min_share`` of a column's non-null rows, with a ``row_estimate``.

    Each task builds a fixed-size sketch, so no values are shuffled. To compensate for sketch error, values down to
    75% of ``min_share`` may also be returned, for at most ``2 / min_share`` rows. Falls back to exact counts if
    ``min_share`` is too small for the largest sketch.
    """
    non_null_df = df.filter(col(column).isNotNull())
    num_candidates = math.ceil(2 / min_share)
    num_tracked = math.ceil(_TRACKED_ITEMS_PER_SHARE / min_share)
    if num_tracked > _MAX_TRACKED_ITEMS:
        value_counts_df = non_null_df.groupBy(column).agg(
            count("*").alias("row_estimate")
        )
        return value_counts_df.filter(
            col("row_estimate") >= min_share * non_null_df.agg(count("*")).scalar()
        )
    top_k_df = limit_partitions(non_null_df).agg(
        count("*").alias("total"),
        call_function(
            "approx_top_k", col(column), lit(num_candidates), lit(num_tracked)
        ).alias("top"),
    )
    return (
        top_k_df.select("total", inline("top"))
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(col("item").alias(column), col("count").alias("row_estimate"))
    )


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    return (
        format_utc_timestamp(value)
        if isinstance(data_type, TimestampType)
        else value.cast("string")
    )


def _column_names_df(df: DataFrame) -> DataFrame:
    """Return one row per column, so that an empty table still gets a profile."""
    column_names = posexplode(lit(df.columns)).alias("column_no", "column_name")
    return df.sparkSession.range(0, 1, 1, 1).select(column_names)
