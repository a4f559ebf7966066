"""Circular block bootstrap confidence intervals for the difference in means between two time series.

Values are resampled in blocks to account for autocorrelation (Politis and Romano, 1992). The block length is the
cube root of the series length, rounded down.

Each series is split into bounded-size segments that are resampled in parallel; see ``resampling``. Segment boundaries,
random draws and summation order depend only on the data and the seed, so results are independent of partitioning.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    cbrt,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rowsteward.operators.joins import salted_join
from rowsteward.operators.ordered import RunningSum, with_running_aggregates
from rowsteward.operators.resampling import Segment, resample
from rowsteward.plans.checkpoints import write_scratch_table

# Round the bounds so that floating-point summation error cannot make two equal series appear different.
_DECIMALS = 7

_SIGNS = {"series": 1, "baseline": -1}


def split_into_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    width: int = 1 << 16,
) -> DataFrame:
    """Split each ``series`` (a struct of ``keys``) into ``segment`` rows, each with a ``total`` excluding overlap."""
    size = col("size")
    block_length = col("block")
    position = col("place")
    cube_root = F.round(cbrt(size)).cast("bigint")
    layouts = (
        df.groupBy(*keys)
        .agg(count("*").alias("size"))
        .withColumn(
            "block",
            cube_root - (cube_root * cube_root * cube_root > size).cast("bigint"),
        )
        .withColumn("width", greatest(block_length, lit(width)))
        .withColumn("segments", greatest(_int_div(size, col("width")), lit(1)))
    )
    indexed = salted_join(
        with_running_aggregates(df, keys, [order_col], {"place": RunningSum(lit(1))}),
        layouts,
        keys,
        like=df,
    )
    segment_id = least(_int_div(position, col("width")), col("segments") - 1)
    primary = struct(segment_id.alias("number"), lit(False).alias("is_overhang"))
    overlap = struct(
        pmod(segment_id - 1, "segments").alias("number"), lit(True).alias("is_overhang")
    )
    targets = when(
        position - segment_id * col("width") < block_length - 1, array(primary, overlap)
    ).otherwise(array(primary))
    grouped = indexed.select("*", inline(targets)).groupBy(*layouts.columns, "number")
    segments = grouped.agg(
        _collect_ordered(col(value_col).cast("double"), "is_overhang", "place").alias(
            "values"
        )
    )
    return write_scratch_table(
        segments.withColumn("stream", xxhash64(*keys)).select(
            struct(*keys).alias("series"),
            struct(*Segment._fields).alias("segment"),
            _array_sum(
                F.slice("values", 1, (F.size("values") - block_length + 1).cast("int"))
            ).alias("total"),
        )
    )


def compute_series_means(segments: DataFrame) -> DataFrame:
    """Return the ``size``, number of ``segments`` and ``mean`` of each series."""
    mean = _array_sum(_collect_ordered(col("total"), "number")) / col("size")
    return (
        segments.select("*", "segment.*")
        .groupBy("series", "size", "segments")
        .agg(mean.alias("mean"))
    )


def bootstrap_mean_diff_intervals(
    segments: DataFrame,
    pairs: DataFrame,
    seed: int = 0,
    replicates: int = 1000,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``low`` and ``high`` confidence bounds for each ``series`` mean minus its ``baseline`` mean.

    ``pairs`` has at most one row per ``series``, with its ``baseline`` and an ``is_short`` flag that is true when both
    have a single segment. Short pairs are computed in one task. For the rest, segment contributions are summed per
    replicate.
    """
    if replicates < 1 or not 0 < confidence < 1:
        raise ValueError(
            "There must be a replicate, and the confidence must lie between 0 and 1"
        )
    sides = (
        struct(col(name).alias("member"), lit(sign).alias("sign"))
        for name, sign in _SIGNS.items()
    )
    members = pairs.select("series", "is_short", inline(array(*sides)))
    joined = salted_join(
        segments.withColumnRenamed("series", "member"), members, ["member"]
    )
    signed_segments = joined.select(
        "series", "is_short", struct("sign", "segment").alias("part")
    )

    def resample_segments(df: DataFrame) -> DataFrame:
        schema = f"{df.drop('parts').schema.toNullable().toDDL()}, shares array<double>"
        return df.mapInArrow(partial(resample, replicates, seed), schema)

    short_diffs = resample_segments(
        signed_segments.filter("is_short")
        .groupBy("series")
        .agg(collect_list("part").alias("parts"))
    )
    singleton_parts = array("part").alias("parts")
    long_segments = signed_segments.filter(~col("is_short")).select(
        "series", "part.sign", "part.segment.number", singleton_parts
    )
    long_diffs = (
        resample_segments(long_segments.repartition("series", "sign", "number"))
        .select(
            "series", "sign", "number", posexplode("shares").alias("replicate", "share")
        )
        .groupBy("series", "replicate")
        .agg(
            _array_sum(_collect_ordered(col("share"), "number", "sign")).alias("change")
        )
        .groupBy("series")
        .agg(collect_list("change").alias("shares"))
    )
    tail_count = int(round(replicates * (1 - confidence) / 2, 6))
    sorted_diffs = short_diffs.unionByName(long_diffs).select(
        "series", sort_array("shares").alias("changes")
    )
    low, high = (
        F.round(element_at("changes", direction * (tail_count + 1)), _DECIMALS)
        for direction in (1, -1)
    )
    return sorted_diffs.select("series", low.alias("low"), high.alias("high"))


def _collect_ordered(value: Column, *order_cols: str) -> Column:
    """Aggregate values into an array ordered deterministically by ``order_cols``."""
    return sort_array(collect_list(struct(*order_cols, value.alias("_value"))))[
        "_value"
    ]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
