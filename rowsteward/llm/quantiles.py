"""A mergeable quantile sketch for non-negative values, stored as DataFrame rows of ``bucket`` and ``n``.

Buckets grow geometrically (DDSketch; Masson, Rim and Lee, 2019), so estimates have at most 1% relative error and
a sketch has about 115 rows per order of magnitude. Merging sums the bucket counts. Unlike a sampling sketch, it is
deterministic regardless of partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values below about 2e-9 fall into this bucket and are treated as zero.
_ZERO_BUCKET = -1000


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one sketch per key, ignoring null values. Counts are partially aggregated before the shuffle."""
    bucket = greatest(
        ceil(log(value_column) / math.log(_BUCKET_GROWTH_FACTOR)), lit(_ZERO_BUCKET)
    )
    return (
        df.dropna(subset=[value_column])
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across days or sources."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with its value count ``n`` and a quantile column for each entry in ``probabilities``."""
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(key_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(key_window)
    bucket_value = when(col("bucket") == _ZERO_BUCKET, 0.0).otherwise(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_aggs = [
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantile_aggs)
    )
