"""Compare two tables as multisets, by key, or by checksum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    md5,
    struct,
    when,
    xxhash64,
)


def bag_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with ``surplus`` as the left count minus the right count.

    The comparison is null-safe. Counts are partially aggregated before a single shuffle.
    """
    signed = left.withColumn("surplus", lit(1)).unionByName(
        right.withColumn("surplus", lit(-1))
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
    )


def keyed_difference(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two snapshots of a table with unique, non-null ``keys``.

    Returns the keys, ``op`` (I, U or D) and every other column as ``old_<name>`` and ``new_<name>``.
    """
    value_cols = [name for name in before.columns if name not in keys]
    joined = before.select(*keys, struct(*value_cols).alias("old")).join(
        after.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
    )
    old, new = col("old"), col("new")
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys,
        when(old.isNull(), "I").when(new.isNull(), "D").otherwise("U").alias("op"),
        *(old[name].alias(f"old_{name}") for name in value_cols),
        *(new[name].alias(f"new_{name}") for name in value_cols),
    )


def digest(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent 128-bit checksum that is sensitive to duplicates and nulls.

    Summing row hashes allows partial aggregation in each task. Detects accidental changes, not deliberate tampering.
    """
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    return md5(concat_ws(":", count("*"), *hash_sums))


def compute_table_checksum(df: DataFrame) -> str:
    """Compute the checksum of an entire table."""
    return df.agg(digest(df.columns)).first()[0]
