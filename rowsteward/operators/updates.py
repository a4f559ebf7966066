"""Bulk INSERT, UPDATE, DELETE and MERGE. Parquet is immutable, so each operation returns the table's new state."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, struct, when, xxhash64
from pyspark.sql.types import StructType

from rowsteward.operators.joins import lookup_join, flag_matches
from rowsteward.plans.sizes import is_small, measure_size_bytes
from rowsteward.settings import broadcast_limit

UPDATED_COLUMN = "is_updated"


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def conform(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Conform rows to a table's columns and types before insertion. Missing columns get their default, or null.

    Explicit nulls are preserved, and a value that does not fit its type fails the job.
    """
    if unknown_columns := [name for name in df.columns if name not in schema.names]:
        raise ValueError(f"The table has no column {', '.join(unknown_columns)}")
    applicable_defaults = {
        name: value
        for name, value in (defaults or {}).items()
        if name not in df.columns
    }
    return df.withColumns(applicable_defaults).to(schema.toNullable())


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update and flag the rows that match ``condition``. All expressions read the pre-update values."""
    return _update_flagged_rows(
        df.withColumn(UPDATED_COLUMN, is_true(condition)), assignments
    )


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Update and flag the rows whose key is in ``source_df``. Duplicate source keys update a row only once."""
    return _update_flagged_rows(
        flag_matches(target_df, source_df, keys, UPDATED_COLUMN, few_match=True),
        assignments,
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows that match ``condition``. Rows where it evaluates to null are kept."""
    return df.filter(~is_true(condition))


def apply_upserts_and_deletes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], is_removal: Column
) -> DataFrame:
    """Apply each row of ``changes_df`` to ``target_df`` as an upsert or a delete. Keys must be unique and non-null.

    Uses a single join, so a target that is bucketed by ``keys`` is read once and not shuffled.
    """
    values = struct(*(name for name in target_df.columns if name not in keys))
    joined_df = target_df.select(*keys, values.alias("_old")).join(
        changes_df.select(*keys, values.alias("_new"), is_removal.alias("_is_removal")),
        list(keys),
        "full",
    )
    merged_df = joined_df.filter(~is_true(col("_is_removal"))).withColumn(
        "_row", coalesce("_new", "_old")
    )
    return merged_df.select(*keys, "_row.*").select(*target_df.columns)


def filter_after_last_truncate(
    df: DataFrame, truncates_df: DataFrame, scope_columns: Sequence[str]
) -> DataFrame:
    """Keep the rows written after their scope's last truncate. Both inputs need ``scope_columns`` and ``seq``."""
    last_truncate_df = truncates_df.groupBy(*scope_columns).agg(
        F.max("seq").alias("truncated_at")
    )
    is_retained = col("truncated_at").isNull() | (col("seq") > col("truncated_at"))
    return (
        lookup_join(df, last_truncate_df, scope_columns, "left")
        .filter(is_retained)
        .select(*df.columns)
    )


def merge_into(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge newer rows from ``source_df`` into a table with one row per key. ``merge_fn`` reduces a key's rows to one.

    If the source keys are small enough to broadcast, only the matching target rows are shuffled.
    """
    # Joining on a hash is null-safe, and a collision only passes an extra row through the merge on its own.
    key_hash = xxhash64(*keys)
    source_keys_df = source_df.select(key_hash.alias("_touched"))
    if is_small(target_df) or measure_size_bytes(source_keys_df) > broadcast_limit(
        target_df.sparkSession
    ):
        return merge_fn(target_df.unionByName(source_df))
    unmatched_df, matched_df = (
        target_df.join(broadcast(source_keys_df), key_hash == col("_touched"), how)
        for how in ("anti", "semi")
    )
    return unmatched_df.unionByName(merge_fn(matched_df.unionByName(source_df)))


def _update_flagged_rows(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(
        {
            name: when(
                col(UPDATED_COLUMN), value.cast(df.schema[name].dataType)
            ).otherwise(col(name))
            for name, value in assignments.items()
        }
    )
