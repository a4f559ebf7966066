"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rowsteward.operators.bloom import BloomFilter
from rowsteward.operators.ordered import (
    LastNonNull,
    with_bisect_right,
    with_running_aggregates,
)
from rowsteward.plans.checkpoints import checkpoint_and_measure
from rowsteward.plans.sampling import sample_for_skew
from rowsteward.plans.shaping import union_all
from rowsteward.plans.sizes import (
    is_auto_broadcastable,
    is_plain_scan,
    is_small,
    row_bytes,
)
from rowsteward.settings import broadcast_limit


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    few_match: bool = False,
) -> DataFrame:
    """Equi-join ``df``, which may be skewed, to a ``lookup`` with few rows per key.

    ``how`` is inner, left, left_semi or left_anti. The lookup is measured before ``df`` is evaluated and broadcast
    if it fits, which avoids shuffling ``df``. Otherwise the hot keys of ``df`` are salted. Pass ``like``, a cheaper
    DataFrame with a similar key distribution, to detect hot keys from it instead.

    If the lookup is too large to broadcast, semi joins, anti joins and selective joins (``few_match``) broadcast
    a Bloom filter of it, provided the filter fits, and shuffle only the rows that pass.
    """
    keys = list(keys)
    if is_auto_broadcastable(lookup):
        return df.join(lookup, keys, how)
    max_bytes = broadcast_limit(df.sparkSession)
    if max_bytes > 0:
        lookup, (size_bytes, row_count) = checkpoint_and_measure(
            lookup, array(F.sum(row_bytes(lookup)), F.count("*"))
        )
        if (size_bytes or 0) <= max_bytes:
            return df.join(broadcast(lookup), keys, how)
        keeps_unmatched = how in ("left", "left_anti")
        # Recovering unmatched rows takes a second pass, which is only worthwhile for a plain scan.
        use_bloom = (few_match or how in ("left_semi", "left_anti")) and (
            not keeps_unmatched or is_plain_scan(df)
        )
        if use_bloom and (bloom := BloomFilter.of(lookup, keys, row_count, max_bytes)):
            joined = salted_join(bloom.passing(df), lookup, keys, how, like)
            return union_all([joined, bloom.failing(df)]) if keeps_unmatched else joined
    return salted_join(df, lookup, keys, how, like)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, for a lookup that grows with ``df`` and is not worth materializing and measuring.

    Each hot key gets one salt value per slice of its rows, and its lookup rows are replicated for each salt.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(df if like is None else like, keys)
    if not hot_keys:
        return df.join(lookup, keys, how)
    key_hash = xxhash64(*keys)
    slice_counts = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_keys.items())})"
    )
    num_salts = when(key_hash.isin(list(hot_keys)), slice_counts[key_hash]).otherwise(1)
    # The source partition ID spreads out exact duplicates. Salts are deterministic, so task retries reproduce them.
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hashable_columns), num_salts)
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: list[str]) -> dict[int, int]:
    """Return a mapping of key hash to slice count for keys whose rows span more than one slice."""
    sample, rows_per_slice = sample_for_skew(df, xxhash64(*keys).alias("key"))
    if sample is None:
        return {}
    slice_counts = sample.groupBy("key").agg(
        ceil(F.count("*") / rows_per_slice).alias("slices")
    )
    return dict(slice_counts.filter(col("slices") > 1).collect())


def flag_matches(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    like: DataFrame | None = None,
    few_match: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_column`` for whether the key occurs at least once in ``other``. Null keys never match."""
    distinct_keys = other.select(*keys).distinct().withColumn(flag_column, lit(True))
    flagged = lookup_join(df, distinct_keys, keys, "left", like, few_match)
    return flagged.select(*df.columns, col(flag_column).isNotNull().alias(flag_column))


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    position: str,
    has_copies: bool = True,
) -> DataFrame:
    """Join each distinct row to the latest version of its key at or before the row's ``position``.

    Version columns are null where no version is in effect. The join never fans out to all versions of a key:
    a history measured to be small is broadcast and binary searched, and a larger one is sort-merged.
    Set ``has_copies`` to False if ``df`` is already deduplicated, which saves a shuffle.
    """
    keys = list(keys)
    value_columns = [name for name in versions.columns if name not in (*keys, position)]
    versions = versions.dropna(subset=[*keys, position])
    packed_versions = versions.select(
        *keys, position, struct(*value_columns).alias("_version")
    )
    if is_small(df):
        # For a small input such as a streaming micro-batch, avoid shuffling the history of keys it doesn't contain.
        relevant_versions = (
            packed_versions
            if is_small(packed_versions)
            else packed_versions.join(df.select(*keys), keys, "left_semi")
        )
        joined = _as_of_join_by_merge(df, relevant_versions, keys, position, has_copies)
    elif (max_versions := _max_versions_if_broadcastable(versions, keys)) is not None:
        joined = _as_of_join_by_search(
            df.distinct() if has_copies else df,
            packed_versions,
            keys,
            position,
            max_versions,
        )
    else:
        joined = _as_of_join_by_merge(df, packed_versions, keys, position, has_copies)
    return joined.select(*df.columns, "_in_force.*")


def _max_versions_if_broadcastable(versions: DataFrame, keys: list[str]) -> int | None:
    history_stats = versions.groupBy(*keys).agg(
        F.count("*").alias("length"), F.sum(row_bytes(versions)).alias("size")
    )
    max_versions, size_bytes = history_stats.agg(F.max("length"), F.sum("size")).first()
    return (
        (max_versions or 0)
        if (size_bytes or 0) <= broadcast_limit(versions.sparkSession)
        else None
    )


def _as_of_join_by_search(
    df: DataFrame,
    packed_versions: DataFrame,
    keys: list[str],
    position: str,
    max_versions: int,
) -> DataFrame:
    histories = (
        packed_versions.groupBy(*keys)
        .agg(sort_array(collect_list(struct(position, "_version"))).alias("history"))
        .select(
            *keys,
            col("history")[position].alias("_positions"),
            col("history._version").alias("_versions"),
        )
    )
    joined = df.join(broadcast(histories), keys, "left")
    indexed = with_bisect_right(
        joined, "_passed", col("_positions"), col(position), max_versions
    )
    return indexed.withColumn("_in_force", get("_versions", col("_passed") - 1))


def _as_of_join_by_merge(
    df: DataFrame,
    packed_versions: DataFrame,
    keys: list[str],
    position: str,
    has_copies: bool,
) -> DataFrame:
    timeline = union_all(
        [
            df.withColumn("_is_row", lit(True)),
            packed_versions.withColumn("_is_row", lit(False)),
        ]
    )
    aggregates = {"_in_force": LastNonNull(col("_version"))}
    deduplicated = timeline.distinct() if has_copies else timeline
    return with_running_aggregates(
        deduplicated, keys, [position, "_is_row"], aggregates, like=timeline
    ).filter("_is_row")


def latest_per_key(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Return the row with the highest ``position`` for each key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        *(max_by(name, position).alias(name) for name in value_columns)
    )
    return latest.select(*df.columns)
