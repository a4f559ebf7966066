"""Set reconciliation for two large, mostly equal tables, without shuffling either (Eppstein et al., 2011).

1. The first scan builds a bounded-size sketch that estimates the number of differing rows.
2. The second scan builds invertible Bloom lookup tables (IBLTs) with about twice that many cells. Rows are aggregated
   map-side, so shuffle size scales with the difference and the number of tasks rather than with table size.
3. The cells are sharded by key into small IBLTs, which tasks decode to recover the hashes of the differing keys.
4. The third scan fetches the rows with those keys, plus all rows of any shard that failed to decode. Only these
   candidates are joined and compared by value.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_prepend,
    bit_count,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rowsteward.operators import peeling
from rowsteward.operators.compare import bag_difference, keyed_difference
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.peeling import (
    DIGIT_BITS,
    KEY_PRIME,
    LANE_BITS,
    LANE_CELLS,
    LANES,
    ROW_PRIME,
    SHARD_CELLS,
)
from rowsteward.plans.checkpoints import scratch_table_and_count
from rowsteward.plans.shaping import target_parallelism, limit_partitions, union_all

log = logging.getLogger(__name__)

# With this many counters, the estimate has a standard error of 9%.
_COUNTERS = 256

# Counters per stratum, and how many can be nonzero before the stratum is too saturated for a reliable estimate.
_STRATUM_COUNTERS, _STRATUM_LIMIT = 128, 110


class _SketchStrategy(NamedTuple):
    """A sketch's difference estimator (``estimate``), cell aggregate (``content``) and decoder (``peel``)."""

    estimate: Callable[[DataFrame], tuple[int, int]]
    content: Column
    peel: Callable[[peeling.Cells], list[int] | None]


def sparse_difference(
    before: DataFrame, after: DataFrame, keys: Sequence[str], cells_per_row: float = 2
) -> DataFrame:
    """Compute ``keyed_difference`` for materialized tables that are mostly equal.

    ``cells_per_row`` trades sketch size against the fraction of shards that need a full comparison, and never
    affects the result. Falls back to a direct join if the tables differ too much for a sketch to be worthwhile.
    A change is only missed if the old and new rows have the same 64-bit hash.
    """
    cell_agg = array(
        F.sum("side"), bit_xor("_key"), bit_xor("row"), bit_xor(row_checksum())
    )
    strategy = _SketchStrategy(_estimate_rows, cell_agg, peeling.peel_keys)
    return keyed_difference(
        *_find_diff_candidates(before, after, xxhash64(*keys), strategy, cells_per_row),
        keys,
    )


def sparse_bag_difference(
    left: DataFrame, right: DataFrame, cells_per_row: float = 2
) -> DataFrame:
    """Compute ``bag_difference`` for tables without a key, using the same approach as ``sparse_difference``.

    Sketch size scales with the number of distinct rows that differ, regardless of how many duplicates each has.
    """
    row_hash = col("row")
    remainders = [pmod(row_hash, lit(prime)) for prime in (KEY_PRIME, ROW_PRIME)]
    digits = [
        _extract_digit(row_hash, 0),
        _extract_digit(row_hash, 1),
        shiftright(row_hash, 2 * DIGIT_BITS),
    ]
    checksums = [_extract_digit(remainder * remainder, 1) for remainder in remainders]
    cell_agg = array(
        F.sum("side"), *(F.sum(col("side") * digit) for digit in digits + checksums)
    )
    strategy = _SketchStrategy(_estimate_distinct_rows, cell_agg, peeling.peel_copies)
    return bag_difference(
        *_find_diff_candidates(left, right, _row_hash(left), strategy, cells_per_row)
    )


def row_checksum() -> Column:
    return pmod("_key", lit(KEY_PRIME)) * pmod("row", lit(ROW_PRIME))


def explode_to_cells(marks: DataFrame) -> DataFrame:
    """Explode each hashed row into one row per lane, with the ``cell`` index that its ``row`` hash maps to."""

    def get_cell_index(lane: int) -> Column:
        return lane * LANE_CELLS + shiftright("row", lane * LANE_BITS).bitwiseAND(
            LANE_CELLS - 1
        )

    return marks.withColumn("cell", explode(array(*map(get_cell_index, range(LANES)))))


def peel_tables(
    cells: DataFrame, peel: Callable[[peeling.Cells], list | None], kind: str
) -> tuple[DataFrame, int]:
    """Decode the cells of each ``_shard`` into ``found`` (null on failure). Also return the number of failed shards."""
    tables = (
        cells.where((array_min("content") != 0) | (array_max("content") != 0))
        .groupBy("_shard")
        .agg(collect_list(array_prepend("content", col("cell"))).alias("cells"))
    )
    peel_shards = partial(
        peeling.peel_shards, peel, to_arrow_type(DataType.fromDDL(kind))
    )
    decoded = tables.mapInArrow(peel_shards, f"_shard bigint, found {kind}")
    return scratch_table_and_count(decoded, col("found").isNull())


def _find_diff_candidates(
    before: DataFrame,
    after: DataFrame,
    key: Column,
    strategy: _SketchStrategy,
    cells_per_row: float,
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to rows whose ``key`` hash belongs to a differing row. May include false positives."""
    # Cast to a common schema, since equal values only hash the same when their types match.
    cast_columns = [
        col(field.name).cast(field.dataType)
        for field in before.union(after.select(*before.columns)).schema
    ]
    before, after = before.select(*cast_columns), after.select(*cast_columns)
    hashed_rows = limit_partitions(
        _hash_rows(before, key, -1).union(_hash_rows(after, key, 1))
    )
    total_rows, estimated_diffs = strategy.estimate(hashed_rows)
    num_shards = max(math.ceil(estimated_diffs * cells_per_row / SHARD_CELLS), 1)
    if (num_shards - 1) * SHARD_CELLS * target_parallelism(
        before.sparkSession
    ) > total_rows:
        log.info(
            "About %d of %d rows differ, so the tables are joined",
            estimated_diffs,
            total_rows,
        )
        return before, after

    shard_id = pmod("_key", lit(num_shards))
    cells = (
        explode_to_cells(hashed_rows)
        .groupBy(shard_id.alias("_shard"), "cell")
        .agg(strategy.content.alias("content"))
    )
    decoded, num_failed = peel_tables(cells, strategy.peel, "array<bigint>")
    log.info(
        "About %d of %d rows differ; %d of %d shards are compared in full",
        estimated_diffs,
        total_rows,
        num_failed,
        num_shards,
    )
    lookups = [decoded.select(explode("found").alias("_key"))]
    if num_failed:
        lookups.append(decoded.where(col("found").isNull()).select("_shard"))

    def filter_candidates(table: DataFrame) -> DataFrame:
        keyed = table.withColumn("_key", key).withColumn("_shard", shard_id)
        matches = (
            lookup_join(keyed, lookup, lookup.columns, "left_semi")
            for lookup in lookups
        )
        return union_all(matches).select(*table.columns)

    return filter_candidates(before), filter_candidates(after)


def _row_hash(table: DataFrame) -> Column:
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    return xxhash64(
        *(expr for name in table.columns for expr in (col(name).isNull(), col(name)))
    )


def _hash_rows(table: DataFrame, key: Column, side: int) -> DataFrame:
    return table.select(
        lit(side).alias("side"), key.alias("_key"), _row_hash(table).alias("row")
    )


def _extract_digit(number: Column, place: int) -> Column:
    return shiftright(number, place * DIGIT_BITS).bitwiseAND(peeling.DIGIT_MASK)


def _estimate_rows(marks: DataFrame) -> tuple[int, int]:
    """Return the total row count of both sides and the estimated size of their symmetric difference."""
    sign = when(col("row") < 0, -col("side")).otherwise(col("side"))
    counters = (
        marks.groupBy(pmod("row", lit(_COUNTERS)))
        .agg(count("*"), F.sum(sign))
        .collect()
    )
    return sum(row_count for _, row_count, _ in counters), sum(
        signed_sum**2 for _, _, signed_sum in counters
    )


def _estimate_distinct_rows(marks: DataFrame) -> tuple[int, int]:
    """Estimate like ``_estimate_rows``, counting duplicates once. Stratum n samples one in 2**n distinct rows.

    Each stratum's difference is estimated from its nonzero counters. Saturated strata are extrapolated from the rest.
    """
    hash_bits = shiftrightunsigned("row", 16).bitwiseOR(lit(1 << 47))
    stratum = bit_count(hash_bits.bitwiseXOR(hash_bits - 1)).alias("stratum")
    signed_sum = F.sum(col("side") * (_extract_digit(row_checksum(), 1) + 1)).alias(
        "balance"
    )
    counters = marks.groupBy(stratum, pmod("row", lit(_STRATUM_COUNTERS))).agg(
        count("*").alias("rows"), signed_sum
    )
    strata = (
        counters.groupBy("stratum")
        .agg(F.sum("rows"), count_if(col("balance") != 0))
        .collect()
    )
    total_rows = sum(row_count for _, row_count, _ in strata)
    estimate = 0.0
    for level, _, num_nonzero in sorted(strata, reverse=True):
        if num_nonzero > _STRATUM_LIMIT:
            return total_rows, round(estimate * 2**level)
        estimate -= _STRATUM_COUNTERS * math.log1p(-num_nonzero / _STRATUM_COUNTERS)
    return total_rows, round(estimate)
