"""Identify the changed rows of a table and recover their old values without keeping a second copy.

A checksum detects that rows changed but cannot recover them. A *table sketch* can: it is an invertible Bloom lookup
table (IBLT) whose cells encode the rows themselves (Goodrich and Mitzenmacher, 2011). Its size depends on the number
of changes to recover, not on the table size. Subtracting the current rows leaves only the removed and added rows.

Rows are serialized as JSON and split into fixed-size fragments, so a few long rows do not widen every cell. Cells are
sharded by row key, so a shard that exceeds its capacity affects a known set of keys, and only those need a backup.
"""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    conv,
    explode,
    from_json,
    lit,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from rowsteward.operators.compare import keyed_difference
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.peeling import SHARD_CELLS, peel_distinct
from rowsteward.operators.reconcile import explode_to_cells, peel_tables, row_checksum
from rowsteward.plans.shaping import with_pushdown_barrier, limit_partitions

log = logging.getLogger(__name__)

# A fragment is twelve 64-bit words of 16 hex digits each.
_WORD_COLUMNS = [f"word_{i}" for i in range(12)]
_WORD_DIGITS = 16
_FRAGMENT_DIGITS = len(_WORD_COLUMNS) * _WORD_DIGITS

# Columns stored in each cell in addition to its count.
_CELL_VALUE_COLUMNS = ["_key", "row", "check", "fragment", *_WORD_COLUMNS]

_CELLS_PER_FRAGMENT = 2

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


class SealExceeded(Exception):
    """Raised when more rows changed than the sketch can decode."""


class TableSketch(NamedTuple):
    """The IBLT ``cells`` of a table, split into ``shards``. The table's ``keys`` must be unique and non-null."""

    cells: DataFrame
    keys: Sequence[str]
    shards: int


def build_table_sketch(
    df: DataFrame, keys: Sequence[str], capacity: int
) -> TableSketch:
    """Build a sketch that can recover ``capacity`` changed rows of up to 96 bytes of JSON, or fewer longer rows.

    Requires one scan, in which each task shuffles at most four 150-byte cells per row of ``capacity``.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    # An updated row counts twice: once as removed and once as added.
    num_shards = math.ceil(2 * capacity * _CELLS_PER_FRAGMENT / SHARD_CELLS)
    return TableSketch(
        _aggregate_cells(_encode_fragments(df, _shard_id(keys, num_shards), -1)),
        keys,
        num_shards,
    )


def diff_against_sketch(
    sketch: TableSketch, df: DataFrame, backup: DataFrame | None = None
) -> DataFrame:
    """Return the ``keyed_difference`` from the sketched table to ``df``, scanning ``df`` once. Columns must match.

    Shards that exceed their capacity are compared with ``backup``, a copy of the sketched table that is only read in
    that case. Without a backup, ``SealExceeded`` is raised, so the result is never partial.
    """
    shard_id = _shard_id(sketch.keys, sketch.shards)
    residual_df = _aggregate_cells(
        sketch.cells.unionByName(_encode_fragments(df, shard_id, 1))
    )
    cells_df = residual_df.select(
        "_shard", "cell", array("side", *_CELL_VALUE_COLUMNS).alias("content")
    )
    peeled_df, num_failed = peel_tables(cells_df, peel_distinct, "array<array<bigint>>")
    recovered_df = _decode_rows(peeled_df, df.schema)
    side_dfs = [
        recovered_df.filter(col("side") == side).select("value.*").toDF(*df.columns)
        for side in (-1, 1)
    ]
    if num_failed:
        message = f"{num_failed} of {sketch.shards} shards have more changes than the seal can tell"
        if backup is None:
            raise SealExceeded(message)
        log.warning("%s, and are compared with the backup", message)
        failed_shards_df = peeled_df.filter(col("found").isNull()).select("_shard")
        fallback_dfs = (
            lookup_join(
                table_df.select("*", shard_id),
                failed_shards_df,
                ["_shard"],
                "left_semi",
            )
            for table_df in (backup, df)
        )
        side_dfs = [
            side_df.union(fallback_df.select(*df.columns))
            for side_df, fallback_df in zip(side_dfs, fallback_dfs)
        ]
    return keyed_difference(*side_dfs, sketch.keys)


def _shard_id(keys: Sequence[str], num_shards: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_shards)).alias("_shard")


def _encode_fragments(df: DataFrame, shard_id: Column, side: int) -> DataFrame:
    """Split rows into fragments and assign them to cells. The last one is padded with spaces, which JSON ignores."""
    row_json = to_json(
        struct(*(col(name).alias(str(i)) for i, name in enumerate(df.columns))),
        _JSON_OPTIONS,
    )
    json_df = limit_partitions(df).select(shard_id, row_json.alias("text"))
    padded_hex = concat(F.hex("text"), lit("20" * (_FRAGMENT_DIGITS // 2 - 1)))
    fragments = posexplode(_split_fixed_width(padded_hex, _FRAGMENT_DIGITS)).alias(
        "fragment", "digits"
    )
    fragments_df = json_df.select("_shard", xxhash64("text").alias("_key"), fragments)
    words = transform(
        _split_fixed_width(col("digits"), _WORD_DIGITS),
        lambda word: conv(word, 16, -10).cast("bigint"),
    )
    words_df = with_pushdown_barrier(fragments_df, "words", words)
    entries_df = explode_to_cells(
        words_df.withColumn("row", xxhash64("_key", "fragment"))
    )
    cell_values = {"side": lit(side), "check": row_checksum()} | {
        name: col("words")[i] for i, name in enumerate(_WORD_COLUMNS)
    }
    return entries_df.withColumns(cell_values).select(
        "_shard", "cell", "side", *_CELL_VALUE_COLUMNS
    )


def _split_fixed_width(digits: Column, width: int) -> Column:
    return regexp_extract_all(digits, lit(f"(?s).{{{width}}}"), 0)


def _aggregate_cells(entries_df: DataFrame) -> DataFrame:
    xor_aggs = (bit_xor(name).alias(name) for name in _CELL_VALUE_COLUMNS)
    return entries_df.groupBy("_shard", "cell").agg(
        F.sum("side").alias("side"), *xor_aggs
    )


def _decode_rows(peeled_df: DataFrame, schema: StructType) -> DataFrame:
    """Reassemble the ``value`` of each removed (``side`` -1) or added row. A row's fragments fit in one shard."""
    entries_df = peeled_df.select(explode("found").alias("entry"))
    fragments_df = entries_df.select(
        *(
            col("entry")[i].alias(name)
            for i, name in enumerate(["side", *_CELL_VALUE_COLUMNS])
        )
    )
    digits = concat(
        *(lpad(F.hex(word), _WORD_DIGITS, "0") for word in _WORD_COLUMNS)
    ).alias("digits")
    sorted_fragments = sort_array(collect_list(struct("fragment", digits)))["digits"]
    json_df = fragments_df.groupBy("side", "_key").agg(
        unhex(array_join(sorted_fragments, "")).cast("string").alias("text")
    )
    positional_schema = StructType(
        [StructField(str(i), field.dataType) for i, field in enumerate(schema)]
    )
    return with_pushdown_barrier(
        json_df,
        "value",
        from_json("text", positional_schema, _JSON_OPTIONS | {"mode": "FAILFAST"}),
    )
