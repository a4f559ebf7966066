"""Block-encoded id sets, intersected with Spark's bitmap functions without materializing their members.

A *block* stores a set's members within a range of 32,768 consecutive ids, with their count in ``size``. As in Roaring
bitmaps, a dense block is a 4 KiB ``bitmap`` and a sparse block is a sorted array of bit positions (``places``). Block
size is bounded regardless of the set's cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bitmap_and_agg,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    flatten,
    getbit,
    lit,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
)

from rowsteward.functions.arrays import bind_once
from rowsteward.plans.shaping import union_all

BLOCK_COLUMNS = ["block", "size", "places", "bitmap"]

_IDS_PER_BLOCK = 1 << 15
_DENSE_THRESHOLD = 1024


def pack_blocks(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Encode each key's distinct ``id_col`` values as sparse or dense blocks."""
    positions = array_distinct(
        sort_array(collect_list(bitmap_bit_position(id_col).cast("smallint")))
    )
    bucketed = df.groupBy(*keys, bitmap_bucket_number(id_col).alias("block")).agg(
        positions.alias("places")
    )
    blocks = bucketed.withColumn("size", size("places"))
    is_dense = col("size") >= _DENSE_THRESHOLD
    return union_all(
        [blocks.filter(~is_dense), _sparse_to_bitmaps(blocks.filter(is_dense))]
    ).select(*keys, *BLOCK_COLUMNS)


def unpack_blocks(blocks: DataFrame, id_col: str) -> DataFrame:
    """Explode blocks into one row per id in ``id_col``, preserving the non-block columns."""
    exploded = blocks.withColumn(
        "place", explode(coalesce("places", _set_bit_positions(col("bitmap"))))
    )
    block, position = col("block"), col("place")
    # Spark buckets positive ids upwards from block 1, and non-positive ids downwards from block 0.
    value = when(block > 0, (block - 1) * _IDS_PER_BLOCK + position + 1).otherwise(
        block * _IDS_PER_BLOCK - position
    )
    return exploded.withColumn(id_col, value).drop("place", *BLOCK_COLUMNS)


def intersect_blocks(
    blocks: DataFrame, num_sets: int, within: Sequence[str] = ()
) -> DataFrame:
    """Intersect ``num_sets`` block-encoded sets per ``within`` group and return the resulting blocks."""
    is_sparse = col("bitmap").isNull()
    bitmaps = union_all(
        [
            blocks.filter(~is_sparse),
            _sparse_to_bitmaps(blocks.filter(is_sparse).drop("bitmap")),
        ]
    )
    intersection = bitmaps.groupBy(*within, "block").agg(
        count("*").alias("sets"), bitmap_and_agg("bitmap").alias("bitmap")
    )
    non_empty = (
        intersection.filter(col("sets") == num_sets)
        .withColumn("size", bitmap_count("bitmap"))
        .filter(col("size") > 0)
    )
    return non_empty.drop("sets").withColumn(
        "places", lit(None).cast("array<smallint>")
    )


def _sparse_to_bitmaps(sparse_blocks: DataFrame) -> DataFrame:
    group_cols = sparse_blocks.drop("places").columns
    exploded = sparse_blocks.select(*group_cols, explode("places").alias("place"))
    return exploded.groupBy(*group_cols).agg(
        bitmap_construct_agg("place").alias("bitmap")
    )


def _set_bit_positions(bitmap: Column) -> Column:
    """Return the positions of the set bits, reading the bitmap as little-endian 32-bit words."""

    def decode_word(word_index: Column) -> Column:
        def find_set_bits(word: Column) -> Column:
            positions = sequence(32 * word_index, 32 * word_index + 31)
            return when(
                word != 0,
                F.filter(
                    positions, lambda pos: getbit(word, (pos % 32).bitwiseXOR(24)) == 1
                ),
            )

        return bind_once(
            conv(F.hex(substring(bitmap, 4 * word_index + 1, 4)), 16, 10).cast(
                "bigint"
            ),
            find_set_bits,
        )

    return flatten(
        array_compact(
            transform(sequence(lit(0), lit(_IDS_PER_BLOCK // 32 - 1)), decode_word)
        )
    )
