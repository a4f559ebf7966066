"""Materialized join of sales changes to price versions, supporting late-arriving rows on both sides.

A *lot* groups the movements of one product under one version. Its first insert creates the version's product name in
the mart, so that insert and all later movements always apply and are aggregated into one row. Earlier updates and
deletes apply only if the name already exists, so they remain separate rows. A product's movements with no matching
version yet are aggregated into one row without a name.

A late movement is added to its lot. A late version splits a lot, which is then retracted and repriced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from rowsteward.operators.joins import as_of_join, lookup_join

LOT_KEY = ["good_id", "version"]


def priced(movements: DataFrame, history: DataFrame) -> DataFrame:
    """Convert deduplicated movements to lot rows, each with the version in effect at its ``priced_at`` position."""
    return _with_version(movements, history).select(
        *LOT_KEY,
        "op",
        "seq",
        "quantity",
        col("priced_at").alias("first_at"),
        col("priced_at").alias("last_at")
    )


def aggregate_lots(lots_df: DataFrame) -> DataFrame:
    """Compact each lot without changing its effect on the mart. The result can be re-aggregated with new rows."""
    inserts_by_version = lots_df.filter(col("op") == "I").groupBy(
        col("version.seq").alias("version_seq")
    )
    first_inserts_df = inserts_by_version.agg(F.min("seq").alias("start"))
    keyed_df = lots_df.withColumn("version_seq", col("version.seq"))
    keep_separate = col("version").isNotNull() & ~(
        col("seq") >= col("start")
    ).eqNullSafe(True)
    return (
        lookup_join(keyed_df, first_inserts_df, ["version_seq"], "left")
        .groupBy(
            *LOT_KEY,
            when(keep_separate, col("op")).otherwise("I").alias("op"),
            when(keep_separate, col("seq"))
        )
        .agg(
            F.min("seq").alias("seq"),
            F.sum("quantity").alias("quantity"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .select(*lots_df.columns)
    )


def find_stale_ranges(lots_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the position range (``stale_from`` to ``stale_to``) of lots that need repricing, per product."""
    lot_ranges_df = lots_df.groupBy("good_id", col("version").alias("used")).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("priced_at")
    )
    return (
        _with_version(lot_ranges_df, history_df)
        .filter(~col("used").eqNullSafe(col("version")))
        .groupBy("good_id")
        .agg(
            F.min("first_at").alias("stale_from"), F.max("priced_at").alias("stale_to")
        )
    )


def compute_lot_deltas(lots_df: DataFrame) -> DataFrame:
    """Compute the revenue delta that each priced lot row contributes to its product name."""
    delta = col("version.good_price") * col("quantity")
    return lots_df.dropna(subset=["version"]).select(
        "seq", "version.good_name", "op", delta.alias("delta")
    )


def _with_version(df: DataFrame, history_df: DataFrame) -> DataFrame:
    version = struct("seq", "good_name", "good_price").alias("version")
    versions_df = history_df.select(
        col("goods_id").alias("good_id"), col("seq").alias("priced_at"), version
    )
    return as_of_join(df, versions_df, ["good_id"], "priced_at", has_copies=False)
