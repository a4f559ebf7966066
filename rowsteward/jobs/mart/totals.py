"""Aggregation of deltas into mart totals.

Only a snapshot sale or an insert adds a product name to the mart; earlier updates and deletes are ignored. Each mart
row therefore tracks ``since_seq``, the log position at which its name was created, and sums all deltas from that
position on. A late-arriving insert can lower ``since_seq``, making previously ignored updates and deletes apply.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from rowsteward.jobs.mart.pricing import get_opening_goods, sum_sales_by_name
from rowsteward.jobs.replication.replay import INITIAL_SNAPSHOT_SEQ
from rowsteward.operators.joins import lookup_join
from rowsteward.plans.shaping import union_all

_SUM_TYPE = "decimal(16,2)"


def build_opening_mart(sales_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Sum sales by product name using the first version of each product."""
    totals_df = sum_sales_by_name(
        sales_df.dropna(subset=["sales_qty"]), get_opening_goods(history_df)
    )
    sum_columns = (col("total").alias(name) for name in ("sum_before", "sum_sale"))
    return totals_df.select(
        "good_name", *sum_columns, lit(INITIAL_SNAPSHOT_SEQ).alias("since_seq")
    )


def filter_applicable_deltas(mart_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Keep deltas whose product name exists at their log position. Inserts always apply, so they skip the lookup."""
    is_insert = col("op") == "I"
    start_seqs_df = mart_df.select("good_name", "since_seq").union(
        deltas_df.filter(is_insert).select("good_name", "seq")
    )
    first_seen_df = start_seqs_df.groupBy("good_name").agg(
        F.min("since_seq").alias("since_seq")
    )
    corrections_df = lookup_join(
        deltas_df.filter(~is_insert), first_seen_df, ["good_name"]
    ).filter(col("seq") >= col("since_seq"))
    return deltas_df.filter(is_insert).union(corrections_df.select(*deltas_df.columns))


def compact_deltas(mart_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Pre-aggregate deltas without changing their effect on ``mart_df``.

    Only updates and deletes for product names missing from the mart remain separate rows.
    """
    is_insert = col("op") == "I"
    existing_names_df = mart_df.select("good_name", lit(True).alias("is_open"))
    grouping_seq = when(~is_insert & col("is_open").isNull(), col("seq"))
    return (
        lookup_join(deltas_df, existing_names_df, ["good_name"], "left")
        .groupBy("good_name", "op", grouping_seq)
        .agg(F.min("seq").alias("seq"), F.sum("delta").alias("delta"))
        .select(*deltas_df.columns)
    )


def apply_deltas(mart_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Return the mart with deltas applied. ``sum_before`` keeps the opening total, or is null for new product names."""
    applicable_df = filter_applicable_deltas(mart_df, deltas_df)
    entries_df = union_all(
        [
            mart_df.select("good_name", "since_seq", "sum_sale", "sum_before"),
            applicable_df.select(
                "good_name",
                col("seq").alias("since_seq"),
                col("delta").alias("sum_sale"),
            ),
        ]
    )
    return entries_df.groupBy("good_name").agg(
        F.max("sum_before").alias("sum_before"),
        F.sum("sum_sale").alias("sum_sale"),
        F.min("since_seq").alias("since_seq"),
    )


def enforce_mart_schema(mart_df: DataFrame) -> DataFrame:
    """Cast the mart to its storage schema. A null name or a null or overflowing ``sum_sale`` raises on evaluation."""
    cast_sum = col("sum_sale").try_cast(_SUM_TYPE)
    error_message = format_string(
        "The mart cannot hold the sum %s for the name %s", "sum_sale", "good_name"
    )
    is_valid = cast_sum.isNotNull() & col("good_name").isNotNull()
    return mart_df.select(
        "good_name",
        col("sum_before").try_cast(_SUM_TYPE).alias("sum_before"),
        when(is_valid, cast_sum)
        .otherwise(raise_error(error_message))
        .alias("sum_sale"),
        "since_seq",
    )
