"""Revenue calculations per product name for sales and their changes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

from rowsteward.operators.joins import as_of_join


def get_opening_goods(history_df: DataFrame) -> DataFrame:
    """Return the first version of each product."""
    return _select_product_version(history_df, min_by)


def get_current_goods(history_df: DataFrame) -> DataFrame:
    """Return the latest version of each product."""
    return _select_product_version(history_df, max_by)


def _select_product_version(
    history_df: DataFrame, agg_func: Callable[[Column, str], Column]
) -> DataFrame:
    version = agg_func(struct("good_name", "good_price"), "seq").alias("version")
    return (
        history_df.groupBy(col("goods_id").alias("good_id"))
        .agg(version)
        .select("good_id", "version.*")
    )


def sum_sales_by_name(sales_df: DataFrame, goods_df: DataFrame) -> DataFrame:
    """Return the exact ``total`` of price times quantity per product name, or null if all its quantities are null.

    Quantities are pre-aggregated, so the join sees one row per product regardless of skew.
    """
    quantities_df = sales_df.groupBy("good_id").agg(
        F.sum("sales_qty").alias("quantity")
    )
    total = F.sum(col("good_price") * col("quantity")).cast("decimal(38,2)")
    return (
        quantities_df.join(goods_df, "good_id")
        .groupBy("good_name")
        .agg(total.alias("total"))
    )


def find_changes_missing_quantity(changes_df: DataFrame) -> DataFrame:
    """Return the distinct inserts, updates and deletes that cannot be priced because a quantity is missing."""
    return changes_df.filter(
        col("op").isin("I", "U", "D") & _quantity_delta().isNull()
    ).distinct()


def movements(changes_df: DataFrame) -> DataFrame:
    """Return the product and signed ``quantity`` delta of each change, without deduplicating."""
    # Updates are attributed to the old product, so reassigning a sale to another product transfers no revenue.
    good_id = when(col("op") == "I", col("new_good_id")).otherwise(col("old_good_id"))
    return changes_df.select(
        "seq", "op", good_id.alias("good_id"), _quantity_delta().alias("quantity")
    ).dropna()


def compute_point_in_time_deltas(
    changes_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute the revenue delta of each distinct change using the product version in effect at its log position."""
    versions_df = history_df.withColumnRenamed("goods_id", "good_id")
    priced_df = as_of_join(
        movements(changes_df), versions_df, ["good_id"], "seq"
    ).dropna(subset=["good_name"])
    delta = col("good_price") * col("quantity").cast("decimal(10,0)")
    return priced_df.select("seq", "good_name", "op", delta.alias("delta"))


def _quantity_delta() -> Column:
    op = col("op")
    old_qty = col("old_sales_qty").cast("bigint")
    new_qty = col("new_sales_qty").cast("bigint")
    return (
        when(op == "I", new_qty)
        .when(op == "D", -old_qty)
        .when(op == "U", new_qty - old_qty)
    )
