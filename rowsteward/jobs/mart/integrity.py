"""Constraint checks for the products and sales tables, since Parquet does not enforce constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rowsteward.jobs.replication.replay import row_image
from rowsteward.operators.constraints import find_violations
from rowsteward.operators.joins import lookup_join
from rowsteward.plans.shaping import union_all
from rowsteward.sources.inputs import read_tables


def sales_constraints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check products, sales and incoming changes for positive prices, positive quantities and referential integrity.

    Returns one row per input row and violated rule; nulls pass every rule. Inserts and updates are validated on their
    new values, and the referenced product must already exist at the change's log position.
    """
    history_df, sales_df, changes_df = read_tables(
        spark, input_dir, "goods_history", "good_sales", "sale_changes"
    )
    versions_df = history_df.withColumnsRenamed(
        {"seq": "row_id", "goods_id": "good_id"}
    )
    products_df = versions_df.groupBy("good_id").agg(
        F.min("row_id").alias("created_seq")
    )
    upserts_df = changes_df.filter(col("op").isin("I", "U")).select(
        "seq", col("seq").alias("row_id"), *row_image("new")
    )
    snapshot_df = sales_df.withColumnRenamed("sales_id", "row_id")
    all_sales_df = union_all(
        [
            _with_table_name(snapshot_df, "good_sales"),
            _with_table_name(upserts_df, "sale_changes"),
        ]
    )
    product_exists = coalesce(
        col("created_seq") <= col("seq"), col("created_seq").isNotNull()
    )
    rules = {
        "quantity": col("sales_qty") > 0,
        "product": col("good_id").isNull() | product_exists,
    }
    violation_dfs = [
        find_violations(
            _with_table_name(versions_df, "goods_history"),
            {"price": col("good_price") > 0},
            "rule_name",
        ),
        find_violations(
            lookup_join(all_sales_df, products_df, ["good_id"], "left"),
            rules,
            "rule_name",
        ),
    ]
    columns = [
        "table_name",
        "row_id",
        "rule_name",
        "good_id",
        "good_price",
        "sales_qty",
    ]
    # Deduplicate redelivered changes last so that only the few violating rows are shuffled.
    return union_all(violation_dfs).select(*columns).distinct()


def _with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    return df.withColumn("table_name", lit(table_name))
