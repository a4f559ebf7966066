"""The sales report, and reports that reconcile the mart against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from rowsteward.jobs.mart.pricing import (
    get_current_goods,
    compute_point_in_time_deltas,
    sum_sales_by_name,
)
from rowsteward.jobs.mart.totals import (
    apply_deltas,
    enforce_mart_schema,
    compact_deltas,
    filter_applicable_deltas,
    build_opening_mart,
)
from rowsteward.jobs.replication.replay import get_final_sales
from rowsteward.operators.ordered import RunningSum, with_running_aggregates
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.plans.shaping import run_concurrently, union_all
from rowsteward.sources.inputs import read_tables


def sales_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report total sales per product name at current prices. Products with no sales are excluded."""
    sales_df, history_df = read_tables(spark, input_dir, "good_sales", "goods_history")
    return sum_sales_by_name(sales_df, get_current_goods(history_df))


def mart_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the drift per product name between the mart and a report recomputed from the final sales.

    Drift is expected: the mart uses point-in-time prices, while the report uses current prices.
    """
    sales_df, history_df, changes_df = read_tables(
        spark, input_dir, "good_sales", "goods_history", "sale_changes"
    )

    def build_mart() -> DataFrame:
        opening_df = write_scratch_table(build_opening_mart(sales_df, history_df))
        return enforce_mart_schema(
            apply_deltas(
                opening_df,
                write_scratch_table(
                    compact_deltas(
                        opening_df, compute_point_in_time_deltas(changes_df, history_df)
                    )
                ),
            )
        )

    def build_report() -> DataFrame:
        valid_sales_df = get_final_sales(sales_df, changes_df).dropna(
            subset=["sales_qty"]
        )
        return write_scratch_table(
            sum_sales_by_name(valid_sales_df, get_current_goods(history_df))
        )

    mart_df, report_df = run_concurrently(spark, build_mart, build_report)
    drift = coalesce("sum_sale", lit(0)) - coalesce("total", lit(0))
    return mart_df.join(report_df, "good_name", "full").select(
        "good_name",
        col("sum_sale").alias("mart_sum"),
        col("total").alias("report_sum"),
        drift.cast("decimal(38,2)").alias("drift"),
    )


def mart_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each change applied to the mart, with its delta and the running total for its product name."""
    sales_df, history_df, changes_df = read_tables(
        spark, input_dir, "good_sales", "goods_history", "sale_changes"
    )
    opening_df, deltas_df = _materialize_opening_and_deltas(
        sales_df, history_df, changes_df
    )
    opening_entries_df = opening_df.select(
        "good_name", col("since_seq").alias("seq"), col("sum_sale").alias("delta")
    )
    entries_df = union_all(
        [
            filter_applicable_deltas(opening_df, deltas_df).select(*deltas_df.columns),
            opening_entries_df,
        ]
    )
    running_totals_df = with_running_aggregates(
        entries_df,
        ["good_name"],
        ["seq"],
        {"sum_before": RunningSum(col("delta"))},
        like=deltas_df,
    )
    sum_after = (col("sum_before") + col("delta")).cast("decimal(38,2)")
    return running_totals_df.dropna(subset=["op"]).select(
        *deltas_df.columns, sum_after.alias("sum_after")
    )


def _materialize_opening_and_deltas(
    sales_df: DataFrame, history_df: DataFrame, changes_df: DataFrame
) -> list[DataFrame]:
    """Materialize the opening mart and the deltas, since both are read several times."""
    return run_concurrently(
        sales_df.sparkSession,
        lambda: write_scratch_table(build_opening_mart(sales_df, history_df)),
        lambda: write_scratch_table(
            compute_point_in_time_deltas(changes_df, history_df)
        ),
    )
