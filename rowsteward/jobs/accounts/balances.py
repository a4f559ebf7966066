"""Batch jobs that compute account balances from the full journal.

A *leg* is an OPEN or ADD row with a non-null account. It is committed once its transaction has a COMMIT row,
regardless of the transaction's other rows or the order in which they were logged.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from rowsteward.functions.times import timestamp_literal
from rowsteward.operators.joins import salted_join
from rowsteward.sources.inputs import read_table
from rowsteward.sources.workspace import Workspace


def apply_transfers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply committed transfers to the ``accounts`` table. The job is idempotent."""
    accounts = (
        get_committed_legs(read_table(spark, input_dir, "account_journal"))
        .groupBy("acc_no")
        .agg(
            sum_amount_where(is_kind("OPEN")).alias("opening"),
            sum_amount_where(lit(True)).alias("balance"),
            count_if(is_kind("ADD")).alias("legs"),
            bool_or(is_kind("OPEN")).alias("is_open"),
        )
    )
    return (
        Workspace(spark, output_dir)
        .table("accounts")
        .replace(accounts.filter("is_open").drop("is_open"))
        .read()
    )


def balances_as_of(
    spark: SparkSession,
    input_dir: str,
    *,
    pinned_at: datetime = datetime(2023, 5, 1, tzinfo=UTC)
) -> DataFrame:
    """Return each account's snapshot balance as of ``pinned_at`` and its latest committed balance.

    Visibility depends only on the commit, so neither balance includes a partial transfer.
    """
    is_visible = col("committed_at") < timestamp_literal(pinned_at)
    balances = (
        get_committed_legs(read_table(spark, input_dir, "account_journal"))
        .groupBy("acc_no")
        .agg(
            when(
                bool_or(is_visible & is_kind("OPEN")), sum_amount_where(is_visible)
            ).alias("pinned_balance"),
            sum_amount_where(lit(True)).alias("latest_balance"),
            bool_or(is_kind("OPEN")).alias("is_open"),
        )
    )
    return balances.filter("is_open").drop("is_open")


def update_all(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically reset every opened account's amount to zero, keeping the previous value in ``old_amount``."""
    opening_legs = get_committed_legs(
        read_table(spark, input_dir, "account_journal")
    ).filter(is_kind("OPEN"))
    accounts = opening_legs.groupBy("acc_no").agg(
        sum_amount_where(lit(True)).alias("old_amount")
    )
    zeroed_accounts = accounts.withColumn("amount", lit(0).cast("decimal(18,2)"))
    return (
        Workspace(spark, output_dir).table("accounts").replace(zeroed_accounts).read()
    )


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def is_leg() -> Column:
    return is_kind("OPEN", "ADD") & col("acc_no").isNotNull()


def sum_amount_where(condition: Column) -> Column:
    """Return an aggregate for the exact sum of ``amount`` over rows matching ``condition``, treating nulls as zero."""
    return coalesce(F.sum(when(condition, col("amount"))), lit(0)).cast("decimal(28,2)")


def get_committed_legs(journal: DataFrame) -> DataFrame:
    """Return the distinct legs of committed transactions, with the earliest commit time as ``committed_at``."""
    commits = (
        journal.filter(is_kind("COMMIT"))
        .groupBy("txid")
        .agg(F.min("logged_at").alias("committed_at"))
    )
    return salted_join(
        journal.filter(is_leg()).drop("logged_at"), commits, ["txid"]
    ).distinct()
