"""Audit jobs that report open transactions and unbalanced transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from rowsteward.functions.times import seconds_between
from rowsteward.jobs.accounts.balances import (
    sum_amount_where,
    get_committed_legs,
    is_kind,
    is_leg,
)
from rowsteward.operators.joins import flag_matches, salted_join
from rowsteward.sources.inputs import read_table


def open_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List transactions that have neither committed nor rolled back, and so still hold account locks.

    Any row starts a transaction, even one with a null account. ``open_s`` is the number of seconds from the
    transaction's first row to the latest journal entry.
    """
    journal = read_table(spark, input_dir, "account_journal")
    completed_txids = (
        journal.filter(is_kind("COMMIT", "ROLLBACK")).select("txid").distinct()
    )
    return (
        salted_join(journal, completed_txids, ["txid"], "left_anti")
        .distinct()
        .groupBy("txid")
        .agg(
            F.min("logged_at").alias("started_at"),
            count_if(is_leg()).alias("legs"),
            count_distinct(when(is_leg(), col("acc_no"))).alias("locked_accounts"),
        )
        .withColumn(
            "open_s",
            seconds_between("started_at", journal.agg(F.max("logged_at")).scalar()),
        )
    )


def unbalanced_transfers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find committed transfers that changed the bank's total balance instead of netting to zero.

    ``imbalance`` is the net amount the transfer added to opened accounts. The result also counts the possible
    causes: legs with a null amount, and legs to accounts that were never opened.
    """
    legs = get_committed_legs(read_table(spark, input_dir, "account_journal"))
    return (
        flag_matches(
            legs.filter(is_kind("ADD")),
            legs.filter(is_kind("OPEN")),
            ["acc_no"],
            "is_open",
        )
        .groupBy("txid")
        .agg(
            F.min("committed_at").alias("committed_at"),
            count("*").alias("legs"),
            count_if(col("amount").isNull()).alias("legs_without_amount"),
            count_if(~col("is_open")).alias("legs_without_account"),
            sum_amount_where(col("is_open")).alias("imbalance"),
        )
        .filter(col("imbalance") != 0)
    )
