"""Streaming job that incrementally updates account balances from the journal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from rowsteward.jobs.accounts.balances import sum_amount_where, is_kind, is_leg
from rowsteward.operators.joins import lookup_join, salted_join
from rowsteward.sources.inputs import stream_table
from rowsteward.sources.upserts import UpsertRule
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.journal import DELIVERY_COLUMN, Journal

_BALANCES_SCHEMA = "acc_no bigint, openings bigint, balance decimal(28,2), pending_amount decimal(28,2)"
_AMOUNT_COLUMNS = ["balance", "pending_amount"]
_BALANCE_UPSERT_RULE = UpsertRule(
    ["acc_no"],
    {"openings": "sum(openings)"}
    | {name: f"CAST(sum({name}) AS DECIMAL(28,2))" for name in _AMOUNT_COLUMNS},
    shown=["acc_no", *_AMOUNT_COLUMNS],
    where="openings > 0",
)


def transfers_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update account balances from the journal stream, buffering each transaction until its commit arrives.

    Legs of open transactions are reported as ``pending_amount``. Transactions never time out: legs are
    persisted in a table, and each micro-batch reprocesses only the transactions it affects.
    """
    workspace = Workspace(spark, output_dir)
    entries = Journal(workspace, "entries", ["entry_id"], place=["txid"])
    balances = workspace.table("balances", rule=_BALANCE_UPSERT_RULE).create(
        StructType.fromDDL(_BALANCES_SCHEMA)
    )

    def upsert_balances() -> None:
        entries.fold_into(
            balances,
            lambda last_merged: compute_balance_deltas(
                _get_affected_transactions(entries, last_merged), last_merged
            ),
        )

    journal = stream_table(spark, input_dir, "account_journal")
    filtered_journal = journal.filter(is_leg() | is_kind("COMMIT", "ROLLBACK")).drop(
        "logged_at"
    )
    entries.follow(
        filtered_journal, workspace.progress("balances"), then=upsert_balances
    )
    return balances.read()


def compute_balance_deltas(entries: DataFrame, last_merged: int) -> DataFrame:
    """Compute per-account deltas for deliveries after ``last_merged``. ``entries`` must hold complete transactions."""
    completed_transactions = (
        entries.filter(is_kind("COMMIT", "ROLLBACK"))
        .groupBy("txid")
        .agg(
            F.min(when(is_kind("COMMIT"), col(DELIVERY_COLUMN))).alias("committed_in"),
            F.min(DELIVERY_COLUMN).alias("ended_in"),
        )
    )
    is_new = col(DELIVERY_COLUMN) > last_merged
    is_newly_committed = col("committed_in").isNotNull() & (
        is_new | (col("committed_in") > last_merged)
    )
    is_newly_pending = is_kind("ADD") & is_new & col("ended_in").isNull()
    is_no_longer_pending = is_kind("ADD") & ~is_new & (col("ended_in") > last_merged)
    return (
        salted_join(entries.filter(is_leg()), completed_transactions, ["txid"], "left")
        .groupBy("acc_no")
        .agg(
            count_if(is_newly_committed & is_kind("OPEN")).alias("openings"),
            sum_amount_where(is_newly_committed).alias("balance"),
            (
                sum_amount_where(is_newly_pending)
                - sum_amount_where(is_no_longer_pending)
            )
            .cast("decimal(28,2)")
            .alias("pending_amount"),
        )
    )


def _get_affected_transactions(entries: Journal, last_merged: int) -> DataFrame:
    if not last_merged:
        return entries.read()
    affected_txids = entries.read(after=last_merged).select("txid")
    return lookup_join(
        entries.ranges.near(affected_txids),
        affected_txids.distinct(),
        ["txid"],
        "left_semi",
    )
