"""Detect lock order inversions: account pairs that transactions lock in opposite orders, risking deadlock.

A single transaction may lock a third of all accounts, so pairs are enumerated only for short transactions.
A conflicting pair either appears in a short transaction or is inverted between two long ones, and those
inversions are found at a cost proportional to their number. The lock order in long transactions is then
looked up for these candidate pairs only.

Long transactions are mostly recurring batch jobs, so they are deduplicated by lock sequence. They are compared only
on accounts that lie on a cycle in the graph of consecutive locks, as both accounts of an inverted pair must.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from rowsteward.jobs.accounts.balances import is_kind
from rowsteward.operators.compare import digest
from rowsteward.operators.graphs import strongly_connected_components
from rowsteward.operators.joins import lookup_join, salted_join
from rowsteward.operators.ordered import (
    LastNonNull,
    RunningSum,
    with_running_aggregates,
)
from rowsteward.plans.checkpoints import write_scratch_table, scratch_table_and_count
from rowsteward.sources.inputs import read_table

_ACCOUNT_PAIR_KEY = ["low_acc_no", "high_acc_no"]
_TRANSACTION_PAIR_KEY = ["txid", "other_txid"]


def lock_order_conflicts(
    spark: SparkSession, input_dir: str, *, short_locks: int = 512
) -> DataFrame:
    """Find account pairs that transactions update in opposite orders, which can cause deadlocks.

    A transaction locks an account on its first ADD to it, regardless of outcome. For each pair and lock order
    (lower or higher account first), return the transaction count and the minimum ``txid``. Transactions that lock
    at most ``short_locks`` accounts are treated as short; this threshold affects performance but not the result.
    """
    add_legs = read_table(spark, input_dir, "account_journal").filter(
        is_kind("ADD") & col("acc_no").isNotNull()
    )
    first_updates = add_legs.groupBy("txid", "acc_no").agg(
        F.min("entry_id").alias("locked_at")
    )
    lock_counts = first_updates.groupBy("txid").count().filter(col("count") > 1)
    is_long = col("count") > short_locks
    locks, long_tx_lock_count = scratch_table_and_count(
        salted_join(first_updates, lock_counts, ["txid"], like=add_legs), is_long
    )
    lock_orders = _enumerate_lock_orders(locks.filter(~is_long)).withColumn(
        "copies", lit(1)
    )
    if long_tx_lock_count:
        long_tx_locks = _deduplicate_lock_sequences(
            locks.filter(is_long).select(*first_updates.columns)
        )
        candidate_pairs = write_scratch_table(
            lock_orders.select(*_ACCOUNT_PAIR_KEY)
            .union(_disputed_pairs(_filter_locks_on_cycles(long_tx_locks)))
            .distinct()
        )
        lock_orders = lock_orders.unionByName(
            _look_up_lock_orders(candidate_pairs, long_tx_locks)
        )
    is_low_first = col("is_low_first")
    return (
        lock_orders.groupBy(*_ACCOUNT_PAIR_KEY)
        .agg(
            F.sum(when(is_low_first, col("copies"))).alias("low_first"),
            F.sum(when(~is_low_first, col("copies"))).alias("high_first"),
            F.min(when(is_low_first, col("txid"))).alias("low_first_txid"),
            F.min(when(~is_low_first, col("txid"))).alias("high_first_txid"),
        )
        .dropna()
    )


def _enumerate_lock_orders(locks: DataFrame) -> DataFrame:
    locks_by_tx = locks.groupBy("txid").agg(
        sort_array(collect_list(struct("acc_no", "locked_at"))).alias("locks")
    )
    with_low = locks_by_tx.select("*", posexplode("locks").alias("place", "low"))
    return with_low.withColumn(
        "high", explode(F.slice("locks", col("place") + 2, size("locks")))
    ).select(
        "txid",
        col("low.acc_no").alias("low_acc_no"),
        col("high.acc_no").alias("high_acc_no"),
        (col("low.locked_at") < col("high.locked_at")).alias("is_low_first"),
    )


def _deduplicate_lock_sequences(locks: DataFrame) -> DataFrame:
    """Keep the locks of the lowest ``txid`` for each distinct lock sequence.

    Adds ``copies`` (the number of transactions with that sequence) and ``before`` (the previously locked account).
    """
    with_previous = write_scratch_table(
        with_running_aggregates(
            locks, ["txid"], ["locked_at"], {"before": LastNonNull(col("acc_no"))}
        )
    )
    sequence_groups = (
        with_previous.groupBy("txid")
        .agg(digest(["before", "acc_no"]).alias("sequence"))
        .groupBy("sequence")
    )
    representatives = sequence_groups.agg(
        F.min("txid").alias("txid"), count("*").alias("copies")
    ).drop("sequence")
    return write_scratch_table(lookup_join(with_previous, representatives, ["txid"]))


def _filter_locks_on_cycles(locks: DataFrame) -> DataFrame:
    edges = (
        locks.select(lit(0), "before", "acc_no")
        .toDF("graph", "source", "target")
        .dropna()
        .distinct()
    )
    accounts_on_cycles = strongly_connected_components(edges, ["graph"]).select(
        col("node").alias("acc_no")
    )
    return write_scratch_table(
        lookup_join(locks, accounts_on_cycles, ["acc_no"], "left_semi").select(
            "txid", "acc_no", "locked_at"
        )
    )


def _look_up_lock_orders(pairs: DataFrame, locks: DataFrame) -> DataFrame:
    lock_lookup = locks.select("txid", "acc_no", "locked_at", "copies")
    with_low = salted_join(
        pairs,
        lock_lookup.toDF("txid", "low_acc_no", "low_at", "copies"),
        ["low_acc_no"],
    )
    with_both = salted_join(
        with_low,
        lock_lookup.drop("copies").toDF("txid", "high_acc_no", "high_at"),
        ["txid", _ACCOUNT_PAIR_KEY[1]],
    )
    return with_both.select(
        "txid",
        *_ACCOUNT_PAIR_KEY,
        (col("low_at") < col("high_at")).alias("is_low_first"),
        "copies"
    )


def _disputed_pairs(locks: DataFrame) -> DataFrame:
    """Return the account pairs that any two of the given transactions lock in opposite orders.

    Shared accounts are ranked by lock order in both transactions. The rank distance between two inverted accounts
    is less than twice the larger of their rank displacements, and the total displacement is at most twice the
    number of inversions (Diaconis and Graham, 1977).
    """
    other_locks = locks.toDF("other_txid", "acc_no", "other_locked_at")
    shared_accounts = write_scratch_table(
        salted_join(locks, other_locks, ["acc_no"]).filter(
            col("txid") < col("other_txid")
        )
    )
    ranked = with_running_aggregates(
        shared_accounts,
        _TRANSACTION_PAIR_KEY,
        ["locked_at"],
        {"rank": RunningSum(lit(1))},
    )
    ranked = with_running_aggregates(
        ranked,
        _TRANSACTION_PAIR_KEY,
        ["other_locked_at"],
        {"other_rank": RunningSum(lit(1))},
        like=shared_accounts,
    )
    ranked = write_scratch_table(
        ranked.select(*_TRANSACTION_PAIR_KEY, "acc_no", "rank", "other_rank")
    )
    rank = col("rank")
    other_rank = col("other_rank")
    search_radius = 2 * F.abs(rank - other_rank)
    probes = ranked.filter(search_radius > 0).withColumn(
        "near_rank", explode(sequence(rank - search_radius, rank + search_radius))
    )
    return (
        probes.join(
            ranked.toDF(
                *_TRANSACTION_PAIR_KEY, "near_acc_no", "near_rank", "near_other_rank"
            ),
            [*_TRANSACTION_PAIR_KEY, "near_rank"],
        )
        .filter((rank < col("near_rank")) != (other_rank < col("near_other_rank")))
        .select(least("acc_no", "near_acc_no"), greatest("acc_no", "near_acc_no"))
    )
