"""Blocking and deadlock reports built from lock snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    lit,
    shiftright,
    size,
    when,
)

from rowsteward.functions.arrays import join_sorted
from rowsteward.jobs.locks.queues import QUEUE_KEY, get_waiters_and_holders
from rowsteward.operators import graphs
from rowsteward.operators.joins import lookup_join
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.sources.catalog import register_view
from rowsteward.sources.inputs import read_table

_SNAPSHOT_KEY = ["snapshot_id"]
_SESSION_KEY = ["snapshot_id", "pid"]


def lock_labels(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "accounts",
    view: str = "lock_labels"
) -> DataFrame:
    """Register a view that labels all transaction and tuple locks, plus the relation locks on ``table``."""
    lock_type = col("locktype")
    label = (
        when(lock_type == "relation", col("relation"))
        .when(lock_type == "transactionid", col("transactionid").cast("string"))
        .otherwise(concat("relation", lit(":"), "tuple_no"))
    )
    is_relevant = lock_type.isin("transactionid", "tuple") | (
        (lock_type == "relation") & (col("relation") == table)
    )
    locks = read_table(spark, input_dir, "session_locks").filter(is_relevant)
    return register_view(
        locks.select(
            *_SESSION_KEY, lock_type, label.alias("lockid"), "lock_mode", "is_granted"
        ),
        view,
    )


def blocking_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every client session with the sessions that hold a lock it is waiting for.

    Only arrays needed for the result are collected: one list of holders per queue, shared by that queue's waiters.
    """
    locks = read_table(spark, input_dir, "session_locks")
    waiters, holders = get_waiters_and_holders(locks)
    holders_by_queue = holders.groupBy(*QUEUE_KEY).agg(
        collect_set("pid").alias("holders")
    )
    other_holders = array_except(flatten(collect_list("holders")), array("pid"))
    blockers_by_session = (
        lookup_join(waiters.distinct(), holders_by_queue, QUEUE_KEY)
        .groupBy(*_SESSION_KEY)
        .agg(other_holders.alias("pids"))
    )
    sessions = locks.filter(col("backend_type") == "client backend").select(
        *_SESSION_KEY, "wait_event_type", "wait_event"
    )
    blocker_pids = coalesce("pids", array())
    return (
        sessions.distinct()
        .join(blockers_by_session, _SESSION_KEY, "left")
        .select(
            *sessions.columns,
            join_sorted(blocker_pids).alias("blockers"),
            size(blocker_pids).alias("blocker_count")
        )
    )


def root_blockers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find sessions that block others without being blocked, and count their direct and transitive waiters."""
    waiters, holders = get_waiters_and_holders(
        read_table(spark, input_dir, "session_locks")
    )
    holder_pid_bounds = holders.groupBy(*QUEUE_KEY).agg(
        F.min("pid").alias("lowest"), F.max("pid").alias("highest")
    )
    has_other_holder = (col("pid") != col("lowest")) | (col("pid") != col("highest"))
    blocked_waiters = lookup_join(waiters, holder_pid_bounds, QUEUE_KEY).filter(
        has_other_holder
    )
    # Paths run holder -> queue -> waiter, so session nodes are at even distances from the root.
    reachable_counts = graphs.count_reachable_from_roots(
        _build_wait_graph(blocked_waiters, holders), _SNAPSHOT_KEY
    )
    depth = shiftright("distance", 1)
    return (
        reachable_counts.filter(col("distance") == 2 * depth)
        .groupBy("snapshot_id", col("root").cast("bigint").alias("root_pid"))
        .agg(
            F.sum(when(depth == 1, col("nodes"))).alias("direct_waiters"),
            F.sum("nodes").alias("all_waiters"),
            F.max(depth).alias("max_depth"),
        )
    )


def wait_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of deadlocked sessions, in which each session blocks every other directly or transitively."""
    waiters, holders = get_waiters_and_holders(
        read_table(spark, input_dir, "session_locks")
    )
    # Only sessions that are both waiters and holders can be in a cycle, which prunes most of the graph.
    waiters, holders = (write_scratch_table(df.distinct()) for df in (waiters, holders))
    candidate_edges = _build_wait_graph(
        waiters.join(holders, _SESSION_KEY, "left_semi"),
        holders.join(waiters, _SESSION_KEY, "left_semi"),
    )
    components = graphs.strongly_connected_components(candidate_edges, _SNAPSHOT_KEY)
    component_key = ["snapshot_id", "component"]
    sessions = write_scratch_table(
        components.select(
            *component_key, col("node").try_cast("bigint").alias("pid")
        ).dropna()
    )
    component_stats = sessions.groupBy(*component_key).agg(
        F.min("pid").alias("lowest_pid"), count("*").alias("group_size")
    )
    return lookup_join(
        sessions, component_stats.filter(col("group_size") > 1), component_key
    ).drop("component")


def _build_wait_graph(waiters: DataFrame, holders: DataFrame) -> DataFrame:
    """Build holder -> queue and queue -> waiter edges. Session node IDs are pids; queue node IDs are never numeric."""
    session_node = col("pid").cast("string")
    edges = holders.select("snapshot_id", session_node, "queue").union(
        waiters.select("snapshot_id", "queue", session_node)
    )
    return edges.toDF("snapshot_id", "source", "target").distinct()
