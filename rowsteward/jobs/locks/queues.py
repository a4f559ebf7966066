"""Model lock blocking without materializing every waiter-holder pair.

A *queue* is identified by a locked object and a requested lock mode. Each waiter is blocked by all other
sessions that hold the object in a conflicting mode. For w waiters and h holders, this takes w + h rows
instead of w * h.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, concat, concat_ws, lit, when

from rowsteward.operators.joins import lookup_join

QUEUE_KEY = ["snapshot_id", "queue"]

# Lock modes from weakest to strongest. A mode's rank is its 1-based position in this list.
LOCK_MODES = [
    "AccessShareLock",
    "RowShareLock",
    "RowExclusiveLock",
    "ShareUpdateExclusiveLock",
    "ShareLock",
    "ShareRowExclusiveLock",
    "ExclusiveLock",
    "AccessExclusiveLock",
]


def ranks_conflict(left: Column, right: Column) -> Column:
    """Check whether two lock mode ranks conflict.

    Ranks conflict if they sum to 9 or more, except for (5, 5). The pairs (3, 5) and (4, 4) also conflict.
    """
    both_share_locks = (left == 5) & (right == 5)
    return ((left + right >= 9) & ~both_share_locks) | (
        (left + right == 8) & left.between(3, 5)
    )


def get_waiters_and_holders(locks_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each queue's waiters and holders as ``(snapshot_id, queue, pid)`` rows, which may contain duplicates."""
    ranked_df = locks_df.select(
        "snapshot_id",
        "pid",
        "is_granted",
        _lock_target_key().alias("object"),
        array_position(lit(LOCK_MODES), col("lock_mode")).alias("rank"),
    ).filter(col("object").isNotNull() & (col("rank") > 0))
    waiters_df = ranked_df.filter(~col("is_granted")).withColumnRenamed(
        "rank", "wanted"
    )
    queues_df = waiters_df.select("snapshot_id", "object", "wanted").distinct()
    holders_df = lookup_join(
        ranked_df.filter("is_granted"), queues_df, ["snapshot_id", "object"]
    )
    output_cols = [
        "snapshot_id",
        concat_ws(" on ", "wanted", "object").alias("queue"),
        "pid",
    ]
    return waiters_df.select(*output_cols), holders_df.filter(
        ranks_conflict(col("rank"), col("wanted"))
    ).select(*output_cols)


def _lock_target_key() -> Column:
    """Build a string key that identifies the locked object, or null if the object is unknown."""
    lock_type = col("locktype")
    object_id = (
        when(lock_type == "relation", col("relation"))
        .when(lock_type == "transactionid", col("transactionid").cast("string"))
        .when(lock_type == "tuple", concat("tuple_no", lit(" of "), "relation"))
    )
    return concat(lock_type, lit(" "), object_id)
