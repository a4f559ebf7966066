"""Apply a change data capture (CDC) feed to the sales table.

Sales are keyed by shop and sales_id. An insert (I) or update (U) upserts the row, a delete
(D) removes it, and a truncate (T) removes all sales for a shop. Changes are ordered only by ``seq``.

Changes are not applied sequentially. Each is normalized to a *write* and resolved per key with last-write-wins
on ``seq``. Deletes and truncates are writes too, so the result is independent of arrival order,
batch boundaries and duplicate delivery.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from rowsteward.functions.times import timestamp_literal
from rowsteward.operators.joins import latest_per_key
from rowsteward.operators.updates import merge_into, filter_after_last_truncate

SALE_KEY = ["shop", "sales_id"]
SALE_VALUE_COLUMNS = ["good_id", "sales_time", "sales_qty"]
SALE_COLUMNS = [*SALE_KEY, *SALE_VALUE_COLUMNS]

# Sentinel position for initial snapshot rows, which predate the feed.
INITIAL_SNAPSHOT_SEQ = -(1 << 63)


def is_row_change() -> Column:
    return col("op").isin("I", "U", "D") & col("sales_id").isNotNull()


def is_truncate() -> Column:
    return col("op") == "T"


def row_image(prefix: str) -> list[Column]:
    """Return a change's ``old`` or ``new`` values, aliased to the sales table's column names."""
    return [col(f"{prefix}_{name}").alias(name) for name in SALE_VALUE_COLUMNS]


def get_position_before(changes: DataFrame, cutoff: datetime) -> int:
    """Return the highest log position committed before ``cutoff``."""
    position = (
        changes.filter(col("committed_at") < timestamp_literal(cutoff))
        .agg(F.max("seq"))
        .first()[0]
    )
    return INITIAL_SNAPSHOT_SEQ if position is None else position


def changes_to_writes(changes: DataFrame) -> DataFrame:
    """Convert valid changes to writes. A truncate is represented by a null sales_id."""
    return changes.filter(is_row_change() | is_truncate()).select(
        "shop",
        when(~is_truncate(), col("sales_id")).alias("sales_id"),
        *row_image("new"),
        col("op").isin("I", "U").alias("is_present"),
        "seq",
    )


def latest_writes(writes: DataFrame) -> DataFrame:
    return latest_per_key(writes, SALE_KEY, "seq")


def get_latest_writes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest write per sale after applying ``changes`` to the ``sales`` snapshot."""
    snapshot = sales.select(
        *SALE_COLUMNS,
        lit(True).alias("is_present"),
        lit(INITIAL_SNAPSHOT_SEQ).alias("seq"),
    )
    return merge_into(snapshot, changes_to_writes(changes), SALE_KEY, latest_writes)


def get_live_sales(latest: DataFrame, truncates: DataFrame) -> DataFrame:
    """Filter deleted and truncated sales out of the latest writes. ``last_seq`` is null for unchanged snapshot rows."""
    live_sales = filter_after_last_truncate(
        latest.filter("is_present"), truncates, ["shop"]
    )
    return live_sales.select(
        *SALE_COLUMNS, nullif("seq", lit(INITIAL_SNAPSHOT_SEQ)).alias("last_seq")
    )


def replay_changes(
    sales: DataFrame, changes: DataFrame, position: int | None = None
) -> DataFrame:
    """Return the sales after applying all changes up to and including ``position``, the latest by default."""
    if position is not None:
        changes = changes.filter(col("seq") <= position)
    return get_live_sales(
        get_latest_writes(sales, changes), changes.filter(is_truncate())
    )


def get_final_sales(sales: DataFrame, changes: DataFrame) -> DataFrame:
    return replay_changes(sales, changes).select(*SALE_COLUMNS)
