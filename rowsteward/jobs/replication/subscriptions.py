"""Streaming jobs that keep replicas in sync. Rerunning with the same output directory resumes from the checkpoint.

By default each micro-batch is only appended, so its cost is independent of replica size. With a catalog ``schema``,
replicas are instead regular bucketed tables that any session can query by name. Each micro-batch then
rewrites the tables without shuffling them.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rowsteward.jobs.replication.plain_replica import LatestRowsTable, PlainReplica
from rowsteward.jobs.replication.replay import get_position_before
from rowsteward.jobs.replication.replica import LAST_SEQ, SalesReplica
from rowsteward.plans.shaping import union_all
from rowsteward.sources.inputs import read_table, read_tables, stream_table
from rowsteward.sources.upserts import UpsertRule, latest_by
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.runner import finish, start_foreach_batch

DEFAULT_START = datetime(2023, 5, 1, tzinfo=UTC)

# Maps each fan-in replica to its source table.
FEEDS = {
    "goods": "goods_history",
    "sales": "sale_changes",
    "journal": "account_journal",
}


def subscribe_from_now(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: datetime = DEFAULT_START,
    schema: str | None = None,
) -> DataFrame:
    """Replicate only the changes after a start position into an initially empty replica.

    The position is the last one committed before ``start``. The first run persists it for subsequent runs.
    With a ``schema``, the replica is the regular catalog table ``<schema>.sales``.
    """
    workspace = Workspace(spark, output_dir)
    replica = _get_sales_replica(workspace, schema)
    if not replica.exists:
        changes = read_table(spark, input_dir, "sale_changes")
        replica.start_empty(
            changes, LAST_SEQ, start_position=get_position_before(changes, start)
        )
    new_changes = stream_table(spark, input_dir, "sale_changes").filter(
        col("seq") > replica.table.notes["start_position"]
    )
    finish(subscribe(new_changes, replica, workspace))
    return replica.read()


def subscribe_with_copy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: datetime = DEFAULT_START,
    schema: str | None = None,
) -> DataFrame:
    """Snapshot the sales at a start position, then stream later changes without gaps or duplicates.

    The snapshot and its position are committed once, atomically. ``origin`` shows whether a row was last written after
    that position. The whole feed is consumed because a change with a lower position may arrive after the snapshot
    is taken; reapplying a change already in the snapshot is a no-op. With a ``schema``, the replica is the regular
    catalog table ``<schema>.sales``.
    """
    workspace = Workspace(spark, output_dir)
    replica = _get_sales_replica(workspace, schema)
    if not replica.exists:
        sales, changes = read_tables(spark, input_dir, "good_sales", "sale_changes")
        position = get_position_before(changes, start)
        origin_expr = f"if(seq > {position}L, 'stream', 'copy') AS origin"
        replica.start_from_copy(
            sales,
            changes.filter(col("seq") <= position),
            origin_expr,
            start_position=position,
        )
    finish(
        subscribe(stream_table(spark, input_dir, "sale_changes"), replica, workspace)
    )
    return replica.read()


def subscribe(
    feed: DataFrame, replica: SalesReplica | PlainReplica, workspace: Workspace
) -> StreamingQuery:
    """Start merging a streaming ``feed`` into a replica."""
    return start_foreach_batch(
        feed, workspace.progress("sales"), lambda batch, _: replica.merge(batch)
    )


def replicate_fan_in(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feeds: Sequence[str] = tuple(FEEDS),
    schema: str | None = None,
) -> DataFrame:
    """Stream the goods, sales and journal feeds concurrently, each into its own replica table.

    Each feed has its own checkpoint, so omitting one from ``feeds`` pauses only that feed. Returns a combined
    overview of the three replicas: the key, the main value and the position of every row. With a ``schema``, the
    replicas are regular catalog tables in that schema, named after their feeds.
    """
    workspace = Workspace(spark, output_dir)
    streams = {
        feed: stream_table(spark, input_dir, table) for feed, table in FEEDS.items()
    }
    sales = _get_sales_replica(workspace, schema)
    if schema:
        goods = LatestRowsTable(workspace, schema, "goods", ["goods_id"], "seq")
        journal = LatestRowsTable(
            workspace, schema, "journal", ["entry_id"], "entry_id"
        )
    else:
        goods_rule = UpsertRule(
            ["goods_id"],
            latest_by("seq", ["good_name", "good_price"]),
            streams["goods"].columns,
        )
        goods = workspace.table("goods", rule=goods_rule)
        journal = workspace.table(
            "journal", rule=UpsertRule(streams["journal"].columns)
        )
    goods.create(streams["goods"].schema)
    journal.create(streams["journal"].schema)
    sales.start_empty(streams["sales"], LAST_SEQ)
    handlers = {
        "goods": lambda batch, _: goods.upsert(batch),
        "sales": lambda batch, _: sales.merge(batch),
        "journal": lambda batch, _: journal.upsert(batch),
    }
    active_handlers = {feed: handlers[feed] for feed in feeds}
    finish(
        *(
            start_foreach_batch(streams[feed], workspace.progress(feed), handler)
            for feed, handler in active_handlers.items()
        )
    )
    return union_all(
        [
            _build_overview(goods.read(), "goods", "goods_id", "good_price", "seq"),
            _build_overview(sales.read(), "sales", "sales_id", "sales_qty", "last_seq"),
            _build_overview(
                journal.read(), "journal", "entry_id", "amount", "entry_id"
            ),
        ]
    )


def _get_sales_replica(
    workspace: Workspace, schema: str | None
) -> SalesReplica | PlainReplica:
    default_replica = SalesReplica(workspace)
    if default_replica.exists and ("buckets" in default_replica.table.notes) != bool(
        schema
    ):
        raise ValueError(
            f"The replica in {workspace.path} was started {'without' if schema else 'with'} a schema"
        )
    return PlainReplica(workspace, schema) if schema else default_replica


def _build_overview(
    replica: DataFrame, table_name: str, key_col: str, value_col: str, position: str
) -> DataFrame:
    return replica.select(
        lit(table_name).alias("table_name"),
        (col("shop") if "shop" in replica.columns else lit("")).alias("shop"),
        col(key_col).alias("row_id"),
        col(value_col).cast("decimal(18,2)").alias("row_value"),
        col(position).alias("last_seq"),
    )


def replicate_keyless(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replicate inserts and truncates into a table without a primary key.

    Identical rows are valid in such a table, so only the log position identifies a duplicate delivery.
    """
    workspace = Workspace(spark, output_dir)
    feed = stream_table(spark, input_dir, "sale_changes").filter(
        col("op").isin("I", "T")
    )
    writes = feed.select(
        "seq",
        "op",
        "shop",
        col("new_good_id").alias("good_id"),
        col("new_sales_qty").alias("sales_qty"),
    )
    output_cols = ["shop", "good_id", "sales_qty"]
    rule = UpsertRule(
        writes.columns,
        shown=output_cols,
        where="op = 'I'",
        truncate="op = 'T'",
        scope=["shop"],
    )
    replica = workspace.table("sales", rule=rule).create(writes.schema)
    finish(
        start_foreach_batch(
            writes, workspace.progress("sales"), lambda batch, _: replica.upsert(batch)
        )
    )
    return replica.read()
