"""Batch jobs that consume and produce change feeds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from rowsteward.jobs.replication.plain_replica import PlainReplica
from rowsteward.jobs.replication.replay import (
    SALE_COLUMNS,
    SALE_KEY,
    get_final_sales,
    is_row_change,
    is_truncate,
    get_position_before,
    replay_changes,
)
from rowsteward.operators.compare import digest, keyed_difference
from rowsteward.operators.ordered import assign_row_numbers
from rowsteward.plans.checkpoints import checkpoint_and_measure
from rowsteward.plans.shaping import run_concurrently
from rowsteward.sources.change_feed import ChangeFeed
from rowsteward.sources.inputs import read_table, read_tables
from rowsteward.sources.workspace import Workspace


def apply_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schema: str | None = None
) -> DataFrame:
    """Merge a batch of inserts, updates, deletes and truncates into the stored sales table.

    The first run starts from ``good_sales``. Changes with an unknown op or without a sales_id go to
    ``quarantine``. The previous version stays readable, and applying a batch is idempotent.
    The table is registered in the catalog as ``<schema>.sales``; by default the schema is named after the directory.
    """
    sales, changes = read_tables(spark, input_dir, "good_sales", "sale_changes")
    workspace = Workspace(spark, output_dir)
    replica = PlainReplica(workspace, schema)
    invalid_changes = changes.filter(~(is_row_change() | is_truncate())).distinct()
    run_concurrently(
        spark,
        lambda: workspace.table("quarantine").append_missing(invalid_changes, ["seq"]),
        lambda: replica.apply(sales, changes),
    )
    return replica.table.read()


def read_at_position(
    spark: SparkSession, input_dir: str, *, position: int | None = None
) -> DataFrame:
    """Read the sales table as of a log position, the latest by default."""
    return replay_changes(
        *read_tables(spark, input_dir, "good_sales", "sale_changes"), position
    )


def read_as_of(
    spark: SparkSession,
    input_dir: str,
    *,
    moment: datetime = datetime(2023, 4, 15, tzinfo=UTC)
) -> DataFrame:
    """Read a snapshot of the sales table at the last log position committed before ``moment``."""
    position = get_position_before(read_table(spark, input_dir, "sale_changes"), moment)
    return read_at_position(spark, input_dir, position=position)


def publish_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the net changes between the initial sales snapshot and the final state.

    The changes are appended to the ``feed`` directory, which subscribers consume as a stream.
    """
    sales, changes = read_tables(spark, input_dir, "good_sales", "sale_changes")
    feed = ChangeFeed(spark, Workspace(spark, output_dir).folder("feed"))
    return publish(feed, sales, get_final_sales(sales, changes))


def publish(feed: ChangeFeed, before: DataFrame, after: DataFrame) -> DataFrame:
    """Append the diff between two sales snapshots, continuing the sequence from the feed's last position.

    Returns the changes. Skips the append if the diff is empty or identical to the last published batch.
    """
    diff = keyed_difference(
        before.select(*SALE_COLUMNS), after.select(*SALE_COLUMNS), SALE_KEY
    )
    digest_expr = digest(diff.columns)
    changes, new_digest = checkpoint_and_measure(diff, digest_expr)
    last_batch = feed.last_publication()
    start_seq, last_digest = (
        (0, None)
        if last_batch is None
        else last_batch.agg(F.max("seq"), digest_expr).first()
    )
    if new_digest != last_digest:
        numbered, last_seq = assign_row_numbers(
            changes, SALE_KEY, "seq", after=start_seq
        )
        if last_seq == start_seq:
            return numbered.select("seq", *changes.columns)
        feed.append(
            numbered.withColumn("committed_at", current_timestamp()),
            first_seq=start_seq + 1,
        )
    return feed.last_publication().select("seq", *changes.columns)
