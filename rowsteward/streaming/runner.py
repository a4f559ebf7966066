"""Start streaming queries and await their termination.

Every query checkpoints its progress. Spark may replay the last micro-batch after a failure, so all
batch handlers must be idempotent.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowsteward.plans.checkpoints import scratch_scope
from rowsteward.settings import STREAM_POLL_SECONDS
from rowsteward.sources.workspace import Workspace

log = logging.getLogger(__name__)

_MONITOR_INTERVAL_SECONDS = 5


def start_foreach_batch(
    df: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, int], object]
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its batch ID, then clean up the batch's scratch data."""
    return (
        _build_stream_writer(df, checkpoint_dir)
        .foreachBatch(scratch_scope()(handler))
        .start()
    )


def start_update_stream(
    agg_df: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, int], object]
) -> StreamingQuery:
    """Run a streaming aggregation in Spark's state store, calling ``handler`` with each batch's updated rows."""
    return (
        _build_stream_writer(agg_df, checkpoint_dir)
        .outputMode("update")
        .foreachBatch(scratch_scope()(handler))
        .start()
    )


def start_append_stream(
    df: DataFrame, workspace: Workspace, name: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics, using Spark's built-in file sink."""
    writer = _build_stream_writer(df, workspace.progress(name)).format("parquet")
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(
        workspace.folder(name)
    )


def read_appended(df: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Read the rows committed by ``start_append_stream`` for the stream ``df``."""
    return (
        workspace.spark.read.schema(df.schema)
        .parquet(workspace.folder(name))
        .select(*df.columns)
    )


def finish(*queries: StreamingQuery) -> None:
    """Await all queries. Failures are logged without stopping other queries, and the first is raised at the end."""
    running, errors = list(queries), []
    try:
        while running:
            query = running.pop(0)
            try:
                if not query.awaitTermination(_MONITOR_INTERVAL_SECONDS):
                    running.append(query)
            except StreamingQueryException as exc:
                log.error("Stream %s failed: %s", query.id, exc)
                errors.append(exc)
    finally:
        for query in queries:
            query.stop()
    if errors:
        raise errors[0]


def _build_stream_writer(df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
    poll_seconds = STREAM_POLL_SECONDS.of(df.sparkSession)
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    return df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )
