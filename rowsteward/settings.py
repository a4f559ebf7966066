"""Tuning settings, read from the Spark session so that they can be set with ``--conf``.

They only affect the execution strategy, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Hot key detection is skipped for inputs that Spark estimates at or below this size.
SMALL_INPUT_BYTES = Setting("spark.rowsteward.smallInputBytes", 8 << 20)

# Maximum measured size of a table that can be broadcast.
BROADCAST_BYTES = Setting("spark.rowsteward.broadcastBytes", 64 << 20)

# Minimum number of rows per slice when splitting an ordered group.
MIN_SLICE_ROWS = Setting("spark.rowsteward.minSliceRows", 200_000)

# Graphs with more edges than this are processed with distributed joins instead of in a single task.
TASK_GRAPH_EDGES = Setting("spark.rowsteward.taskGraphEdges", 500_000)

# Maximum input size per micro-batch; a batch always includes at least one file.
STREAM_BATCH_BYTES = Setting("spark.rowsteward.stream.batchBytes", 256 << 30)

# Polling interval for new files. With 0, the stream processes the available files and stops.
STREAM_POLL_SECONDS = Setting("spark.rowsteward.stream.pollSeconds", 0)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return ``BROADCAST_BYTES``, or -1 if the session has disabled automatic broadcast joins."""
    return (
        -1
        if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
        else BROADCAST_BYTES.of(spark)
    )
