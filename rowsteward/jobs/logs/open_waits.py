"""Track the processes that are currently waiting for a lock.

Spark's state store holds each process's latest event by log position. The max aggregate is unaffected by arrival
order and duplicates, so no watermark is needed and no line is dropped. Partial aggregation reduces hot keys before
the shuffle. The event that ended a wait remains in state, so a late line cannot reopen the wait. State size grows
with the number of process IDs, not the number of lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from rowsteward.functions.times import add_micros, seconds_between
from rowsteward.jobs.logs.parsing import (
    ERROR_LEVELS,
    LOG_FILE_SUFFIX,
    parse_headers,
    is_wait_line,
    wait_fields,
)
from rowsteward.operators.joins import lookup_join
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.plans.shaping import with_pushdown_barrier
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.text_files import stream_lines
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.runner import finish, start_update_stream

PROCESS_KEY = ["server", "pid"]

_WAIT_COLUMNS = ["file_name", "line_no", "lock_mode", "lock_target", "waiting_since"]


def open_waits_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream server logs and maintain the ``open_waits`` table of processes currently waiting for a lock.

    A wait is open if the process's latest event, by file name and line number, is in the waiting state. A grant,
    deadlock or error ends it; it never times out. ``open_s`` is its duration in seconds as of the server's latest
    log timestamp.
    """
    workspace = Workspace(spark, output_dir)
    latest_events_df = get_latest_events(
        stream_lines(spark, input_dir, LOG_FILE_SUFFIX)
    )
    server_times_table = workspace.table("clocks").create(
        _get_latest_server_times(latest_events_df).schema
    )
    waits_table = workspace.table("open_waits").create(
        _with_wait_duration(_select_open_waits(latest_events_df)).schema
    )
    finish(
        start_update_stream(
            latest_events_df,
            workspace.progress("open_waits"),
            lambda updates_df, _: _upsert_waits(
                updates_df, waits_table, server_times_table
            ),
        )
    )
    return waits_table.read()


def get_latest_events(lines_df: DataFrame) -> DataFrame:
    """Return the latest wait or error ``event`` and the latest timestamp for each process.

    Other headers are grouped under a null pid and only advance the server's latest timestamp.
    """
    fields = wait_fields()
    headers_df = with_pushdown_barrier(
        parse_headers(lines_df), "is_wait", is_wait_line()
    )
    is_event = col("is_wait") | col("log_level").isin(*ERROR_LEVELS)
    wait = struct(
        *(fields[name].alias(name) for name in ("lock_mode", "lock_target")),
        add_micros("logged_at", (-1000 * fields["wait_ms"]).cast("bigint")).alias(
            "waiting_since"
        ),
    )
    open_wait = when(col("is_wait") & (fields["wait_state"] == "waiting"), wait)
    return headers_df.groupBy("server", when(is_event, col("pid")).alias("pid")).agg(
        F.max(
            when(is_event, struct("file_name", "line_no", open_wait.alias("wait")))
        ).alias("event"),
        F.max("logged_at").alias("latest_at"),
    )


def _upsert_waits(
    updates_df: DataFrame, waits_table: StoredTable, server_times_table: StoredTable
) -> None:
    """Replace the waits of processes whose state has changed. This operation is idempotent."""
    updates_df = write_scratch_table(updates_df)
    server_times_table.replace(
        _get_latest_server_times(
            updates_df.select("server", "latest_at").union(server_times_table.read())
        )
    )
    unchanged_df = (
        waits_table.read().join(updates_df, PROCESS_KEY, "left_anti").drop("open_s")
    )
    open_waits_df = unchanged_df.unionByName(
        _select_open_waits(updates_df).drop("latest_at")
    )
    waits_table.replace(
        _with_wait_duration(
            lookup_join(open_waits_df, server_times_table.read(), ["server"])
        )
    )


def _select_open_waits(events_df: DataFrame) -> DataFrame:
    return events_df.filter(col("event.wait").isNotNull()).select(
        *PROCESS_KEY, "event.file_name", "event.line_no", "event.wait.*", "latest_at"
    )


def _get_latest_server_times(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("server").agg(F.max("latest_at").alias("latest_at"))


def _with_wait_duration(waits_df: DataFrame) -> DataFrame:
    return waits_df.select(
        *PROCESS_KEY,
        *_WAIT_COLUMNS,
        seconds_between("waiting_since", "latest_at").alias("open_s"),
    )
