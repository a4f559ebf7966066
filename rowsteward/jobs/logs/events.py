"""Ingest log lines into tables of parsed records and hourly counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowsteward.functions.times import truncate_to_utc_hour
from rowsteward.jobs.logs.parsing import (
    ERROR_LEVELS,
    LOG_FILE_SUFFIX,
    RECORD_COLUMNS,
    assemble_records,
    parse_headers,
    is_wait_line,
    wait_fields,
)
from rowsteward.sources.stored_table import WriteTarget, write_split
from rowsteward.sources.text_files import LINE_KEYS, read_lines, stream_lines
from rowsteward.sources.upserts import UpsertRule
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.journal import maintain_aggregate


def log_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    raw_files: bool = False,
) -> DataFrame:
    """Parse server logs into the ``records`` table, keeping continuation lines with their record.

    Orphan lines are written to ``quarantine``. If ``raw_files`` is set, the input directory contains the
    raw rotated ``.log`` files, in one subdirectory per server.
    """
    workspace = Workspace(spark, output_dir)
    table = workspace.table("records")
    write_split(
        assemble_records(read_lines(spark, input_dir, LOG_FILE_SUFFIX, raw_files)),
        col("is_orphan"),
        accepted=WriteTarget(table, RECORD_COLUMNS),
        rejected=WriteTarget(workspace.table("quarantine"), [*LINE_KEYS, "line"]),
    )
    return table.read()


def log_hourly_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream server logs and count records, errors, lock waits and deadlocks per server and UTC hour.

    Late lines are counted by event time, with no lateness limit. Headers with an invalid timestamp are dropped.
    """
    level = col("log_level")
    metric_conditions = {
        "records": lit(True),
        "errors": level.isin(*ERROR_LEVELS),
        "lock_waits": is_wait_line() & (wait_fields()["wait_state"] == "waiting"),
        "deadlocks": (level == "ERROR") & (col("message") == "deadlock detected"),
    }
    headers_df = parse_headers(stream_lines(spark, input_dir, LOG_FILE_SUFFIX)).dropna(
        subset=["logged_at"]
    )
    indicator_cols = [
        condition.cast("int").alias(name)
        for name, condition in metric_conditions.items()
    ]
    indicators_df = headers_df.select(
        *LINE_KEYS,
        truncate_to_utc_hour("logged_at").alias("hour_start"),
        *indicator_cols,
    )
    upsert_rule = UpsertRule(
        ["server", "hour_start"], {name: f"sum({name})" for name in metric_conditions}
    )
    return maintain_aggregate(
        indicators_df,
        Workspace(spark, output_dir),
        "hourly_counts",
        LINE_KEYS,
        upsert_rule,
    )
