"""Vacuum and checkpoint metrics extracted from server logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    when,
)

from rowsteward.functions.times import seconds_between
from rowsteward.jobs.logs.parsing import (
    LOG_FILE_SUFFIX,
    forward_fill,
    header_fields,
    parse_headers,
    is_header,
    extract_number,
)
from rowsteward.operators.ordered import LastNonNull, with_running_aggregates
from rowsteward.sources.text_files import LINE_KEYS, read_lines

# Patterns for a cleanup record's header and its two metrics, and for a completed checkpoint.
_CLEANUP_PATTERN = r'(?s)^cleanup of table "(.+)":\z'
_CLEANUP_METRIC_PATTERNS = {
    "pages_freed": r"^[\t ]+pages: ([0-9]{1,12}) freed\z",
    "rows_dropped": r"^[\t ]+rows: ([0-9]{1,12}) dropped\z",
}
_SECONDS_PATTERN = r"([0-9]{1,9}\.[0-9]{3}) s"
_CHECKPOINT_PATTERN = rf"^checkpoint done: ([0-9]{{1,12}}) buffers, write={_SECONDS_PATTERN}, sync={_SECONDS_PATTERN}\z"


def vacuum_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize cleanup runs, pages freed and rows dropped per server and table, to help tune vacuum settings."""
    lines_df = read_lines(spark, input_dir, LOG_FILE_SUFFIX)
    header = header_fields()
    starts_record = col("is_header")
    table_name = when(
        header["log_level"] == "LOG",
        regexp_extract(header["message"], _CLEANUP_PATTERN, 1),
    ).otherwise("")
    tagged_df = lines_df.withColumn("is_header", is_header()).select(
        *LINE_KEYS,
        starts_record,
        when(starts_record, table_name).alias("relation"),
        when(starts_record & (table_name != ""), header["logged_at"]).alias(
            "logged_at"
        ),
        *(
            when(~starts_record, extract_number("line", pattern)).alias(name)
            for name, pattern in _CLEANUP_METRIC_PATTERNS.items()
        ),
    )
    return (
        forward_fill(tagged_df.distinct(), ["relation"], lines_df)
        .filter(col("relation") != "")
        .groupBy("server", "relation")
        .agg(
            count_if(starts_record).alias("cleanups"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in _CLEANUP_METRIC_PATTERNS
            ),
            F.max("logged_at").alias("last_cleanup_at"),
        )
    )


def checkpoint_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize checkpoint durations and the intervals between checkpoints for each server."""
    buffers, write_s, sync_s = (
        regexp_extract("message", _CHECKPOINT_PATTERN, group) for group in (1, 2, 3)
    )
    lines_df = read_lines(spark, input_dir, LOG_FILE_SUFFIX).filter(
        col("line").endswith(" s")
    )
    checkpoints_df = (
        parse_headers(lines_df)
        .filter((col("log_level") == "LOG") & col("message").rlike(_CHECKPOINT_PATTERN))
        .dropna(subset=["logged_at"])
        .select(
            *LINE_KEYS,
            "logged_at",
            buffers.try_cast("bigint").alias("buffers"),
            (
                write_s.try_cast("decimal(12,3)") + sync_s.try_cast("decimal(12,3)")
            ).alias("seconds"),
        )
    )
    order_cols = ["logged_at", "file_name", "line_no"]
    lag_agg = {"before": LastNonNull(col("logged_at"))}
    with_previous_df = with_running_aggregates(
        checkpoints_df.distinct(), ["server"], order_cols, lag_agg, like=checkpoints_df
    )
    gap_s = seconds_between("before", "logged_at")
    return with_previous_df.groupBy("server").agg(
        count("*").alias("checkpoints"),
        F.sum("buffers").alias("buffers_written"),
        (F.sum("seconds").cast("double") / count("*")).alias("mean_duration_s"),
        F.max("seconds").cast("double").alias("max_duration_s"),
        F.min(gap_s).alias("shortest_gap_s"),
        F.max(gap_s).alias("longest_gap_s"),
    )
