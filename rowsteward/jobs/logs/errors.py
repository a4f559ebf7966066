"""Match errors to the statements that caused them, handling log lines that arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rowsteward.jobs.logs.parsing import (
    ERROR_LEVELS,
    LOG_FILE_SUFFIX,
    SUPPLEMENTARY_LEVELS,
    forward_fill,
    header_fields,
    is_header,
    concat_lines,
)
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.ordered import LastNonNull, with_running_aggregates
from rowsteward.plans.checkpoints import checkpoint, write_scratch_table
from rowsteward.plans.shaping import union_all
from rowsteward.sources.text_files import FILE_KEYS, LINE_KEYS, stream_lines
from rowsteward.sources.upserts import UpsertRule, latest_by
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.journal import DELIVERY_COLUMN, Journal
from rowsteward.streaming.key_ranges import KeyRangeIndex

_HEADER_COLUMNS = [*LINE_KEYS, "pid", "log_level"]
_ERRORS_SCHEMA = (
    "server string, file_name string, line_no bigint, pid bigint, log_level string, next_line_no bigint, "
    f"message string, failed_statement string, {DELIVERY_COLUMN} bigint"
)
_ERROR_UPSERT_RULE = UpsertRule(
    LINE_KEYS,
    latest_by(
        DELIVERY_COLUMN,
        ["pid", "log_level", "next_line_no", "message", "failed_statement"],
    ),
    shown=[*_HEADER_COLUMNS, "message", "failed_statement"],
)


def log_errors_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream server logs and upsert into the ``errors`` table as new lines arrive.

    Lines are persisted because a late line can extend or split a record. Each batch reprocesses a file
    only from the last header before its earliest new line.
    """
    workspace = Workspace(spark, output_dir)
    first_header_no = F.min(when(col("log_level").isNotNull(), col("line_no"))).alias(
        "first_header_no"
    )
    journal = Journal(workspace, "lines", LINE_KEYS, summaries=[first_header_no])
    error_index = KeyRangeIndex(workspace, "errors", LINE_KEYS, rule=_ERROR_UPSERT_RULE)
    table = error_index.table.create(StructType.fromDDL(_ERRORS_SCHEMA))

    def compute_error_updates(last_merged_delivery: int) -> DataFrame:
        lines_df, pending_errors_df = (
            _get_rows_to_reprocess(journal, error_index, last_merged_delivery)
            if last_merged_delivery
            else (journal.read(), table.read_files([]))
        )
        return _extract_errors(lines_df, pending_errors_df).withColumn(
            DELIVERY_COLUMN, lit(journal.head).cast("bigint")
        )

    def upsert_errors() -> None:
        journal.fold_into(table, compute_error_updates)
        error_index.list_new_files()

    journal.follow(
        _parse_lines(stream_lines(spark, input_dir, LOG_FILE_SUFFIX)),
        workspace.progress("errors"),
        then=upsert_errors,
    )
    return table.read()


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each header's pid and level, keeping ``text`` only for errors, statements and continuation lines."""
    header = header_fields()
    starts_record = col("is_header")
    is_error_or_statement = header["log_level"].isin(*ERROR_LEVELS, "STATEMENT")
    return lines_df.withColumn("is_header", is_header()).select(
        *LINE_KEYS,
        *(
            when(starts_record, header[name]).alias(name)
            for name in ("pid", "log_level")
        ),
        when(~starts_record, col("line"))
        .when(is_error_or_statement, header["message"])
        .alias("text"),
    )


def _extract_errors(lines_df: DataFrame, pending_errors_df: DataFrame) -> DataFrame:
    """Return the errors in ``lines_df`` and the earlier pending errors, with their messages and statements.

    Errors are matched to statements using headers alone, so only errors and their statements are assembled.
    """
    level = col("log_level")
    primary_headers_df = union_all(
        [
            lines_df.filter(~level.isin(*SUPPLEMENTARY_LEVELS)).select(
                *_HEADER_COLUMNS
            ),
            pending_errors_df.select(*_HEADER_COLUMNS),
        ]
    )
    next_header = struct(
        col("line_no").alias("next_line_no"),
        (level == "STATEMENT").alias("has_statement"),
    )
    with_next_df = with_running_aggregates(
        primary_headers_df,
        [*FILE_KEYS, "pid"],
        [bitwise_not("line_no")],
        {"next": LastNonNull(next_header)},
    )
    header_line_nos = array(
        "line_no", when(col("next.has_statement"), col("next.next_line_no"))
    )
    error_lookup_df = with_next_df.filter(level.isin(*ERROR_LEVELS)).select(
        *_HEADER_COLUMNS,
        "next.next_line_no",
        explode(array_compact(header_line_nos)).alias("header_no"),
    )

    tagged_df = lines_df.select(
        *LINE_KEYS, "text", when(level.isNotNull(), col("line_no")).alias("header_no")
    )
    stored_messages_df = pending_errors_df.select(
        *LINE_KEYS, col("message").alias("text"), col("line_no").alias("header_no")
    )
    record_lines_df = (
        forward_fill(tagged_df, ["header_no"], lines_df)
        .union(stored_messages_df)
        .withColumnRenamed("line_no", "piece_no")
    )
    is_error_message = col("header_no") == col("line_no")
    return (
        lookup_join(
            record_lines_df,
            write_scratch_table(error_lookup_df),
            [*FILE_KEYS, "header_no"],
        )
        .groupBy(*_HEADER_COLUMNS, "next_line_no")
        .agg(
            concat_lines("piece_no", "text", is_error_message).alias("message"),
            when(
                bool_or(~is_error_message),
                concat_lines("piece_no", "text", ~is_error_message),
            ).alias("failed_statement"),
        )
    )


def _get_rows_to_reprocess(
    journal: Journal, error_index: KeyRangeIndex, last_merged_delivery: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lines to reprocess after new deliveries and the earlier errors that may still change."""
    line_no = col("line_no")
    restart_no = col("restart_no")
    changed_files_df = checkpoint(
        journal.read(after=last_merged_delivery)
        .groupBy(*FILE_KEYS)
        .agg(F.min(line_no).alias("first_new_no"))
    )
    history_df = _read_from_preceding_header(journal.ranges, changed_files_df)
    preceding_header_no = F.max(
        when(col("log_level").isNotNull() & (line_no < col("first_new_no")), line_no)
    )
    restart_offsets_df = write_scratch_table(
        lookup_join(history_df, changed_files_df, FILE_KEYS)
        .groupBy(*FILE_KEYS)
        .agg(coalesce(preceding_header_no, F.min("first_new_no")).alias("restart_no"))
    )
    reprocess_df = lookup_join(history_df, restart_offsets_df, FILE_KEYS).filter(
        line_no >= restart_no
    )
    # An error before the restart offset is final if its process's next record is also before that offset.
    is_pending = (line_no < restart_no) & (
        col("next_line_no").isNull() | (col("next_line_no") >= restart_no)
    )
    stored_errors_df = _ERROR_UPSERT_RULE.merged(
        error_index.read(
            lookup_join(error_index.listing(), changed_files_df, FILE_KEYS, "left_semi")
        )
    )
    return write_scratch_table(reprocess_df), write_scratch_table(
        lookup_join(stored_errors_df, restart_offsets_df, FILE_KEYS).filter(is_pending)
    )


def _read_from_preceding_header(
    line_index: KeyRangeIndex, changed_files_df: DataFrame
) -> DataFrame:
    """Read each changed file's stored lines starting at a header before ``first_new_no``. May return extra lines."""
    ranges_df = write_scratch_table(
        lookup_join(line_index.listing(), changed_files_df, FILE_KEYS)
    )
    header_no = col("first_header_no")
    first_new_no = col("first_new_no")
    start_no = coalesce(
        F.max(when(header_no < first_new_no, header_no)), F.min(first_new_no)
    )
    start_offsets_df = ranges_df.groupBy(*FILE_KEYS).agg(start_no.alias("start"))
    return line_index.read(
        lookup_join(ranges_df, start_offsets_df, FILE_KEYS).filter(
            col("highest") >= col("start")
        )
    )
