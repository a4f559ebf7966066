"""Parsing utilities for server logs.

A *header* is a line of the form ``YYYY-MM-DD HH:MM:SS.mmm ZONE [PID] USER@DB LEVEL:  TEXT``, where ``USER@DB`` is
optional. A *record* is a header plus its continuation lines, up to the next header in the same file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from rowsteward.operators.ordered import LastNonNull, with_running_aggregates
from rowsteward.sources.text_files import FILE_KEYS, LINE_KEYS

LOG_FILE_SUFFIX = ".log"
ERROR_LEVELS = ("ERROR", "FATAL")
RECORD_COLUMNS = [
    *LINE_KEYS,
    "logged_at",
    "pid",
    "user_name",
    "db_name",
    "log_level",
    "message",
]

# Levels that supplement the preceding record and are skipped when matching it to its statement.
SUPPLEMENTARY_LEVELS = ("DETAIL", "HINT", "CONTEXT")

# Maps the phrase in a lock wait message to its wait state.
WAIT_STATES = {
    "still waiting for": "waiting",
    "acquired": "acquired",
    "detected deadlock while waiting for": "deadlock",
}

# Patterns for the header prefix and a complete lock wait message.
_HEADER_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} (?:UTC|[+-][0-9]{2}) "
    r"\[[0-9]{1,10}\] (?:[^ @]*+@[^ @]*+ )?[A-Z]++:  "
)
_WAIT_PATTERN = (
    r"(?s)^process ([0-9]{1,10}) (" + "|".join(WAIT_STATES) + r") ([A-Za-z]+) on (.*) "
    r"after ([0-9]{1,12}\.[0-9]{3}) ms\z"
)
_MESSAGE_SEPARATOR = ":  "

# Matches a wait-for edge in a deadlock report, capturing the waiting pid, requested lock and blocking pid.
WAITS_FOR_PATTERN = r"(?s)^[\t ]*+Process ([0-9]{1,10}) waits for (.*); blocked by process ([0-9]{1,10})\.\z"


def is_header() -> Column:
    return col("line").rlike(_HEADER_PATTERN)


def extract_number(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group as a bigint. Non-matches become null before the cast, because failed casts are slow."""
    return get(regexp_extract_all(text, lit(pattern), group), 0).cast("bigint")


def header_fields() -> dict[str, Column]:
    """Return column expressions for the header fields in ``line``. ``logged_at`` is null for invalid timestamps.

    Assumes the format is already validated, so it splits on delimiters instead of running one regex per field.
    """
    prefix = substring_index("line", _MESSAGE_SEPARATOR, 1)
    token_before_level = substring_index(substring_index(prefix, " ", -2), " ", 1)
    user_at_db = when(token_before_level.contains("@"), token_before_level)
    return {
        "logged_at": substring_index("line", " ", 3).try_cast("timestamp"),
        "pid": substring_index(substring_index("line", "]", 1), "[", -1).try_cast(
            "bigint"
        ),
        "user_name": substring_index(user_at_db, "@", 1),
        "db_name": substring_index(user_at_db, "@", -1),
        "log_level": substring_index(prefix, " ", -1),
        "message": substr("line", length(prefix) + len(_MESSAGE_SEPARATOR) + 1),
    }


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse header lines without deduplicating them. ``message`` excludes continuation lines."""
    return (
        lines_df.filter(is_header())
        .withColumns(header_fields())
        .select(*RECORD_COLUMNS)
    )


def is_wait_line() -> Column:
    """Check whether a parsed header is a lock wait message."""
    return (col("log_level") == "LOG") & col("message").rlike(_WAIT_PATTERN)


def wait_fields() -> dict[str, Column]:
    """Return column expressions for the fields of a wait line. ``pid`` comes from the message, not the prefix."""
    pid, state_phrase, mode, target, wait_ms = (
        regexp_extract("message", _WAIT_PATTERN, group) for group in range(1, 6)
    )
    return {
        "pid": pid.try_cast("bigint"),
        "wait_state": map_from_arrays(
            lit(list(WAIT_STATES)), lit(list(WAIT_STATES.values()))
        )[state_phrase],
        "lock_mode": mode,
        "lock_target": target,
        "wait_ms": wait_ms.try_cast("decimal(15,3)"),
    }


def parse_wait_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lock wait lines without deduplicating them."""
    fields = wait_fields()
    candidates_df = parse_headers(lines_df.filter(col("line").endswith(" ms")))
    return (
        candidates_df.filter(is_wait_line())
        .withColumns(fields)
        .select(*LINE_KEYS, "logged_at", *fields)
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], lines_df: DataFrame
) -> DataFrame:
    """Forward-fill ``columns`` with the last non-null value in each file, in line order.

    ``df`` must have one row per distinct line of ``lines_df``. Very large files are split across tasks.
    """
    fill_aggs = {f"{name}_above": LastNonNull(col(name)) for name in columns}
    with_previous_df = with_running_aggregates(
        df, FILE_KEYS, ["line_no"], fill_aggs, like=lines_df
    )
    return with_previous_df.withColumns(
        {name: coalesce(name, f"{name}_above") for name in columns}
    ).drop(*fill_aggs)


def concat_lines(line_no_col: str, text_col: str, condition: Column) -> Column:
    """Build an aggregate that concatenates the lines matching ``condition`` in line order, separated by newlines."""
    return array_join(
        sort_array(collect_list(when(condition, struct(line_no_col, text_col))))[
            text_col
        ],
        "\n",
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Return one parsed row per record, plus an ``is_orphan`` row for each line before its file's first header.

    ``message`` is the header text plus its continuation lines. Each group collects at most one record's lines.
    """
    tagged_df = lines_df.withColumn(
        "header_no", when(is_header(), col("line_no"))
    ).distinct()
    return (
        forward_fill(tagged_df, ["header_no"], lines_df)
        .groupBy(
            *FILE_KEYS,
            coalesce("header_no", "line_no").alias("first_no"),
            isnull("header_no").alias("is_orphan"),
        )
        .agg(concat_lines("line_no", "line", lit(True)).alias("line"))
        .withColumnRenamed("first_no", "line_no")
        .withColumns(header_fields())
    )
