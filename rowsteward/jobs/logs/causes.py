"""Root cause analysis of logged lock waits and deadlocks: the lock holders and statements involved."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from rowsteward.jobs.logs.parsing import (
    LOG_FILE_SUFFIX,
    SUPPLEMENTARY_LEVELS,
    WAITS_FOR_PATTERN,
    forward_fill,
    header_fields,
    parse_headers,
    is_header,
    is_wait_line,
    concat_lines,
    extract_number,
    wait_fields,
)
from rowsteward.operators.joins import salted_join
from rowsteward.operators.ordered import (
    LastNonNull,
    RunningSum,
    with_running_aggregates,
)
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.plans.shaping import with_pushdown_barrier
from rowsteward.sources.text_files import FILE_KEYS, LINE_KEYS, read_lines
from rowsteward.sources.workspace import Workspace

# Patterns for the lock holder in a DETAIL header and the start of a statement in a deadlock report.
_HOLDER_PATTERN = r"(?s)^Process holding the lock: ([0-9]{1,10})\. Wait queue: .*\.\z"
_STATEMENT_START_PATTERN = r"^[\t ]*+Process ([0-9]{1,10}): "

# Replaced with "?" in this order to fingerprint a statement: string literals, numbers, then placeholder lists.
_LITERAL_PATTERNS = (r"'[^']*+'", r"[0-9]++", r"\?(?:, \?)++")

_WAITER_KEY = ["server", "pid", "lock_mode", "lock_target"]


def lock_holders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate lock wait counts and durations by the process that held the lock.

    Each wait is attributed to its last logged holder, or to a null ``holder_pid`` if none was logged.
    """
    return (
        sessionize_waits(read_lines(spark, input_dir, LOG_FILE_SUFFIX))
        .groupBy("server", "holder_pid")
        .agg(
            count("*").alias("waits"),
            count_distinct("pid").alias("waiters"),
            count_if(col("outcome") == "deadlock").alias("deadlocks"),
            *_wait_time_aggregates(),
        )
    )


def wait_statements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate lock wait time by statement fingerprint, grouping statements that differ only in their literals.

    Also writes every wait to the ``waits`` table with its process, lock target, duration and full statement. The
    statement is null if it was not logged.
    """
    lines_df = read_lines(spark, input_dir, LOG_FILE_SUFFIX)
    enriched_df = salted_join(
        sessionize_waits(lines_df),
        _extract_statements(lines_df),
        [*FILE_KEYS, "statement_no"],
        "left",
    )
    waits_df = (
        Workspace(spark, output_dir)
        .table("waits")
        .replace(enriched_df.drop("statement_no"))
        .read()
    )
    fingerprint = col("statement")
    for pattern in _LITERAL_PATTERNS:
        fingerprint = regexp_replace(fingerprint, pattern, "?")
    return waits_df.groupBy("server", fingerprint.alias("statement_shape")).agg(
        count("*").alias("waits"), *_wait_time_aggregates()
    )


def deadlock_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each process in a deadlock report with its statement, its blocker and whether it was aborted.

    A report lists the wait-for edges, then each process's statement, which may span multiple lines. If a process has
    several edges or statements, the first of each is used. The statement is null if a truncated report omits it.
    """
    lines_df = read_lines(spark, input_dir, LOG_FILE_SUFFIX)
    header = header_fields()
    starts_record = col("is_header")
    text = col("text")
    line_text = when(starts_record, header["message"]).otherwise(col("line"))
    text_df = with_pushdown_barrier(
        lines_df.withColumn("is_header", is_header()), "text", line_text
    )
    statement_pid = extract_number(text, _STATEMENT_START_PATTERN)
    section_pid = coalesce(extract_number(text, WAITS_FOR_PATTERN), statement_pid)
    # A section is one process's wait-for or statement line plus its continuation lines.
    section = struct(
        "line_no",
        section_pid.alias("pid"),
        statement_pid.isNotNull().alias("is_statement"),
    )
    record = struct(
        "line_no",
        *(header[name].alias(name) for name in ("logged_at", "pid", "log_level")),
    )
    tagged_df = text_df.select(
        *LINE_KEYS,
        when(~starts_record | (header["log_level"] == "DETAIL"), text).alias("text"),
        when(starts_record, record).alias("record"),
        when(starts_record | section_pid.isNotNull(), section).alias("section"),
    )
    is_statement = col("section.is_statement")
    section_line_no = col("section.line_no")
    return (
        forward_fill(tagged_df.distinct(), ["record", "section"], lines_df)
        .filter((col("record.log_level") == "DETAIL") & col("section.pid").isNotNull())
        .groupBy(*FILE_KEYS, "record", "section")
        .agg(
            concat_lines(
                "line_no", "text", is_statement | (col("line_no") == section_line_no)
            ).alias("text")
        )
        .groupBy(*FILE_KEYS, "record", col("section.pid").alias("pid"))
        .agg(
            min_by(text, when(~is_statement, section_line_no)).alias("text"),
            min_by(
                regexp_replace(text, _STATEMENT_START_PATTERN, ""),
                when(is_statement, section_line_no),
            ).alias("statement"),
        )
        .dropna(subset=["text"])
        .select(
            *FILE_KEYS,
            "record.line_no",
            "record.logged_at",
            "pid",
            regexp_extract(text, WAITS_FOR_PATTERN, 2).alias("awaited_lock"),
            extract_number(text, WAITS_FOR_PATTERN, 3).alias("blocked_by"),
            "statement",
            (col("pid") == col("record.pid")).alias("is_victim"),
        )
    )


def sessionize_waits(lines_df: DataFrame) -> DataFrame:
    """Sessionize wait lines by process and lock, across files, into one row per wait.

    A wait ends when the lock is acquired or a deadlock is detected. Each row has the file and line number of the last
    wait line, the duration, ``outcome``, ``holder_pid`` and ``statement_no``, the statement's first line number.
    """
    level, fields = col("log_level"), wait_fields()
    headers_df = parse_headers(lines_df).select(
        *LINE_KEYS,
        "pid",
        when(
            is_wait_line(),
            struct(*(value.alias(name) for name, value in fields.items())),
        ).alias("wait"),
        when(level == "DETAIL", extract_number("message", _HOLDER_PATTERN)).alias(
            "holder_pid"
        ),
        when(level == "STATEMENT", col("line_no")).alias("statement_no"),
        level.isin(*SUPPLEMENTARY_LEVELS).alias("is_remark"),
    )
    lookahead_aggs = {
        "next": LastNonNull(struct("holder_pid")),
        "next_main": LastNonNull(when(~col("is_remark"), struct("statement_no"))),
    }
    with_next_df = with_running_aggregates(
        headers_df.distinct(),
        [*FILE_KEYS, "pid"],
        [bitwise_not("line_no")],
        lookahead_aggs,
        like=headers_df,
    )
    wait_events_df = with_next_df.dropna(subset=["wait"]).select(
        *LINE_KEYS, "wait.*", "next.*", "next_main.*"
    )
    wait_no_agg = {"wait_no": RunningSum((col("wait_state") != "waiting").cast("int"))}
    log_position = struct("file_name", "line_no")
    return (
        with_running_aggregates(
            write_scratch_table(wait_events_df),
            _WAITER_KEY,
            ["file_name", "line_no"],
            wait_no_agg,
        )
        .groupBy(*_WAITER_KEY, "wait_no")
        .agg(
            F.max(
                struct(
                    "file_name",
                    "line_no",
                    col("wait_state").alias("outcome"),
                    "statement_no",
                )
            ).alias("last"),
            F.max("wait_ms").alias("wait_ms"),
            max_by(
                "holder_pid", when(col("holder_pid").isNotNull(), log_position)
            ).alias("holder_pid"),
        )
        .select(*_WAITER_KEY, "last.*", "wait_ms", "holder_pid")
    )


def _extract_statements(lines_df: DataFrame) -> DataFrame:
    """Extract the full text of each STATEMENT record. The text of other headers is dropped before the shuffle."""
    header = header_fields()
    starts_record = col("is_header")
    is_statement = header["log_level"] == "STATEMENT"
    tagged_df = lines_df.withColumn("is_header", is_header()).select(
        *LINE_KEYS,
        when(
            starts_record, struct("line_no", is_statement.alias("is_statement"))
        ).alias("record"),
        when(~starts_record, col("line"))
        .when(is_statement, header["message"])
        .alias("text"),
    )
    return (
        forward_fill(tagged_df.distinct(), ["record"], lines_df)
        .filter("record.is_statement")
        .groupBy(*FILE_KEYS, col("record.line_no").alias("statement_no"))
        .agg(concat_lines("line_no", "text", lit(True)).alias("statement"))
    )


def _wait_time_aggregates() -> tuple[Column, Column]:
    return F.sum("wait_ms").cast("decimal(38,3)").alias("total_ms"), F.max(
        "wait_ms"
    ).alias("max_ms")
