"""Jobs that analyze lock waits and deadlocks in server logs."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    regexp_extract,
    size,
    struct,
    when,
)

from rowsteward.jobs.logs.parsing import (
    LOG_FILE_SUFFIX,
    WAITS_FOR_PATTERN,
    forward_fill,
    header_fields,
    parse_headers,
    is_header,
    is_wait_line,
    extract_number,
    wait_fields,
    parse_wait_lines,
)
from rowsteward.operators import graphs
from rowsteward.operators.ordered import LastNonNull, with_running_aggregates
from rowsteward.operators.statistics import QUANTILE_ACCURACY
from rowsteward.plans.shaping import with_pushdown_barrier
from rowsteward.sources.text_files import FILE_KEYS, LINE_KEYS, read_lines, stream_lines
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.journal import Journal

# Patterns matching a transaction lock target and a row reference in a CONTEXT record.
_TRANSACTION_PATTERN = r"^transaction ([0-9]{1,18})\z"
_ROW_CONTEXT_PATTERN = (
    r'(?s)^while [A-Za-z]+ tuple \(([0-9]+,[0-9]+)\) in relation "(.*)"\z'
)

_PERCENTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}


def lock_waits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the lock wait time and outcome (acquired, deadlock or waiting) per process and transaction."""
    txid = extract_number("lock_target", _TRANSACTION_PATTERN)
    waits_df = parse_wait_lines(read_lines(spark, input_dir, LOG_FILE_SUFFIX))
    state = col("wait_state")
    outcome = when(bool_or(state == "deadlock"), "deadlock").when(
        bool_or(state == "acquired"), "acquired"
    )
    return (
        with_pushdown_barrier(waits_df, "txid", txid)
        .select(*LINE_KEYS, "pid", "txid", "wait_ms", "wait_state")
        .dropna(subset=["txid"])
        .distinct()
        .groupBy("server", "pid", "txid")
        .agg(
            F.max("wait_ms").alias("wait_ms"),
            count("*").alias("wait_lines"),
            outcome.otherwise("waiting").alias("outcome"),
        )
    )


def lock_wait_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate percentiles of lock acquisition time per server using mergeable sketches."""
    acquired_df = parse_wait_lines(
        read_lines(spark, input_dir, LOG_FILE_SUFFIX)
    ).filter(col("wait_state") == "acquired")
    percentiles = percentile_approx(
        "wait_ms", list(_PERCENTILES.values()), QUANTILE_ACCURACY
    )
    return (
        acquired_df.select(*LINE_KEYS, "wait_ms")
        .distinct()
        .groupBy("server")
        .agg(
            count("*").alias("waits"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def lock_wait_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold_ms: Decimal = Decimal(200)
) -> DataFrame:
    """Stream server logs and append each lock wait above ``threshold_ms`` to the ``waits`` table exactly once."""
    workspace = Workspace(spark, output_dir)
    long_waits_df = parse_wait_lines(
        stream_lines(spark, input_dir, LOG_FILE_SUFFIX)
    ).filter(col("wait_ms") > lit(threshold_ms))
    journal = Journal(workspace, "waits", LINE_KEYS)
    journal.follow(long_waits_df, workspace.progress("waits"))
    return journal.read().select(*long_waits_df.columns)


def contention_hotspots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate lock wait time by table and row to identify contention hotspots.

    A wait is attributed to a row if the next header from the same process is a CONTEXT record referencing that row.
    """
    fields = wait_fields()
    is_acquired = is_wait_line() & (fields["wait_state"] == "acquired")
    is_row_context = (col("log_level") == "CONTEXT") & col("message").rlike(
        _ROW_CONTEXT_PATTERN
    )
    events_df = parse_headers(read_lines(spark, input_dir, LOG_FILE_SUFFIX)).select(
        *LINE_KEYS,
        "pid",
        when(is_acquired, fields["wait_ms"]).alias("wait_ms"),
        when(is_row_context, col("message")).alias("context"),
    )
    aggregates = {"before": LastNonNull(struct("wait_ms"))}
    with_previous_df = with_running_aggregates(
        events_df.distinct(),
        [*FILE_KEYS, "pid"],
        ["line_no"],
        aggregates,
        like=events_df,
    )
    previous_wait_ms = col("before.wait_ms")
    return (
        with_previous_df.filter(
            previous_wait_ms.isNotNull() & col("context").isNotNull()
        )
        .groupBy(
            "server",
            regexp_extract("context", _ROW_CONTEXT_PATTERN, 2).alias("relation"),
            regexp_extract("context", _ROW_CONTEXT_PATTERN, 1).alias("tuple_id"),
        )
        .agg(
            count("*").alias("waits"),
            F.sum(previous_wait_ms).cast("decimal(38,3)").alias("total_ms"),
            F.max(previous_wait_ms).alias("max_ms"),
        )
    )


def deadlock_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the wait-for cycle from each deadlock report. Truncated reports may yield no cycle."""
    path = col("path")
    return graphs.find_cycles(
        extract_wait_edges(read_lines(spark, input_dir, LOG_FILE_SUFFIX)), LINE_KEYS
    ).select(
        *LINE_KEYS,
        path[0].alias("lowest_pid"),
        array_join(path.cast("array<string>"), ",").alias("cycle_path"),
        size(path).alias("cycle_length"),
    )


def extract_wait_edges(lines_df: DataFrame) -> DataFrame:
    """Return the first ``target`` each ``source`` process waits for in each DETAIL record, keyed by header line.

    Lines are projected to their two process IDs before any shuffle.
    """
    header = header_fields()
    text = when(col("is_header"), header["message"]).otherwise(col("line"))
    endpoint_columns = [
        when(
            col("line").endswith("."), extract_number(text, WAITS_FOR_PATTERN, group)
        ).alias(name)
        for group, name in ((1, "source"), (3, "target"))
    ]
    record = when(
        col("is_header"),
        struct("line_no", (header["log_level"] == "DETAIL").alias("is_detail")),
    )
    parsed_df = lines_df.withColumn("is_header", is_header()).select(
        *LINE_KEYS, record.alias("record"), *endpoint_columns
    )
    return (
        forward_fill(parsed_df.distinct(), ["record"], lines_df)
        .filter(col("record.is_detail") & col("source").isNotNull())
        .groupBy(*FILE_KEYS, col("record.line_no").alias("header_no"), "source")
        .agg(min_by("target", "line_no").alias("target"))
        .withColumnRenamed("header_no", "line_no")
    )
