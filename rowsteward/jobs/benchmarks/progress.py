"""The progress lines of benchmark runs, such as ``progress: 60.0 s, 412.5 tps, lat 19.204 ms stddev 7.310``.

A run is one ``.txt`` file. Each of its lines with three or more comma-separated fields is a *sample*, whose
time, throughput and latency are the first decimal number in each of the first three fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    regexp_substr,
    size,
    split,
    struct,
    when,
)

from rowsteward.operators.joins import lookup_join
from rowsteward.sources.text_files import FILE_KEYS, LINE_KEYS, read_lines, stream_lines
from rowsteward.sources.upserts import UpsertRule, latest_by
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.journal import maintain_aggregate

RUN_FILE_SUFFIX = ".txt"
METRIC_COLUMNS = ["time_s", "tps", "lat_ms"]

# Digits, a decimal point and digits. The lookbehind prevents matches from starting mid-number, keeping the search linear.
_DECIMAL_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]+"


def progress_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    raw_files: bool = False,
) -> DataFrame:
    """Parse benchmark output into ``series``, a time series table of throughput and latency.

    A file with an invalid sample is rejected entirely and listed in ``refused_files`` with its first invalid
    line. With ``raw_files``, the input directory contains the raw ``.txt`` files.
    """
    workspace = Workspace(spark, output_dir)
    parsed = parse_samples(read_lines(spark, input_dir, RUN_FILE_SUFFIX, raw_files))
    first_invalid_line = F.min(struct("line_no", "line")).alias("first_bad")
    rejections = (
        parsed.filter(~is_valid_sample())
        .groupBy(*FILE_KEYS)
        .agg(first_invalid_line)
        .select(*FILE_KEYS, "first_bad.*")
    )
    rejected_files = (
        workspace.table("refused_files").replace(rejections).read().select(*FILE_KEYS)
    )
    series = (
        lookup_join(parsed, rejected_files, FILE_KEYS, "left_anti")
        .select(*LINE_KEYS, *METRIC_COLUMNS)
        .distinct()
    )
    return workspace.table("series").replace(series).read()


def bench_progress_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream benchmark progress into a live summary per run. Invalid lines are counted without rejecting the run."""
    is_valid = is_valid_sample()
    line_summaries = parse_samples(
        stream_lines(spark, input_dir, RUN_FILE_SUFFIX)
    ).select(
        *LINE_KEYS,
        is_valid.cast("int").alias("samples"),
        (~is_valid).cast("int").alias("bad_lines"),
        when(is_valid, col("tps")).alias("total_tps"),
        *(
            when(is_valid, col(name)).alias(f"last_{name}")
            for name in ("line_no", *METRIC_COLUMNS)
        ),
    )
    latest_columns = [f"last_{name}" for name in METRIC_COLUMNS]
    rule = UpsertRule(
        FILE_KEYS,
        {name: f"sum({name})" for name in ("samples", "bad_lines", "total_tps")}
        | latest_by("last_line_no", latest_columns),
        shown=[
            *FILE_KEYS,
            "samples",
            "bad_lines",
            "try_divide(total_tps, samples) AS mean_tps",
            *latest_columns,
        ],
    )
    return maintain_aggregate(
        line_summaries, Workspace(spark, output_dir), "summaries", LINE_KEYS, rule
    )


def parse_samples(lines: DataFrame) -> DataFrame:
    """Parse sample lines into metric columns, with null where a field has no number. Duplicate lines are kept."""
    metrics = {
        name: extract_metric_text(name).cast("double") for name in METRIC_COLUMNS
    }
    return lines.filter(size(_fields()) >= len(METRIC_COLUMNS)).withColumns(metrics)


def extract_metric_text(name: str) -> Column:
    """Extract the raw text of a metric from a sample ``line``."""
    return regexp_substr(
        get(_fields(), METRIC_COLUMNS.index(name)), lit(_DECIMAL_PATTERN)
    )


def is_valid_sample() -> Column:
    return (
        col("time_s").isNotNull() & col("tps").isNotNull() & col("lat_ms").isNotNull()
    )


def _fields() -> Column:
    return split("line", ",", len(METRIC_COLUMNS) + 1)
