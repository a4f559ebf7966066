"""Summaries and comparisons of benchmark runs. Runs with an invalid sample are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    inline,
    min_by,
    stddev_samp,
    struct,
    try_divide,
)

from rowsteward.functions.arrays import deduplicate_by_fields
from rowsteward.jobs.benchmarks.progress import (
    RUN_FILE_SUFFIX,
    is_valid_sample,
    parse_samples,
)
from rowsteward.jobs.snapshots.history import (
    SETTING_CHANGE_COLUMNS,
    detect_setting_changes,
)
from rowsteward.operators.joins import latest_per_key, lookup_join
from rowsteward.operators.ordered import (
    RunningSum,
    with_running_aggregates,
    with_previous_row,
)
from rowsteward.plans.checkpoints import checkpoint, write_scratch_table
from rowsteward.sources.inputs import read_table
from rowsteward.sources.text_files import FILE_KEYS, read_lines


def bench_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each run: throughput mean, range and standard deviation, and mean latency per transaction."""
    return (
        parse_samples(read_lines(spark, input_dir, RUN_FILE_SUFFIX))
        .drop("line")
        .distinct()
        .groupBy(*FILE_KEYS)
        .agg(
            count("*").alias("samples"),
            avg("tps").alias("mean_tps"),
            F.min("tps").alias("min_tps"),
            F.max("tps").alias("max_tps"),
            stddev_samp("tps").alias("stddev_tps"),
            try_divide(F.sum(col("lat_ms") * col("tps")), F.sum("tps")).alias(
                "mean_lat_ms"
            ),
            bool_and(is_valid_sample()).alias("is_readable"),
        )
        .filter("is_readable")
        .drop("is_readable")
    )


def bench_compare(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each run with its server's previous and first run, and rank the server's runs by throughput."""
    runs = checkpoint(
        bench_summary(spark, input_dir).select(
            *FILE_KEYS, "mean_tps", "mean_lat_ms", _fastest_first_sort_key()
        )
    )
    first_runs = runs.groupBy("server").agg(
        min_by("mean_tps", "file_name").alias("first_tps")
    )
    tie_counts = runs.groupBy("server", "slowness").count()
    ranks = with_running_aggregates(
        tie_counts,
        ["server"],
        ["slowness"],
        {"faster_runs": RunningSum(col("count"))},
        like=runs,
    )
    with_previous = with_previous_row(
        runs, ["server"], ["file_name"], ["mean_tps", "mean_lat_ms"]
    )
    with_first = lookup_join(with_previous, first_runs, ["server"], like=runs)
    return lookup_join(with_first, ranks, ["server", "slowness"], like=runs).select(
        *FILE_KEYS,
        "mean_tps",
        "mean_lat_ms",
        col("previous.mean_tps").alias("previous_tps"),
        col("previous.mean_lat_ms").alias("previous_lat_ms"),
        try_divide("mean_tps", "first_tps").alias("ratio_to_first"),
        (col("faster_runs") + 1).alias("tps_rank"),
    )


def best_settings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the settings of each server's fastest run. Ties go to the earliest run."""
    fastest = min_by(
        struct("file_name", "mean_tps", "settings"),
        struct(_fastest_first_sort_key(), "file_name"),
    )
    return (
        read_runs_with_settings(spark, input_dir)
        .groupBy("server")
        .agg(fastest.alias("best"))
        .select("server", "best", inline(deduplicate_settings(col("best.settings"))))
        .select("server", "name", "setting", "unit", "best.file_name", "best.mean_tps")
    )


def tuning_steps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each server's setting changes between consecutive runs, with the change in throughput."""
    runs = write_scratch_table(read_runs_with_settings(spark, input_dir))
    changes = detect_setting_changes(
        runs, ["file_name"], carried=["file_name", "mean_tps"]
    )
    return changes.select(
        *FILE_KEYS,
        col("previous.file_name").alias("previous_file"),
        *SETTING_CHANGE_COLUMNS,
        "mean_tps",
        try_divide("mean_tps", "previous.mean_tps").alias("ratio_to_previous"),
    )


def read_runs_with_settings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each run's ``mean_tps`` to the ``settings`` of its latest snapshot, dropping runs that have none."""
    latest_snapshots = latest_per_key(
        read_benchmark_snapshots(spark, input_dir), FILE_KEYS, "snapshot_id"
    )
    return (
        bench_summary(spark, input_dir)
        .join(latest_snapshots, FILE_KEYS)
        .select(*FILE_KEYS, "mean_tps", "settings")
    )


def read_benchmark_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the snapshots that reference a benchmark run and have non-null settings."""
    snapshots = read_table(spark, input_dir, "server_snapshots").withColumnRenamed(
        "bench_file", "file_name"
    )
    return snapshots.select(*FILE_KEYS, "snapshot_id", "settings").dropna()


def deduplicate_settings(settings: Column) -> Column:
    """Deduplicate a settings array, keeping the first entry for each non-null name."""
    return deduplicate_by_fields(
        F.filter(settings, lambda entry: entry["name"].isNotNull()), "name"
    )


def _fastest_first_sort_key() -> Column:
    """Return a descending throughput sort key, rounded to six decimals so summation order cannot break a tie."""
    return (-F.round("mean_tps", 6)).alias("slowness")
