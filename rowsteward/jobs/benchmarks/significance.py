"""Statistical significance of throughput changes between consecutive benchmark runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, when

from rowsteward.jobs.benchmarks.progress import (
    RUN_FILE_SUFFIX,
    is_valid_sample,
    parse_samples,
)
from rowsteward.operators.bootstrap import (
    bootstrap_mean_diff_intervals,
    split_into_segments,
    compute_series_means,
)
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.ordered import with_previous_row
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.sources.text_files import FILE_KEYS, LINE_KEYS, read_lines


def bench_significance(
    spark: SparkSession,
    input_dir: str,
    *,
    seed: int = 0,
    replicates: int = 1000,
    confidence: float = 0.95
) -> DataFrame:
    """Test whether the throughput change between a server's consecutive runs is statistically significant.

    ``low_change`` and ``high_change`` are the confidence bounds for the change in mean throughput, from a block
    bootstrap of both runs. The ``verdict`` is "faster" or "slower" if the interval excludes zero, and "unclear"
    otherwise. Runs with an invalid sample or only one sample are excluded. Results are deterministic for a given
    seed, regardless of input order or partitioning.
    """
    parsed = parse_samples(read_lines(spark, input_dir, RUN_FILE_SUFFIX))
    series = write_scratch_table(
        parsed.select(
            *LINE_KEYS, when(is_valid_sample(), col("tps")).alias("tps")
        ).distinct()
    )
    invalid_runs = series.filter(col("tps").isNull()).select(*FILE_KEYS).distinct()
    segments = split_into_segments(
        lookup_join(series, invalid_runs, FILE_KEYS, "left_anti"),
        FILE_KEYS,
        "line_no",
        "tps",
    )

    runs = (
        compute_series_means(segments).filter(col("size") > 1).select("*", "series.*")
    )
    with_previous = with_previous_row(
        runs, ["server"], ["file_name"], ["series", "segments", "mean"]
    ).dropna()
    is_single_segment = greatest("segments", "previous.segments") == 1
    pairs = write_scratch_table(
        with_previous.withColumns(
            {"baseline": col("previous.series"), "is_short": is_single_segment}
        )
    )
    verdict = (
        when(col("low") > 0, "faster")
        .when(col("high") < 0, "slower")
        .otherwise("unclear")
    )
    return pairs.join(
        bootstrap_mean_diff_intervals(segments, pairs, seed, replicates, confidence),
        "series",
    ).select(
        *FILE_KEYS,
        col("baseline.file_name").alias("previous_file"),
        col("mean").alias("mean_tps"),
        col("previous.mean").alias("previous_tps"),
        col("low").alias("low_change"),
        col("high").alias("high_change"),
        verdict.alias("verdict"),
    )
