"""Detect throughput dips within a benchmark run."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rowsteward.functions.long_decimals import (
    is_negative_sum,
    decimal_point_position,
    strip_zeros,
)
from rowsteward.jobs.benchmarks.progress import (
    RUN_FILE_SUFFIX,
    is_valid_sample,
    extract_metric_text,
    parse_samples,
)
from rowsteward.operators.joins import salted_join
from rowsteward.operators.ordered import (
    LastNonNull,
    RunningSum,
    with_running_aggregates,
)
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.sources.text_files import FILE_KEYS, LINE_KEYS, read_lines

# Compare as doubles only if the relative difference exceeds this tolerance and there is no overflow or underflow.
_RELATIVE_TOLERANCE = 1e-12
_SAFE_DOUBLE_RANGE = (1e-300, 1e300)


def throughput_dips(
    spark: SparkSession, input_dir: str, *, below: Decimal = Decimal("0.8")
) -> DataFrame:
    """Find the throughput dips in each benchmark run, with their depth and duration.

    A dip is a sequence of consecutive samples under ``below`` times the run's exact median. It starts at the time
    of the preceding sample, or at 0, and ``is_recovered`` is true if another sample follows. Runs with an invalid
    sample are excluded. Throughput values are compared as written, with arbitrary precision.
    """
    parsed = parse_samples(read_lines(spark, input_dir, RUN_FILE_SUFFIX))
    exact_tps = strip_zeros(extract_metric_text("tps")).alias("exact")
    series = write_scratch_table(
        parsed.select(
            *LINE_KEYS,
            "time_s",
            "tps",
            exact_tps,
            is_valid_sample().alias("is_readable")
        ).distinct()
    )
    flagged = salted_join(series, _compute_medians(series), FILE_KEYS).withColumn(
        "is_low", _is_below_threshold(Fraction(below))
    )
    last_normal_sample = {
        "before": LastNonNull(when(~col("is_low"), struct("line_no", "time_s")))
    }
    start_time = coalesce("before.time_s", lit(0.0))
    return (
        with_running_aggregates(
            flagged, FILE_KEYS, ["line_no"], last_normal_sample, like=series
        )
        .filter("is_low")
        .groupBy(*FILE_KEYS, "before")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min(start_time).alias("start_s"),
            (max_by("time_s", "line_no") - F.min(start_time)).alias("duration_s"),
            count("*").alias("samples"),
            F.min("tps").alias("min_tps"),
            F.min("median_tps").alias("median_tps"),
            (F.max("line_no") < F.max("last_line_no")).alias("is_recovered"),
        )
        .drop("before")
    )


def _is_below_threshold(ratio: Fraction) -> Column:
    """Check whether a sample is below ``ratio`` times its run's median (the mean of the two middle values)."""
    tps = col("tps")
    threshold = float(ratio) * col("median_tps")
    is_double_safe = threshold.between(*_SAFE_DOUBLE_RANGE) & (
        F.abs(tps - threshold) > _RELATIVE_TOLERANCE * threshold
    )
    median_terms = [
        (-ratio.numerator, col(name)) for name in ("low_middle", "high_middle")
    ]
    return when(is_double_safe, tps < threshold).otherwise(
        is_negative_sum([(2 * ratio.denominator, col("exact")), *median_terms])
    )


def _try_cast_decimal(number: Column) -> Column:
    """Cast a numeric string to decimal, or return null if it has too many digits to add two such values exactly."""
    return when(
        number.rlike(r"^[0-9]{0,15}\.[0-9]{0,18}$"),
        concat(lit("0"), number).cast("decimal(33,18)"),
    )


def _compute_medians(series: DataFrame) -> DataFrame:
    """Compute the exact median of each valid run, using cumulative value counts to avoid collecting its samples."""
    runs = series.groupBy(*FILE_KEYS).agg(
        count("*").alias("total"),
        F.max("line_no").alias("last_line_no"),
        bool_and("is_readable").alias("is_whole"),
    )
    series = series.withColumn("point", decimal_point_position(col("exact")))
    value_counts = series.groupBy(*FILE_KEYS, "tps", "point", "exact").count()
    ranked = with_running_aggregates(
        value_counts,
        FILE_KEYS,
        ["point", "exact"],
        {"lower": RunningSum(col("count"))},
        like=series,
    )
    lower_count = col("lower")
    total_count = col("total")
    median_low = min_by("exact", lower_count)
    median_high = max_by("exact", lower_count)
    median = coalesce(
        (_try_cast_decimal(median_low) + _try_cast_decimal(median_high)).cast("double")
        / 2,
        avg("tps"),
    )
    return (
        salted_join(ranked, runs.filter("is_whole"), FILE_KEYS, like=series)
        .filter(
            (2 * lower_count <= total_count)
            & (2 * (lower_count + col("count")) >= total_count)
        )
        .groupBy(*FILE_KEYS, "last_line_no")
        .agg(
            median_low.alias("low_middle"),
            median_high.alias("high_middle"),
            median.alias("median_tps"),
        )
    )
