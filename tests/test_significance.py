"""Tests for the block bootstrap. All benchmark runs are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowsteward.jobs.benchmarks.significance import bench_significance
from rowsteward.operators.bootstrap import (
    bootstrap_mean_diff_intervals,
    split_into_segments,
    compute_series_means,
)
from tests.support import write_input_tables, collect_sorted, make_file_lines


def run(server: str, run_name: str, tps_values) -> list[tuple]:
    lines = (f"progress: 1.0 s, {tps:.3f} tps, lat 1.0 ms" for tps in tps_values)
    return make_file_lines(f"{run_name}.txt", *lines, server=server)


def generate_autocorrelated_series(
    rng: np.random.Generator, size: int, mean: float
) -> np.ndarray:
    """Generate an MA(1) series around ``mean``, so adjacent values are correlated."""
    noise = rng.normal(0, 10, size + 1)
    return np.round(mean + noise[1:] + 0.5 * noise[:-1], 3)


def compute_naive_bootstrap_means(
    rng: np.random.Generator, values: np.ndarray
) -> np.ndarray:
    """Return the means of 20,000 fully materialized circular block bootstrap resamples."""
    size = len(values)
    block_size = max(length for length in range(1, size + 1) if length**3 <= size)
    starts = rng.integers(size, size=(20_000, -(-size // block_size), 1))
    return values[
        (starts + np.arange(block_size)).reshape(len(starts), -1)[:, :size] % size
    ].mean(axis=1)


def assert_near_true_quantiles(
    low: float, high: float, values: np.ndarray, baseline: np.ndarray
) -> None:
    rng = np.random.default_rng(0)
    bounds = np.quantile(
        compute_naive_bootstrap_means(rng, values)
        - compute_naive_bootstrap_means(rng, baseline),
        [0.005, 0.06, 0.94, 0.995],
    )
    assert (
        bounds[0] - 1e-6 <= low <= bounds[1] + 1e-6
        and bounds[2] - 1e-6 <= high <= bounds[3] + 1e-6
    )


def test_intervals_match_naive_bootstrap_regardless_of_partitioning(
    spark, request, tmp_path, inputs
):
    rng = np.random.default_rng(1)
    series = [
        generate_autocorrelated_series(rng, *params)
        for params in ((2, 300), (7, 300), (8, 400), (64, 200), (125, 200), (26, 200))
    ]
    lines = [
        line
        for run_id, values in enumerate(series)
        for line in run("db", str(run_id), values)
    ]
    results = collect_sorted(
        bench_significance(spark, write_input_tables(inputs, file_lines=lines))
    )
    for (*_, mean, baseline_mean, low, high, _), baseline, values in zip(
        results, series[:-1], series[1:], strict=True
    ):
        assert (mean, baseline_mean) == pytest.approx((values.mean(), baseline.mean()))
        assert_near_true_quantiles(low, high, values, baseline)
    assert [row[-1] for row in results[1:3]] == ["faster", "slower"]
    assert collect_sorted(bench_significance(spark, inputs, seed=-1)) != results
    for batch in (lines[::-2], lines[::3], lines[::2], lines[1::2]):
        write_input_tables(tmp_path / "shuffled", file_lines=batch)
    request.getfixturevalue("as_if_huge")
    assert collect_sorted(bench_significance(spark, f"{tmp_path}/shuffled")) == results


@pytest.mark.parametrize("width", [1, 30])
def test_segmented_resampling_of_long_series_matches_naive_bootstrap(spark, width):
    rng = np.random.default_rng(2)
    series = {
        "new": generate_autocorrelated_series(rng, 220, 300) + np.arange(220),
        "old": generate_autocorrelated_series(rng, 45, 300),
        "flat": np.full(100, 7.0),
    }
    rows = [
        (name, i, value)
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), ["name", "time", "value"]))
    segments_df = split_into_segments(df, ["name"], "time", "value", width)
    assert (
        segments_df.agg(F.max(F.size("segment.values"))).first()[0]
        < 2 * max(width, 6) + 6
    )
    means = dict(
        compute_series_means(segments_df).select("series.name", "mean").collect()
    )
    assert means == pytest.approx(
        {name: values.mean() for name, values in series.items()}
    )
    pairs_df = spark.sql("VALUES ('new', 'old'), ('flat', 'flat')").selectExpr(
        "struct(col1 AS name) AS series",
        "struct(col2 AS name) AS baseline",
        "false AS is_short",
    )
    flat_interval, changed_interval = collect_sorted(
        bootstrap_mean_diff_intervals(segments_df, pairs_df).select(
            "series.name", "low", "high"
        )
    )
    assert flat_interval == ("flat", 0, 0)
    assert_near_true_quantiles(*changed_interval[1:], series["new"], series["old"])


def test_interval_coverage_of_known_effect_is_near_nominal_level(
    spark, inputs, record_property
):
    rng = np.random.default_rng(3)
    runs = (
        (f"db{server}", name, mean)
        for server in range(300)
        for name, mean in (("a", 500), ("b", 510))
    )
    lines = [
        line
        for server, name, mean in runs
        for line in run(server, name, generate_autocorrelated_series(rng, 216, mean))
    ]
    write_input_tables(inputs, file_lines=lines)
    results = collect_sorted(
        bench_significance(spark, inputs), "low_change", "high_change", "verdict"
    )
    record_property(
        "coverage", coverage := np.mean([low <= 10 <= high for low, high, _ in results])
    )
    assert 0.9 <= coverage <= 0.98 and Counter(verdict for *_, verdict in results) == {
        "faster": 300
    }


def test_skips_short_and_malformed_runs_and_reports_equal_runs_as_unclear(
    spark, inputs
):
    lines = (
        run("db", "a", [0.1] * 30)
        + run("db", "b", [9])
        + run("db", "d", [0.1] * 7)
        + run("alone", "a", [1, 2])
    )
    lines += make_file_lines(
        "c.txt", "1.0, 2.0, 3.0", "1.0, 2.0, 3.0", "1.0, 2.0, -nan"
    )
    (result,) = collect_sorted(
        bench_significance(spark, write_input_tables(inputs, file_lines=lines))
    )
    assert result == (
        "db",
        "d.txt",
        "a.txt",
        pytest.approx(0.1),
        pytest.approx(0.1),
        0,
        0,
        "unclear",
    )
