import math
from decimal import Decimal
from fractions import Fraction
from pathlib import Path
from random import Random
from statistics import fmean

import pytest

from rowsteward.jobs.benchmarks import model
from rowsteward.jobs.benchmarks.dips import throughput_dips
from rowsteward.jobs.benchmarks.equivalent_sql import HELD_OUT_RUNS_SQL
from rowsteward.jobs.benchmarks.progress import progress_series
from rowsteward.jobs.benchmarks.runs import tuning_steps
from rowsteward.jobs.benchmarks.tuning import settings_advice, throughput_model
from tests.support import (
    assert_matches_sql,
    at,
    write_input_tables,
    collect_sorted,
    open_stored_table,
    make_file_lines,
)


def write_benchmark_trials(folder: str, held_out_factor: float = 1.0) -> str:
    """Write synthetic runs whose throughput depends on a binary and a continuous setting; a third setting is noise."""
    rng = Random(3)
    lines, snapshots = [], []
    for run_id in range(80):
        server = f"db-{run_id // 20}"
        file_name = f"run_{run_id:02d}.txt"
        sync_commit = rng.choice(["on", "off"])
        memory = rng.uniform(1000, 2000)
        colour = rng.choice(["red", "blue", None])
        if run_id == 19:
            sync_commit = "on"
        tps = (
            memory
            * (2 if sync_commit == "off" else 1)
            * rng.uniform(0.99, 1.01)
            * (held_out_factor if run_id % 4 == 3 else 1)
        )
        settings = [
            ("synchronous_commit", sync_commit, None, "enum", "user"),
            ("memory", str(memory), "kB", "real", "postmaster"),
        ]
        settings.append(("colour", colour, None, "string", "user"))
        lines.append(
            (server, file_name, 1, f"progress: 60.0 s, {tps:.1f} tps, lat 1.0 ms")
        )
        snapshots.append(
            {
                "snapshot_id": run_id,
                "server": server,
                "taken_at": at("2023-05-08"),
                "bench_file": file_name,
                "settings": settings,
            },
        )
    return write_input_tables(folder, file_lines=lines, server_snapshots=snapshots)


def test_parses_raw_output_files_and_reports_malformed_files(spark, inputs, output):
    # The first file uses the benchmark tool's real progress format. The second is synthetic and deliberately truncated.
    folder = Path(inputs) / "db 1+2"
    folder.mkdir(parents=True)
    (folder / "good.txt").write_bytes(
        b"starting, wait\r\nprogress: 60.0 s, 563.4 tps, lat 14.191 ms stddev 13.372\r\n"
    )
    (folder / "cut.txt").write_text("1.0, 2.0, 3.0\n\n1.0, 2.0, 3\n1.0,,")
    (folder / "other.TXT").write_text("1.0, 2.0, 3.0\n")
    assert collect_sorted(progress_series(spark, inputs, output, raw_files=True)) == [
        ("db 1+2", "good.txt", 2, 60.0, 563.4, 14.191)
    ]
    assert collect_sorted(open_stored_table(spark, output, "refused_files").read()) == [
        ("db 1+2", "cut.txt", 3, "1.0, 2.0, 3")
    ]


def test_model_learns_without_leaking_held_out_labels(spark, tmp_path, output):
    predictions = collect_sorted(
        throughput_model(spark, write_benchmark_trials(str(tmp_path / "real")), output)
    )
    mae = fmean(abs(predicted - actual) for *_, actual, predicted in predictions)
    metrics = open_stored_table(spark, output, "predictions").notes
    assert len(predictions) == 20 and metrics["model_error"] == pytest.approx(mae)
    assert mae < metrics["baseline_error"] / 10
    tampered_predictions = collect_sorted(
        throughput_model(
            spark,
            write_benchmark_trials(str(tmp_path / "tampered"), held_out_factor=50),
        )
    )
    assert [row[3] for row in tampered_predictions] == pytest.approx(
        [row[3] for row in predictions]
    )


def test_model_outperforms_mean_baseline_on_sample_tables(spark, medium_dir, output):
    throughput_model(spark, medium_dir, output)
    metrics = open_stored_table(spark, output, "predictions").notes
    assert metrics["model_error"] < metrics["baseline_error"] / 3


def test_edge_case_settings_give_finite_predictions(spark, odd_dir):
    predictions_df = throughput_model(spark, odd_dir)
    assert_matches_sql(predictions_df.drop("predicted_tps"), HELD_OUT_RUNS_SQL, odd_dir)
    assert all(
        math.isfinite(predicted)
        for (predicted,) in collect_sorted(predictions_df, "predicted_tps")
    )


def test_advice_reports_influential_setting_and_its_risk(spark, inputs):
    advice_df = settings_advice(spark, write_benchmark_trials(inputs))
    assert set(collect_sorted(advice_df, "name")) == {("synchronous_commit",)}
    columns = (
        "advice_rank",
        "current_setting",
        "advised_setting",
        "expected_gain",
        "needs_restart",
        "risks_data_loss",
    )
    assert collect_sorted(advice_df.filter("server = 'db-0'"), *columns) == [
        (1, "on", "off", pytest.approx(1, abs=0.05), False, True)
    ]


def make_run_lines(file_name: str, *tps_values: object) -> list[tuple]:
    return make_file_lines(
        file_name,
        *(
            f"progress: {step}.0 s, {tps} tps, lat 1.0 ms"
            for step, tps in enumerate(tps_values, 1)
        ),
    )


def write_configured_runs(folder: str, runs: list[tuple[float, dict]]) -> str:
    snapshots = [
        {
            "snapshot_id": run_id,
            "server": "db",
            "bench_file": f"{run_id:02d}.txt",
            "settings": settings,
        }
        for run_id, (_, config) in enumerate(runs)
        for settings in [
            [{"name": name, "setting": value} for name, value in config.items()]
        ]
    ]
    lines = [
        line
        for run_id, (tps, _) in enumerate(runs)
        for line in make_run_lines(f"{run_id:02d}.txt", tps)
    ]
    return write_input_tables(folder, file_lines=lines, server_snapshots=snapshots)


def test_model_handles_zero_throughput_runs_and_more_terms_than_slots(
    spark, monkeypatch, inputs, output
):
    monkeypatch.setattr(model, "_SLOTS", 16)
    runs = [
        (
            500.0 * (n % 3 > 0),
            {"mode": "fine" if n % 3 else "stall", "tag": f"t{n // 4}"},
        )
        for n in range(80)
    ]
    predictions = collect_sorted(
        throughput_model(spark, write_configured_runs(inputs, runs), output),
        "mean_tps",
        "predicted_tps",
    )
    assert all(
        predicted == pytest.approx(actual, abs=60) for actual, predicted in predictions
    )
    model_table = open_stored_table(spark, output, "model")
    assert (model_table.notes["training_runs"], model_table.read().count()) == (60, 22)


def test_reports_each_setting_change_with_throughput_ratio(spark, inputs):
    runs = [
        (100.0, {"a": "1", "b": "x"}),
        *[(150.0, {"a": "2", "b": "x"})] * 2,
        (75.0, {"a": "2"}),
    ]
    assert collect_sorted(tuning_steps(spark, write_configured_runs(inputs, runs))) == [
        ("db", "01.txt", "00.txt", "a", "changed", "1", "2", 150, 1.5),
        ("db", "03.txt", "02.txt", "b", "removed", "x", None, 75, 0.5),
    ]


def test_dips_are_consecutive_samples_strictly_below_80_percent_of_median(
    spark, as_if_huge, inputs
):
    # In floating point, 0.8 * 0.1 is slightly greater than 0.08.
    long_run = make_run_lines(
        "long.txt", 0.05, *[0.1] * 1000, 0.08, 0.07, 0.01, 0.1, 0.02
    )
    lines = [
        *long_run,
        *long_run[:9],
        *make_run_lines("even.txt", 10.0, 30.0, 15.9, 50.0),
    ]
    lines += make_run_lines("bad.txt", 9.0, 1.0, 9.0, "-nan")
    assert collect_sorted(
        throughput_dips(spark, write_input_tables(inputs, file_lines=lines))
    ) == [
        ("db", "even.txt", 1, 0, 1, 1, 10, 22.95, True),
        ("db", "even.txt", 3, 2, 1, 1, 15.9, 22.95, True),
        ("db", "long.txt", 1, 0, 1, 1, 0.05, 0.1, True),
        ("db", "long.txt", 1003, 1002, 2, 2, 0.01, 0.1, True),
        ("db", "long.txt", 1006, 1005, 1, 1, 0.02, 0.1, False),
    ]


@pytest.mark.parametrize("below", ["0.8", "0.123457"])
def test_dips_are_exact_at_arbitrary_precision(spark, inputs, below):
    def format_decimal(value: Fraction) -> str:
        integer_part, fractional_part = divmod(int(value * 10**450), 10**450)
        return f"0{integer_part}.{fractional_part:0450d}"

    lines, expected = [], []
    for exponent in (-400, -25, 0, 20, 400):
        median = Fraction(10) ** exponent
        epsilon = Fraction(10) ** (min(exponent, 0) - 30)
        threshold = Fraction(below) * median
        values = [
            threshold,
            threshold - epsilon,
            threshold + epsilon,
            median - epsilon,
            median + epsilon,
            *[11 * median] * 3,
        ]
        samples = (
            f"progress: 1.0 s, {format_decimal(value)} tps, lat 1.0 ms"
            for value in values
        )
        lines += [
            ("db", f"{exponent}.txt", line_no, line)
            for line_no, line in enumerate(samples, 1)
        ]
        expected.append((f"{exponent}.txt", 2, 1))
    dips_df = throughput_dips(
        spark, write_input_tables(inputs, file_lines=lines), below=Decimal(below)
    )
    assert collect_sorted(dips_df, "file_name", "line_no", "samples") == sorted(
        expected
    )
