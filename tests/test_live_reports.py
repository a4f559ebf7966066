"""Test the streaming reports for open lock waits and table statistics. All log lines are synthetic."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path

from rowsteward.jobs.logs.open_waits import open_waits_stream
from rowsteward.jobs.tables.live_statistics import JOIN_TARGETS, statistics_stream
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    at,
    corrupt_files,
    crash_before_commit,
    write_input_tables,
    split_into_batches,
    collect_sorted,
    run_sql,
    open_stored_table,
)


def make_log_row(
    file_stem: str,
    line_no: int,
    pid: str,
    message: str,
    timestamp: str = "2023-05-08 10:00:00.000 UTC",
) -> tuple:
    return "db", f"{file_stem}.log", line_no, f"{timestamp} [{pid}] {message}"


def make_lock_wait_message(state: str = "still waiting for") -> str:
    return f"LOG:  process 999 {state} ShareLock on transaction 5 after 1500.250 ms"


def test_wait_closes_only_on_later_event_and_late_data_does_not_reopen_it(
    spark, inputs, output
):
    first_batch = [
        make_log_row("a", pid, str(pid), make_lock_wait_message())
        for pid in (1, 2, 3, 4)
    ]
    first_batch += [
        make_log_row("b", 1, "5", make_lock_wait_message("acquired")),
        make_log_row(
            "a", 6, "6", make_lock_wait_message(), "2023-02-30 10:00:00.000 UTC"
        ),
    ]
    open_waits_df = open_waits_stream(
        spark, write_input_tables(inputs, file_lines=first_batch), output
    )
    assert collect_sorted(open_waits_df, "pid", "open_s") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (6, None),
    ]
    closing_rows = [
        make_log_row("b", 2, "001", "FATAL:  gone"),
        make_log_row(
            "a", 7, "2", make_lock_wait_message("detected deadlock while waiting for")
        ),
    ]
    non_closing_rows = [
        make_log_row("a", 8, "3", "LOG:  idle", "2023-05-08 15:01:00.000 +05"),
        make_log_row("B", 9, "3", "ERROR:  earlier"),
    ]
    new_wait_rows = [
        make_log_row("a", 9, "5", make_lock_wait_message()),
        make_log_row("a", 10, "4", "ERROR:  timeout"),
        make_log_row("a", 11, "4", make_lock_wait_message()),
    ]
    open_waits_stream(
        spark,
        write_input_tables(
            inputs, file_lines=closing_rows + non_closing_rows + new_wait_rows
        ),
        output,
    )
    open_waits_df = open_waits_stream(
        spark, write_input_tables(inputs, file_lines=first_batch), output
    )
    wait_start = at("2023-05-08 09:59:58.499750")
    assert collect_sorted(
        open_waits_df, "pid", "line_no", "waiting_since", "open_s"
    ) == [(3, 3, wait_start, 61), (4, 11, wait_start, 61), (6, 6, None, None)]
    assert any(Path(output, "_progress/open_waits/state").iterdir())


def compute_exact_statistics(input_dir: str) -> list[tuple]:
    grouped_values = defaultdict(list)
    for row in run_sql("FROM flights", input_dir).to_pylist():
        departure = row["scheduled_departure"]
        for scope in (
            "all",
            f"{departure + timedelta(hours=5):%Y-%m}" if departure else "none",
        ):
            for column, value in row.items():
                grouped_values[scope, column].append(value)
    target_values = {
        join_key: run_sql(f"FROM {table}", input_dir)[column].to_pylist()
        for join_key, (table, column) in JOIN_TARGETS.items()
    }

    def compute_column_stats(column: str, values: list) -> tuple:
        distinct_values = set(values) - {None}
        matched_count = (
            len(distinct_values.intersection(target_values[column]))
            if column in target_values
            else None
        )
        return len(values), values.count(None), len(distinct_values), matched_count

    return [
        (*key, *compute_column_stats(key[1], values))
        for key, values in sorted(grouped_values.items())
    ]


def test_small_table_statistics_are_exact_after_crashes_without_rereading_files(
    spark, inputs, output
):
    tables = {
        name: make_edge_case_tables(seed=4)[name]
        for name in ("flights", "ticket_flights", "airports")
    }
    first_batch, second_batch = split_into_batches(tables, 2)
    write_input_tables(write_input_tables(inputs, **first_batch), flights=[(1, "")])
    assert collect_sorted(
        statistics_stream(spark, inputs, output)
    ) == compute_exact_statistics(inputs)
    processed_files = list(Path(inputs).glob("*/*.parquet"))
    expected = compute_exact_statistics(write_input_tables(inputs, **second_batch))
    corrupt_files(processed_files)
    with crash_before_commit(f"{output}/flights_statistics"):
        statistics_stream(spark, inputs, output)
    assert collect_sorted(statistics_stream(spark, inputs, output)) == expected
    # Delete the last checkpoint commit to make Spark replay that micro-batch.
    for commit_file in Path(output, "_progress/flights/commits").glob("*1*"):
        commit_file.unlink()
    assert collect_sorted(statistics_stream(spark, inputs, output)) == expected


def test_large_table_estimates_have_bounded_error_and_sketch_size(
    spark, inputs, output
):
    write_input_tables(inputs, airports=[])
    spark.range(270_000, 600_000).toDF("flight_id").write.parquet(
        f"{inputs}/ticket_flights.parquet"
    )
    for start in (0, 100_000):
        spark.range(start, start + 200_000).toDF("flight_id").write.parquet(
            f"{inputs}/flights.parquet", mode="append"
        )
        stats_df = statistics_stream(spark, inputs, output).filter("scope_name = 'all'")
    stats_by_column = {column: stats for _, column, *stats in collect_sorted(stats_df)}
    row_count, null_count, distinct_count, matched_count = stats_by_column["flight_id"]
    assert (
        (row_count, null_count) == (400_000, 0)
        and abs(distinct_count - 300_000) < 4500
        and abs(matched_count - 30_000) < 1500
    )
    assert stats_by_column["arrival_airport"] == [400_000, 400_000, 0, 0]
    sketch_size_df = (
        open_stored_table(spark, output, "flights_statistics")
        .read()
        .selectExpr("max(length(sketch))")
    )
    assert sketch_size_df.first()[0] < 513 << 10
