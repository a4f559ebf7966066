from decimal import Decimal
from pathlib import Path

from rowsteward.jobs.logs.causes import (
    deadlock_statements,
    lock_holders,
    wait_statements,
)
from rowsteward.jobs.logs.equivalent_sql import PARSED_LOGS
from rowsteward.jobs.logs.errors import log_errors_stream
from rowsteward.jobs.logs.events import log_events
from rowsteward.jobs.logs.housekeeping import checkpoint_activity, vacuum_activity
from rowsteward.jobs.logs.waits import (
    contention_hotspots,
    deadlock_cycles,
    lock_wait_percentiles,
    lock_wait_stream,
    lock_waits,
)
from tests.support import (
    at,
    write_input_tables,
    collect_sorted,
    run_sql,
    open_stored_table,
    make_file_lines,
)


def make_log_line(pid: int, level: str, message: str) -> str:
    return f"2023-05-08 05:00:00.250 +05 [{pid}] teller@bank {level}:  {message}"


# Synthetic log of a deadlock between three sessions.
DEADLOCK_LINES = [
    make_log_line(
        30,
        "LOG",
        "process 30 detected deadlock while waiting for ShareLock on transaction 765 after 200.213 ms",
    ),
    make_log_line(30, "ERROR", "deadlock detected"),
    make_log_line(
        30,
        "DETAIL",
        "Process 30 waits for ShareLock on transaction 765; blocked by process 10.",
    ),
    "\tProcess 10 waits for ShareLock on transaction 766; blocked by process 20.",
    "\tProcess 20 waits for ShareLock on transaction 764; blocked by process 30.",
    make_log_line(30, "STATEMENT", "UPDATE accounts"),
    "\tSET amount = 0;",
    make_log_line(
        20, "LOG", "process 20 acquired ShareLock on transaction 764 after 13753.610 ms"
    ),
]


def test_parses_deadlock_from_log(spark, inputs):
    write_input_tables(inputs, file_lines=make_file_lines("a.log", *DEADLOCK_LINES))
    assert collect_sorted(deadlock_cycles(spark, inputs)) == [
        ("db", "a.log", 3, 10, "10,20,30", 3)
    ]
    assert collect_sorted(
        lock_waits(spark, inputs), "pid", "txid", "wait_ms", "outcome"
    ) == [
        (20, 764, Decimal("13753.610"), "acquired"),
        (30, 765, Decimal("200.213"), "deadlock"),
    ]
    assert collect_sorted(
        lock_wait_stream(spark, inputs, threshold_ms=Decimal("200.213")), "pid"
    ) == [(20,)]


def test_raw_log_preserves_line_numbers_across_input_splits(
    spark, tune, inputs, output
):
    tune("spark.sql.files.maxPartitionBytes", 1500)
    log_dir = Path(inputs) / "db"
    log_dir.mkdir(parents=True)
    (log_dir / "a.log").write_text("\n".join(["\tcut off;", *DEADLOCK_LINES * 20]))
    records = collect_sorted(
        log_events(spark, inputs, output, raw_files=True).filter(
            "log_level = 'STATEMENT'"
        )
    )
    expected_fields = (
        at("2023-05-08T00:00:00.250"),
        30,
        "teller",
        "bank",
        "STATEMENT",
        "UPDATE accounts\n\tSET amount = 0;",
    )
    assert records == [("db", "a.log", 7 + 8 * i, *expected_fields) for i in range(20)]
    assert collect_sorted(open_stored_table(spark, output, "quarantine").read()) == [
        ("db", "a.log", 1, "\tcut off;")
    ]


def test_late_arriving_lines_update_stored_error(spark, inputs, output):
    lines = make_file_lines("a.log", *DEADLOCK_LINES)
    for line_numbers, message, statement in (
        ([2, 7], "deadlock detected\n\tSET amount = 0;", None),
        ([3, 8], "deadlock detected", None),
        ([6], "deadlock detected", "UPDATE accounts\n\tSET amount = 0;"),
    ):
        write_input_tables(
            inputs, file_lines=[lines[line_no - 1] for line_no in line_numbers]
        )
        assert collect_sorted(
            log_errors_stream(spark, inputs, output), "message", "failed_statement"
        ) == [(message, statement)]


def test_percentiles_are_observed_values_within_rank_error(spark, odd_dir):
    waits = collect_sorted(
        run_sql(
            f"{PARSED_LOGS} SELECT server, wait_ms FROM waits WHERE wait_state = 'acquired'",
            odd_dir,
        )
    )
    estimates = collect_sorted(lock_wait_percentiles(spark, odd_dir))
    assert {server for server, *_ in estimates} == {server for server, _ in waits}
    for server, count, *percentiles in estimates:
        values = [value for name, value in waits if name == server]
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            rank_errors = [
                abs(rank - count * quantile)
                for rank, value in enumerate(values, 1)
                if value == estimate
            ]
            assert min(rank_errors) <= 0.005 * count + 1


def make_lock_wait_line(pid: int, state: str, wait_ms: int) -> str:
    return make_log_line(
        pid,
        "LOG",
        f"process {pid} {state} ShareLock on transaction 5 after {wait_ms}.000 ms",
    )


def test_waits_are_attributed_to_lock_holders_statements_and_rows(
    spark, as_if_huge, inputs, output
):
    # Synthetic logs: process 1 waits repeatedly, and the wait of process 2 spans two files.
    wait_lines = [
        make_lock_wait_line(1, "still waiting for", 1),
        make_log_line(1, "DETAIL", "Process holding the lock: 9. Wait queue: 1."),
        make_lock_wait_line(1, "acquired", 2),
        make_log_line(
            1, "CONTEXT", 'while updating tuple (0,7) in relation "accounts"'
        ),
        make_log_line(1, "STATEMENT", "UPDATE t2 SET note = 'a"),
        "b' WHERE id IN (1, 22, 'c')",
    ]
    first_log = [*wait_lines * 200, make_lock_wait_line(2, "still waiting for", 5)]
    first_log += [
        make_log_line(2, "DETAIL", "Process holding the lock: 09. Wait queue: .")
    ]
    second_log = [
        make_lock_wait_line(2, "detected deadlock while waiting for", 30),
        make_lock_wait_line(3, "still waiting for", 4),
    ]
    write_input_tables(
        inputs,
        file_lines=make_file_lines("a.log", *first_log)
        + make_file_lines("b.log", *second_log) * 2,
    )
    assert collect_sorted(lock_holders(spark, inputs)) == [
        ("db", None, 1, 1, 0, 4, 4),
        ("db", 9, 201, 2, 1, 430, 30),
    ]
    assert collect_sorted(wait_statements(spark, inputs, output)) == [
        ("db", None, 2, 34, 30),
        ("db", "UPDATE t? SET note = ? WHERE id IN (?)", 200, 400, 2),
    ]
    assert collect_sorted(
        open_stored_table(spark, output, "waits").read(),
        "pid",
        "lock_target",
        "wait_ms",
        "statement",
    )[0] == (
        1,
        "transaction 5",
        2,
        "UPDATE t2 SET note = 'a\nb' WHERE id IN (1, 22, 'c')",
    )
    assert collect_sorted(contention_hotspots(spark, inputs)) == [
        ("db", "accounts", "0,7", 200, 400, 2)
    ]


def test_matches_each_deadlocked_process_to_its_statement(spark, as_if_huge, inputs):
    statement_lines = [
        "\tProcess 30: UPDATE a",
        "\t  SET x = 1",
        "\tProcess 010: SELECT 2",
        "Process 30: x",
        "Process 7: y",
    ]
    write_input_tables(
        inputs,
        file_lines=make_file_lines(
            "a.log", *[*DEADLOCK_LINES[:5], *statement_lines, *DEADLOCK_LINES[5:]] * 100
        ),
    )
    actual = collect_sorted(deadlock_statements(spark, inputs))
    assert len(actual) == 300 and actual[0][:4] == (
        "db",
        "a.log",
        3,
        at("2023-05-08T00:00:00.250"),
    )
    assert [row[4:] for row in actual[:3]] == [
        (10, "ShareLock on transaction 766", 20, "SELECT 2", False),
        (20, "ShareLock on transaction 764", 30, None, False),
        (30, "ShareLock on transaction 765", 10, "UPDATE a\n\t  SET x = 1", True),
    ]


def test_aggregates_vacuum_and_checkpoint_activity_per_server(spark, inputs):
    vacuum_lines = [
        make_log_line(1, "LOG", 'cleanup of table "t":'),
        "\tpages: 3 freed",
        "\trows: 40 dropped",
    ]
    checkpoint_line = make_log_line(
        2, "LOG", "checkpoint done: 10 buffers, write=2.500 s, sync=0.500 s"
    )
    slow_checkpoint_line = checkpoint_line.replace(":00:00.", ":00:30.").replace(
        "2.5", "4.5"
    )
    lines = [
        *vacuum_lines,
        *vacuum_lines[:2],
        checkpoint_line,
        "\trows: 99 dropped",
        slow_checkpoint_line,
    ]
    write_input_tables(inputs, file_lines=make_file_lines("a.log", *lines) * 2)
    assert collect_sorted(vacuum_activity(spark, inputs)) == [
        ("db", "t", 2, 6, 40, at("2023-05-08T00:00:00.250"))
    ]
    assert collect_sorted(checkpoint_activity(spark, inputs)) == [
        ("db", 2, 20, 4, 5, 30, 30)
    ]
