import pytest

from rowsteward.jobs.locks.blocking import (
    blocking_sessions,
    lock_labels,
    root_blockers,
    wait_cycles,
)
from rowsteward.jobs.snapshots.audit import settings_audit
from rowsteward.jobs.snapshots.catalogs import table_sizes, view_rebuild_order
from rowsteward.jobs.snapshots.history import counter_deltas
from tests.support import at, write_input_tables, get_physical_plan, collect_sorted


def make_lock(pid: int, relation: str, mode: str, is_granted: bool) -> dict:
    session = {"snapshot_id": 1, "pid": pid, "backend_type": "client backend"}
    return {
        **session,
        "locktype": "relation",
        "relation": relation,
        "lock_mode": mode,
        "is_granted": is_granted,
    }


def make_snapshot(snapshot_id: int, **columns) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "server": "db",
        "taken_at": at("2023-05-08"),
        **columns,
    }


def test_session_upgrading_its_lock_does_not_block_itself(spark, inputs):
    locks = [
        make_lock(1, "t", "ShareLock", True),
        make_lock(1, "t", "ExclusiveLock", False),
        make_lock(2, "t", "ExclusiveLock", False),
    ]
    write_input_tables(inputs, session_locks=locks)
    assert collect_sorted(blocking_sessions(spark, inputs), "pid", "blockers") == [
        (1, ""),
        (2, "1"),
    ]
    assert collect_sorted(root_blockers(spark, inputs)) == [(1, 1, 1, 1, 1)]
    assert wait_cycles(spark, inputs).isEmpty()


def test_large_lock_queue_and_long_wait_cycle_avoid_pairwise_expansion(spark, inputs):
    size = 10_000
    readers = [make_lock(pid, "t", "AccessShareLock", True) for pid in range(size)]
    writers = [
        make_lock(size + pid, "t", "AccessExclusiveLock", False) for pid in range(size)
    ]
    cycle_locks = [
        make_lock(
            2 * size + pid, f"r{(pid + offset) % size}", "ExclusiveLock", offset == 0
        )
        for pid in range(size)
        for offset in (0, 1)
    ]
    # Each reader also blocks a separate session, so no two readers have the same set of waiters.
    granted_locks = [
        make_lock(pid, f"own{pid}", "ExclusiveLock", True) for pid in range(size)
    ]
    pending_locks = [
        make_lock(3 * size + pid, f"own{pid}", "ExclusiveLock", False)
        for pid in range(size)
    ]
    write_input_tables(
        inputs,
        session_locks=readers + writers + cycle_locks + granted_locks + pending_locks,
    )
    assert collect_sorted(root_blockers(spark, inputs)) == [
        (1, pid, size + 1, size + 1, 1) for pid in range(size)
    ]
    assert collect_sorted(wait_cycles(spark, inputs)) == [
        (1, 2 * size + pid, 2 * size, size) for pid in range(size)
    ]


def test_lock_view_filters_by_table(spark, inputs):
    write_input_tables(
        inputs,
        session_locks=[
            make_lock(1, "t", "ShareLock", True),
            make_lock(2, "accounts", "ShareLock", True),
        ],
    )
    lock_labels(spark, inputs, table="t", view="locks_on_t")
    assert collect_sorted(spark.sql("SELECT pid, lockid FROM locks_on_t")) == [(1, "t")]


def test_counter_deltas_report_wal_volume_and_checkpoint_time(spark, inputs):
    columns = (
        "lsn",
        "checkpoints_timed",
        "checkpoint_write_time",
        "checkpoint_sync_time",
    )
    readings = [("0/16FB6B8", 0, 0.0, 0.0), ("0/16537010", 20, 538065.0, 656.0)]
    rows = [
        make_snapshot(
            snapshot_id, stats_reset=at("2023-05-01"), **dict(zip(columns, values))
        )
        for snapshot_id, values in enumerate(readings)
    ]
    deltas_df = counter_deltas(spark, write_input_tables(inputs, server_snapshots=rows))
    assert collect_sorted(deltas_df) == [
        (1, "db", 0, 350_468_440, 20, 17_523_422.0, pytest.approx(26.93605))
    ]


def test_table_sizes_switch_units_at_threshold_without_shuffle(spark, inputs):
    expected = {
        8192: "8192 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10108928: "9872 kB",
        350_468_440: "334 MB",
    }
    relations = [("public", "t", "r", size, None) for size in expected]
    sizes_df = table_sizes(
        spark,
        write_input_tables(
            inputs, server_snapshots=[make_snapshot(1, relations=relations)]
        ),
    )
    assert dict(collect_sorted(sizes_df, "total_bytes", "total_size")) == expected
    assert "Exchange" not in get_physical_plan(sizes_df)


def test_view_is_rebuilt_after_its_dependencies(spark, inputs):
    dependencies = [
        ("a", "t"),
        ("b", "a"),
        ("b", "t"),
        ("c", "b"),
        ("c", "c"),
        ("d", "c"),
        ("e", "other"),
    ]
    write_input_tables(
        inputs,
        server_snapshots=[
            make_snapshot(
                1, view_usage=[("s", view, "s", table) for view, table in dependencies]
            )
        ],
    )
    order = collect_sorted(
        view_rebuild_order(spark, inputs, schema="s", table="t"),
        "view_name",
        "depth",
        "rebuild_round",
    )
    assert order == [("a", 1, 1), ("b", 1, 2), ("c", 2, None), ("d", 3, None)]


def test_latest_settings_are_compared_exactly_across_units(spark, inputs):
    expected = {
        ("max_connections", "100.000000001", "kB", "postmaster"): ("above", True),
        ("max_wal_size", "999999999999999999", "GB", "sighup"): ("above", False),
        ("random_page_cost", "1e0", None, None): ("unreadable", False),
        ("shared_buffers", "65536", "8kB", "postmaster"): ("equal", False),
        ("synchronous_commit", "OFF", None, "user"): ("differs", False),
        ("wal_buffers", "16", "mb", "postmaster"): ("unreadable", True),
        ("work_mem", "2.5", "MB", "user"): ("below", False),
    }
    entries = [
        (name, value, unit, None, context) for name, value, unit, context in expected
    ]
    older_snapshots = [
        make_snapshot(snapshot_id, settings=[]) for snapshot_id in range(500)
    ]
    latest_snapshot = make_snapshot(
        500, settings=[*entries, ("work_mem", "2621", "kB", None, None)]
    )
    audit_df = settings_audit(
        spark,
        write_input_tables(
            inputs,
            server_snapshots=[*older_snapshots, latest_snapshot, make_snapshot(501)],
        ),
    )
    assert audit_df.count() == 18
    assert collect_sorted(audit_df.filter("verdict <> 'missing'")) == [
        ("db", *key[:3], *value) for key, value in expected.items()
    ]


def test_rebuild_order_scales_to_wide_and_deep_dependency_graphs(spark, inputs):
    chain = ["flights", *(f"deep{i}" for i in range(25_000))]
    usage = [
        ("bookings", view, "bookings", table) for table, view in zip(chain, chain[1:])
    ]
    usage += [("отчёты:1", f"flat{i}", "bookings", "flights") for i in range(25_000)]
    order_df = view_rebuild_order(
        spark,
        write_input_tables(
            inputs, server_snapshots=[{"snapshot_id": 1, "view_usage": usage}]
        ),
    )
    expected = [("bookings", depth, depth) for depth in range(1, 25_001)] + [
        ("отчёты:1", 1, 1)
    ] * 25_000
    assert collect_sorted(order_df, "view_schema", "depth", "rebuild_round") == expected
