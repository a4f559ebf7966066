import pytest

from rowsteward import settings
from rowsteward.jobs.replication import equivalent_sql
from rowsteward.jobs.replication.audits import (
    ChecksumMismatch,
    checksum_audit,
    feed_conflicts,
)
from rowsteward.jobs.replication.feeds import apply_changes, publish, read_at_position
from rowsteward.jobs.replication.replay import SALE_COLUMNS, get_final_sales
from rowsteward.jobs.replication.replica import SalesReplica
from rowsteward.jobs.replication.status import replica_status
from rowsteward.jobs.replication.subscriptions import (
    replicate_fan_in,
    subscribe,
    subscribe_from_now,
    subscribe_with_copy,
)
from rowsteward.plans.checkpoints import checkpoint
from rowsteward.sources.change_feed import ChangeFeed
from rowsteward.sources.files import Folder
from rowsteward.sources.inputs import read_tables
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.runner import finish
from tests.support import (
    assert_matches_sql,
    at,
    write_input_tables,
    collect_sorted,
    open_stored_table,
)


def make_change_event(
    seq: int,
    op: str,
    sales_id: int | None,
    quantity: int | None = None,
    day: str = "2023-06-01",
) -> dict:
    return {
        "seq": seq,
        "committed_at": at(day),
        "shop": "a",
        "op": op,
        "sales_id": sales_id,
        "new_sales_qty": quantity,
    }


def test_merges_out_of_order_batches_and_retains_previous_version(
    spark, inputs, output
):
    sales = [(1, "a", None, None, 1), (2, "b", None, None, 2)]
    first_batch = [
        make_change_event(20, "T", None),
        make_change_event(30, "I", 3, 3),
        make_change_event(50, "D", 4),
        make_change_event(51, "X", 3),
        make_change_event(52, "U", None),
    ]
    late_batch = [
        make_change_event(10, "I", 5, 5),
        make_change_event(40, "I", 4, 4),
        make_change_event(25, "U", 3, 9),
        make_change_event(60, "U", 1, 6),
    ]
    apply_changes(
        spark,
        write_input_tables(inputs, good_sales=sales, sale_changes=first_batch),
        output,
    )
    merged_df = apply_changes(
        spark, write_input_tables(inputs, sale_changes=late_batch), output
    )
    assert collect_sorted(merged_df, "sales_id", "sales_qty") == [
        (1, 6),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted(
        open_stored_table(spark, output, "sales").read()
    ) == collect_sorted(merged_df)
    assert collect_sorted(
        open_stored_table(spark, output, "sales").read(version=1), "sales_id"
    ) == [(2,), (3,)]
    assert collect_sorted(
        open_stored_table(spark, output, "quarantine").read(), "seq"
    ) == [(51,), (52,)]


def test_read_at_position_excludes_later_commits(spark, inputs):
    write_input_tables(
        inputs,
        good_sales=[(1, "a"), (2, "a")],
        sale_changes=[make_change_event(10, "I", 3), make_change_event(20, "I", 4)],
    )
    assert [
        read_at_position(spark, inputs, position=position).count()
        for position in (9, 10, None)
    ] == [2, 3, 4]


@pytest.mark.parametrize(
    ("subscription", "column", "expected"),
    [
        (subscribe_from_now, "last_seq", [(3, 20)]),
        (subscribe_with_copy, "origin", [(1, "copy"), (2, "copy"), (3, "stream")]),
    ],
)
def test_start_position_persists_across_restarts(
    spark, inputs, output, subscription, column, expected
):
    write_input_tables(
        inputs,
        good_sales=[(1, "a")],
        sale_changes=[
            make_change_event(10, "I", 2, day="2023-04-01"),
            make_change_event(40, "D", 4),
        ],
    )
    subscription(spark, inputs, output)
    # Recomputing the start position on restart would advance it past the first change below and lose that change.
    write_input_tables(
        inputs,
        sale_changes=[
            make_change_event(20, "I", 3, day="2023-04-02"),
            make_change_event(30, "I", 4),
        ],
    )
    assert (
        collect_sorted(subscription(spark, inputs, output), "sales_id", column)
        == expected
    )


def test_paused_feed_does_not_block_other_feeds(spark, odd_dir, output):
    partial_df = replicate_fan_in(spark, odd_dir, output, feeds=["goods", "journal"])
    assert set(collect_sorted(partial_df, "table_name")) == {("goods",), ("journal",)}
    resumed_df = replicate_fan_in(spark, odd_dir, output, feeds=["sales"])
    assert_matches_sql(resumed_df, equivalent_sql.REPLICA_OVERVIEW_SQL, odd_dir)


def test_subscriber_converges_to_published_state(spark, tune, odd_dir, output):
    tune(settings.STREAM_BATCH_BYTES.key, 1)
    sales_df, changes_df = read_tables(spark, odd_dir, "good_sales", "sale_changes")
    final_df = checkpoint(get_final_sales(sales_df, changes_df))
    workspace = Workspace(spark, output)
    feed = ChangeFeed(spark, workspace.folder("feed"))
    publish(feed, sales_df.limit(0), sales_df)
    published = collect_sorted(publish(feed, sales_df, final_df))
    assert collect_sorted(publish(feed, sales_df, final_df)) == published
    assert collect_sorted(feed.read(), "seq") == [
        (seq + 1,) for seq in range(sales_df.count() + len(published))
    ]

    replica = SalesReplica(workspace)
    replica.start_empty(changes_df, start_position=0)
    finish(subscribe(feed.follow(), replica, workspace))
    assert collect_sorted(replica.table.read(), *SALE_COLUMNS) == collect_sorted(
        final_df
    )


def test_checksum_audit_flags_exactly_the_modified_buckets(spark, odd_dir):
    audit_df = checksum_audit(spark, odd_dir)
    assert_matches_sql(
        audit_df.drop("found_digest"), equivalent_sql.INTACT_BUCKETS_SQL, odd_dir
    )
    assert all(
        (digest is None) == (row_count == 0)
        for row_count, digest in collect_sorted(audit_df, "found_rows", "found_digest")
    )


def test_checksum_audit_can_raise_warn_or_accept_mismatches(
    spark, inputs, output, caplog
):
    # The update only moves a value into another column.
    write_input_tables(
        inputs,
        good_sales=[(1, "a", 7), (9, "a"), (17, "a")],
        sale_changes=[make_change_event(1, "U", 1, 7), make_change_event(2, "D", 9)],
    )
    with pytest.raises(ChecksumMismatch, match="2 buckets"):
        checksum_audit(spark, inputs, output, strict=True)
    non_strict_df = checksum_audit(spark, inputs, output, accept="bucket = 0")
    assert collect_sorted(non_strict_df, "bucket", "is_intact") == [
        (0, False),
        (1, False),
        (2, True),
    ]
    assert "2 buckets do not match" in caplog.text
    for accept in (None, None, "true"):
        audit_df = checksum_audit(spark, inputs, output, accept=accept)
        assert collect_sorted(audit_df, "bucket", "is_intact") == [
            (0, True),
            (1, False),
            (2, True),
        ]
    assert collect_sorted(
        checksum_audit(spark, inputs, output, strict=True), "bucket", "is_intact"
    ) == [(0, True), (2, True)]


def test_late_changes_before_start_position_apply_after_initial_copy(
    spark, inputs, output
):
    write_input_tables(
        inputs,
        good_sales=[(1, "a")],
        sale_changes=[
            make_change_event(10, "I", 2, day="2023-04-01"),
            make_change_event(20, "I", 4),
        ],
    )
    subscribe_with_copy(spark, inputs, output)
    write_input_tables(
        inputs,
        sale_changes=[
            make_change_event(5, "I", 7, day="2023-03-01"),
            make_change_event(6, "D", 1, day="2023-03-01"),
        ],
    )
    resumed_df = subscribe_with_copy(spark, inputs, output)
    assert collect_sorted(resumed_df, "sales_id", "origin") == [
        (2, "copy"),
        (4, "stream"),
        (7, "copy"),
    ]


def test_publish_that_crashes_before_commit_is_invisible_to_subscribers(
    spark, monkeypatch, inputs, output
):
    write_input_tables(inputs, good_sales=[(1, "a"), (2, "a")], sale_changes=[])
    sales_df, changes_df = read_tables(spark, inputs, "good_sales", "sale_changes")
    workspace = Workspace(spark, output)
    feed = ChangeFeed(spark, workspace.folder("feed"))
    replica = SalesReplica(workspace)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_in", lambda *_: 1 / 0)
        publish(feed, sales_df.limit(0), sales_df.filter("sales_id = 1"))
    publish(feed, sales_df.limit(0), sales_df.filter("sales_id = 2"))
    replica.start_empty(changes_df)
    finish(subscribe(feed.follow(), replica, workspace))
    assert collect_sorted(replica.table.read(), "sales_id") == [(2,)]


def test_feed_conflicts_detects_lost_changes(spark, inputs):
    changes = [
        make_change_event(1, "I", 1, 5),
        make_change_event(2, "U", 1, 6) | {"old_sales_qty": 5},
        make_change_event(3, "D", 1) | {"old_sales_qty": 9},
        make_change_event(4, "U", 1, 7),
        make_change_event(5, "T", None),
        make_change_event(6, "D", 2),
        make_change_event(7, "I", 1, 1),
    ]
    conflicts_df = feed_conflicts(
        spark,
        write_input_tables(
            inputs, good_sales=[(1, "a"), (2, "a")], sale_changes=changes * 2
        ),
    )
    assert collect_sorted(conflicts_df, "seq", "conflict_kind") == [
        (1, "exists"),
        (3, "differs"),
        (4, "missing"),
        (6, "missing"),
    ]


def test_status_is_reported_per_shop_and_replica_is_readable_outside_job(
    spark, as_if_huge, inputs, output
):
    sales = [(0, "quiet"), *((sales_id, "a") for sales_id in range(1, 501))]
    pending = [
        make_change_event(20, "I", 900, day="2023-06-15"),
        make_change_event(21, "D", 2, day="2023-06-16"),
    ]
    pending += [
        make_change_event(22, "U", 3, 8, day="2023-06-16"),
        make_change_event(23, "X", 4, day="2023-06-17") | {"shop": "new"},
    ]
    write_input_tables(
        inputs,
        good_sales=sales,
        sale_changes=[make_change_event(10, "D", 1), *pending, *pending],
    )
    assert collect_sorted(replica_status(spark, inputs, output)) == [
        ("a", 499, 499, 1, 1, 1, 3, 2 * 86_400),
        ("new", 0, 0, 0, 0, 0, 1, 0),
        ("quiet", 1, 1, 0, 0, 0, 0, 0),
    ]
    write_input_tables(inputs, sale_changes=[make_change_event(9, "D", 5)])
    status_df = replica_status(
        spark, inputs, output, replayed_before=at("2024-01-01"), schema="standby"
    )
    assert collect_sorted(status_df)[0] == ("a", 498, 498, 0, 0, 0, 0, 0)
    replica = open_stored_table(spark, output, "sales")
    new_session = spark.newSession()
    assert (
        replica.notes["position"],
        replica.read().count(),
        new_session.table("standby.sales").count(),
    ) == (23, 499, 499)
    assert (
        new_session.sql("SHOW TBLPROPERTIES standby.sales (position)").first().value
        == "23"
    )
