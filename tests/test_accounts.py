from decimal import Decimal

import pytest

from rowsteward.jobs.accounts import lock_order
from rowsteward.jobs.accounts.balances import apply_transfers
from rowsteward.jobs.accounts.equivalent_sql import OPPOSITE_LOCK_ORDERS_SQL
from rowsteward.jobs.accounts.live_balances import transfers_stream
from rowsteward.jobs.accounts.lock_order import lock_order_conflicts
from rowsteward.jobs.accounts.transactions import (
    open_transactions,
    unbalanced_transfers,
)
from tests.support import assert_matches_sql, at, write_input_tables, collect_sorted

STATEMENTS = [
    *[(1, "OPEN", account, Decimal(1000 * account)) for account in (1, 2, 3)],
    (1, "COMMIT"),
    (2, "ADD", 1, Decimal(-100)),
    (3, "ADD", 2, Decimal(-200)),
    (4, "ADD", 3, Decimal(-300)),
    (2, "ADD", 2, Decimal(100)),
    (3, "ADD", 3, Decimal(200)),
    (4, "ADD", 1, Decimal(300)),
    (4, "ROLLBACK"),
    (3, "COMMIT"),
    (2, "COMMIT"),
]
JOURNAL = [
    (entry_id, txid, at("2023-01-01"), *rest)
    for entry_id, (txid, *rest) in enumerate(STATEMENTS)
]


def test_apply_transfers_skips_rolled_back_transfers_and_is_idempotent(
    spark, inputs, output
):
    write_input_tables(inputs, account_journal=JOURNAL)
    for _ in range(2):
        assert collect_sorted(
            apply_transfers(spark, inputs, output), "acc_no", "balance"
        ) == [(1, 900), (2, 1900), (3, 3200)]


def test_transfer_legs_stay_pending_until_transaction_ends(spark, inputs, output):
    write_input_tables(inputs, account_journal=JOURNAL[:-3])
    assert collect_sorted(transfers_stream(spark, inputs, output)) == [
        (1, 1000, 200),
        (2, 2000, -100),
        (3, 3000, -100),
    ]
    write_input_tables(inputs, account_journal=JOURNAL[-5:])
    assert collect_sorted(transfers_stream(spark, inputs, output)) == [
        (1, 900, 0),
        (2, 1900, 0),
        (3, 3200, 0),
    ]


def test_transaction_starts_at_first_entry_even_with_null_account(spark, inputs):
    open_entries = [
        (20, 7, at("2023-01-01"), "ADD"),
        (21, 8, at("2023-01-02"), "ADD"),
        (22, 7, at("2023-01-03"), "ADD", 1),
        (23, 7, at("2023-01-03"), "ADD", 1),
    ]
    assert collect_sorted(
        open_transactions(
            spark,
            write_input_tables(inputs, account_journal=JOURNAL + open_entries * 2),
        )
    ) == [(7, at("2023-01-01"), 2, 1, 2 * 86_400), (8, at("2023-01-02"), 0, 0, 86_400)]


def test_reports_unbalanced_transfers_with_causes(spark, inputs):
    day = at("2023-01-02")
    unbalanced = [
        (5, "ADD", 1, Decimal(-10)),
        (5, "ADD", 99, Decimal(10)),
        (5, "COMMIT"),
    ]
    unbalanced += [
        (6, "ADD", 1, None),
        (6, "ADD", 2, Decimal(7)),
        (6, "COMMIT"),
        (7, "ADD", 1, Decimal(1)),
    ]
    write_input_tables(
        inputs,
        account_journal=JOURNAL
        + [(20 + n, txid, day, *rest) for n, (txid, *rest) in enumerate(unbalanced)],
    )
    assert collect_sorted(unbalanced_transfers(spark, inputs)) == [
        (5, day, 2, 0, 1, -10),
        (6, day, 2, 1, 0, 7),
    ]


def test_compares_large_transactions_without_enumerating_lock_pairs(spark, inputs):
    base_order = [(account * 7919) % 40_000 for account in range(40_000)]
    swapped_order = [base_order[1], base_order[0], *base_order[2:]]
    lock_orders = [
        base_order,
        base_order[::2],
        swapped_order,
        [base_order[9], base_order[3], base_order[9]],
        [-1, -2],
        [-2, None, 5, -1],
    ]
    locks = [
        (txid, account)
        for txid, accounts in enumerate(lock_orders)
        for account in accounts
    ]
    journal = [
        (entry_id, txid, at("2023-01-01"), "ADD", account)
        for entry_id, (txid, account) in enumerate(locks)
    ]
    assert collect_sorted(
        lock_order_conflicts(spark, write_input_tables(inputs, account_journal=journal))
    ) == [
        (-2, -1, 1, 1, 5, 4),
        (0, 7919, 1, 1, 0, 2),
        (base_order[3], base_order[9], 2, 1, 0, 3),
    ]


@pytest.mark.parametrize("short_locks", [1, 4])
def test_short_transaction_threshold_does_not_affect_result(
    spark, odd_dir, short_locks
):
    assert_matches_sql(
        lock_order_conflicts(spark, odd_dir, short_locks=short_locks),
        OPPOSITE_LOCK_ORDERS_SQL,
        odd_dir,
    )


def test_deduplicates_lock_orders_and_compares_only_conflicting_locks(
    spark, monkeypatch, inputs
):
    # 1,000 batch jobs lock 600 accounts. Every second job skips a different account, and the last job swaps two.
    account_expr = (
        "if(id div 600 = 999 AND id % 600 >= 598, 1197 - id % 600, id % 600) AS acc_no"
    )
    journal_df = spark.range(600_000).selectExpr(
        "id AS entry_id", "id div 600 AS txid", "'ADD' AS kind", account_expr
    )
    journal_df.filter("2 * acc_no <> txid").write.parquet(
        f"{inputs}/account_journal.parquet"
    )
    lock_counts = []
    original_disputed_pairs = lock_order._disputed_pairs

    def record_lock_count(locks_df):
        lock_counts.append(locks_df.count())
        return original_disputed_pairs(locks_df)

    monkeypatch.setattr(lock_order, "_disputed_pairs", record_lock_count)
    assert collect_sorted(lock_order_conflicts(spark, inputs)) == [
        (598, 599, 999, 1, 0, 999)
    ]
    assert lock_counts == [2 * 502]
