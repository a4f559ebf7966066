from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException

from rowsteward.jobs.mart.integrity import sales_constraints
from rowsteward.jobs.mart.maintenance import (
    mart_apply_changes,
    mart_build,
    mart_on_delete,
    mart_on_insert,
    mart_on_update,
)
from rowsteward.jobs.mart.reports import mart_ledger, mart_reconcile, sales_report
from tests.support import at, write_input_tables, collect_sorted, open_stored_table

CAR = ("car", Decimal("185000000.01"))
HISTORY = [
    (1, 1, "matches", Decimal("0.50")),
    (2, 2, *CAR),
    (15, 3, "milk", Decimal("12.50")),
    (70, 1, "matches", Decimal("3.50")),
]
SALES = [
    (1, "shop", 1, None, 10),
    (2, "shop", 1, None, 1),
    (3, "shop", 1, None, 120),
    (4, "shop", 2, None, 1),
]


def make_change(
    seq: int,
    op: str,
    sales_id: int | None,
    old: tuple = (None, None),
    new: tuple = (None, None),
) -> tuple:
    """Build a sale change row. ``old`` and ``new`` are (product ID, quantity) pairs."""
    return (
        seq,
        at("2023-03-01"),
        "shop",
        op,
        sales_id,
        old[0],
        None,
        old[1],
        new[0],
        None,
        new[1],
    )


SALE_CHANGES = [
    make_change(10, "I", 5, new=(1, 5)),
    make_change(20, "I", 6, new=(1, 1)),
    make_change(21, "I", 7, new=(3, 1)),
    make_change(22, "I", 8, new=(3, 2)),
    make_change(30, "D", 6, old=(1, 1)),
    make_change(31, "D", 7, old=(3, 1)),
    make_change(32, "D", 8, old=(3, 2)),
    make_change(40, "I", 9, new=(1, 1)),
    make_change(41, "I", 10, new=(3, 1)),
    make_change(42, "I", 11, new=(3, 2)),
    make_change(50, "U", 11, old=(3, 2), new=(3, 5)),
    make_change(60, "U", 5, old=(1, 5), new=(1, 2)),
]


@pytest.fixture
def shop(inputs) -> str:
    return write_input_tables(inputs, goods_history=HISTORY, good_sales=SALES)


def test_ledger_records_running_totals(spark, shop):
    ledger = collect_sorted(
        mart_ledger(spark, write_input_tables(shop, sale_changes=SALE_CHANGES)),
        "seq",
        "good_name",
        "sum_after",
    )
    assert [total for _, name, total in ledger if name == "matches"] == [
        68,
        68.5,
        68,
        68.5,
        67,
    ]
    assert [total for _, name, total in ledger if name == "milk"] == [
        12.5,
        37.5,
        25,
        0,
        12.5,
        37.5,
        75,
    ]


def test_price_change_affects_report_but_not_mart(spark, shop):
    assert collect_sorted(sales_report(spark, shop)) == [CAR, ("matches", 458.5)]
    drifts = collect_sorted(
        mart_reconcile(spark, write_input_tables(shop, sale_changes=SALE_CHANGES))
    )
    assert drifts[1:] == [("matches", 67, 469, -402), ("milk", 75, 75, 0)]


def test_overlapping_batches_apply_once_and_quarantine_once(spark, shop, output):
    invalid_change = make_change(33, "I", 99, new=(1, None))
    write_input_tables(shop, sale_changes=[*SALE_CHANGES[:7], invalid_change])
    assert collect_sorted(mart_apply_changes(spark, shop, output)) == [
        CAR,
        ("matches", 68),
        ("milk", 0),
    ]
    write_input_tables(shop, sale_changes=[*SALE_CHANGES, invalid_change])
    for _ in range(2):
        assert collect_sorted(mart_apply_changes(spark, shop, output)) == [
            CAR,
            ("matches", 67),
            ("milk", 75),
        ]
    assert collect_sorted(open_stored_table(spark, output, "quarantine").read()) == [
        invalid_change
    ]


def test_handles_refunds_product_changes_renames_and_truncates(spark, shop):
    later_changes = [
        make_change(80, "D", 3, old=(1, 120)),
        make_change(81, "U", 1, old=(1, 10), new=(3, 10)),
        make_change(82, "I", 12, new=(None, 1)),
        make_change(91, "D", 10, old=(3, 1)),
        make_change(92, "I", 13, new=(3, 1)),
        make_change(93, "T", None),
    ]
    write_input_tables(
        shop,
        sale_changes=SALE_CHANGES + later_changes,
        goods_history=[(90, 3, "oat milk", Decimal("12.50"))],
    )
    assert collect_sorted(mart_apply_changes(spark, shop)) == [
        CAR,
        ("matches", -353),
        ("milk", 75),
        ("oat milk", 12.5),
    ]


def test_late_insert_makes_subsequent_changes_apply(spark, shop, output):
    write_input_tables(
        shop,
        sale_changes=[
            make_change(16, "D", 7, old=(3, 100)),
            make_change(30, "D", 7, old=(3, 1)),
        ],
    )
    assert collect_sorted(mart_apply_changes(spark, shop, output)) == [
        CAR,
        ("matches", 65.5),
    ]
    write_input_tables(shop, sale_changes=[make_change(20, "I", 7, new=(3, 3))])
    assert collect_sorted(mart_apply_changes(spark, shop, output)) == [
        CAR,
        ("matches", 65.5),
        ("milk", 25),
    ]


def test_mart_on_insert_is_idempotent(spark, shop, output):
    write_input_tables(shop, sale_changes=SALE_CHANGES[:3])
    for _ in range(2):
        assert collect_sorted(mart_on_insert(spark, shop, output))[1:] == [
            ("matches", 65.5, 86.5),
            ("milk", None, 12.5),
        ]


def test_rebuild_overwrites_mart_unless_sum_overflows(spark, shop, output):
    for _ in range(2):
        assert collect_sorted(mart_build(spark, shop, output)) == [
            CAR,
            ("matches", 65.5),
        ]
    with pytest.raises(PySparkException, match="cannot hold the sum"):
        mart_build(
            spark,
            write_input_tables(shop, good_sales=[(5, "shop", 2, None, 1_000_000)]),
            output,
        )
    assert collect_sorted(
        open_stored_table(spark, output, "mart").read(), "good_name", "sum_sale"
    ) == [CAR, ("matches", 65.5)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (mart_on_insert, [("matches", 65.5, 90), ("milk", None, 75)]),
        (mart_on_delete, [("matches", 65.5, 62)]),
        (mart_on_update, [("matches", 65.5, 55)]),
    ],
)
def test_opening_total_is_preserved_across_batches(spark, shop, output, job, expected):
    job(
        spark,
        write_input_tables(shop, sale_changes=[*SALE_CHANGES[:5], SALE_CHANGES[-1]]),
        output,
    )
    assert (
        collect_sorted(
            job(spark, write_input_tables(shop, sale_changes=SALE_CHANGES), output)
        )[1:]
        == expected
    )


def test_rebuild_from_newer_snapshot_does_not_double_count_changes(
    spark, tmp_path, output
):
    def write_inputs(name: str, quantity: int, *changes: tuple) -> str:
        tables = {
            "goods_history": [(1, 1, "tea", Decimal(1))],
            "good_sales": [(1, "shop", 1, None, quantity)],
        }
        return write_input_tables(tmp_path / name, sale_changes=changes, **tables)

    first_insert = make_change(10, "I", 2, new=(1, 5))
    second_insert = make_change(20, "I", 3, new=(1, 1))
    older_dir = write_inputs("older", 10, first_insert)
    newer_dir = write_inputs("newer", 15, first_insert, second_insert)
    steps = [(mart_build, older_dir), (mart_apply_changes, older_dir)] * 2
    steps += [
        (partial(mart_build, position=10), newer_dir),
        (mart_apply_changes, newer_dir),
    ]
    assert [job(spark, inputs, output).first().sum_sale for job, inputs in steps] == [
        10,
        15,
        10,
        15,
        15,
        16,
    ]


def test_reports_constraint_violations_in_products_sales_and_changes(
    spark, as_if_huge, shop
):
    sales = [
        (5, "shop", 99, None, 0),
        (6, "shop"),
        *((sales_id, "shop", 1, None, 1) for sales_id in range(10, 2000)),
    ]
    changes = [
        make_change(14, "I", 7, new=(3, 1)),
        make_change(15, "U", 7, new=(3, -1)),
        make_change(16, "D", 7, (99, 0), (99, 0)),
    ]
    write_input_tables(
        shop,
        goods_history=[(80, 4, "air", Decimal(0))],
        good_sales=sales,
        sale_changes=changes * 2,
    )
    assert collect_sorted(sales_constraints(spark, shop)) == [
        ("good_sales", 5, "product", 99, None, 0),
        ("good_sales", 5, "quantity", 99, None, 0),
        ("goods_history", 80, "price", 4, 0, None),
        ("sale_changes", 14, "product", 3, None, 1),
        ("sale_changes", 15, "quantity", 3, None, -1),
    ]
