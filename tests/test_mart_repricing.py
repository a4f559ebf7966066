"""An incrementally maintained mart matches a full recompute, regardless of late-arriving data or rebuilds."""

from decimal import Decimal
from random import Random

import pytest

from rowsteward.jobs.mart import maintenance
from rowsteward.jobs.mart.equivalent_sql import MAINTAINED_MART_SQL
from rowsteward.jobs.mart.maintenance import (
    mart_apply_changes,
    mart_build,
    mart_on_insert,
    mart_stream,
)
from tests.support import assert_matches_sql, write_input_tables, collect_sorted
from tests.test_mart import make_change


@pytest.fixture
def tea_shop(inputs) -> str:
    """Write inputs with ten units sold in the initial snapshot and five at feed position 10, all priced at 1.00."""
    tables = {
        "goods_history": [(1, 1, "tea", Decimal(1))],
        "good_sales": [(1, "shop", 1, None, 10)],
    }
    return write_input_tables(
        inputs, sale_changes=[make_change(10, "I", 2, new=(1, 5))], **tables
    )


@pytest.mark.parametrize("job", [mart_apply_changes, mart_on_insert, mart_stream])
def test_all_changes_are_reapplied_after_rebuild_without_position(
    spark, tea_shop, output, job
):
    assert job(spark, tea_shop, output).first().sum_sale == 15
    assert (
        mart_build(
            spark,
            write_input_tables(tea_shop, good_sales=[(3, "other", 1, None, 1)]),
            output,
        )
        .first()
        .sum_sale
        == 11
    )
    assert job(spark, tea_shop, output).first().sum_sale == 16


def test_changes_up_to_build_position_are_skipped_even_when_late(
    spark, tea_shop, output
):
    mart_build(spark, tea_shop, output, position=12)
    write_input_tables(
        tea_shop,
        sale_changes=[
            make_change(12, "I", 3, new=(1, 100)),
            make_change(13, "I", 4, new=(1, 2)),
        ],
    )
    assert collect_sorted(mart_stream(spark, tea_shop, output)) == [("tea", 12)]


def test_late_prices_names_and_initial_versions_restate_affected_totals(
    spark, tea_shop, output
):
    steps = [
        ([], [("tea", 15)]),
        ([(5, 1, "tea", Decimal(2))], [("tea", 20)]),
        (
            [(7, 1, "chai", Decimal(3)), (0, 1, "leaves", Decimal(4))],
            [("chai", 15), ("leaves", 40)],
        ),
    ]
    for versions, expected in steps:
        assert (
            collect_sorted(
                mart_stream(
                    spark, write_input_tables(tea_shop, goods_history=versions), output
                )
            )
            == expected
        )


def test_current_prices_are_not_applied_retroactively_until_rebuild(
    spark, tea_shop, output
):
    mart_on_insert(spark, tea_shop, output)
    write_input_tables(
        tea_shop,
        goods_history=[(30, 1, "tea", Decimal(2))],
        sale_changes=[make_change(20, "I", 3, new=(1, 1))],
    )
    assert mart_on_insert(spark, tea_shop, output).first().sum_sale == 17
    mart_build(spark, tea_shop, output)
    assert mart_on_insert(spark, tea_shop, output).first().sum_sale == 22


def test_late_version_reprices_only_the_affected_validity_interval(
    spark, monkeypatch, inputs, output
):
    history = [
        (start + product, product, f"good {product}", Decimal(1))
        for product in range(5)
        for start in (0, 500)
    ]
    changes = [
        make_change(seq, "I", seq, new=(seq % 5, 1))
        for seq in [*range(100, 200), *range(600, 700)]
    ]
    mart_apply_changes(
        spark,
        write_input_tables(
            inputs, goods_history=history, good_sales=[], sale_changes=changes
        ),
        output,
    )
    repriced, original_priced = [], maintenance.priced

    def spy_priced(movements, versions):
        repriced.extend(collect_sorted(movements, "seq"))
        return original_priced(movements, versions)

    monkeypatch.setattr(maintenance, "priced", spy_priced)
    on_time_versions = [
        (300, 1, "good 1", Decimal(7)),
        (900, 2, "good 2", Decimal(7)),
        (901, 9, "new", Decimal(7)),
    ]
    write_input_tables(
        inputs, goods_history=[(50, 3, "good 3", Decimal(7)), *on_time_versions]
    )
    assert_matches_sql(
        mart_apply_changes(spark, inputs, output), MAINTAINED_MART_SQL, inputs
    )
    assert repriced == [(seq,) for seq in range(103, 200, 5)]


@pytest.mark.parametrize("is_huge", [False, True])
def test_out_of_order_versions_and_changes_match_full_recompute(
    spark, request, inputs, output, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = Random(is_huge)
    positions = iter(rng.sample(range(1000), 1000))

    def make_random_sale() -> tuple[int, int]:
        return rng.randrange(6), rng.randint(1, 9)

    write_input_tables(inputs, good_sales=[(i, "shop", i, None, 3) for i in range(3)])
    for _ in range(3):
        names = rng.choices("abcdefghijkl", k=7)
        versions = [
            (next(positions), rng.randrange(6), name, Decimal(rng.randint(1, 99)))
            for name in names
        ]
        changes = [
            make_change(
                next(positions),
                rng.choice("IUDDU"),
                1,
                make_random_sale(),
                make_random_sale(),
            )
            for _ in range(60)
        ]
        write_input_tables(
            inputs, goods_history=versions, sale_changes=changes + changes[:5]
        )
        assert_matches_sql(
            mart_stream(spark, inputs, output), MAINTAINED_MART_SQL, inputs
        )
