import re
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowsteward.jobs.tables import (
    bulk_changes,
    equivalent_sql,
    generators,
    inspection,
    ordered_copies,
)
from tests.support import (
    assert_matches_sql,
    at,
    write_input_tables,
    get_physical_plan,
    collect_sorted,
    run_sql,
    open_stored_table,
)


def list_parquet_files(spark, output_dir: str, table_name: str) -> list[Path]:
    return sorted(
        Path(open_stored_table(spark, output_dir, table_name).location).glob(
            "*.parquet"
        )
    )


def make_delete_event(seq: int, sales_id: int) -> tuple:
    return seq, at("2023-03-01"), "a", "D", sales_id


def test_appended_rows_survive_drop_table_and_are_not_rewritten(spark, odd_dir, output):
    bulk_changes.create_and_append(spark, odd_dir, output, schema="retail")
    mtimes = {path: path.stat().st_mtime_ns for path in Path(output).rglob("*.parquet")}
    spark.sql("DROP TABLE retail.sales")
    rerun_df = bulk_changes.create_and_append(spark, odd_dir, output, schema="retail")
    assert_matches_sql(rerun_df, equivalent_sql.APPENDED_SALES_SQL, odd_dir)
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes


def test_identity_values_continue_from_high_water_mark(spark, inputs, output):
    write_input_tables(
        inputs,
        good_sales=[(5, "a")],
        sale_changes=[
            make_delete_event(3, 6),
            make_delete_event(1, 8),
            make_delete_event(2, 7),
            make_delete_event(2, 7),
        ],
    )
    inserted_df = bulk_changes.insert_with_identity(spark, inputs, output)
    assert collect_sorted(inserted_df, "source_seq", "sales_id") == [
        (1, 9),
        (2, 10),
        (3, 11),
    ]
    inserted_df = bulk_changes.insert_with_identity(
        spark,
        write_input_tables(inputs, sale_changes=[make_delete_event(4, 5)]),
        output,
    )
    assert collect_sorted(inserted_df, "source_seq", "sales_id") == [
        (1, 9),
        (2, 10),
        (3, 11),
        (4, 12),
    ]
    table = open_stored_table(spark, output, "sales")
    assert (table.notes["highest_id"], table.read().count()) == (12, 5)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (bulk_changes.update_where, "flights"),
        (bulk_changes.update_from, "ticket_flights"),
    ],
)
def test_updates_report_affected_row_count(spark, odd_dir, output, job, table):
    updated_count = job(spark, odd_dir, output).filter("is_updated").count()
    assert (
        open_stored_table(spark, output, table).notes["updated_rows"]
        == updated_count
        > 0
    )


def test_deleted_and_remaining_counts_sum_to_source_count(spark, odd_dir, output):
    remaining_count = bulk_changes.delete_where(spark, odd_dir, output).count()
    assert (
        remaining_count
        + open_stored_table(spark, output, "sales").notes["deleted_rows"]
        == run_sql("FROM good_sales", odd_dir).num_rows
    )


def test_export_is_globally_sorted_and_duplicates_do_not_skew_files(
    spark, tune, odd_dir, output
):
    tune("spark.sql.adaptive.coalescePartitions.enabled", False)
    tune("spark.sql.shuffle.partitions", 12)
    total_rows = ordered_copies.sorted_export(spark, odd_dir, output).count()
    row_numbers_by_file = [
        pq.read_table(path)["row_no"].to_pylist()
        for path in list_parquet_files(spark, output, "ticket_flights_sorted")
    ]
    assert sum(row_numbers_by_file, []) == list(range(1, total_rows + 1))
    assert max(map(len, row_numbers_by_file)) < total_rows / 6


def test_clustered_copy_is_range_partitioned_by_key(spark, tune, medium_dir, output):
    tune("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert "EqualTo(shop,shop-00001)" in get_physical_plan(
        ordered_copies.clustered_lookup(spark, medium_dir, output)
    )
    shops_by_file = [
        pq.read_table(path)["shop"].to_pylist()
        for path in list_parquet_files(spark, output, "sales_by_shop_and_time")
    ]
    assert len(shops_by_file) > 1 and sum(shops_by_file, []) == sorted(
        sum(shops_by_file, [])
    )


@pytest.mark.parametrize(
    ("below", "source"), [("10000.00", "extract"), ("10000.01", "table")]
)
def test_extract_is_used_only_when_it_covers_the_predicate(
    spark, odd_dir, output, below, source
):
    low_amount_df = ordered_copies.filtered_extract(
        spark, odd_dir, output, low_below=Decimal(below)
    ).filter("lookup_name = 'low'")
    expected_sql = f"SELECT 'low' AS lookup_name, '{source}' AS served_from, * FROM ticket_flights WHERE amount < {below}"
    assert_matches_sql(low_amount_df, expected_sql, odd_dir)
    assert all(
        (output in path) == (source == "extract") for path in low_amount_df.inputFiles()
    )


def test_preview_returns_distinct_source_rows(spark, odd_dir):
    preview_rows = set(collect_sorted(inspection.table_preview(spark, odd_dir)))
    source_table = run_sql(
        "SELECT shop, sales_id, good_id, sales_time, sales_qty FROM good_sales", odd_dir
    )
    assert len(preview_rows) == 10 and preview_rows <= set(collect_sorted(source_table))


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_count_estimates_are_within_tolerance(spark, folder):
    table = run_sql("FROM sale_changes", folder)
    estimates = collect_sorted(inspection.distinct_estimates(spark, folder))
    assert [name for name, *_ in estimates] == sorted(table.column_names)
    for name, row_count, null_count, estimate in estimates:
        exact_count = len(table[name].drop_null().unique())
        assert (row_count, null_count) == (table.num_rows, table[name].null_count)
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_histogram_bounds_are_source_values_within_rank_tolerance(spark, folder):
    amounts = sorted(
        run_sql("FROM ticket_flights", folder)["amount"].drop_null().to_pylist()
    )
    bounds = [
        bound for _, bound in collect_sorted(inspection.histogram_bounds(spark, folder))
    ]
    assert (len(bounds), bounds[0], bounds[-1]) == (
        101,
        amounts[0],
        amounts[-1],
    ) and bounds == sorted(bounds)
    for percentile, bound in enumerate(bounds):
        rank_errors = [
            abs(rank - len(amounts) * percentile / 100)
            for rank, value in enumerate(amounts, 1)
            if value == bound
        ]
        assert min(rank_errors) <= 0.002 * len(amounts) + 1


def test_finds_frequent_values_in_high_cardinality_column(spark, inputs):
    product_ids = [
        *[1] * 20_000,
        *[2] * 610,
        *[3] * 290,
        *[None] * 5000,
        *range(10, 40_000),
    ]
    write_input_tables(
        inputs, sale_changes=[{"new_good_id": product_id} for product_id in product_ids]
    )
    tolerance = {"abs": 150}
    assert collect_sorted(inspection.common_values(spark, inputs)) == [
        (1, pytest.approx(20_000, **tolerance)),
        (2, pytest.approx(610, **tolerance)),
    ]


SAMPLE_SIZE = 40_000


def assert_proportions(values, expected: dict) -> None:
    proportions = {
        value: count / SAMPLE_SIZE for value, count in Counter(values).items()
    }
    assert proportions == pytest.approx(expected, abs=2 / SAMPLE_SIZE**0.5)


def test_generated_flags_match_expected_distribution(spark, inputs):
    rows = collect_sorted(generators.gen_flag_table(spark, inputs, size=SAMPLE_SIZE))
    assert [row_id for row_id, *_ in rows] == list(range(1, SAMPLE_SIZE + 1))
    suffixes = [text.removeprefix(str(row_id)) for row_id, text, _ in rows]
    assert all(re.fullmatch(r"\d\.\d+", suffix) for suffix in suffixes)
    pairs = [(suffix[0], label) for suffix, (*_, label) in zip(suffixes, rows)]
    assert_proportions(
        pairs,
        {
            (digit, label): 1 / 30
            for digit in "0123456789"
            for label in ("Yes", "No", "Maybe")
        },
    )


def test_generated_orders_match_expected_distribution(spark, inputs):
    _, user_ids, order_dates, statuses, texts = zip(
        *collect_sorted(
            generators.gen_text_orders(spark, inputs, size=SAMPLE_SIZE, seed=5)
        )
    )
    assert_proportions(
        user_ids,
        {user_id: 1 / 140 if user_id in (0, 70) else 1 / 70 for user_id in range(71)},
    )
    assert (min(order_dates), max(order_dates)) == (
        date(2019, 1, 1),
        date(2019, 10, 28),
    )
    assert_proportions(
        statuses,
        {
            "returned": 1 / 4,
            "completed": 1 / 4,
            "placed": 1 / 4,
            "shipped": 1 / 8,
            None: 1 / 8,
        },
    )
    trailing_words = (
        "the capital of Great Britain some another example with words".split()
    )
    expected = (
        dict.fromkeys(["go", "space", "sun", "London"], 1 / 5)
        | dict.fromkeys(trailing_words, 1 / 6)
        | {"": 1 / 180}
    )
    assert_proportions([word for text in texts for word in text.split(" ")], expected)


@pytest.mark.parametrize(
    "generate", [generators.random_flags, generators.random_orders]
)
def test_generated_rows_depend_on_seed_but_not_partitioning(spark, generate):
    single_partition_df = spark.range(1, 200, numPartitions=1)
    multi_partition_df = spark.range(1, 200, numPartitions=7)
    assert (
        collect_sorted(generate(single_partition_df, 1))
        == collect_sorted(generate(multi_partition_df, 1))
        != collect_sorted(generate(multi_partition_df, 2))
    )


def test_falls_back_to_exact_counts_when_frequency_threshold_is_too_low_for_sketch(
    spark, inputs
):
    write_input_tables(
        inputs,
        sale_changes=[
            {"new_good_id": product_id} for product_id in [7, 7, None, *range(30_000)]
        ],
    )
    assert collect_sorted(inspection.common_values(spark, inputs, share=0.00009)) == [
        (7, 3)
    ]


def test_rerun_recovers_from_failed_initial_write(spark, monkeypatch, odd_dir, output):
    failing_expr = "if(sales_id < 0, raise_error('stopped'), sales_id) AS sales_id"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            bulk_changes,
            "_without_source",
            lambda sales_df: sales_df.selectExpr(failing_expr),
        )
        bulk_changes.create_and_append(spark, odd_dir, output)
    rerun_df = bulk_changes.create_and_append(spark, odd_dir, output)
    assert_matches_sql(rerun_df, equivalent_sql.APPENDED_SALES_SQL, odd_dir)
