"""Tests for sketch-based comparison of keyless tables."""

import logging
import re

import pytest

from rowsteward.jobs.replication.audits import table_diff
from rowsteward.jobs.replication.equivalent_sql import MULTISET_DIFFERENCE_SQL
from rowsteward.jobs.replication.replay import get_final_sales
from rowsteward.operators import reconcile
from rowsteward.operators.compare import bag_difference
from rowsteward.operators.reconcile import sparse_bag_difference
from rowsteward.sources.inputs import read_tables
from tests.support import assert_matches_sql, collect_sorted, measure_shuffle_bytes
from tests.test_plain_replica import make_before_after_tables


def make_skewed_table_pair(spark, num_differences: int):
    """Build two tables with every row duplicated and one hot row making up a third of the left table."""
    before_df, after_df = make_before_after_tables(spark, 30_000, num_differences)
    hot_rows_df = spark.range(30_000).selectExpr(
        "29999L AS id", "xxhash64(29999L) AS value"
    )
    return before_df.union(before_df).union(hot_rows_df), after_df.union(after_df)


@pytest.mark.parametrize(
    ("differing", "cells_per_row", "report"),
    [
        (0, 2, "About 1 of .*; 0 of 1 "),
        (400, 2, "; 0 of"),
        (400, 0.1, "1 of 1 shards"),
        (14_000, 2, "are joined"),
    ],
)
def test_difference_is_exact_whether_or_not_sketch_decodes(
    spark, caplog, differing, cells_per_row, report
):
    left_df, right_df = make_skewed_table_pair(spark, differing)
    with caplog.at_level(logging.INFO, reconcile.__name__):
        actual = collect_sorted(sparse_bag_difference(left_df, right_df, cells_per_row))
    assert (
        actual == collect_sorted(bag_difference(left_df, right_df))
        and len(actual) == 4 * differing + 1
    )
    assert re.search(report, caplog.text)
    assert int(re.search(r"About (\d+)", caplog.text)[1]) == pytest.approx(
        len(actual), rel=0.25
    )


def test_equal_values_match_across_column_types(spark):
    left_df = spark.range(50).selectExpr("int(id % 25) AS id")
    right_df = spark.range(49).selectExpr("id % 25 AS id")
    assert collect_sorted(sparse_bag_difference(left_df, right_df)) == [(24, 1)]
    assert sparse_bag_difference(left_df.limit(0), right_df.limit(0)).isEmpty()


def test_shuffle_scales_with_difference_not_table_size(
    spark, monkeypatch, record_property
):
    sketch_bytes = []
    original_materialize = reconcile.scratch_table_and_count

    def record_sketch_bytes(df, condition):
        sketch_bytes.append(measure_shuffle_bytes(df))
        return original_materialize(df, condition)

    def measure_total_shuffle_bytes(num_rows: int) -> int:
        return (
            measure_shuffle_bytes(
                sparse_bag_difference(*make_before_after_tables(spark, num_rows, 100))
            )
            + sketch_bytes.pop()
        )

    monkeypatch.setattr(reconcile, "scratch_table_and_count", record_sketch_bytes)
    small_bytes = measure_total_shuffle_bytes(50_000)
    large_bytes = measure_total_shuffle_bytes(500_000)
    baseline_bytes = measure_shuffle_bytes(
        bag_difference(*make_before_after_tables(spark, 500_000, 100))
    )
    record_property("bytes", (small_bytes, large_bytes, baseline_bytes))
    assert large_bytes < 1.6 * small_bytes and 50 * large_bytes < baseline_bytes


def test_stored_source_gives_same_diff_as_replayed_source(spark, odd_dir, output):
    get_final_sales(
        *read_tables(spark, odd_dir, "good_sales", "sale_changes")
    ).write.parquet(output)
    assert_matches_sql(
        table_diff(spark, odd_dir, source=output), MULTISET_DIFFERENCE_SQL, odd_dir
    )
