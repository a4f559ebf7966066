"""Tests for replicas stored as catalog tables and for replica repair."""

import logging
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when, xxhash64

from rowsteward.jobs.replication import repair
from rowsteward.jobs.replication.audits import ChecksumMismatch
from rowsteward.jobs.replication.equivalent_sql import FINAL_SALES_SQL
from rowsteward.jobs.replication.feeds import apply_changes
from rowsteward.jobs.replication.plain_replica import PlainReplica
from rowsteward.jobs.replication.repair import replica_repair
from rowsteward.operators import reconcile
from rowsteward.operators.compare import keyed_difference
from rowsteward.operators.reconcile import sparse_difference
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.sources.bucketed import BucketedTable
from rowsteward.sources.workspace import Workspace
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    crash_before_commit,
    write_input_tables,
    split_into_batches,
    get_physical_plan,
    collect_sorted,
    measure_shuffle_bytes,
    open_stored_table,
)
from tests.test_replication import make_change_event


@pytest.mark.parametrize("is_huge", [False, True])
def test_new_session_reads_current_rows_from_catalog_after_each_batch(
    spark, request, inputs, output, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    tables = make_edge_case_tables(seed=3)
    schema = f"shops_{is_huge}"
    write_input_tables(inputs, good_sales=tables["good_sales"])
    for batch in reversed(
        split_into_batches({"sale_changes": tables["sale_changes"]}, 3)
    ):
        apply_changes(spark, write_input_tables(inputs, **batch), output, schema=schema)
        assert_matches_sql(
            spark.newSession().table(f"{schema}.sales"), FINAL_SALES_SQL, inputs
        )
    assert_matches_sql(
        spark.read.parquet(open_stored_table(spark, output, "sales").location),
        FINAL_SALES_SQL,
        inputs,
    )
    assert {table.name for table in spark.newSession().catalog.listTables(schema)} == {
        "sales",
        "sales_positions",
    }


def test_merge_shuffles_batch_but_not_replica(
    spark, tune, monkeypatch, tmp_path, output
):
    large_batch = [make_change_event(i, "I", i, i) for i in range(20_000)]
    apply_changes(
        spark,
        write_input_tables(tmp_path / "first", good_sales=[], sale_changes=large_batch),
        output,
    )
    tune("spark.sql.shuffle.partitions", 7)
    writes = []
    original_replace = BucketedTable.replace

    def spy_replace(table, df, **options):
        writes.append((measure_shuffle_bytes(df), get_physical_plan(df)))
        original_replace(table, df, **options)

    monkeypatch.setattr(BucketedTable, "replace", spy_replace)
    small_batch = [
        make_change_event(30_000, "D", 7),
        make_change_event(30_001, "U", 8, 0),
        make_change_event(30_002, "T", None) | {"shop": "b"},
    ]
    replica_df = apply_changes(
        spark,
        write_input_tables(
            tmp_path / "second", good_sales=[], sale_changes=small_batch
        ),
        output,
    )
    assert replica_df.count() == 19_999 and len(replica_df.inputFiles()) == 4
    assert len(writes) == 2 and all(
        shuffle_bytes < 2000 and "Bucketed: true" in plan
        for shuffle_bytes, plan in writes
    )


def test_crash_preserves_rows_and_dropped_table_is_reregistered(spark, inputs, output):
    apply_changes(
        spark,
        write_input_tables(inputs, good_sales=[(1, "a")], sale_changes=[]),
        output,
        schema="fragile",
    )
    write_input_tables(
        inputs,
        sale_changes=[make_change_event(5, "T", None), make_change_event(6, "I", 2)],
    )
    with crash_before_commit(f"{output}/sales"):
        apply_changes(spark, inputs, output, schema="fragile")
    assert collect_sorted(spark.newSession().table("fragile.sales"), "sales_id") == [
        (1,)
    ]
    apply_changes(spark, inputs, output, schema="fragile")
    spark.sql("DROP TABLE fragile.sales")
    PlainReplica(Workspace(spark, output), "fragile")
    assert collect_sorted(spark.newSession().table("fragile.sales"), "sales_id") == [
        (2,)
    ]
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        apply_changes(spark, inputs, f"{output}/other", schema="fragile")


def test_repair_applies_lost_changes_and_is_idempotent(spark, tmp_path, inputs, output):
    sales = [(1, "a", 7), (2, "a"), (3, "a"), (4, "A")]
    received = [make_change_event(9, "I", 6, 6)]
    lost = [
        make_change_event(1, "U", 1, 7),
        make_change_event(2, "D", 2),
        make_change_event(3, "I", 5, 5),
    ]
    apply_changes(
        spark,
        write_input_tables(
            tmp_path / "received", good_sales=sales, sale_changes=received
        ),
        output,
    )
    write_input_tables(inputs, good_sales=sales, sale_changes=received + lost)
    assert collect_sorted(replica_repair(spark, inputs, output)) == [
        ("a", 1, "update", None, None, 7),
        ("a", 2, "delete", None, None, None),
        ("a", 5, "insert", None, None, 5),
    ]
    assert_matches_sql(
        open_stored_table(spark, output, "sales").read(), FINAL_SALES_SQL, inputs
    )
    assert replica_repair(spark, inputs, output).isEmpty()


def test_incomplete_repair_fails_checksum_verification(spark, monkeypatch, inputs):
    monkeypatch.setattr(
        repair, "sparse_difference", lambda *args: keyed_difference(*args).limit(0)
    )
    with pytest.raises(ChecksumMismatch):
        replica_repair(
            spark,
            write_input_tables(
                inputs,
                good_sales=[(1, "a")],
                sale_changes=[make_change_event(1, "D", 1)],
            ),
        )


def make_before_after_tables(spark, num_rows: int, num_changes: int):
    """Build two tables that differ by ``num_changes`` rows of each kind: inserted, updated and deleted."""
    before_df = spark.range(0, num_rows, 1, 2).withColumn("value", xxhash64("id"))
    has_value = col("id") >= 2 * num_changes
    after_df = spark.range(num_changes, num_rows + num_changes, 1, 2).withColumn(
        "value", when(has_value, xxhash64("id"))
    )
    return write_scratch_table(before_df), write_scratch_table(after_df)


@pytest.mark.parametrize(
    ("differing", "cells_per_row", "report"),
    [
        (0, 2, "0 of 1 shards"),
        (400, 2, "; 0 of"),
        (400, 1.25, r"; [1-9] of"),
        (400, 0.1, "1 of 1 shards"),
        (40_000, 2, "tables are joined"),
    ],
)
def test_sparse_difference_is_exact_whether_or_not_sketch_decodes(
    spark, caplog, differing, cells_per_row, report
):
    before_df, after_df = make_before_after_tables(spark, 100_000, differing)
    with caplog.at_level(logging.INFO, reconcile.__name__):
        diff_rows = collect_sorted(
            sparse_difference(before_df, after_df, ["id"], cells_per_row)
        )
    assert (
        diff_rows == collect_sorted(keyed_difference(before_df, after_df, ["id"]))
        and len(diff_rows) == 3 * differing
    )
    assert re.search(report, caplog.text)


def test_shuffle_scales_with_diff_size_not_table_size(
    spark, monkeypatch, record_property
):
    sketch_shuffle_bytes = []
    original_write = reconcile.scratch_table_and_count

    def spy_write(df, condition):
        sketch_shuffle_bytes.append(measure_shuffle_bytes(df))
        return original_write(df, condition)

    def measure_total_shuffle(num_rows: int, num_changes: int) -> int:
        return (
            measure_shuffle_bytes(
                sparse_difference(
                    *make_before_after_tables(spark, num_rows, num_changes), ["id"]
                )
            )
            + sketch_shuffle_bytes.pop()
        )

    monkeypatch.setattr(reconcile, "scratch_table_and_count", spy_write)
    baseline_bytes = measure_total_shuffle(50_000, 100)
    large_table_bytes = measure_total_shuffle(500_000, 100)
    large_diff_bytes = measure_total_shuffle(500_000, 1000)
    join_bytes = measure_shuffle_bytes(
        keyed_difference(*make_before_after_tables(spark, 500_000, 100), ["id"])
    )
    record_property(
        "bytes", (baseline_bytes, large_table_bytes, large_diff_bytes, join_bytes)
    )
    assert (
        large_table_bytes < 1.6 * baseline_bytes
        and 4 * large_table_bytes < large_diff_bytes < 15 * large_table_bytes
        and 50 * large_table_bytes < join_bytes
    )
