"""Tests for recovering changed rows from a table sketch."""

import logging
import re
from pathlib import Path

import pytest

from rowsteward.jobs.replication.audits import ChecksumMismatch
from rowsteward.jobs.replication.replay import SALE_COLUMNS
from rowsteward.jobs.replication.sealing import seal_audit
from rowsteward.operators import seals
from rowsteward.operators.compare import keyed_difference
from rowsteward.operators.seals import (
    SealExceeded,
    diff_against_sketch,
    build_table_sketch,
)
from rowsteward.plans.checkpoints import write_scratch_table
from tests.support import (
    corrupt_files,
    write_input_tables,
    collect_sorted,
    measure_shuffle_bytes,
    open_stored_table,
)
from tests.test_plain_replica import make_before_after_tables


@pytest.mark.parametrize(
    ("capacity", "warning"),
    [(1200, "^$"), (500, "[1-9] of 4 shards"), (1, "1 of 1 shards")],
)
def test_diff_is_exact_within_and_above_sketch_capacity(
    spark, caplog, capacity, warning
):
    before_df, after_df = make_before_after_tables(spark, 10_000, 400)
    with caplog.at_level(logging.WARNING, seals.__name__):
        actual = collect_sorted(
            diff_against_sketch(
                build_table_sketch(before_df, ["id"], capacity),
                after_df,
                backup=before_df,
            )
        )
    assert (
        actual == collect_sorted(keyed_difference(before_df, after_df, ["id"]))
        and len(actual) == 1200
    )
    assert re.search(warning, caplog.text)


def test_exceeding_capacity_without_backup_raises(spark):
    before_df, after_df = make_before_after_tables(spark, 2000, 400)
    with pytest.raises(SealExceeded):
        diff_against_sketch(build_table_sketch(before_df, ["id"], 1), after_df)


def test_values_of_any_type_and_length_round_trip_across_time_zones(spark, tune):
    value_exprs = [
        "repeat('\u044f \" \U0001f600\\n', int(40 * id))",
        "timestamp_micros(1699162200000001 - id * 1000000000000000)",
        "date_add(DATE '1500-02-28', int(id))",
        "CAST(id / 3 AS decimal(38, 30))",
        "array(double('inf'), 1e-320, 0.1d + id, NULL)",
        "named_struct('bytes', if(id = 3, NULL, X'00FF20'), 'flag', nullif(id, 0) = 1)",
        "-9223372036854775807L - 1 + id",
    ]
    df = spark.range(4).selectExpr(
        "id",
        *(f"if(id = 2, NULL, {expr}) AS v{i}" for i, expr in enumerate(value_exprs)),
    )
    sketch = build_table_sketch(df, ["id"], 100)
    sketch = sketch._replace(cells=write_scratch_table(sketch.cells))
    tune("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert diff_against_sketch(sketch, df).isEmpty()
    deleted_df = diff_against_sketch(sketch, df.limit(0))
    assert collect_sorted(
        deleted_df, "id", *(f"old_{name}" for name in df.columns[1:])
    ) == collect_sorted(df)


def test_sketch_shuffle_size_does_not_grow_with_row_count(spark, record_property):
    dfs = (
        make_before_after_tables(spark, num_rows, 0)[0]
        for num_rows in (10_000, 200_000)
    )
    small_bytes, large_bytes = (
        measure_shuffle_bytes(build_table_sketch(df, ["id"], 100).cells) for df in dfs
    )
    record_property("bytes", (small_bytes, large_bytes))
    assert large_bytes < 1.2 * small_bytes


def test_restores_corrupted_table_when_original_is_unreadable(
    spark, tmp_path, inputs, output
):
    sales = [(i, "a", i, None, 1) for i in range(3000)]
    write_input_tables(inputs, good_sales=sales, sale_changes=[])
    original_rows = collect_sorted(
        spark.read.parquet(f"{inputs}/good_sales.parquet"), *SALE_COLUMNS
    )
    assert seal_audit(spark, inputs, output, capacity=10).isEmpty()
    corrupt_files(Path(inputs).glob("good_sales.parquet/*.parquet"))
    corrupted_dir = write_input_tables(
        tmp_path / "damaged", good_sales=[(1, "a", 1, None, 7), *sales[2:], (5, "b")]
    )
    audited_path = f"{corrupted_dir}/good_sales.parquet"
    diff_df = seal_audit(
        spark, inputs, output, audited=audited_path, without_backup=True, restore=True
    )
    assert collect_sorted(
        diff_df, "shop", "sales_id", "op", "old_sales_qty", "new_sales_qty"
    ) == [("a", 0, "D", 1, None), ("a", 1, "U", 1, 7), ("b", 5, "I", None, None)]
    assert (
        collect_sorted(open_stored_table(spark, output, "restored").read())
        == original_rows
    )
    assert open_stored_table(spark, output, "seal").read().count() == 512


def test_backup_that_does_not_match_sketch_raises(spark, tmp_path, inputs, output):
    write_input_tables(
        inputs,
        good_sales=[(sales_id, "a") for sales_id in range(1000)],
        sale_changes=[],
    )
    seal_audit(spark, inputs, output, capacity=1)
    with pytest.raises(ChecksumMismatch):
        seal_audit(
            spark,
            write_input_tables(
                tmp_path / "other", good_sales=[(1, "a")], sale_changes=[]
            ),
            output,
        )
