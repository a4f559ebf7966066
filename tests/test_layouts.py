"""Test partition-level rewrites and Hilbert curve clustering on two keys."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from rowsteward.jobs.flights.rescheduling import partition_update
from rowsteward.jobs.tables.ordered_copies import clustered_lookup, curve_lookup
from rowsteward.operators.curves import cluster_by_hilbert_curve, with_hilbert_index
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.sources.partitioned import PartitionedTable
from tests.support import (
    at,
    corrupt_files,
    crash_before_commit,
    write_input_tables,
    collect_sorted,
    count_scanned_rows,
    open_stored_table,
)


def make_flight(flight_id: int, departure: str | None, status: str | None) -> dict:
    return {
        "flight_id": flight_id,
        "scheduled_departure": departure and at(departure),
        "status": status,
    }


FLIGHTS = [
    make_flight(1, "2017-05-10", "Cancelled"),
    make_flight(2, "2017-06-30 18:59", "Cancelled"),
    make_flight(3, "2017-06-01", None),
    make_flight(4, "2017-06-30 19:00", "Cancelled"),
    make_flight(5, "2017-10-02", "Delayed"),
    *[make_flight(6, "2017-10-20", "Delayed")] * 2,
    make_flight(7, None, "Cancelled"),
]
OUTPUT_COLUMNS = ["flight_id", "departure_month", "scheduled_departure", "is_rewritten"]
EXPECTED_CHANGED_ROWS = [
    (3, "2017-06", at("2017-06-01"), True),
    (4, "2017-07", at("2017-06-30 19:00"), False),
    (5, "2017-10", at("2017-10-26"), True),
    *[(6, "2017-11", at("2017-11-13"), True)] * 2,
    (7, "none", None, False),
]


def test_partition_update_is_atomic_and_idempotent_per_change_id(
    spark, inputs, output, caplog
):
    unchanged_df = partition_update(
        spark,
        write_input_tables(inputs, flights=FLIGHTS),
        output,
        delete="false",
        update="false",
    )
    original_rows = collect_sorted(unchanged_df.drop("is_rewritten"))
    with crash_before_commit(f"{output}/flights"):
        partition_update(spark, inputs, output)
    assert collect_sorted(
        open_stored_table(spark, output, "flights").read()
    ) == original_rows and len(original_rows) == len(FLIGHTS)
    with caplog.at_level("INFO", "rowsteward"):
        for _ in range(2):
            assert (
                collect_sorted(partition_update(spark, inputs, output), *OUTPUT_COLUMNS)
                == EXPECTED_CHANGED_ROWS
            )
    assert caplog.text.count("Updated 3 rows, moved 2 and deleted 2") == 2
    second_update_df = partition_update(spark, inputs, output, change_id="once more")
    assert collect_sorted(second_update_df, *OUTPUT_COLUMNS)[2] == (
        5,
        "2017-11",
        at("2017-11-19"),
        True,
    )


def test_modify_does_not_read_or_write_unaffected_partitions(spark, output):
    table = PartitionedTable(spark, output, "part", expr("'a/b=' || (value div 10)"))
    original_partitions = table.replace(
        spark.range(40).withColumnRenamed("id", "value")
    ).partitions
    unaffected_files = {
        path: path.read_bytes()
        for path in Path(output, original_partitions["a/b=0"]).glob("*.parquet")
    }
    corrupt_files(unaffected_files)
    delete_condition = expr("part = 'a/b=1'")
    update_condition = expr("part > 'a/b=0' AND value % 10 = 5")
    result = table.modify(
        "first",
        delete_condition,
        update_condition,
        {"value": expr("if(value = 35, 99, value)")},
    )
    assert result == (2, 1, 10, ["a/b=1", "a/b=3", "a/b=9"])
    assert table.partitions.keys() == {"a/b=0", "a/b=2", "a/b=3", "a/b=9"}
    assert dict(table.partitions.items() & original_partitions.items()).keys() == {
        "a/b=0",
        "a/b=2",
    }
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert collect_sorted(table.read(), "value") == [
        (value,) for value in [*range(10), *range(20, 35), *range(36, 40), 99]
    ]
    assert table.read(version=1).count() == 40
    assert (
        table.modify("second", lit(True), lit(False), {}).deleted == 30
        and table.read().isEmpty()
    )


def test_hilbert_curve_visits_each_point_once_in_unit_steps(spark):
    grid_df = spark.range(32 * 32).selectExpr("id div 32 AS x", "id % 32 AS y")
    points = collect_sorted(
        with_hilbert_index(grid_df, "place", col("x"), col("y"), 5), "place", "x", "y"
    )
    assert [index for index, _, _ in points] == list(range(32 * 32))
    assert all(
        abs(x - next_x) + abs(y - next_y) == 1
        for (_, x, y), (_, next_x, next_y) in pairwise(points)
    )


def test_point_lookup_on_either_key_skips_two_thirds_of_files_despite_skew(
    spark, output
):
    name_expr = "if(id % 3 = 0, 'key 500', 'key ' || pmod(hash(id), 1000)) AS name"
    amount_expr = "if(id % 50 > 0, exp(pmod(xxhash64(id), 5000) / 100), NULL) AS amount"
    skewed_df = write_scratch_table(
        spark.range(100_000).selectExpr("id", name_expr, amount_expr)
    )
    cluster_by_hilbert_curve(skewed_df, ["name", "amount"], 64).write.parquet(output)
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in Path(output).glob("*.parquet")
    ]
    assert (
        len(row_groups) == 64
        and max(group.num_rows for group in row_groups) < 2 * 100_000 / 64
    )
    for column_index, values in (
        (1, ["key 0", "key 333", "key 77"]),
        (2, [1.5, 1e7, 1e20]),
    ):
        column_stats = [group.column(column_index).statistics for group in row_groups]
        assert all(
            0 < sum(stats.min <= value <= stats.max for stats in column_stats) <= 64 / 3
            for value in values
        )
    assert (
        spark.read.parquet(output).exceptAll(skewed_df).isEmpty()
        and sum(group.num_rows for group in row_groups) == 100_000
    )


def test_hilbert_clustering_skips_data_on_second_key_unlike_sorting(
    spark, tune, inputs, output, record_property
):
    tune("spark.sql.parquet.outputTimestampType", "INT96")
    shop_expr = "format_string('shop-%05d', id % 500)"
    time_expr = "timestamp_seconds(1672531200 + pmod(hash(id), 30000000))"
    sales_df = spark.range(50_000).selectExpr(
        "id AS sales_id", f"{shop_expr} AS shop", f"{time_expr} AS sales_time"
    )
    sales_df.write.parquet(f"{inputs}/good_sales.parquet")
    sorted_lookup_df = clustered_lookup(spark, inputs, output)
    assert collect_sorted(curve_lookup(spark, inputs, output)) == collect_sorted(
        sorted_lookup_df
    )
    hilbert_lookup_df = curve_lookup(spark, inputs, output, reuse_copy=True)
    lookup_names = ("first_key", "second_key", "both_keys")
    scan_fractions = [
        count_scanned_rows(hilbert_lookup_df.filter(col("lookup_name") == name))
        / 50_000
        for name in lookup_names
    ]
    record_property("shares", scan_fractions)
    assert max(scan_fractions) < 1 / 3 and scan_fractions[2] < 1 / 12
    assert count_scanned_rows(
        sorted_lookup_df.filter("lookup_name = 'second_key'")
    ) == pytest.approx(50_000, rel=0.05)
