"""Tests for subscriptions that replicate into regular catalog tables."""

import pytest

from rowsteward.jobs.replication.equivalent_sql import (
    FINAL_SALES_SQL,
    REPLICA_OVERVIEW_SQL,
)
from rowsteward.jobs.replication.plain_replica import LatestRowsTable
from rowsteward.jobs.replication.replay import SALE_COLUMNS
from rowsteward.jobs.replication.subscriptions import (
    replicate_fan_in,
    subscribe_from_now,
    subscribe_with_copy,
)
from rowsteward.sources.bucketed import BucketedTable
from rowsteward.sources.workspace import Workspace
from tests.odd_tables import make_edge_case_tables
from tests.statements import STATEMENTS
from tests.support import (
    assert_matches_sql,
    crash_before_commit,
    write_input_tables,
    split_into_batches,
    collect_sorted,
    measure_shuffle_bytes,
)
from tests.test_replication import make_change_event


@pytest.mark.parametrize("job", [subscribe_from_now, subscribe_with_copy])
def test_schema_option_registers_replica_without_changing_rows(
    spark, odd_dir, output, job
):
    result = job(spark, odd_dir, output, schema=job.__name__).toArrow()
    assert_matches_sql(result, STATEMENTS[job.__name__], odd_dir)
    assert collect_sorted(
        spark.newSession().table(f"{job.__name__}.sales")
    ) == collect_sorted(result, *SALE_COLUMNS)
    with pytest.raises(ValueError, match="started with a schema"):
        job(spark, odd_dir, output)


def test_fan_in_replicates_out_of_order_feeds_to_catalog_tables(spark, inputs, output):
    tables = make_edge_case_tables(seed=2)
    feeds = {
        name: tables[name]
        for name in ("goods_history", "sale_changes", "account_journal")
    }
    write_input_tables(inputs, good_sales=[])
    for batch in reversed(split_into_batches(feeds, 2)):
        overview_df = replicate_fan_in(
            spark, write_input_tables(inputs, **batch), output, schema="hub"
        )
        assert_matches_sql(overview_df, REPLICA_OVERVIEW_SQL, inputs)
    latest_goods_sql = (
        "FROM goods_history QUALIFY seq = max(seq) OVER (PARTITION BY goods_id)"
    )
    assert_matches_sql(spark.newSession().table("hub.goods"), latest_goods_sql, inputs)
    assert_matches_sql(
        spark.newSession().table("hub.journal"),
        "SELECT DISTINCT * FROM account_journal",
        inputs,
    )


def test_next_run_completes_crashed_batch(spark, inputs, output):
    write_input_tables(
        inputs,
        good_sales=[(1, "a"), (2, "a")],
        sale_changes=[make_change_event(1, "I", 3, 3)],
    )
    rows_before_crash = collect_sorted(
        subscribe_with_copy(spark, inputs, output, schema="resumed"), *SALE_COLUMNS
    )
    write_input_tables(
        inputs,
        sale_changes=[make_change_event(2, "D", 1), make_change_event(3, "U", 2, 9)],
    )
    with crash_before_commit(f"{output}/sales"):
        subscribe_with_copy(spark, inputs, output, schema="resumed")
    assert (
        collect_sorted(spark.newSession().table("resumed.sales")) == rows_before_crash
    )
    subscribe_with_copy(spark, inputs, output, schema="resumed")
    assert_matches_sql(
        spark.newSession().table("resumed.sales"), FINAL_SALES_SQL, inputs
    )


def test_upsert_shuffles_batch_but_not_target_table(spark, monkeypatch, output):
    initial_df = spark.range(20_000).selectExpr(
        "id", "5L AS seq", "xxhash64(id) AS value"
    )
    table = LatestRowsTable(
        Workspace(spark, output), "versions", "latest", ["id"], "seq"
    )
    table.create(initial_df.schema)
    table.upsert(initial_df)
    shuffle_bytes = []
    original_replace = BucketedTable.replace

    def spy_replace(target, merged_df, **options):
        shuffle_bytes.append(measure_shuffle_bytes(merged_df))
        original_replace(target, merged_df, **options)

    monkeypatch.setattr(BucketedTable, "replace", spy_replace)
    table.upsert(spark.range(2).selectExpr("id", "9 * id AS seq", "0L AS value"))
    assert collect_sorted(table.read().filter("value = 0")) == [(1, 9, 0)]
    assert table.read().count() == 20_000 and shuffle_bytes[0] < 2000
