from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from rowsteward import settings
from rowsteward.plans.checkpoints import get_shared_checkpoint_dir
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.upserts import UpsertRule, latest_by
from rowsteward.sources.workspace import Workspace
from tests.support import collect_sorted

LATEST_BY_SEQ_RULE = UpsertRule(["id"], latest_by("seq", []))


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, output):
    StoredTable(spark, output).replace(spark.range(2), position=1)
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stop")).alias("id")
    )
    with pytest.raises(PySparkException):
        StoredTable(spark, output).append(failing_df, position=2)
    table = StoredTable(spark, output)
    assert (collect_sorted(table.read()), table.notes) == (
        [(0,), (1,)],
        {"position": 1},
    )


def test_concurrent_writer_is_rejected(spark, output):
    first_writer = StoredTable(spark, output)
    second_writer = StoredTable(spark, output)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_upserts_are_compacted_without_rewriting_large_base(spark, output):
    table = StoredTable(spark, output, rule=LATEST_BY_SEQ_RULE, max_parts=3)
    base_files = (
        table.replace(spark.range(50_000, numPartitions=1).withColumn("seq", lit(0)))
        .read()
        .inputFiles()
    )
    for seq in range(1, 7):
        table.upsert(
            spark.range(seq, seq + 2, numPartitions=1).withColumn("seq", lit(seq))
        )
    assert collect_sorted(table.read().filter("seq > 0")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 6),
    ]
    assert table.read().count() == 50_000
    assert (
        set(base_files) < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= 3
    )


def test_read_merges_only_upserted_keys_after_small_upsert_into_large_table(
    spark, tune, monkeypatch, output
):
    tune(settings.SMALL_INPUT_BYTES.key, -1)
    merge_inputs = []
    original_merge = UpsertRule.merged
    monkeypatch.setattr(
        UpsertRule,
        "merged",
        lambda rule, df: merge_inputs.append(df) or original_merge(rule, df),
    )
    table = StoredTable(spark, output, rule=LATEST_BY_SEQ_RULE)
    table.replace(
        spark.range(1000).select(nullif("id", lit(0)).alias("id"), lit(0).alias("seq"))
    )
    table.upsert(
        spark.createDataFrame(
            [(None, 1), (5, 1), (6, -1), (1000, 1)], "id bigint, seq int"
        )
    )
    assert collect_sorted(table.read()) == [
        (key or None, int(key in (0, 5, 1000))) for key in range(1001)
    ]
    assert merge_inputs[-1].count() == 7


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()


def test_output_defaults_to_shared_checkpoint_dir(spark):
    assert Workspace(spark).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
