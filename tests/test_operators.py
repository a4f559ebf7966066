"""Skew-safe operators match native Spark results without sending a hot key to a single task."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    last,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rowsteward import settings
from rowsteward.operators.joins import as_of_join, lookup_join
from rowsteward.operators.ordered import (
    LastNonNull,
    RunningSum,
    assign_row_numbers,
    with_running_aggregates,
)
from rowsteward.operators.updates import conform
from tests.support import get_physical_plan, collect_sorted

ROWS = 30_000


@pytest.fixture
def skewed(spark, tune) -> DataFrame:
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    tune("spark.sql.shuffle.partitions", 16)
    tune("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
        "id * id AS position",
        "CASE WHEN id % 1009 = 0 THEN id END AS rare",
    )


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest final-stage partition, collecting all columns to prevent pruning."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_running_aggregates_over_sliced_groups_match_single_window(skewed, as_if_huge):
    aggregates = {
        "latest": LastNonNull(col("rare")),
        "total": RunningSum(col("rare")),
        "before": RunningSum(lit(1)),
    }
    actual_df = with_running_aggregates(skewed, ["key"], ["position"], aggregates)
    window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        last("rare", True).over(window),
        zeroifnull(F.sum("rare").over(window)),
        count("*").over(window),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert max_partition_rows(actual_df) < ROWS / 5 < max_partition_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_is_salted(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(0, 600, 2).selectExpr("id % 500 AS key", "id AS value")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )
    assert (
        "Broadcast" not in get_physical_plan(joined_df)
        and max_partition_rows(joined_df) < ROWS / 5
    )


def test_lookup_is_broadcast_only_when_measured_size_fits(
    spark, tune, skewed, as_if_huge
):
    tune(settings.BROADCAST_BYTES.key, 100_000)
    small_df, large_df = (
        spark.range(100).selectExpr("id AS key", f"repeat('x', {size}) AS text")
        for size in (10, 10_000)
    )
    assert "hashpartitioning" not in get_physical_plan(
        lookup_join(skewed, small_df, ["key"])
    )
    assert "Broadcast" not in get_physical_plan(lookup_join(skewed, large_df, ["key"]))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_as_of_join_matches_effective_version(spark, tune, as_if_huge, broadcast_bytes):
    tune(settings.BROADCAST_BYTES.key, broadcast_bytes)
    versions = [
        (0, position, None if position == 70 else -position)
        for position in range(14, 400, 7)
    ]
    versions += [(1, 100, 1), (1, 100, 1), (None, 0, 5)]
    rows = [(key, position) for key in (None, 0, 1, 2) for position in range(0, 450, 2)]

    def get_value_as_of(key, position):
        matches = [
            value
            for version_key, valid_from, value in versions
            if key is not None and version_key == key and valid_from <= position
        ]
        return matches[-1] if matches else None

    joined_df = as_of_join(
        spark.createDataFrame(rows * 2, "key int, position int"),
        spark.createDataFrame(versions, "key int, position int, value int"),
        ["key"],
        "position",
    )
    assert collect_sorted(joined_df) == [(*row, get_value_as_of(*row)) for row in rows]
    assert ("Window" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)


def test_as_of_join_prefilters_large_history_for_small_batch(spark, tune):
    tune(settings.SMALL_INPUT_BYTES.key, 1000)
    versions_df = spark.range(10_000).selectExpr(
        "id div 10 AS key", "id AS position", "-id AS value"
    )
    joined_df = as_of_join(
        spark.range(3).selectExpr("id AS key", "15L AS position"),
        versions_df,
        ["key"],
        "position",
    )
    assert collect_sorted(joined_df) == [(0, 15, -9), (1, 15, -15), (2, 15, None)]
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered_df, last_number = assign_row_numbers(
        skewed, [desc("position")], "number", after=1 << 40
    )
    assert last_number == (1 << 40) + ROWS
    assert collect_sorted(numbered_df, "position", "number") == [
        (index * index, last_number - index) for index in range(ROWS)
    ]
    assert max_partition_rows(numbered_df) < ROWS / 5


def test_lookup_join_respects_disabled_auto_broadcast(spark, tune, skewed, as_if_huge):
    tune(settings.BROADCAST_BYTES.key, 1 << 20)
    tune("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = lookup_join(skewed, spark.range(500).toDF("key"), ["key"])
    assert (
        "Broadcast" not in get_physical_plan(joined_df)
        and max_partition_rows(joined_df) < ROWS / 5
    )


def test_defaults_apply_only_to_missing_columns(spark):
    schema = StructType.fromDDL("id bigint, given int, defaulted int, other string")
    df = spark.sql("SELECT CAST(NULL AS INT) AS given, 1 AS id")
    assert collect_sorted(
        conform(df, schema, {"given": lit(5), "defaulted": lit(6)})
    ) == [(1, None, 6, None)]
    with pytest.raises(ValueError, match="no column typo"):
        conform(df.withColumn("typo", lit(1)), schema)


@pytest.mark.parametrize("small_input_bytes", [1 << 40, -1])
def test_running_aggregates_deduplicate_with_and_without_slicing(
    skewed, tune, small_input_bytes
):
    tune(settings.SMALL_INPUT_BYTES.key, small_input_bytes)
    tune(settings.MIN_SLICE_ROWS.key, 500)
    unique_df = skewed.select("key", "position")
    duplicated_df = unique_df.union(unique_df.filter("position % 5 = 0"))
    actual_df = with_running_aggregates(
        duplicated_df,
        ["key"],
        ["position"],
        {"before": RunningSum(lit(1))},
        drop_copies=True,
    )
    expected_df = unique_df.withColumn(
        "before", row_number().over(Window.partitionBy("key").orderBy("position")) - 1
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
