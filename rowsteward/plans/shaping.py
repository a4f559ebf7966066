"""Helpers that tune a query plan without changing its result."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from rowsteward.settings import shuffle_partitions


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is not inlined into downstream filters.

    Predicate pushdown duplicates the projected expression, which doubles the cost of a regular expression and blows
    up the plan for a chain of dependent columns. A filter on a generator's output cannot be pushed below it.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def target_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps the cluster busy, regardless of input size."""
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce input splits, so that the number of per-task sketches to merge does not grow with the table."""
    return df.coalesce(target_parallelism(df.sparkSession))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that a short one does not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
