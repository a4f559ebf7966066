"""Estimate or measure a DataFrame's size to choose an execution strategy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rowsteward.settings import SMALL_INPUT_BYTES

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is too small to justify a job to measure it."""
    return estimate_size_bytes(df) <= SMALL_INPUT_BYTES.of(df.sparkSession)


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is both small and within the session's auto-broadcast join threshold."""
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= min(threshold, SMALL_INPUT_BYTES.of(spark))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only filters, projects and unions sources, so rescanning is cheaper than materializing."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        children = node.children()
        if children.nonEmpty() and node.nodeName() not in (
            "Project",
            "Filter",
            "Union",
        ):
            return False
        nodes += map(children.apply, range(children.size()))
    return True


def measure_size_bytes(df: DataFrame) -> int:
    """Return the total uncompressed size of all rows. Triggers a Spark job."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the uncompressed size of each row."""
    size = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += coalesce(octet_length(to_json(field.name)), lit(0))
    return size
