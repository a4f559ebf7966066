"""Replication lag metrics for a stored replica."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, zeroifnull

from rowsteward.functions.times import seconds_between
from rowsteward.jobs.replication.plain_replica import PlainReplica
from rowsteward.jobs.replication.replay import (
    SALE_KEY,
    SALE_VALUE_COLUMNS,
    get_final_sales,
    get_position_before,
)
from rowsteward.plans.shaping import union_all
from rowsteward.sources.inputs import read_tables
from rowsteward.sources.workspace import Workspace


def replica_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    replayed_before: datetime = datetime(2023, 6, 15, tzinfo=UTC),
    schema: str | None = None,
) -> DataFrame:
    """Store a point-in-time replica of the sales, read it back, and report replication lag per shop.

    The replica is the catalog table ``<schema>.sales``, with its last applied ``position`` as a table property. By
    default the schema is named after the output directory. Subsequent runs merge newly arrived changes and never
    rewind the replica.
    """
    sales, changes = read_tables(spark, input_dir, "good_sales", "sale_changes")
    replica = PlainReplica(Workspace(spark, output_dir), schema)
    position = get_position_before(changes, replayed_before)
    position = max(position, replica.table.notes.get("position", position))
    replica.apply(sales, changes.filter(col("seq") <= position), position=position)
    return compute_lag_by_shop(replica.table.read(), position, sales, changes)


def compute_lag_by_shop(
    replica: DataFrame, position: int, sales: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compare a replica at ``position`` against ``sales`` with all ``changes`` applied.

    Counts missing, extra and stale rows and distinct pending changes per shop. ``lag_s`` is the number of
    seconds between the shop's earliest pending commit and the latest commit in the whole feed.
    """
    replica_values = col("held")
    source_values = col("due")
    joined = replica.select(*SALE_KEY, struct(*SALE_VALUE_COLUMNS).alias("held")).join(
        get_final_sales(sales, changes).select(
            *SALE_KEY, struct(*SALE_VALUE_COLUMNS).alias("due")
        ),
        SALE_KEY,
        "full",
    )
    count_conditions = {
        "replica_rows": replica_values.isNotNull(),
        "source_rows": source_values.isNotNull(),
        "missing_rows": replica_values.isNull(),
        "extra_rows": source_values.isNull(),
        "stale_rows": replica_values != source_values,
    }
    pending = (
        changes.filter(col("seq") > position)
        .select("shop", "seq", "committed_at")
        .distinct()
    )
    metric_inputs = [
        joined.withColumns(count_conditions),
        pending,
        sales.select("shop"),
        changes.select("shop"),
    ]
    lag_seconds = seconds_between(
        "pending_since", changes.agg(F.max("committed_at")).scalar()
    )
    return (
        union_all(metric_inputs)
        .groupBy("shop")
        .agg(
            *(count_if(name).alias(name) for name in count_conditions),
            count("seq").alias("pending_changes"),
            F.min("committed_at").alias("pending_since"),
        )
        .withColumn("lag_s", zeroifnull(lag_seconds))
        .drop("pending_since")
    )
