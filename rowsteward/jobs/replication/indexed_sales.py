"""A sales replica with secondary indexes on product and time."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, unix_seconds

from rowsteward.functions.times import timestamp_literal, truncate_to_utc_hour
from rowsteward.jobs.replication.replay import SALE_COLUMNS
from rowsteward.jobs.replication.replica import SalesReplica
from rowsteward.plans.shaping import union_all
from rowsteward.sources.inputs import read_tables, stream_table
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.live_index import IndexedTable, sorted_by
from rowsteward.streaming.runner import finish, start_foreach_batch


def indexed_sales_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    product: int = 2,
    start: datetime = datetime(2023, 2, 25, tzinfo=UTC),
    end: datetime = datetime(2023, 3, 5, tzinfo=UTC),
) -> DataFrame:
    """Maintain two indexes on the sales replica as changes stream in, then query by either or both.

    The ``by_product`` and ``by_hour`` indexes store only bitmaps of the keys in ``sales``. Once the feed is consumed,
    they are used to look up sales by ``product``, by the time range [``start``, ``end``), and by both.
    """
    workspace = Workspace(spark, output_dir)
    replica = SalesReplica(workspace, layout=sorted_by("sales_id", "shop"))
    if not replica.table.exists:
        sales, changes = read_tables(spark, input_dir, "good_sales", "sale_changes")
        replica.start_from_copy(sales, changes.limit(0))
    indexed = with_indexes(workspace, replica.table)
    indexed.refresh()

    def apply_batch(changes: DataFrame, _: int) -> None:
        replica.merge(changes)
        indexed.refresh()

    finish(
        start_foreach_batch(
            stream_table(spark, input_dir, "sale_changes"),
            workspace.progress("sales"),
            apply_batch,
        )
    )
    return look_up_sales(indexed, product, start, end)


def with_indexes(workspace: Workspace, sales: StoredTable) -> IndexedTable:
    index_terms = {
        "by_product": array("good_id"),
        "by_hour": array(_hour_bucket(col("sales_time"))),
    }
    return IndexedTable(workspace, sales, "sales_id", index_terms, scope=["shop"])


def look_up_sales(
    indexed: IndexedTable, product: int, start: datetime, end: datetime
) -> DataFrame:
    """Run all three lookups in one fetch. Rows are rechecked because the time index has hourly granularity."""
    min_ts = timestamp_literal(start)
    max_ts = timestamp_literal(end - timedelta(microseconds=1))
    product_bitmap = indexed.words("by_product", col("term") == product)
    time_bitmap = indexed.words(
        "by_hour", col("term").between(_hour_bucket(min_ts), _hour_bucket(max_ts))
    )
    lookups = {
        "product": product_bitmap,
        "time": time_bitmap,
        "both": indexed.both(product_bitmap, time_bitmap),
    }
    candidates = indexed.fetch(
        union_all(
            bitmap.withColumn("lookup_name", lit(name))
            for name, bitmap in lookups.items()
        )
    )
    matches_product = (col("lookup_name") == "time") | (col("good_id") == product)
    matches_time = (col("lookup_name") == "product") | col("sales_time").between(
        min_ts, max_ts
    )
    return candidates.filter(matches_product & matches_time).select(
        "lookup_name", *SALE_COLUMNS
    )


def _hour_bucket(timestamp: Column) -> Column:
    return unix_seconds(truncate_to_utc_hour(timestamp))
