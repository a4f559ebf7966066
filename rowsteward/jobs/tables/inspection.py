"""Table inspection jobs: row previews and column statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from rowsteward.jobs.replication.replay import SALE_COLUMNS
from rowsteward.operators import statistics
from rowsteward.sources.inputs import read_table


def table_preview(spark: SparkSession, input_dir: str, *, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` sales records, in no guaranteed order."""
    return read_table(spark, input_dir, "good_sales").select(*SALE_COLUMNS).limit(rows)


def top_k(spark: SparkSession, input_dir: str, *, rows: int = 10) -> DataFrame:
    """Return the first bus routes in lexicographic order. Each task keeps its local top k, avoiding a full sort."""
    sort_order = [asc_nulls_last("route"), asc("id")]
    top_routes = (
        read_table(spark, input_dir, "bus")
        .select("id", "route")
        .orderBy(*sort_order)
        .limit(rows)
    )
    sorted_routes = sort_array(collect_list(struct(isnull("route"), "route", "id")))
    ranked = top_routes.agg(sorted_routes.alias("buses")).select(
        posexplode("buses").alias("index", "bus")
    )
    return ranked.select((col("index") + 1).alias("row_no"), "bus.id", "bus.route")


def table_profile(
    spark: SparkSession, input_dir: str, *, table: str = "flights"
) -> DataFrame:
    """Compute exact statistics for every column of a table: row, null and distinct counts, min and max."""
    return statistics.compute_exact_profile(read_table(spark, input_dir, table))


def distinct_estimates(
    spark: SparkSession, input_dir: str, *, table: str = "sale_changes"
) -> DataFrame:
    """Estimate the distinct count of every column, with about 1% error, without shuffling the table."""
    return statistics.distinct_estimates(read_table(spark, input_dir, table))


def histogram_bounds(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "ticket_flights",
    column: str = "amount",
    ranges: int = 100,
) -> DataFrame:
    """Estimate the bucket boundaries of a column's equi-depth histogram."""
    bounds = statistics.compute_equi_depth_bounds(
        read_table(spark, input_dir, table), column, ranges
    )
    return bounds.withColumnRenamed("bound", f"bound_{column}")


def common_values(
    spark: SparkSession, input_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Estimate which products account for at least ``share`` of the sales changes, and how often each occurs."""
    products = read_table(spark, input_dir, "sale_changes").select(
        col("new_good_id").alias("good_id")
    )
    return statistics.find_frequent_values(products, "good_id", share)
