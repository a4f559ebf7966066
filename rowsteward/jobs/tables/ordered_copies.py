"""Sorted table copies that enable Parquet data skipping, in place of a database index.

Each file and row group of a sorted copy covers a narrow range of its leading key, so a filter on that key
prunes the rest using their min/max statistics.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    lit,
    timestamp_micros,
    unix_micros,
)

from rowsteward.functions.times import timestamp_literal
from rowsteward.jobs.replication.replay import SALE_COLUMNS
from rowsteward.operators.curves import cluster_by_hilbert_curve
from rowsteward.operators.ordered import assign_row_numbers
from rowsteward.plans.shaping import union_all
from rowsteward.plans.sizes import estimate_size_bytes
from rowsteward.sources.inputs import read_table, source_row_id
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.workspace import Workspace

# Spark pads the partition number in a file name to five digits, so more files would not sort by name.
_MAX_ORDERED_FILES = 100_000

_TARGET_FILE_BYTES = 128 << 20


def clustered_lookup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shop: str = "shop-00001",
    start: datetime = datetime(2023, 2, 1, tzinfo=UTC),
    end: datetime = datetime(2023, 2, 8, tzinfo=UTC),
) -> DataFrame:
    """Write the sales clustered by shop and time, then query that copy by shop, by time range, and by both."""
    sales = cluster_by_keys(
        read_table(spark, input_dir, "good_sales"), ["shop", "sales_time"]
    )
    clustered_df = (
        Workspace(spark, output_dir)
        .table("sales_by_shop_and_time")
        .replace(sales)
        .read()
    )
    return _run_lookups(
        clustered_df,
        shop,
        (col("sales_time") >= timestamp_literal(start))
        & (col("sales_time") < timestamp_literal(end)),
    )


def curve_lookup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shop: str = "shop-00001",
    start: datetime = datetime(2023, 2, 1, tzinfo=UTC),
    end: datetime = datetime(2023, 2, 8, tzinfo=UTC),
    fewest_files: int = 64,
    reuse_copy: bool = False,
) -> DataFrame:
    """Cluster the sales along a Hilbert curve of shop and time, so that a lookup on either key skips most files.

    Runs the same lookups as ``clustered_lookup``, whose sorted copy cannot skip files for a time range alone. With
    ``reuse_copy``, the existing copy in the output directory is read without being rewritten.
    """
    clustered_table = Workspace(spark, output_dir).table("sales_along_curve")
    if not reuse_copy:
        sales = read_table(spark, input_dir, "good_sales")
        num_files = max(fewest_files, estimate_size_bytes(sales) // _TARGET_FILE_BYTES)
        # Spark's default timestamp encoding has no statistics for data skipping, so store epoch microseconds.
        micros = unix_micros("sales_time").alias("sales_micros")
        clustered_table.replace(
            cluster_by_hilbert_curve(sales, ["shop", "sales_time"], num_files)
            .select("*", micros)
            .drop("sales_time")
        )
    micros = col("sales_micros")
    start_micros = unix_micros(timestamp_literal(start))
    end_micros = unix_micros(timestamp_literal(end))
    clustered_df = clustered_table.read().withColumn(
        "sales_time", timestamp_micros(micros)
    )
    return _run_lookups(
        clustered_df, shop, (micros >= start_micros) & (micros < end_micros)
    )


def _run_lookups(sales: DataFrame, shop: str, time_filter: Column) -> DataFrame:
    shop_filter = col("shop") == shop
    lookups = {
        "first_key": shop_filter,
        "second_key": time_filter,
        "both_keys": shop_filter & time_filter,
    }
    return union_all(
        sales.filter(predicate).select(lit(name).alias("lookup_name"), *SALE_COLUMNS)
        for name, predicate in lookups.items()
    )


def filtered_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    extract_below: Decimal = Decimal("10000.00"),
    low_below: Decimal = Decimal("5000.00"),
    high_above: Decimal = Decimal("50000.00"),
) -> DataFrame:
    """Write a sorted extract of low-fare ticket legs, and use it only for the lookups that it fully covers."""
    tickets = read_table(spark, input_dir, "ticket_flights")
    extract = Workspace(spark, output_dir).table("cheap_ticket_flights")
    write_extract(extract, tickets, "amount", extract_below)
    lookups = {
        "low": range_lookup(extract, tickets, below=low_below),
        "high": range_lookup(extract, tickets, above=high_above),
    }
    return union_all(
        df.select(lit(name).alias("lookup_name"), "*") for name, df in lookups.items()
    )


def sorted_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all ticket legs with row numbers, sorted by fare class and then by descending amount.

    File names follow the same order. Nulls sort as the largest value.
    """
    tickets = read_table(spark, input_dir, "ticket_flights")
    sort_order = [
        asc_nulls_last("fare_conditions"),
        desc_nulls_first("amount"),
        asc_nulls_last("ticket_no"),
        asc_nulls_last("flight_id"),
        "_origin",
    ]
    with_row_id = tickets.withColumn("_origin", source_row_id())
    numbered, _ = assign_row_numbers(
        with_row_id, sort_order, "row_no", most_partitions=_MAX_ORDERED_FILES
    )
    export = Workspace(spark, output_dir).table("ticket_flights_sorted")
    return export.replace(numbered.select("row_no", *tickets.columns)).read()


def cluster_by_keys(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort a Parquet scan by ``keys``. Row ids break ties, so one key can span many files."""
    partition_cols = [*keys, "_origin"]
    partitioned = scan.withColumn("_origin", source_row_id()).repartitionByRange(
        *partition_cols
    )
    return partitioned.sortWithinPartitions(*keys).drop("_origin")


def write_extract(
    extract: StoredTable, source_df: DataFrame, column: str, below: Decimal
) -> None:
    """Write the rows whose ``column`` is less than ``below``, and record that bound in the table metadata."""
    extract.replace(
        cluster_by_keys(source_df.filter(col(column) < lit(below)), [column]),
        column=column,
        below=str(below),
    )


def range_lookup(
    extract: StoredTable,
    source_df: DataFrame,
    above: Decimal | None = None,
    below: Decimal | None = None,
) -> DataFrame:
    """Return the rows strictly between two optional bounds, reading from the extract if it covers the range."""
    filter_col = col(extract.notes["column"])
    is_covered = below is not None and below <= Decimal(extract.notes["below"])
    df = extract.read() if is_covered else source_df
    if above is not None:
        df = df.filter(filter_col > lit(above))
    if below is not None:
        df = df.filter(filter_col < lit(below))
    return df.select(
        lit("extract" if is_covered else "table").alias("served_from"), "*"
    )
