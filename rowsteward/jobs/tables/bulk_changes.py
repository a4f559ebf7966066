"""Bulk inserts, updates and deletes.

The update and delete jobs write a new table version, then log the affected row count and record it
in the table's ``notes`` metadata.
"""

import logging
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from rowsteward.functions.times import timestamp_literal, add_micros, micros_between
from rowsteward.jobs.replication.replay import SALE_COLUMNS, SALE_KEY, row_image
from rowsteward.operators import updates
from rowsteward.operators.ordered import assign_row_numbers
from rowsteward.sources.catalog import CatalogSchema
from rowsteward.sources.inputs import read_table, read_tables
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.workspace import Workspace

log = logging.getLogger(__name__)


def create_and_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Create the catalog table ``<schema>.sales`` from the sales snapshot, append CDC inserts and return its rows.

    The table is external, so its data persists across sessions. Appended rows store their change's sequence
    number in ``source_seq``, which makes reruns idempotent. An interrupted initial load is redone on the next run.
    """
    sales, changes = read_tables(spark, input_dir, "good_sales", "sale_changes")
    workspace = Workspace(spark, output_dir)
    catalog = CatalogSchema(
        spark, schema or workspace.schema_name("shops"), workspace.folder("_schema")
    )
    table = workspace.table("sales")
    initial_sales = _without_source(sales)
    is_first_run = not table.exists
    if is_first_run:
        table.replace(initial_sales)
    catalog.attach("sales", table.location, initial_sales.schema)
    inserts = changes.filter(col("op") == "I")
    new_sales = inserts.select(
        col("seq").alias("source_seq"), *SALE_KEY, *row_image("new")
    ).distinct()
    if not is_first_run:
        new_sales = new_sales.join(
            catalog.read("sales").dropna(subset=["source_seq"]),
            "source_seq",
            "left_anti",
        )
    new_sales.write.insertInto(catalog.qualified("sales"))
    return catalog.read("sales").select(*SALE_COLUMNS)


def insert_with_identity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    statement_time: datetime = datetime(2023, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Reinsert refunded sales with new IDs and ``sales_time`` set to ``statement_time``.

    IDs continue from the highest ever issued, even if that sale was deleted. The new high-water mark is committed
    atomically with the rows, and each refund is inserted only once. Returns the reinserted rows.
    """
    sales, changes = read_tables(spark, input_dir, "good_sales", "sale_changes")
    table = Workspace(spark, output_dir).table("sales")
    refunds = changes.filter(col("op") == "D").select(
        col("seq").alias("source_seq"), "shop", *row_image("old")
    )
    refunds = table.missing(refunds.drop("sales_time").distinct(), ["source_seq"])
    if not table.exists:
        table.replace(_without_source(sales))
    max_source_id = (
        sales.select("sales_id")
        .union(changes.select("sales_id"))
        .agg(F.max("sales_id"))
        .first()[0]
    )
    insert_sales(table, refunds, max_source_id, statement_time)
    return table.read().filter(col("source_seq").isNotNull())


def insert_sales(
    table: StoredTable,
    rows: DataFrame,
    max_source_id: int | None = None,
    statement_time: datetime | None = None,
) -> None:
    """Append sales with new IDs in ``source_seq`` order, above the table's high-water mark and ``max_source_id``.

    If ``sales_time`` is not provided, it is set to ``statement_time``, which defaults to the current time.
    """
    max_ids = [
        value
        for value in (max_source_id, table.notes.get("highest_id"))
        if value is not None
    ]
    with_ids, highest_id = assign_row_numbers(
        rows, ["source_seq"], "sales_id", after=max(max_ids, default=0)
    )
    defaults = {"sales_time": timestamp_literal(statement_time or datetime.now(UTC))}
    table.append(
        updates.conform(with_ids, table.read().schema, defaults), highest_id=highest_id
    )


def update_where(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    late_minutes: int = 60,
) -> DataFrame:
    """Shift scheduled times by the departure delay for flights that departed more than ``late_minutes`` late."""
    delay = micros_between("scheduled_departure", "actual_departure")
    rescheduled = updates.update_where(
        read_table(spark, input_dir, "flights"),
        delay > late_minutes * 60_000_000,
        {
            "scheduled_departure": col("actual_departure"),
            "scheduled_arrival": add_micros("scheduled_arrival", delay),
        },
    )
    return _write_update(rescheduled, Workspace(spark, output_dir).table("flights"))


def update_from(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rebate: Decimal = Decimal("100.00"),
) -> DataFrame:
    """Apply a rebate once to each ticket leg of a delayed or cancelled flight, even if the flight is duplicated."""
    tickets, flights = read_tables(spark, input_dir, "ticket_flights", "flights")
    disrupted = flights.filter(col("status").isin("Delayed", "Cancelled"))
    rebated = updates.update_from(
        tickets, disrupted, ["flight_id"], {"amount": col("amount") - lit(rebate)}
    )
    return _write_update(rebated, Workspace(spark, output_dir).table("ticket_flights"))


def delete_where(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = datetime(2023, 1, 15, tzinfo=UTC),
    max_quantity: int = 100,
) -> DataFrame:
    """Delete sales older than ``before`` or exceeding ``max_quantity``. Rows where the predicate is null are kept."""
    should_delete = (col("sales_time") < timestamp_literal(before)) | (
        col("sales_qty") > max_quantity
    )
    sales, observation = _observe_match_count(
        read_table(spark, input_dir, "good_sales").select(*SALE_COLUMNS), should_delete
    )
    table = (
        Workspace(spark, output_dir)
        .table("sales")
        .replace(updates.delete_where(sales, should_delete))
    )
    return _record_affected_rows(table, "deleted", observation)


def _without_source(sales: DataFrame) -> DataFrame:
    return sales.select(lit(None).cast("bigint").alias("source_seq"), *SALE_COLUMNS)


def _observe_match_count(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, count_if(condition).alias("rows")), observation


def _write_update(rows: DataFrame, table: StoredTable) -> DataFrame:
    rows, observation = _observe_match_count(rows, col(updates.UPDATED_COLUMN))
    return _record_affected_rows(table.replace(rows), "updated", observation)


def _record_affected_rows(
    table: StoredTable, operation: str, observation: Observation
) -> DataFrame:
    count = observation.get["rows"]
    log.info("%s: %d rows %s", table.path, count, operation)
    return table.annotate(**{f"{operation}_rows": count}).read()
