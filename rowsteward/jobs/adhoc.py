"""Ad-hoc queries: run SQL over the input tables or inspect a stored table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowsteward.functions.lexemes import extract_lexemes
from rowsteward.jobs.flights.views import flights_enriched, routes
from rowsteward.jobs.locks.blocking import lock_labels
from rowsteward.sources.catalog import register_view
from rowsteward.sources.files import Folder
from rowsteward.sources.inputs import read_table
from rowsteward.sources.schemas import SCHEMAS
from rowsteward.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

# SQL compatibility functions for cases where Spark differs from a relational database.
_SQL_FUNCTIONS = (
    """generate_series(first BIGINT, last BIGINT) RETURNS TABLE (value BIGINT)
       RETURN SELECT explode(sequence(start, start + least(99999, stop - start)))
       FROM (SELECT last AS stop, explode(CASE WHEN first <= last THEN sequence(first, last, 100000) END) AS start)""",
    "day_of_week(day DATE) RETURNS INT RETURN dayofweek(day) - 1",
    "iso_day_of_week(day DATE) RETURNS INT RETURN weekday(day) + 1",
    "nearest_integer(number DOUBLE) RETURNS INT RETURN CAST(rint(number) AS INT)",
    "array_item(items ARRAY<STRING>, place INT) RETURNS STRING RETURN get(items, place - 1)",
    """local_time(zone STRING, moment TIMESTAMP) RETURNS TIMESTAMP_NTZ
       RETURN timestampadd(MICROSECOND, unix_micros(from_utc_timestamp(moment, zone)), TIMESTAMP_NTZ '1970-01-01')""",
)


def sql(
    spark: SparkSession, input_dir: str, *, statement: str = "SHOW VIEWS"
) -> DataFrame:
    """Run a Spark SQL statement against the input tables and their derived views."""
    register_views(spark, input_dir)
    for definition in _SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    return spark.sql(statement)


def stored_table(
    spark: SparkSession, input_dir: str, *, version: int | None = None
) -> DataFrame:
    """Read a table written by a job, such as a replica or quarantine table, and log its metadata.

    ``input_dir`` is the table's own directory. Replicas and other upserted tables return their current rows.
    """
    table = StoredTable(spark, input_dir)
    log.info("The latest version is %d, with the notes %s", table.version, table.notes)
    return table.read(version)


def register_views(spark: SparkSession, input_dir: str) -> None:
    """Register a view for each input table, plus the derived views whose source tables are available."""
    folder = Folder(spark, input_dir)
    table_names = [name for name in SCHEMAS if folder.has(f"{name}.parquet")]
    tables = {
        name: register_view(read_table(spark, input_dir, name), name)
        for name in table_names
    }
    if {"flights", "airports"} <= tables.keys():
        flights_enriched(spark, input_dir)
        routes(spark, input_dir)
    if "session_locks" in tables:
        lock_labels(spark, input_dir)
    if "documents" in tables:
        register_view(
            tables["documents"].withColumn("lexemes", extract_lexemes(col("text"))),
            "searchable_documents",
        )
