"""Migrate the unpartitioned flights table to a table partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowsteward.jobs.flights.integrity import broken_foreign_keys
from rowsteward.jobs.flights.partitions import (
    MONTH_COLUMN,
    get_monthly_table,
    with_month,
)
from rowsteward.jobs.flights.rules import (
    FLIGHT_COLUMNS,
    HOME_ZONE,
    REQUIRED_FLIGHT_COLUMNS,
    flight_checks,
)
from rowsteward.jobs.flights.views import enrich_flights, list_routes
from rowsteward.operators.compare import compute_table_checksum
from rowsteward.operators.constraints import (
    broken_rules,
    not_null_rules,
    find_duplicate_keys,
)
from rowsteward.plans.shaping import run_concurrently, union_all
from rowsteward.sources.catalog import CatalogSchema, register_view
from rowsteward.sources.inputs import read_tables
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.workspace import Workspace

_LIVE = "flights"
_NEW = "flights_by_month"
_RETIRED = "flights_unpartitioned"


class MigrationError(Exception):
    """Raised when the copied rows do not match the source."""


def partition_migrate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_month: str = "2017-05",
    last_month: str = "2017-12",
    zone: str = HOME_ZONE,
    schema: str | None = None,
) -> DataFrame:
    """Migrate flights to a table partitioned by month and swap it for the old table in the catalog.

    Rows that match no partition or fail validation go to ``quarantine``. The tables are swapped only after the
    migrated and quarantined rows reconcile with the source. Both flight views are then registered on the new
    table, and key violations are written to the ``repeated_flight_ids`` and ``broken_foreign_keys`` tables.
    Every step is atomic or idempotent, so an interrupted migration can be resumed by rerunning it.
    """
    flights, airports, tickets = read_tables(
        spark, input_dir, "flights", "airports", "ticket_flights"
    )
    workspace = Workspace(spark, output_dir)
    catalog = CatalogSchema(
        spark, schema or workspace.schema_name("bookings"), workspace.folder("_schema")
    )
    unpartitioned = workspace.table(_RETIRED)
    monthly = get_monthly_table(workspace, _NEW)
    if not unpartitioned.exists:
        unpartitioned.replace(flights)
    if not monthly.notes.get("is_verified"):
        catalog.attach(_LIVE, unpartitioned.location, flights.schema)
        quarantine = workspace.table("quarantine")
        copy_by_month(
            catalog.read(_LIVE),
            monthly,
            quarantine,
            month_range(first_month, last_month),
            zone,
        )
        verify_copy(unpartitioned.read(), monthly, quarantine)
    promote_partitioned_table(catalog, unpartitioned, monthly)

    migrated_flights = catalog.read(_LIVE)
    register_view(enrich_flights(migrated_flights, airports), "flights_enriched")
    register_view(list_routes(migrated_flights, airports, zone), "routes")
    run_concurrently(
        spark,
        lambda: workspace.table("repeated_flight_ids").replace(
            find_duplicate_keys(migrated_flights, ["flight_id"])
        ),
        lambda: workspace.table("broken_foreign_keys").replace(
            broken_foreign_keys(migrated_flights, airports, tickets)
        ),
    )
    return migrated_flights.select(MONTH_COLUMN, *FLIGHT_COLUMNS)


def month_range(first: str, last: str) -> list[str]:
    """Return the ``YYYY-MM`` months from ``first`` to ``last``, inclusive."""
    start, end = (
        int(year) * 12 + int(month) - 1
        for year, month in (first.split("-"), last.split("-"))
    )
    if start > end:
        raise ValueError(f"The first month {first} is after the last month {last}")
    return [
        f"{year:04d}-{month + 1:02d}"
        for year, month in (divmod(index, 12) for index in range(start, end + 1))
    ]


def copy_by_month(
    source: DataFrame,
    monthly: StoredTable,
    quarantine: StoredTable,
    months: list[str],
    zone: str,
) -> None:
    rules = {
        **not_null_rules(REQUIRED_FLIGHT_COLUMNS, prefix="null_"),
        **flight_checks(),
        "no_partition": col(MONTH_COLUMN).isin(months),
    }
    flights_with_month = with_month(source, zone)
    checked_flights = flights_with_month.withColumn("broken_rules", broken_rules(rules))
    is_valid = col("broken_rules") == ""
    run_concurrently(
        source.sparkSession,
        lambda: monthly.replace(
            checked_flights.filter(is_valid).select(*flights_with_month.columns),
            months=months,
            zone=zone,
        ),
        lambda: quarantine.replace(checked_flights.filter(~is_valid)),
    )


def verify_copy(
    source: DataFrame, monthly: StoredTable, quarantine: StoredTable
) -> None:
    """Compare checksums of the source and the written rows, using one scan of each and no shuffle."""
    written_rows = union_all([monthly.read(), quarantine.read()]).select(
        *source.columns
    )
    expected, actual = run_concurrently(
        source.sparkSession,
        lambda: compute_table_checksum(source),
        lambda: compute_table_checksum(written_rows),
    )
    if actual != expected:
        raise MigrationError(
            "Moved and quarantined rows do not add up to the source; the old table stays in place"
        )
    monthly.annotate(is_verified=True)


def promote_partitioned_table(
    catalog: CatalogSchema, unpartitioned: StoredTable, monthly: StoredTable
) -> None:
    """Make the partitioned table the live table, resuming from any catalog state left by an earlier attempt."""
    if not catalog.names(_LIVE, monthly.location):
        catalog.attach(
            _NEW, monthly.location, monthly.read().schema, partition_by=[MONTH_COLUMN]
        )
        catalog.add_partitions(_NEW, MONTH_COLUMN, monthly.notes["months"])
        if catalog.names(_LIVE, unpartitioned.location):
            catalog.rename(_LIVE, _RETIRED)
        catalog.rename(_NEW, _LIVE)
    catalog.detach(_RETIRED, unpartitioned.location)
