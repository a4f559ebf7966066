"""Partition flights by calendar month of departure."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sequence,
    trunc,
)

from rowsteward.functions.arrays import join_sorted
from rowsteward.functions.times import (
    day_start,
    timestamp_literal,
    to_local_date,
    format_local_month,
    format_date_month,
)
from rowsteward.jobs.flights.rules import HOME_ZONE
from rowsteward.plans.checkpoints import checkpoint
from rowsteward.sources.inputs import read_table, stream_table
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.runner import finish, read_appended, start_append_stream

MONTH_COLUMN = "departure_month"
DEPARTURE_COLUMN = "scheduled_departure"


def partition_plan(
    spark: SparkSession, input_dir: str, *, zone: str = HOME_ZONE, months_ahead: int = 1
) -> DataFrame:
    """Plan the monthly partitions for flights, including empty months and ``months_ahead`` future months."""
    flights = read_table(spark, input_dir, "flights").dropna(subset=[DEPARTURE_COLUMN])
    monthly_stats = checkpoint(
        flights.groupBy(
            trunc(to_local_date(DEPARTURE_COLUMN, zone), "month").alias("first_day")
        ).agg(
            count("*").alias("row_count"),
            F.min(DEPARTURE_COLUMN).alias("first_departure"),
            F.max(DEPARTURE_COLUMN).alias("last_departure"),
            join_sorted(collect_set("aircraft_code")).alias("aircraft_codes"),
        )
    )
    month_starts = sequence(
        F.min("first_day"),
        add_months(F.max("first_day"), months_ahead),
        expr("INTERVAL 1 MONTH"),
    )
    months = monthly_stats.agg(month_starts.alias("span")).select(
        explode("span").alias("first_day")
    )
    return (
        months.join(monthly_stats, "first_day", "left")
        .fillna({"row_count": 0, "aircraft_codes": ""})
        .select(
            format_date_month(col("first_day")).alias(MONTH_COLUMN),
            day_start(col("first_day"), zone).alias("range_from"),
            day_start(add_months("first_day", 1), zone).alias("range_to"),
            *monthly_stats.columns[1:],
        )
    )


def partition_range_read(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: datetime = datetime.fromisoformat("2017-06-15T00:00+05:00"),
    end: datetime = datetime.fromisoformat("2017-08-01T00:00+05:00"),
    zone: str = HOME_ZONE,
) -> DataFrame:
    """Write flights partitioned by month, then read the departures in ``[start, end)``."""
    table = get_monthly_table(Workspace(spark, output_dir), "flights")
    table.replace(with_month(read_table(spark, input_dir, "flights"), zone), zone=zone)
    return read_range(table, start, end)


def partition_ingest_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    zone: str = HOME_ZONE,
) -> DataFrame:
    """Stream flights into monthly partitions, creating partitions on demand.

    Late-arriving rows go to the partition for their departure month. Rows with a null departure go to ``quarantine``.
    """
    workspace = Workspace(spark, output_dir)
    flights = stream_table(spark, input_dir, "flights")
    flights_with_month = with_month(flights.dropna(subset=[DEPARTURE_COLUMN]), zone)
    finish(
        start_append_stream(
            flights_with_month, workspace, "flights", partition_by=[MONTH_COLUMN]
        ),
        start_append_stream(
            flights.filter(col(DEPARTURE_COLUMN).isNull()), workspace, "quarantine"
        ),
    )
    return read_appended(flights_with_month, workspace, "flights")


def with_month(flights: DataFrame, zone: str) -> DataFrame:
    return flights.select(
        format_local_month(DEPARTURE_COLUMN, zone).alias(MONTH_COLUMN), "*"
    )


def departure_month_label(zone: str) -> Column:
    """Return the departure month, or "none" if the departure time is null."""
    return coalesce(format_local_month(DEPARTURE_COLUMN, zone), lit("none"))


def get_monthly_table(workspace: Workspace, name: str) -> StoredTable:
    """Return a table partitioned by departure month.

    Each task writes its rows directly to their partitions, which avoids a shuffle and a single writer per month.
    """
    return workspace.table(
        name,
        partition_by=[MONTH_COLUMN],
        layout=lambda df: df.sortWithinPartitions(MONTH_COLUMN, DEPARTURE_COLUMN),
    )


def read_range(table: StoredTable, start: datetime, end: datetime) -> DataFrame:
    """Read the departures in ``[start, end)``, also filtering on the month column to enable partition pruning."""
    lower_bound = timestamp_literal(start)
    upper_bound = timestamp_literal(end - timedelta(microseconds=1))
    zone = table.notes["zone"]
    partition_filter = col(MONTH_COLUMN).between(
        format_local_month(lower_bound, zone), format_local_month(upper_bound, zone)
    )
    return table.read().filter(
        partition_filter & col(DEPARTURE_COLUMN).between(lower_bound, upper_bound)
    )
