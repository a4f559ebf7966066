"""Views and reports that join flights to airports.

The airports table has no broadcast hint: Spark broadcasts it automatically as long as its file is small enough.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    concat_ws,
    count,
    getbit,
    lit,
    struct,
    when,
)

from rowsteward.functions.times import (
    iso_weekday,
    resolve_time_zone,
    format_local_month,
    seconds_between,
    to_local_timestamp,
)
from rowsteward.jobs.flights.rules import AIRPORT_COLUMNS, HOME_ZONE
from rowsteward.operators.graphs.by_joins import shortest_path_lengths
from rowsteward.sources.catalog import register_view
from rowsteward.sources.inputs import read_tables

_ENDPOINTS = ("departure", "arrival")
_AIRPORT_DETAIL_COLUMNS = [
    f"{endpoint}_{suffix}"
    for endpoint in _ENDPOINTS
    for suffix in ("airport", "airport_name", "city")
]


def flights_enriched(
    spark: SparkSession, input_dir: str, *, view: str = "flights_enriched"
) -> DataFrame:
    """Register a view of flights enriched with airport details, local times and durations."""
    return register_view(
        enrich_flights(*read_tables(spark, input_dir, "flights", "airports")), view
    )


def routes(
    spark: SparkSession, input_dir: str, *, zone: str = HOME_ZONE, view: str = "routes"
) -> DataFrame:
    """Register a view of routes with the ISO weekdays, in ``zone``, on which each route operates."""
    return register_view(
        list_routes(*read_tables(spark, input_dir, "flights", "airports"), zone), view
    )


def route_revenue(
    spark: SparkSession, input_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Sum ticket revenue by month and city pair, allowing for duplicate flight IDs.

    A flight ID is included only if all its rows have the same departure time and airports. Both sides are
    aggregated to one row per ID before the join, so duplicates cannot inflate revenue and hot keys cannot cause skew.
    """
    flights, tickets, airports = read_tables(
        spark, input_dir, "flights", "ticket_flights", "airports"
    )
    schedule = struct("scheduled_departure", *AIRPORT_COLUMNS)
    consistent_flights = (
        flights.groupBy("flight_id")
        .agg(F.min(schedule).alias("lowest"), F.max(schedule).alias("highest"))
        .filter(col("lowest") == col("highest"))
        .select("flight_id", "lowest.*")
        .dropna()
    )
    sales_by_flight = (
        tickets.dropna(subset=["flight_id", "amount"])
        .distinct()
        .groupBy("flight_id")
        .agg(count("*").alias("legs"), F.sum("amount").alias("revenue"))
    )
    return (
        with_airports(consistent_flights.join(sales_by_flight, "flight_id"), airports)
        .groupBy(
            format_local_month("scheduled_departure", zone).alias("departure_month"),
            "departure_city",
            "arrival_city",
        )
        .agg(
            F.sum("legs").alias("legs"),
            count("*").alias("flights_sold"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
    )


def route_connections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the minimum number of legs from each airport to every other reachable airport."""
    flights, airports = read_tables(spark, input_dir, "flights", "airports")
    edges = with_airports(flights.select(*AIRPORT_COLUMNS).distinct(), airports).select(
        *AIRPORT_COLUMNS
    )
    return shortest_path_lengths(edges.toDF("source", "target")).toDF(
        "origin", "destination", "min_legs"
    )


def with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the name, city and time zone of both airports. Rows with an unknown airport are dropped."""
    zone = resolve_time_zone(airports.sparkSession, col("timezone"))
    airport_lookup = airports.select("airport_code", "airport_name", "city", zone)
    for endpoint in _ENDPOINTS:
        endpoint_airports = airport_lookup.toDF(
            f"{endpoint}_airport",
            f"{endpoint}_airport_name",
            f"{endpoint}_city",
            f"{endpoint}_zone",
        )
        flights = flights.join(endpoint_airports, f"{endpoint}_airport")
    return flights


def enrich_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return with_airports(flights, airports).select(
        "flight_id",
        "flight_no",
        *_build_time_columns("scheduled"),
        *_AIRPORT_DETAIL_COLUMNS,
        "status",
        "aircraft_code",
        *_build_time_columns("actual"),
    )


def list_routes(
    flights: DataFrame, airports: DataFrame, zone: str = HOME_ZONE
) -> DataFrame:
    duration = seconds_between("scheduled_departure", "scheduled_arrival").alias(
        "duration_s"
    )
    # Encode weekdays as a bitmask to keep the aggregation buffer fixed-width.
    weekday_bit = call_function(
        "shiftleft", lit(1), iso_weekday("scheduled_departure", zone)
    )
    route_key = ["flight_no", *AIRPORT_COLUMNS, "aircraft_code", duration]
    route_weekdays = flights.groupBy(*route_key).agg(bit_or(weekday_bit).alias("days"))
    days_of_week = concat_ws(
        ",", *(when(getbit("days", lit(day)) == 1, str(day)) for day in range(1, 8))
    )
    return with_airports(route_weekdays, airports).select(
        "flight_no",
        *_AIRPORT_DETAIL_COLUMNS,
        "aircraft_code",
        "duration_s",
        days_of_week.alias("days_of_week"),
    )


def _build_time_columns(prefix: str) -> list[Column]:
    """Return the scheduled or actual timestamps, each followed by its airport's local time, then the duration."""
    columns = []
    for endpoint in _ENDPOINTS:
        timestamp_column = f"{prefix}_{endpoint}"
        columns += [
            col(timestamp_column),
            to_local_timestamp(timestamp_column, col(f"{endpoint}_zone")).alias(
                f"{timestamp_column}_local"
            ),
        ]
    return [
        *columns,
        seconds_between(f"{prefix}_departure", f"{prefix}_arrival").alias(
            f"{prefix}_duration_s"
        ),
    ]
