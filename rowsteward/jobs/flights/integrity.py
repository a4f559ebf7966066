"""Constraint violation reports for flights and ticket legs. Valid tables produce empty reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from rowsteward.jobs.flights.rules import (
    AIRPORT_COLUMNS,
    FLIGHT_KEYS,
    REQUIRED_FLIGHT_COLUMNS,
    TICKET_KEYS,
    flight_checks,
    has_known_aircraft,
    ticket_checks,
)
from rowsteward.operators.constraints import (
    Rules,
    not_null_rules,
    find_orphans,
    find_duplicate_keys,
    find_violations,
)
from rowsteward.operators.joins import flag_matches
from rowsteward.plans.shaping import union_all
from rowsteward.sources.inputs import read_tables


def check_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find nulls in the required columns of flights and ticket legs."""
    flights, tickets = read_tables(spark, input_dir, "flights", "ticket_flights")
    return _build_violation_report(
        find_violations(
            flights, not_null_rules(REQUIRED_FLIGHT_COLUMNS), "column_name"
        ),
        find_violations(tickets, not_null_rules(tickets.columns), "column_name"),
        "column_name",
    )


def check_predicate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find flights and ticket legs that violate a range, cross-column or allowed-values constraint."""
    flights, tickets = read_tables(spark, input_dir, "flights", "ticket_flights")
    return _build_violation_report(
        find_violations(flights, flight_checks(), "rule_name"),
        find_violations(tickets, ticket_checks(), "rule_name"),
        "rule_name",
    )


def check_unique(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate single-column and composite keys in flights and ticket legs."""
    flights, tickets = read_tables(spark, input_dir, "flights", "ticket_flights")
    duplicates = union_all(
        find_duplicate_keys(df, key_columns).withColumn("rule_name", lit(name))
        for df, unique_keys in ((flights, FLIGHT_KEYS), (tickets, TICKET_KEYS))
        for name, key_columns in unique_keys.items()
    )
    return duplicates.select(
        "rule_name",
        "flight_id",
        "flight_no",
        "scheduled_departure",
        "ticket_no",
        "row_count",
    )


def check_foreign_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find flights and ticket legs that reference a nonexistent airport, aircraft or flight."""
    return broken_foreign_keys(
        *read_tables(spark, input_dir, "flights", "airports", "ticket_flights")
    )


def broken_foreign_keys(
    flights: DataFrame, airports: DataFrame, tickets: DataFrame
) -> DataFrame:
    flagged_flights, rules = with_foreign_key_rules(flights, airports, like=flights)
    missing_value = coalesce(
        *(when(col("column_name") == name, col(name)) for name in rules)
    )
    orphan_tickets = find_orphans(tickets, flights, ["flight_id"]).withColumns(
        {
            "column_name": lit("flight_id"),
            "missing_value": col("flight_id").cast("string"),
        }
    )
    flight_violations = find_violations(
        flagged_flights, rules, "column_name"
    ).withColumn("missing_value", missing_value)
    return _build_violation_report(
        flight_violations, orphan_tickets, "column_name", "missing_value"
    )


def with_foreign_key_rules(
    flights: DataFrame, airports: DataFrame, like: DataFrame
) -> tuple[DataFrame, Rules]:
    """Return flights with airport match flags added, and one validation rule per foreign key column."""
    rules = {"aircraft_code": has_known_aircraft()}
    for name in AIRPORT_COLUMNS:
        airport_codes = airports.select(col("airport_code").alias(name))
        flights = flag_matches(flights, airport_codes, [name], f"knows_{name}", like)
        rules[name] = col(f"knows_{name}") | col(name).isNull()
    return flights, rules


def _build_violation_report(
    flight_violations: DataFrame, ticket_violations: DataFrame, *detail_columns: str
) -> DataFrame:
    tables = {"flights": flight_violations, "ticket_flights": ticket_violations}
    violations = union_all(
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    return violations.select("table_name", "flight_id", "ticket_no", *detail_columns)
