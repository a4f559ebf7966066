"""Validation rules for flights and ticket legs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# The airline's UTC offset, used to derive months and weekdays.
HOME_ZONE = "+05:00"

# Allowed values for status, aircraft_code and fare_conditions.
STATUSES = ("On Time", "Delayed", "Departed", "Arrived", "Scheduled", "Cancelled")
AIRCRAFT_CODES = ("K10", "K12", "L40", "M7X", "R20", "T55", "V3A", "Z90")
FARE_CLASSES = ("Economy", "Comfort", "Business")

AIRPORT_COLUMNS = ["departure_airport", "arrival_airport"]
REQUIRED_FLIGHT_COLUMNS = [
    "flight_id",
    "flight_no",
    "scheduled_departure",
    "scheduled_arrival",
    *AIRPORT_COLUMNS,
    "status",
    "aircraft_code",
]
FLIGHT_COLUMNS = [*REQUIRED_FLIGHT_COLUMNS, "actual_departure", "actual_arrival"]

FLIGHT_KEYS = {
    "flight_id": ["flight_id"],
    "flight_departure": ["flight_no", "scheduled_departure"],
}
TICKET_KEYS = {"ticket_leg": ["ticket_no", "flight_id"]}


def flight_checks() -> dict[str, Column]:
    actual_departure = col("actual_departure")
    actual_arrival = col("actual_arrival")
    return {
        "schedule_order": col("scheduled_arrival") > col("scheduled_departure"),
        "actual_order": actual_arrival.isNull()
        | (actual_arrival > actual_departure).eqNullSafe(True),
        "status": col("status").isin(*STATUSES),
    }


def ticket_checks() -> dict[str, Column]:
    return {
        "amount": col("amount") >= 0,
        "fare_conditions": col("fare_conditions").isin(*FARE_CLASSES),
    }


def has_known_aircraft() -> Column:
    return col("aircraft_code").isin(*AIRCRAFT_CODES)
