"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    str_to_map,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    try_element_at,
    unix_date,
    unix_micros,
    weekday,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# IANA names missing from Java's available zone IDs, mapped to equivalent supported zones.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_dt - _EPOCH) // timedelta(microseconds=1)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Direct subtraction would compare wall-clock times in the session time zone."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds, truncated toward zero."""
    return call_function("div", micros_between(start, end), lit(1_000_000))


def add_micros(timestamp: Column | str, micros: Column) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def to_local_timestamp(timestamp: Column | str, zone: Column) -> Column:
    """Convert a timestamp to local time in ``zone``, returned as ``TIMESTAMP_NTZ``."""
    local_micros = unix_micros(from_utc_timestamp(timestamp, zone))
    return timestamp_add(
        "MICROSECOND", local_micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def to_local_date(timestamp: Column | str, zone: str) -> Column:
    return to_local_timestamp(timestamp, lit(zone)).cast("date")


def day_start(date: Column, zone: str) -> Column:
    """Return the start-of-day timestamp for ``date`` in ``zone``."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(date).cast("bigint") * 86_400), zone
    )


def format_date_month(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def format_local_month(timestamp: Column | str, zone: str) -> Column:
    """Format a timestamp as ``YYYY-MM`` in ``zone``."""
    return format_date_month(to_local_date(timestamp, zone))


def iso_weekday(timestamp: Column | str, zone: str) -> Column:
    """Return the ISO day of the week in ``zone`` (Monday = 1, Sunday = 7)."""
    return weekday(to_local_date(timestamp, zone)) + 1


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(3_600_000_000)))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, truncating fractional seconds."""
    return substring_index(
        to_local_timestamp(timestamp, lit("UTC")).cast("string"), ".", 1
    )


def resolve_time_zone(spark: SparkSession, name: Column) -> Column:
    """Return a Spark-compatible zone ID if ``name`` exactly matches an IANA zone name, otherwise null."""
    available_zones = spark._jvm.String.join(
        ",", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zones = {
        zone: zone for zone in available_zones if not zone.startswith("SystemV/")
    } | _ZONE_ALIASES
    zone_map = str_to_map(
        lit(
            ",".join(
                f"{iana_name}:{zone_id}" for iana_name, zone_id in sorted(zones.items())
            )
        )
    )
    return try_element_at(zone_map, name)
