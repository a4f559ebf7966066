"""Timetables: one row per scheduled run of a route, with its model if known."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_date,
    dayofweek,
    explode,
    get,
    lit,
    when,
)

from rowsteward.jobs.buses.fleet import read_fleet, with_models

# Weekday display labels, from Sunday (0 in a schedule) to Saturday (6).
DAY_NAMES = ["ВС", "ПН", "ВТ", "СР", "ЧТ", "ПТ", "СБ"]


def timetable(
    spark: SparkSession,
    input_dir: str,
    *,
    from_town: str = "Тумарск",
    to_town: str = "Ольвянка"
) -> DataFrame:
    """List the weekdays and models of the routes that start in one town or end in another."""
    matches_origin = col("route").startswith(from_town)
    matches_destination = col("route").endswith(to_town)
    directions = array(when(matches_origin, "from"), when(matches_destination, "to"))
    return (
        read_scheduled_runs(spark, input_dir)
        .filter(matches_origin | matches_destination)
        .withColumn("day_name", get(lit(DAY_NAMES), "day"))
        .select(
            explode(directions).alias("direction"), "route", "day_name", "model_name"
        )
        .dropna(subset=["direction"])
    )


def daily_timetable(
    spark: SparkSession, input_dir: str, *, day: date | None = None
) -> DataFrame:
    """List the routes that run on a date, today by default, with their models."""
    weekday = dayofweek(current_date() if day is None else lit(day)) - 1
    return (
        read_scheduled_runs(spark, input_dir)
        .filter(col("day") == weekday)
        .select("route", "model_name")
    )


def timetable_on_date(
    spark: SparkSession, input_dir: str, *, day: date = date(2023, 4, 16)
) -> DataFrame:
    """Return the daily timetable for a fixed date, a Sunday by default, so the result is reproducible."""
    return daily_timetable(spark, input_dir, day=day)


def read_scheduled_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    return with_models(*read_fleet(spark, input_dir), "left").withColumn(
        "day", explode("run_days")
    )
