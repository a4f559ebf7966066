from collections import Counter
from datetime import date

import pytest

from rowsteward.jobs.adhoc import sql
from rowsteward.jobs.buses.fleet import (
    bus_model_inner,
    bus_model_orphans,
    bus_model_outer,
    bus_model_pairs,
)
from rowsteward.jobs.buses.timetables import daily_timetable, timetable
from tests.support import write_input_tables, collect_sorted

BUSES = [
    (1, "Hub-North", 1, [1, 5]),
    (2, "Hub-East", 1, [2]),
    (3, "Hub-West", 2, [5]),
    (4, "Hub-Lake", 2, [6, 0]),
    (5, "Hub-South", 3, [0]),
    *[(bus_id, "Hub-Nowhere", None, []) for bus_id in (6, 7, 8)],
]


@pytest.fixture
def depot(inputs) -> str:
    return write_input_tables(
        inputs,
        bus=BUSES,
        model_bus=[(model_id, f"model {model_id}") for model_id in range(1, 8)],
    )


def test_each_join_type_returns_expected_row_count(spark, depot):
    assert bus_model_inner(spark, depot).count() == 5
    assert Counter(collect_sorted(bus_model_outer(spark, depot), "join_kind")) == {
        ("left",): 8,
        ("right",): 9,
        ("full",): 12,
    }
    assert Counter(collect_sorted(bus_model_orphans(spark, depot), "side")) == {
        ("bus",): 3,
        ("model",): 4,
    }
    assert bus_model_pairs(spark, depot).count() == 56


def test_implicit_sql_join_matches_inner_join(spark, depot):
    statement = "SELECT b.id, route, id_model, m.id AS no, (SELECT name) FROM bus b, model_bus m WHERE id_model = m.id"
    assert collect_sorted(sql(spark, depot, statement=statement)) == collect_sorted(
        bus_model_inner(spark, depot)
    )


def test_cross_join_handles_multi_megabyte_model_table(spark, depot):
    write_input_tables(
        depot, model_bus=[(model_id, "x" * 1000) for model_id in range(2200)]
    )
    route_count, model_count = (
        spark.read.parquet(f"{depot}/{table}.parquet").count()
        for table in ("bus", "model_bus")
    )
    assert bus_model_pairs(spark, depot).count() == route_count * model_count


def test_timetable_accepts_town_parameters(spark, depot):
    trips = collect_sorted(timetable(spark, depot, from_town="Hub", to_town="Lake"))
    assert len(trips) == 9
    assert trips[7:] == [
        ("to", "Hub-Lake", "ВС", "model 2"),
        ("to", "Hub-Lake", "СБ", "model 2"),
    ]


def test_daily_timetable_accepts_date_and_defaults_to_today(spark, depot):
    assert collect_sorted(
        daily_timetable(spark, depot, day=date(2023, 4, 14)), "route"
    ) == [("Hub-North",), ("Hub-West",)]
    write_input_tables(depot, bus=[(9, "Daily", None, list(range(7)))])
    assert collect_sorted(daily_timetable(spark, depot)).count(("Daily", None)) == 1
