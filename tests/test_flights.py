import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from rowsteward.jobs.flights import migration
from rowsteward.jobs.flights.equivalent_sql import MIGRATED_FLIGHTS_SQL
from rowsteward.jobs.flights.export import dump_export
from rowsteward.jobs.flights.loading import dump_load, guarded_load
from rowsteward.jobs.flights.migration import MigrationError, partition_migrate
from rowsteward.jobs.flights.partitions import partition_range_read
from rowsteward.jobs.flights.rules import FLIGHT_COLUMNS
from rowsteward.jobs.flights.views import flights_enriched, route_revenue
from rowsteward.sources.catalog import CatalogSchema
from rowsteward.sources.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    at,
    write_input_tables,
    get_physical_plan,
    collect_sorted,
    open_stored_table,
    make_file_lines,
)

AIRPORTS = [
    ("AAA", "North", "Berlin", "Europe/Berlin"),
    ("BBB", "South", "Kathmandu", "Asia/Kathmandu"),
]


def make_flight(
    flight_id: int,
    departure: str,
    flight_no: str = "ZZ0001",
    status: str = "Scheduled",
    to: str = "BBB",
) -> tuple:
    return (
        flight_id,
        flight_no,
        at(departure),
        at("2018-06-01"),
        "AAA",
        to,
        status,
        "K10",
        None,
        None,
    )


def test_enriched_view_handles_dst_without_shuffle(spark, inputs):
    write_input_tables(
        inputs,
        airports=AIRPORTS,
        flights=[
            make_flight(1, "2017-10-29T00:30"),
            make_flight(2, "2017-10-29T01:30"),
        ],
    )
    assert "hashpartitioning" not in get_physical_plan(
        flights_enriched(spark, inputs, view="departures")
    )
    local_times_df = spark.sql(
        "SELECT scheduled_departure_local, scheduled_arrival_local FROM departures"
    )
    assert (
        collect_sorted(local_times_df)
        == [(datetime(2017, 10, 29, 2, 30), datetime(2018, 6, 1, 5, 45))] * 2
    )


def test_range_read_prunes_partitions_outside_range(spark, odd_dir, output):
    result_df = partition_range_read(spark, odd_dir, output)
    expected = collect_sorted(result_df.select("*"))
    # Corrupt the files in all other month partitions so the read fails unless they are pruned.
    for path in Path(output).rglob("*.parquet"):
        if path.parent.name not in (
            "departure_month=2017-06",
            "departure_month=2017-07",
        ):
            path.write_bytes(bytes(path.stat().st_size))
    assert collect_sorted(result_df) == expected


def test_migration_partitions_rows_reports_violations_and_rebinds_views(
    spark, inputs, output
):
    flights = [
        make_flight(1, "2017-05-31T18:59:59"),
        make_flight(2, "2017-05-31T19:00:00"),
        make_flight(2, "2017-06-04T12:00:00"),
        make_flight(3, "2017-12-31T19:00:00"),
        make_flight(4, "2017-07-01", status="Lost"),
        make_flight(5, "2017-07-01", to="XXX"),
    ]
    write_input_tables(
        inputs,
        flights=flights,
        airports=AIRPORTS,
        ticket_flights=[("t1", 1), ("t2", 3)],
    )
    migrated_df = partition_migrate(spark, inputs, output, schema="airline")
    assert collect_sorted(migrated_df, "flight_id", "departure_month") == [
        (1, "2017-05"),
        (2, "2017-06"),
        (2, "2017-06"),
        (5, "2017-07"),
    ]
    assert collect_sorted(
        open_stored_table(spark, output, "quarantine").read(),
        "flight_id",
        "broken_rules",
    ) == [(3, "no_partition"), (4, "status")]
    assert collect_sorted(
        open_stored_table(spark, output, "repeated_flight_ids").read()
    ) == [(2, 2)]
    assert collect_sorted(
        open_stored_table(spark, output, "broken_foreign_keys").read(), "missing_value"
    ) == [("3",), ("XXX",)]
    assert collect_sorted(
        spark.sql("SHOW TABLES IN airline").filter(~col("isTemporary")), "tableName"
    ) == [("flights",)]
    assert spark.sql("SHOW PARTITIONS airline.flights").count() == 8
    assert collect_sorted(spark.table("routes"), "days_of_week") == [
        ("3",),
        ("4",),
        ("7",),
    ]
    assert collect_sorted(spark.table("flights_enriched"), "flight_id") == [
        (1,),
        (2,),
        (2,),
    ]


def test_migration_aborts_table_swap_when_copy_loses_rows(
    spark, monkeypatch, odd_dir, output
):
    original_copy = migration.copy_by_month
    with monkeypatch.context() as patch, pytest.raises(MigrationError):
        patch.setattr(
            migration,
            "copy_by_month",
            lambda source_df, *args: original_copy(source_df.distinct(), *args),
        )
        partition_migrate(spark, odd_dir, output)
    assert (
        spark.table(
            f"{Workspace(spark, output).schema_name('bookings')}.flights"
        ).columns
        == FLIGHT_COLUMNS
    )
    assert_matches_sql(
        partition_migrate(spark, odd_dir, output), MIGRATED_FLIGHTS_SQL, odd_dir
    )


def test_migration_resumes_after_crash_between_renames(
    spark, monkeypatch, odd_dir, output
):
    original_rename = CatalogSchema.rename

    def rename_and_crash(*args):
        original_rename(*args)
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(CatalogSchema, "rename", rename_and_crash)
        partition_migrate(spark, odd_dir, output)
    for _ in range(2):
        assert_matches_sql(
            partition_migrate(spark, odd_dir, output), MIGRATED_FLIGHTS_SQL, odd_dir
        )


def test_migration_does_not_overwrite_unrelated_table(spark, odd_dir):
    spark.sql("CREATE SCHEMA taken")
    spark.range(3).write.saveAsTable("taken.flights")
    with pytest.raises(AnalysisException, match="already exists"):
        partition_migrate(spark, odd_dir, schema="taken")
    assert spark.table("taken.flights").count() == 3


def test_migration_supports_relative_output_path(spark, odd_dir, output):
    migrated_df = partition_migrate(
        spark, odd_dir, os.path.relpath(f"{output}/with space")
    )
    assert_matches_sql(migrated_df, MIGRATED_FLIGHTS_SQL, odd_dir)


def test_invalid_row_quarantines_entire_batch(spark, inputs, output):
    flights = [
        make_flight(1, "2017-06-01"),
        make_flight(2, "2017-06-02", status="Lost", to="XXX"),
        make_flight(3, "2017-06-01", "ZZ0002"),
    ]
    report_df = guarded_load(
        spark, write_input_tables(inputs, flights=flights, airports=AIRPORTS), output
    )
    assert collect_sorted(report_df) == [("ZZ0001", 2, 1, 0), ("ZZ0002", 1, 0, 1)]
    assert (
        collect_sorted(open_stored_table(spark, output, "flights").read())
        == flights[2:]
    )
    quarantined_rows = collect_sorted(
        open_stored_table(spark, output, "quarantine").read(),
        "flight_id",
        "broken_rules",
    )
    assert quarantined_rows == [(1, ""), (2, "status,unknown_arrival_airport")]


def test_dump_load_records_rejection_reasons_and_is_idempotent(spark, inputs, output):
    # Synthetic dump with deliberately malformed lines.
    valid_line = "1\tZZ1\t2017-06-09 14:35:00+05\t2017-06-09 16:35:00+05\tAAA\tBBB\tArrived\tK10\t\\N\t\\N"
    invalid_lines = [
        valid_line + "\t",
        valid_line.replace("06-09 14", "06-31 14"),
        valid_line.replace("Arrived", "\\N"),
    ]
    write_input_tables(
        inputs,
        file_lines=make_file_lines(
            "a.sql",
            "COPY flights (a) FROM stdin;",
            valid_line,
            *invalid_lines,
            "\\.",
            valid_line,
        ),
    )
    for _ in range(2):
        loaded_df = dump_load(spark, inputs, output)
        assert collect_sorted(loaded_df, "flight_no", "scheduled_departure") == [
            ("ZZ1   ", at("2017-06-09T09:35"))
        ]
        assert collect_sorted(
            open_stored_table(spark, output, "quarantine").read(), "line_no", "reason"
        ) == [
            (3, "11 fields, not 10"),
            (4, "scheduled_departure does not fit its type"),
            (5, "status is null"),
        ]


def test_dump_export_and_load_round_trip(spark, inputs, output):
    valid_rows = [
        make_flight(1, "2017-06-01T10:00:01"),
        make_flight(1, "2017-06-01T10:00:01"),
        make_flight(2, "2017-11-05T04:00", "ЯЯ0002", ' "a", '),
    ]
    invalid_rows = [
        (
            *make_flight(3, "2017-06-01", status="On\tTime"),
            "a text would need an escape",
        ),
        (
            *make_flight(4, "2017-06-01T10:00:00.5"),
            "scheduled_departure does not fit its type",
        ),
        (*make_flight(5, "2017-06-01", "ZZ1"), "a text would be padded or cut"),
        (*make_flight(6, "2017-06-01", to=None), "arrival_airport is null"),
    ]
    write_input_tables(inputs, flights=valid_rows[:2])
    dump_export(
        spark,
        write_input_tables(inputs, flights=[valid_rows[2], *invalid_rows]),
        output,
    )
    manifest = open_stored_table(spark, output, "manifest")
    assert sum(count for (count,) in collect_sorted(manifest.read(), "row_count")) == 3
    assert (
        collect_sorted(open_stored_table(spark, output, "quarantine").read())
        == invalid_rows
    )
    assert {
        path.read_text()[-4:] for path in Path(manifest.notes["folder"]).glob("*.sql")
    } == {"\n\\.\n"}
    assert (
        collect_sorted(
            dump_load(spark, manifest.notes["folder"], raw_files=True), *FLIGHT_COLUMNS
        )
        == valid_rows
    )


def test_route_revenue_deduplicates_flights_and_excludes_ambiguous_ids(spark, inputs):
    flights = [make_flight(1, "2017-05-31T19:00")] * 2 + [
        make_flight(2, "2017-06-02"),
        make_flight(2, "2017-06-03"),
    ]
    flights += [make_flight(3, "2017-06-30T18:59"), make_flight(4, "2017-06-30T19:00")]
    legs = [
        ("a", 1, 10),
        ("a", 1, 10),
        ("b", 1, 20),
        ("c", 2, 1000),
        ("d", 3, 5),
        ("e", 4, 7),
        ("f", 9, 1000),
    ]
    tickets = [
        (ticket, flight_id, "Economy", Decimal(amount))
        for ticket, flight_id, amount in legs
    ]
    write_input_tables(
        inputs, airports=AIRPORTS, flights=flights, ticket_flights=[*tickets, ("g", 3)]
    )
    assert collect_sorted(route_revenue(spark, inputs)) == [
        ("2017-06", "Berlin", "Kathmandu", 3, 2, 35),
        ("2017-07", "Berlin", "Kathmandu", 1, 1, 7),
    ]
