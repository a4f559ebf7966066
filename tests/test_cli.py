from datetime import datetime
from decimal import Decimal

from rowsteward.cli import build_parser, main
from rowsteward.jobs.adhoc import sql
from rowsteward.jobs.catalogue import JOBS
from tests.support import assert_matches_sql, at, collect_sorted


def test_help_lists_every_job_with_summary():
    help_text = build_parser().format_help()
    assert all(f"\n  {name} " in help_text for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(
        ["update_from", "--input-dir", "in", "--rebate", "0.10"]
    ).rebate == Decimal("0.10")
    assert parse(
        ["read_as_of", "--input-dir", "in", "--moment", "2023-05-01T05:00+05:00"]
    ).moment == at("2023-05-01")
    assert parse(
        ["replicate_fan_in", "--input-dir", "in", "--feeds", "goods", "sales"]
    ).feeds == ["goods", "sales"]


def test_result_is_written_to_parquet_or_printed(spark, small_dir, output, capsys):
    main(
        ["top_k", "--input-dir", small_dir, "--rows", "3", "--result-dir", output],
        spark,
    )
    assert collect_sorted(spark.read.parquet(output), "row_no") == [(1,), (2,), (3,)]
    main(["sql", "--input-dir", small_dir], spark)
    assert "flights_enriched" in capsys.readouterr().out


def test_stored_table_reads_earlier_version(spark, inputs, output):
    for size in ("2", "5"):
        main(
            [
                "gen_flag_table",
                "--input-dir",
                inputs,
                "--output-dir",
                output,
                "--size",
                size,
            ],
            spark,
        )
    main(
        [
            "stored_table",
            "--input-dir",
            f"{output}/flags",
            "--version",
            "1",
            "--result-dir",
            f"{output}/copy",
        ],
        spark,
    )
    assert spark.read.parquet(f"{output}/copy").count() == 2


def test_sql_job_supports_common_syntax(spark, odd_dir):
    statement = """
        WITH late AS (SELECT * FROM flights WHERE status IN ('Delayed', 'Cancelled') OR actual_departure IS NULL)
        SELECT DISTINCT flight_no || ':' || aircraft_code AS label, concat_ws('-', departure_airport, city) AS origin,
               CASE status WHEN 'Delayed' THEN 1 END AS is_delayed, (SELECT max(flight_id) FROM late) AS last_id
        FROM late, airports WHERE airport_code = departure_airport AND flight_no LIKE 'ZZ00%' AND flight_id <> 7
    """
    assert_matches_sql(sql(spark, odd_dir, statement=statement), statement, odd_dir)


def test_sql_functions_follow_database_semantics(spark, odd_dir):
    statement = """
        SELECT (SELECT sum(value) FROM generate_series(1, 4)), (SELECT count(*) FROM generate_series(2, 1)),
               day_of_week(DATE '2023-04-16'), iso_day_of_week(DATE '2023-04-16'), nearest_integer(2.7),
               array_item(array('a', 'b'), 0), array_item(array('a', 'b'), 2),
               local_time('Asia/Kathmandu', TIMESTAMP '2023-01-01 00:00:00Z')
    """
    assert tuple(sql(spark, odd_dir, statement=statement).first()) == (
        10,
        0,
        0,
        7,
        3,
        None,
        "b",
        datetime(2023, 1, 1, 5, 45),
    )
