"""Load flights into a table and quarantine rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from rowsteward.jobs.flights.integrity import with_foreign_key_rules
from rowsteward.jobs.flights.rules import (
    FLIGHT_COLUMNS,
    FLIGHT_KEYS,
    REQUIRED_FLIGHT_COLUMNS,
    flight_checks,
)
from rowsteward.operators.constraints import (
    broken_rules,
    flag_duplicate_keys,
    not_null_rules,
)
from rowsteward.operators.joins import flag_matches
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.plans.shaping import union_all
from rowsteward.sources.dumps import (
    DUMP_SUFFIX,
    DumpColumn,
    bigint,
    extract_table_lines,
    char,
    parse_lines,
    timestamp_with_offset,
    varchar,
)
from rowsteward.sources.inputs import read_tables
from rowsteward.sources.stored_table import WriteTarget, write_split
from rowsteward.sources.text_files import LINE_KEYS, read_lines
from rowsteward.sources.workspace import Workspace

FLIGHT_DUMP_COLUMNS = (
    DumpColumn("flight_id", bigint),
    DumpColumn("flight_no", char(6)),
    DumpColumn("scheduled_departure", timestamp_with_offset),
    DumpColumn("scheduled_arrival", timestamp_with_offset),
    DumpColumn("departure_airport", char(3)),
    DumpColumn("arrival_airport", char(3)),
    DumpColumn("status", varchar(20)),
    DumpColumn("aircraft_code", char(3)),
    DumpColumn("actual_departure", timestamp_with_offset, required=False),
    DumpColumn("actual_arrival", timestamp_with_offset, required=False),
)


def dump_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    raw_files: bool = False,
) -> DataFrame:
    """Load flights from ``.sql`` dumps into the typed ``flights`` table.

    Lines that do not match the schema go to ``quarantine`` with a rejection reason. Lines already loaded into
    either table are skipped. Set ``raw_files`` when ``input_dir`` contains the raw dump files.
    """
    workspace = Workspace(spark, output_dir)
    table = workspace.table("flights")
    quarantine = workspace.table("quarantine")
    lines = extract_table_lines(
        read_lines(spark, input_dir, DUMP_SUFFIX, raw_files), "flights"
    )
    write_split(
        parse_lines(
            quarantine.missing(table.missing(lines, LINE_KEYS), LINE_KEYS),
            FLIGHT_DUMP_COLUMNS,
        ),
        col("reason").isNotNull(),
        accepted=WriteTarget(table, [*LINE_KEYS, *FLIGHT_COLUMNS], append=True),
        rejected=WriteTarget(quarantine, [*LINE_KEYS, "line", "reason"], append=True),
    )
    return table.read()


def guarded_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate flights against all constraints and load them in one all-or-nothing batch per flight number.

    Valid batches overwrite the ``flights`` table. Rejected batches go to ``quarantine``, where each row lists
    only its own violations. Returns the input, invalid and stored row counts for each batch.
    """
    workspace = Workspace(spark, output_dir)
    table = workspace.table("flights")
    quarantine = workspace.table("quarantine")
    flights, airports = read_tables(spark, input_dir, "flights", "airports")
    checked_flights = write_scratch_table(with_constraint_violations(flights, airports))
    is_invalid = col("broken_rules") != ""
    write_split(
        flag_matches(
            checked_flights,
            checked_flights.filter(is_invalid),
            ["flight_no"],
            "is_refused",
        ),
        col("is_refused") | is_invalid,
        accepted=WriteTarget(table, FLIGHT_COLUMNS),
        rejected=WriteTarget(quarantine, [*FLIGHT_COLUMNS, "broken_rules"]),
    )
    return (
        union_all([table.read(), quarantine.read()])
        .groupBy("flight_no")
        .agg(
            count("*").alias("offered_rows"),
            count_if(is_invalid).alias("bad_rows"),
            count_if(col("broken_rules").isNull()).alias("stored_rows"),
        )
    )


def with_constraint_violations(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing every flights table constraint that the row violates."""
    flagged_flights = flag_duplicate_keys(
        flights,
        {f"repeats_{name}": key_columns for name, key_columns in FLIGHT_KEYS.items()},
    )
    flagged_flights, foreign_key_rules = with_foreign_key_rules(
        flagged_flights, airports, like=flights
    )
    rules = {
        **not_null_rules(REQUIRED_FLIGHT_COLUMNS, prefix="null_"),
        **flight_checks(),
        **{
            f"unknown_{name}": condition
            for name, condition in foreign_key_rules.items()
        },
        **{f"repeated_{name}": ~col(f"repeats_{name}") for name in FLIGHT_KEYS},
    }
    return flagged_flights.select(
        *FLIGHT_COLUMNS, broken_rules(rules).alias("broken_rules")
    )
