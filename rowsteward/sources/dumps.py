"""Read and write plain-text database dumps.

A line that starts with ``COPY <table> `` opens a block of tab-separated rows. The block ends at a ``\\.`` line,
at the next COPY line or at the end of the file. ``\\N`` represents null; no other escapes are supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    rpad,
    rtrim,
    size,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructField, TimestampType

from rowsteward.functions.times import to_local_timestamp
from rowsteward.operators.joins import as_of_join
from rowsteward.operators.ordered import row_index_in_partition
from rowsteward.plans.shaping import with_pushdown_barrier
from rowsteward.sources.text_files import FILE_KEYS, LINE_KEYS

DUMP_SUFFIX = ".sql"

_NULL_MARKER = "\\N"
_END_OF_BLOCK = "\\."

# Parses a raw field into a typed value, or null if the field is invalid for the type.
Parser = Callable[[Column], Column]


@dataclass(frozen=True)
class DumpColumn:
    name: str
    parse: Parser
    required: bool = True


def bigint(field: Column) -> Column:
    return when(field.rlike(r"^[0-9]+\z"), field.try_cast("bigint"))


def timestamp_with_offset(field: Column) -> Column:
    matches_format = field.rlike(
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}\z"
    )
    return when(matches_format, field.try_cast("timestamp"))


def varchar(length: int) -> Parser:
    """Return a parser for strings of at most ``length`` characters. Only trailing spaces may be truncated."""
    return lambda field: when(
        F.length(rtrim(field)) <= length, substring(field, 1, length)
    )


def char(length: int) -> Parser:
    """Like ``varchar``, but right-pad with spaces to exactly ``length`` characters."""
    return lambda field: rpad(varchar(length)(field), length, " ")


def is_block_marker() -> Column:
    """Return whether ``line`` opens or closes a COPY block."""
    return col("line").startswith("COPY ") | (col("line") == _END_OF_BLOCK)


def extract_table_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Return the distinct data lines from all COPY blocks for ``table``."""
    markers_df = lines_df.filter(is_block_marker()).select(
        *LINE_KEYS, col("line").startswith(f"COPY {table} ").alias("is_wanted")
    )
    return (
        as_of_join(
            lines_df.filter(~is_block_marker()), markers_df, FILE_KEYS, "line_no"
        )
        .filter("is_wanted")
        .drop("is_wanted")
    )


def parse_lines(lines_df: DataFrame, columns: Sequence[DumpColumn]) -> DataFrame:
    """Parse data lines into typed ``columns`` and add a rejection ``reason``, which is null for valid lines."""
    split_df = lines_df.withColumn("fields", split("line", "\t"))
    raw_fields = {column.name: get("fields", i) for i, column in enumerate(columns)}
    parsed_df = split_df.withColumns(
        {
            column.name: when(
                raw_fields[column.name] != _NULL_MARKER,
                column.parse(raw_fields[column.name]),
            )
            for column in columns
        }
    )
    reason = when(
        size("fields") != len(columns),
        concat(size("fields"), lit(f" fields, not {len(columns)}")),
    )
    for column in columns:
        is_null = raw_fields[column.name] == _NULL_MARKER
        reason = reason.when(
            ~is_null & col(column.name).isNull(), f"{column.name} does not fit its type"
        )
        if column.required:
            reason = reason.when(is_null, f"{column.name} is null")
    return parsed_df.withColumn("reason", reason).drop("fields")


def serialize_rows(df: DataFrame, columns: Sequence[DumpColumn]) -> DataFrame:
    """Return each ``row`` with its serialized ``line``, and a rejection ``reason`` if it would not round-trip.

    Lines are validated with the loader's own parsers, so the writer and the loader stay consistent.
    """
    df = df.select(*(column.name for column in columns))
    line = concat_ws(
        "\t",
        *(coalesce(_serialize_field(field), lit(_NULL_MARKER)) for field in df.schema),
    )
    serialized_df = with_pushdown_barrier(df, "line", line).select(
        struct(*df.columns).alias("row"), "line"
    )
    string_values = concat_ws(
        "",
        *(col("row")[name] for name, data_type in df.dtypes if data_type == "string"),
    )
    reason = coalesce(
        when(string_values.rlike(r"[\t\n\r\\\x00]"), "a text would need an escape"),
        "reason",
        when(struct(*df.columns) != col("row"), "a text would be padded or cut"),
    )
    return with_pushdown_barrier(
        parse_lines(serialized_df, columns), "reason", reason
    ).select("row", "line", "reason")


def write_dump(
    lines_df: DataFrame, table: str, columns: Sequence[DumpColumn], output_dir: str
) -> None:
    """Write data lines to a new directory, one file per task, without a shuffle.

    Each file is one COPY block with its terminator, so it can be loaded independently and truncation is detectable.
    """

    def with_sort_key(sort_key: int, line: Column) -> Column:
        return struct(lit(sort_key).alias("part"), line.alias("line"))

    header = lit(
        f"COPY {table} ({', '.join(column.name for column in columns)}) FROM stdin;"
    )
    data_line = with_sort_key(1, col("line"))
    first_row_lines = when(
        col("place") == 0,
        array(
            with_sort_key(0, header), data_line, with_sort_key(2, lit(_END_OF_BLOCK))
        ),
    )
    blocks_df = lines_df.withColumn("place", row_index_in_partition()).select(
        inline(first_row_lines.otherwise(array(data_line)))
    )
    # Write a single unquoted CSV column, because the text writer does not support a custom file extension.
    csv_options = {
        "sep": "\r",
        "quote": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = blocks_df.sortWithinPartitions("part").select("line").write
    writer.options(extension=DUMP_SUFFIX[1:], maxRecordsPerFile=0, **csv_options).csv(
        output_dir
    )


def _serialize_field(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return concat(
            to_local_timestamp(field.name, lit("UTC")).cast("string"), lit("+00")
        )
    return col(field.name).cast("string")
