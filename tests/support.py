"""Test helpers for writing input tables and comparing results."""

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rowsteward.sources.schemas import SCHEMAS
from rowsteward.sources.stored_table import StoredTable

Rows = list[dict]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_schema(table_name: str) -> pa.Schema:
    columns_ddl = (
        SCHEMAS[table_name]
        .replace("timestamp", "timestamptz")
        .replace("array<int>", "int[]")
    )
    columns_ddl = columns_ddl.replace("array<struct<", "struct(").replace(">>", ")[]")
    with duckdb.connect() as conn:
        conn.sql(f"SET timezone = 'UTC'; CREATE TABLE t ({columns_ddl})")
        return pa.table(conn.table("t")).schema


def write_input_tables(
    folder: str | Path, days_old: int = 0, **tables: Iterable[dict | tuple]
) -> str:
    """Append one Parquet file to each named table. Rows are tuples in column order, or dicts that may omit columns."""
    for name, rows in tables.items():
        schema = arrow_schema(name)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        temp_file = table_dir / "_draft"
        pq.write_table(pa.Table.from_pylist(records, schema), temp_file)
        # Streaming sources read files in modification time order and must not see a partially written file.
        os.utime(temp_file, (1_700_000_000 + file_index - 86_400 * days_old,) * 2)
        temp_file.rename(table_dir / f"delivery-{file_index:03d}.parquet")
    return str(folder)


def split_into_batches(
    tables: Mapping[str, Rows], num_batches: int
) -> list[dict[str, Rows]]:
    return [
        {
            name: rows[
                len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches
            ]
            for name, rows in tables.items()
        }
        for i in range(num_batches)
    ]


def make_file_lines(file_name: str, *lines: str, server: str = "db") -> list[tuple]:
    return [
        (server, file_name, line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    table = _to_arrow(result)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(
        rows,
        key=lambda row: [(value is not None, _to_sortable(value)) for value in row],
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_sortable(value: object) -> object:
    return round(value, 6) if isinstance(value, float) else value


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET timezone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(statement))


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, folder: str
) -> None:
    actual = _to_arrow(result)
    expected = run_sql(statement, folder)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    expected_approx = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in collect_sorted(expected)
    ]
    assert collect_sorted(actual) == expected_approx


def open_stored_table(spark: SparkSession, output_dir: str, name: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/{name}")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def corrupt_files(paths: Iterable[Path]) -> None:
    """Zero out one or more Parquet files, preserving size and timestamps so only a read detects the corruption."""
    file_stats = {path: path.stat() for path in paths}
    for path, stat in file_stats.items():
        path.write_bytes(bytes(stat.st_size))
        os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    assert file_stats


def measure_plan_metric(df: DataFrame, operator_name: str, metric: str) -> int:
    """Execute the plan and sum a Spark SQL metric over all nodes of the given operator type."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, total = [execution.executedPlan()], 0
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        children = node.children()
        if name == operator_name:
            total += node.metrics().apply(metric).value()
        elif name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        nodes += map(children.apply, range(children.size()))
    return total


def measure_shuffle_bytes(df: DataFrame) -> int:
    return measure_plan_metric(df, "ShuffleExchangeExec", "shuffleBytesWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by file scans after pruning and data skipping."""
    return measure_plan_metric(df, "FileSourceScanExec", "numOutputRows")


@contextmanager
def crash_before_commit(table_path: str) -> Iterator[None]:
    """Simulate a crash between writing and committing a table's next state, and assert that the job fails."""
    original_commit = StoredTable._commit

    def crash(table: StoredTable, *args: object) -> StoredTable:
        if table.path == table_path:
            raise RuntimeError("simulated crash")
        return original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(StoredTable, "_commit", crash)
        yield
