"""Export flights as text dumps for loading into a database."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from rowsteward.jobs.flights.loading import FLIGHT_DUMP_COLUMNS
from rowsteward.operators.compare import digest
from rowsteward.plans.shaping import run_concurrently
from rowsteward.sources.dumps import serialize_rows, is_block_marker, write_dump
from rowsteward.sources.inputs import read_table
from rowsteward.sources.workspace import Workspace


def dump_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export flights to a new directory under ``dumps``, as files that a database can load in parallel.

    Exported rows round-trip losslessly through ``dump_load``. Rows that would not are written to ``quarantine``
    with a rejection reason. The ``manifest`` table is built by reading the files back and records each file's
    row count, size and checksum. Returns the data lines.
    """
    lines = serialize_rows(read_table(spark, input_dir, "flights"), FLIGHT_DUMP_COLUMNS)
    workspace = Workspace(spark, output_dir)
    dump_dir = workspace.folder(f"dumps/{uuid.uuid4().hex}")
    run_concurrently(
        spark,
        lambda: write_dump(
            lines.filter(col("reason").isNull()),
            "flights",
            FLIGHT_DUMP_COLUMNS,
            dump_dir,
        ),
        lambda: workspace.table("quarantine").replace(
            lines.dropna(subset=["reason"]).select("row.*", "reason")
        ),
    )
    exported_lines = spark.read.text(dump_dir).select(
        col("value").alias("line"), "_metadata.file_name", "_metadata.file_size"
    )
    manifest = exported_lines.groupBy("file_name", "file_size").agg(
        count_if(~is_block_marker()).alias("row_count"),
        digest(["line"]).alias("checksum"),
    )
    workspace.table("manifest").replace(manifest, folder=dump_dir)
    return exported_lines.filter(~is_block_marker()).select("line")
