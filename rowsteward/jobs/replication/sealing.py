"""Audit sales against a stored table sketch to identify changed rows and recover their original values."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowsteward.jobs.replication.audits import ChecksumMismatch
from rowsteward.jobs.replication.replay import (
    SALE_COLUMNS,
    SALE_KEY,
    row_image,
    get_position_before,
    replay_changes,
)
from rowsteward.operators.compare import compute_table_checksum
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.seals import (
    TableSketch,
    diff_against_sketch,
    build_table_sketch,
)
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.sources.inputs import read_table, read_tables
from rowsteward.sources.workspace import Workspace

log = logging.getLogger(__name__)


def seal_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    audited: str | None = None,
    before: datetime = datetime(2023, 3, 2, tzinfo=UTC),
    capacity: int = 10_000,
    without_backup: bool = False,
    restore: bool = False,
) -> DataFrame:
    """Find every sale that changed since the table sketch was built, and recover its old values from the sketch.

    The first run stores a sketch of ``good_sales`` as ``seal``, sized for ``capacity`` changed rows. The job audits the
    Parquet table at ``audited``, or else the sales snapshot just prior to ``before``. ``op`` marks each sale as
    inserted (I), updated (U) or deleted (D). Shards that exceed their capacity fall back to ``good_sales``, or raise
    an error if ``without_backup`` is set. Reverting the ``findings`` must reproduce the checksum stored with the
    sketch, and ``restore`` saves the reverted rows to the ``restored`` table.
    """
    workspace = Workspace(spark, output_dir)
    sketch_table = workspace.table("seal")
    if not sketch_table.exists:
        sales = read_table(spark, input_dir, "good_sales").select(*SALE_COLUMNS)
        sketch = build_table_sketch(sales, SALE_KEY, capacity)
        sketch_table.replace(
            sketch.cells, shards=sketch.shards, digest=compute_table_checksum(sales)
        )
    audited_sales = (
        spark.read.parquet(audited)
        if audited
        else _read_sales_before(spark, input_dir, before)
    ).select(*SALE_COLUMNS)
    backup = None if without_backup else read_table(spark, input_dir, "good_sales")
    changes = diff_against_sketch(
        TableSketch(sketch_table.read(), SALE_KEY, sketch_table.notes["shards"]),
        audited_sales,
        backup,
    )
    findings = workspace.table("findings").replace(changes).read()
    original_sales = revert_changes(audited_sales, findings)
    if compute_table_checksum(original_sales) != sketch_table.notes["digest"]:
        raise ChecksumMismatch(
            f"Undoing the findings in {workspace.folder('findings')} does not give the sealed table"
        )
    if restore:
        log.info(
            "The sealed rows are back in %s",
            workspace.table("restored").replace(original_sales).location,
        )
    return findings


def revert_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the sales as they were before ``changes`` were applied."""
    unchanged = lookup_join(
        sales, changes.select(*SALE_KEY), SALE_KEY, "left_anti"
    ).select(*SALE_COLUMNS)
    return unchanged.unionByName(
        changes.filter(col("op") != "I").select(*SALE_KEY, *row_image("old"))
    )


def _read_sales_before(
    spark: SparkSession, input_dir: str, cutoff: datetime
) -> DataFrame:
    sales, changes = read_tables(spark, input_dir, "good_sales", "sale_changes")
    return write_scratch_table(
        replay_changes(sales, changes, get_position_before(changes, cutoff))
    )
