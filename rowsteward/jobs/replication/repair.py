"""Reconcile a replica with its source when the missed changes are unknown."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rowsteward.jobs.replication.audits import ChecksumMismatch
from rowsteward.jobs.replication.plain_replica import PlainReplica
from rowsteward.jobs.replication.replay import get_final_sales
from rowsteward.operators.compare import compute_table_checksum
from rowsteward.operators.reconcile import sparse_difference
from rowsteward.operators.updates import apply_upserts_and_deletes
from rowsteward.plans.shaping import run_concurrently
from rowsteward.sources.bucketed import BucketedTable
from rowsteward.sources.inputs import read_tables
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.workspace import Workspace

log = logging.getLogger(__name__)


def replica_repair(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Find and repair the replica rows that differ from the source, moving little more data than the diff.

    The final sales are stored as ``source``. The replica is the one that ``apply_changes`` or ``replica_status``
    maintains in the output directory, or else a new copy of ``good_sales``. Returns the repairs, which are saved as a
    version of the ``repairs`` table; a second run finds none.
    """
    sales, changes = read_tables(spark, input_dir, "good_sales", "sale_changes")
    workspace = Workspace(spark, output_dir)
    replica = PlainReplica(workspace, schema)
    if not replica.table.exists:
        replica.apply(sales, changes.limit(0))
    source = workspace.table("source").replace(get_final_sales(sales, changes))
    return repair(replica.table, source.read(), workspace.table("repairs"))


def repair(
    replica: BucketedTable, source: DataFrame, repairs_table: StoredTable
) -> DataFrame:
    """Reconcile ``replica`` with ``source`` and verify the result with checksums independent of the diff.

    The repairs are first written to ``repairs_table``, each with its key, ``repair_kind`` and source values.
    """
    op, replica_df = col("op"), replica.read()
    repair_kind = (
        when(op == "I", "insert").when(op == "D", "delete").otherwise("update")
    )
    source_values = (
        col(f"new_{name}").alias(name)
        for name in replica_df.columns
        if name not in replica.keys
    )
    diff = sparse_difference(replica_df, source, replica.keys)
    repairs = repairs_table.replace(
        diff.select(*replica.keys, repair_kind.alias("repair_kind"), *source_values)
    ).read()
    if repair_count := repairs.count():
        repaired = apply_upserts_and_deletes(
            replica_df, repairs, replica.keys, is_removal=col("repair_kind") == "delete"
        )
        replica.replace(repaired, is_bucketed=True)
    replica_checksum, source_checksum = run_concurrently(
        source.sparkSession,
        lambda: compute_table_checksum(replica.read()),
        lambda: compute_table_checksum(source.select(*replica_df.columns)),
    )
    if replica_checksum != source_checksum:
        raise ChecksumMismatch(
            f"The replica still differs from its source after {repair_count} repairs"
        )
    log.info("The replica equals its source after %d repairs", repair_count)
    return repairs
