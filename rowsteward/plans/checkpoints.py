"""Reliable checkpoints that truncate lineage and survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from rowsteward.sources.files import Folder

_scope_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, which is one machine anyway, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rowsteward-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the checkpoints and scratch tables created in the block. Long-running streams need this."""
    scratch_folders: list[Folder] = []
    token = _scope_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scope_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` once in the shared checkpoint directory."""
    get_shared_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scratch_folders := _scope_scratch_folders.get()) is not None:
        scratch_folders.append(
            Folder(
                rows.sparkSession,
                checkpointed_df._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get(),
            )
        )
    return checkpointed_df


def checkpoint_and_measure(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and evaluate one aggregate over them in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, agg_expr.alias("value")))
    return checkpointed_df, observation.get["value"]


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to a new directory that is deleted when its scope or the application ends.

    Use this in long loops. A checkpoint inherits its plan's size estimate, which every join multiplies,
    until planning time is dominated by arithmetic on numbers with millions of digits.
    """
    path = f"{get_shared_checkpoint_dir(rows.sparkSession)}/rowsteward-scratch-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    if (scratch_folders := _scope_scratch_folders.get()) is not None:
        scratch_folders.append(Folder(rows.sparkSession, path))
    else:
        Folder(rows.sparkSession, path).remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_scratch_table_and_measure(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Write ``rows`` to a scratch table and evaluate one aggregate over them in the same pass."""
    observation = Observation()
    scratch_df = write_scratch_table(rows.observe(observation, agg_expr.alias("value")))
    return scratch_df, observation.get["value"]


def scratch_table_and_count(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, int]:
    """Write ``rows`` to a scratch table and count those that match ``condition`` in the same pass."""
    return write_scratch_table_and_measure(rows, count_if(condition))
