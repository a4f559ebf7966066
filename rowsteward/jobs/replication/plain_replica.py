"""Replicas stored as regular catalog tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, nvl, struct
from pyspark.sql.types import StructType

from rowsteward.jobs.replication.replay import (
    INITIAL_SNAPSHOT_SEQ,
    SALE_COLUMNS,
    SALE_KEY,
    get_final_sales,
    latest_writes,
    changes_to_writes,
)
from rowsteward.operators.joins import latest_per_key
from rowsteward.operators.updates import (
    apply_upserts_and_deletes,
    filter_after_last_truncate,
)
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.plans.shaping import run_concurrently
from rowsteward.plans.sizes import measure_size_bytes
from rowsteward.settings import broadcast_limit
from rowsteward.sources.bucketed import BucketedTable
from rowsteward.sources.catalog import CatalogSchema
from rowsteward.sources.workspace import Workspace


class PlainReplica:
    """A replica stored in two identically bucketed tables: ``sales`` (current rows) and ``sales_positions``.

    ``sales_positions`` tracks the log position of each sale's latest change, including deletes, and of each shop's
    truncates. Late-arriving changes therefore never overwrite newer ones, and ``sales`` needs no tombstones.
    """

    def __init__(self, workspace: Workspace, schema: str | None = None):
        catalog = _get_catalog_schema(workspace, schema)
        self.table = BucketedTable(workspace, catalog, "sales", SALE_KEY)
        self.positions = BucketedTable(workspace, catalog, "sales_positions", SALE_KEY)

    @property
    def exists(self) -> bool:
        return self.table.exists and self.positions.exists

    def start_empty(self, changes: DataFrame, *extra: str, **metadata: Any) -> None:
        """Create an empty replica if none exists."""
        if not self.exists:
            empty_changes = _create_empty_df(changes.sparkSession, changes.schema)
            self.start_from_copy(
                changes_to_writes(empty_changes), empty_changes, *extra, **metadata
            )

    def start_from_copy(
        self, sales: DataFrame, changes: DataFrame, *extra: str, **metadata: Any
    ) -> None:
        """Store ``sales`` with ``changes`` applied. ``extra`` lists SQL expressions over ``seq`` that ``read`` adds."""
        run_concurrently(
            changes.sparkSession,
            lambda: self.positions.replace(
                latest_writes(changes_to_writes(changes)).select(*SALE_KEY, "seq")
            ),
            lambda: self.table.replace(
                get_final_sales(sales, changes), extra=list(extra), **metadata
            ),
        )

    def read(self) -> DataFrame:
        sales_with_seq = self.table.read().join(self.positions.read(), SALE_KEY, "left")
        sales_with_seq = sales_with_seq.withColumn(
            "seq", nvl("seq", lit(INITIAL_SNAPSHOT_SEQ))
        )
        return sales_with_seq.selectExpr(
            *SALE_COLUMNS, *self.table.notes.get("extra", ())
        )

    def apply(self, snapshot: DataFrame, changes: DataFrame, **metadata: Any) -> None:
        """Merge a batch of changes, initializing the replica from ``snapshot`` if it does not exist yet."""
        if self.exists:
            self.merge(changes, **metadata)
        else:
            self.start_from_copy(snapshot, changes, **metadata)

    def merge(self, changes: DataFrame, **metadata: Any) -> None:
        """Merge changes, shuffling only the batch. Positions commit first; retry the batch to recover from a crash."""
        batch = write_scratch_table(latest_writes(changes_to_writes(changes)))
        self.positions.replace(
            merge_positions(self.positions.read(), batch), is_bucketed=True
        )
        positions = self.positions.read()
        preserves_bucketing = measure_size_bytes(
            _filter_truncates(positions)
        ) <= broadcast_limit(changes.sparkSession)
        self.table.replace(
            merge_sales(self.table.read(), positions, batch),
            is_bucketed=preserves_bucketing,
            **metadata
        )


class LatestRowsTable:
    """A catalog table that keeps the row with the highest ``position`` per key, for feeds without deletes."""

    def __init__(
        self,
        workspace: Workspace,
        schema: str,
        name: str,
        keys: Sequence[str],
        position: str,
    ):
        self._table = BucketedTable(
            workspace, _get_catalog_schema(workspace, schema), name, keys
        )
        self._spark = workspace.spark
        self._position = position

    def create(self, schema: StructType) -> None:
        if not self._table.exists:
            self._table.replace(_create_empty_df(self._spark, schema))

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, batch: DataFrame) -> None:
        """Upsert rows, shuffling only the batch. Stale and duplicate rows have no effect."""
        existing, keys = self.read(), self._table.keys
        versioned_row = struct(
            col(self._position).alias("position"),
            struct(*existing.columns).alias("row"),
        )
        updates = latest_per_key(batch, keys, self._position).select(
            *keys, versioned_row.alias("_new")
        )
        joined = existing.select(*keys, versioned_row.alias("_held")).join(
            updates, keys, "full"
        )
        latest_rows = joined.select(greatest("_held", "_new").alias("winner"))
        self._table.replace(latest_rows.select("winner.row.*"), is_bucketed=True)


def merge_positions(positions: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the highest position per key. Truncates have a null in the join key, so they are always appended."""
    joined = positions.join(
        batch.select(*SALE_KEY, col("seq").alias("new_seq")), SALE_KEY, "full"
    )
    return joined.select(*SALE_KEY, greatest("seq", "new_seq").alias("seq"))


def merge_sales(sales: DataFrame, positions: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch to ``sales``, skipping stale writes. ``positions`` must already include the batch."""
    latest_positions = positions.withColumnRenamed("seq", "latest_seq").hint("merge")
    current_writes = batch.join(latest_positions, SALE_KEY).filter(
        col("seq") >= col("latest_seq")
    )
    sales_with_seq = sales.join(latest_positions, SALE_KEY, "left").select(
        *SALE_COLUMNS, nvl("latest_seq", lit(INITIAL_SNAPSHOT_SEQ)).alias("seq")
    )
    merged = apply_upserts_and_deletes(
        sales_with_seq, current_writes, SALE_KEY, is_removal=~col("is_present")
    )
    return filter_after_last_truncate(
        merged, _filter_truncates(positions), ["shop"]
    ).select(*SALE_COLUMNS)


def _get_catalog_schema(workspace: Workspace, schema: str | None) -> CatalogSchema:
    return CatalogSchema(
        workspace.spark,
        schema or workspace.schema_name("replica"),
        workspace.folder("catalog"),
    )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def _filter_truncates(positions: DataFrame) -> DataFrame:
    return positions.filter(col("sales_id").isNull())
