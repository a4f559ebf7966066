"""A merge-on-read sales replica for streaming jobs, where each micro-batch of changes is only appended."""

from typing import Any

from pyspark.sql import DataFrame

from rowsteward.jobs.replication.replay import (
    INITIAL_SNAPSHOT_SEQ,
    SALE_COLUMNS,
    SALE_KEY,
    SALE_VALUE_COLUMNS,
    get_latest_writes,
    changes_to_writes,
)
from rowsteward.sources.stored_table import StoredTable, Transform
from rowsteward.sources.upserts import UpsertRule, latest_by
from rowsteward.sources.workspace import Workspace

# Log position of a row's latest change, or null for unchanged snapshot rows.
LAST_SEQ = f"nullif(seq, {INITIAL_SNAPSHOT_SEQ}L) AS last_seq"


class SalesReplica:
    """A replica whose ``sales`` table exposes the current sales to readers.

    It retains hidden tombstones for each sale's latest delete and each shop's latest truncate, so late-arriving
    changes cannot undo them. ``extra`` columns are SQL expressions over ``seq``, the position of a row's latest write.
    """

    def __init__(self, workspace: Workspace, layout: Transform | None = None):
        self._workspace = workspace
        self._layout = layout
        self.table = workspace.table("sales", layout=layout)

    @property
    def exists(self) -> bool:
        return self.table.exists

    def read(self) -> DataFrame:
        return self.table.read()

    def start_empty(self, changes: DataFrame, *extra: str, **metadata: Any) -> None:
        self._define(extra).create(changes_to_writes(changes).schema, **metadata)

    def start_from_copy(
        self, sales: DataFrame, changes: DataFrame, *extra: str, **metadata: Any
    ) -> None:
        """Store ``sales`` with ``changes`` applied."""
        self._define(extra).replace(get_latest_writes(sales, changes), **metadata)

    def merge(self, changes: DataFrame, **metadata: Any) -> None:
        """Merge a batch of changes. Cost scales with batch size, not replica size."""
        self.table.upsert(changes_to_writes(changes), **metadata)

    def _define(self, extra: tuple[str, ...]) -> StoredTable:
        rule = UpsertRule(
            SALE_KEY,
            latest_by("seq", [*SALE_VALUE_COLUMNS, "is_present"]),
            shown=[*SALE_COLUMNS, *extra],
            where="is_present",
            truncate="sales_id IS NULL",
            scope=["shop"],
        )
        self.table = self._workspace.table("sales", rule=rule, layout=self._layout)
        return self.table
