"""Exactly-once processing for feeds with duplicate and arbitrarily late rows.

Such feeds cannot use a watermark, so ``dropDuplicates`` would keep unbounded state on the executors and shuffle
all duplicates of a row to one task. This module stores previously seen rows in a Parquet table instead. Its files
are partitioned by key range and tracked in a small index table, so each batch reads only the files it overlaps.

A consumer first records a batch, deduplicating it against the journal. It then merges any unprocessed rows into
its own table and saves the journal's ``head`` in the same commit. A crash between the two steps, a replayed
batch or a duplicate row therefore has no effect on the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.upserts import UpsertRule
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.key_ranges import KeyRangeIndex
from rowsteward.streaming.runner import finish, start_foreach_batch

DELIVERY_COLUMN = "delivery"


class Journal:
    """An append-only log deduplicated by ``keys``. The ``delivery`` column is an offset that increases per batch.

    ``ranges`` indexes rows by the ``place`` columns (default: ``keys``), which must be equal across duplicates.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        place: Sequence[str] = (),
        summaries: Sequence[Column] = (),
    ):
        self._keys = list(keys)
        self.ranges = KeyRangeIndex(workspace, name, place or keys, summaries)
        self._table = self.ranges.table

    @property
    def head(self) -> int:
        """The high-water mark: existing rows have an offset at or below it, and future rows will be above it."""
        return self._table.version

    def record(self, distinct_df: DataFrame) -> None:
        """Append the rows whose keys are not already in the journal."""
        if self._table.has_data:
            batch_df = distinct_df.persist()
            try:
                seen_df = (
                    self.ranges.near(batch_df)
                    .select(*self._keys)
                    .join(batch_df, self._keys, "left_semi")
                )
                self._table.append(
                    self._stamped(
                        batch_df.join(seen_df, self._keys, "left_anti").select(
                            *batch_df.columns
                        )
                    )
                )
            finally:
                batch_df.unpersist()
        else:
            self._table.append(self._stamped(distinct_df))
        self.ranges.list_new_files()

    def read(self, after: int = 0) -> DataFrame:
        """Read the rows with a delivery offset greater than ``after``."""
        return (
            self._table.written_after(after).filter(col(DELIVERY_COLUMN) > after)
            if after
            else self._table.read()
        )

    def follow(
        self,
        stream_df: DataFrame,
        checkpoint_dir: str,
        then: Callable[[], object] | None = None,
    ) -> None:
        """Record a stream until it terminates, calling ``then`` after each micro-batch."""
        self._table.create(self._stamped(stream_df).schema)

        def record_batch(batch_df: DataFrame, _: int) -> None:
            self.record(batch_df.distinct())
            if then:
                then()

        finish(start_foreach_batch(stream_df, checkpoint_dir, record_batch))

    def fold_into(
        self, table: StoredTable, get_changes_after: Callable[[int], DataFrame]
    ) -> None:
        """Append to ``table`` the changes since its last merged offset, and commit the new offset with them."""
        table.append(get_changes_after(table.notes.get("merged", 0)), merged=self.head)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(DELIVERY_COLUMN, lit(self.head + 1).cast("bigint"))


def maintain_aggregate(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    dedup_keys: Sequence[str],
    rule: UpsertRule,
) -> DataFrame:
    """Deduplicate a stream, incrementally aggregate it into table ``name`` using ``rule``, and return the result."""
    journal = Journal(workspace, f"{name}_input", dedup_keys)
    table = workspace.table(name, rule=rule).create(rule.merged(stream_df).schema)

    def merge_new_rows() -> None:
        journal.fold_into(table, lambda offset: rule.merged(journal.read(after=offset)))

    journal.follow(stream_df, workspace.progress(name), then=merge_new_rows)
    return table.read()
