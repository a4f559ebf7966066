"""A min/max data-skipping index for finding the files in a large table that overlap a batch."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from rowsteward.sources.stored_table import data_file
from rowsteward.sources.workspace import Workspace

# Limit each range to 2**14 consecutive positions, so a late row does not widen the range of its whole batch.
_BLOCK_BITS = 14


class KeyRangeIndex:
    """A stored ``table`` partitioned by key range, with a small index table of each file's ranges.

    ``place`` is the range key: zero or more grouping columns followed by an integer position column, all non-null.
    ``summaries`` are additional aggregates to store for each range.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        place: Sequence[str],
        summaries: Sequence[Column] = (),
        **options: Any,
    ):
        *self._group, self._position = place
        self._block = [*self._group, "block"]
        self._summaries = summaries
        self._ranges = workspace.table(f"{name}_ranges")
        self.table = workspace.table(name, layout=self._arrange, **options)

    def list_new_files(self) -> None:
        """Index newly written files. A crash before this step is safe, since every lookup also refreshes the index."""
        indexed_version = self._ranges.notes.get("listed", 0)
        version = self.table.version
        if indexed_version < version:
            bounds = F.min(self._position).alias("lowest"), F.max(self._position).alias(
                "highest"
            )
            new_df = self._with_block(
                self.table.written_after(indexed_version).withColumn(
                    "file", data_file()
                )
            )
            self._ranges.append(
                new_df.groupBy("file", *self._block).agg(*bounds, *self._summaries),
                listed=version,
            )

    def listing(self) -> DataFrame:
        """Return the ``lowest`` and ``highest`` position and the summaries for each ``file`` and key block."""
        self.list_new_files()
        return self._ranges.read()

    def read(self, ranges_df: DataFrame) -> DataFrame:
        """Read all raw rows from the files listed in ``ranges_df``. Only file names are collected to the driver."""
        return self.table.read_files(
            [row.file for row in ranges_df.select("file").distinct().collect()]
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose range key matches a row in ``df``."""
        keys_df = self._with_block(df.select(*self._group, self._position).distinct())
        in_range = col(self._position).between(col("lowest"), col("highest"))
        return self.read(keys_df.join(self.listing(), self._block).filter(in_range))

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df.withColumn("block", shiftright(self._position, _BLOCK_BITS))

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Unlike repartition, the rebalance hint splits skewed blocks that are too large for one task.
        return self._with_block(df).hint("rebalance", *self._block).drop("block")
