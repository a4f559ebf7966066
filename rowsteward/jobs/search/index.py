"""A persisted inverted index. Each posting stores its document's file ID, so a search reads only matching files."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, pmod, xxhash64

from rowsteward.operators.joins import lookup_join
from rowsteward.plans.checkpoints import checkpoint_and_measure
from rowsteward.sources.workspace import Workspace

DEFAULT_SHARDS = 16

_MOST_LISTED_FILES = 5000


class InvertedIndex:
    """An index on a string ``key`` column, hash-partitioned into shards and sorted by key within each file.

    A key lookup reads one shard and skips most of its data using Parquet statistics. The shard count is
    fixed at creation and changes only when the index is rebuilt.
    """

    def __init__(
        self, workspace: Workspace, name: str = "postings", key: str = "lexeme"
    ):
        self.table = workspace.table(name, partition_by=["shard"], layout=self._arrange)
        self._key = key

    def rebuild(self, rows: DataFrame, shards: int = DEFAULT_SHARDS) -> None:
        self.table.replace(
            self._with_shard(rows, shards),
            shards=shards,
            rebuilt=self.table.version + 1,
        )

    def start_empty(self, rows: DataFrame, shards: int = DEFAULT_SHARDS) -> None:
        self.table.create(self._with_shard(rows, shards).schema, shards=shards)

    def add(self, rows: DataFrame, **metadata: Any) -> None:
        self.table.append(
            self._with_shard(rows, self.table.notes["shards"]), **metadata
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("shard")

    def lookup(self, keys: Sequence[str]) -> DataFrame:
        """Return the index rows for a small set of keys."""
        shard_ids = [_shard(lit(key), self.table.notes["shards"]) for key in keys]
        return (
            self.table.read()
            .filter(col("shard").isin(shard_ids) & col(self._key).isin(list(keys)))
            .drop("shard")
        )

    def _with_shard(self, rows: DataFrame, shards: int) -> DataFrame:
        return rows.withColumn("shard", _shard(col(self._key), shards))

    def _arrange(self, rows: DataFrame) -> DataFrame:
        # Unlike repartitioning, rebalancing splits a skewed key (a very common word) across several tasks.
        return rows.hint("rebalance", self._key).sortWithinPartitions(
            "shard", self._key
        )


class StaleIndex(Exception):
    """Raised when the source documents have changed since the index was built."""


class DocumentIndex(InvertedIndex):
    """An inverted index with each document's file ID in ``file``. A manifest table tracks the indexed files."""

    def __init__(
        self, workspace: Workspace, name: str = "postings", key: str = "lexeme"
    ):
        super().__init__(workspace, name, key)
        self._files = workspace.table(f"{name}_files")

    def rebuild(self, rows: DataFrame, shards: int = DEFAULT_SHARDS) -> None:
        super().rebuild(rows, shards)
        self._list_files()

    def add(self, rows: DataFrame, **metadata: Any) -> None:
        super().add(rows, **metadata)
        self._list_files()

    def unindexed(self, scan_df: DataFrame, path: str) -> DataFrame:
        """Return documents scanned from ``path`` whose files are new, renamed, rewritten or produced no index rows."""
        self._list_files()
        source_files_df = (
            scan_df.sparkSession.read.format("binaryFile")
            .load(path)
            .select(_file_id().alias("file"))
        )
        return fetch(
            scan_df, self._files.missing(source_files_df, ["file"]).distinct(), ["file"]
        )

    def _list_files(self) -> None:
        """Sync the file manifest with the index. A crash before this is safe, as every manifest read syncs it first."""
        synced_version = self._files.notes.get("listed", 0)
        if synced_version < self.table.version:
            store = (
                self._files.replace
                if synced_version < self.table.notes.get("rebuilt", 0)
                else self._files.append
            )
            store(
                self.table.written_after(synced_version).select("file").distinct(),
                listed=self.table.version,
            )


def select_texts_with_file_id(scan_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a numeric source file ID (``file``) from a document scan."""
    return scan_df.select("doc_id", _file_id().alias("file"), "text")


def fetch(
    scan_df: DataFrame,
    matches_df: DataFrame,
    join_keys: Sequence[str] = ("file", "doc_id"),
) -> DataFrame:
    """Return the documents referenced by ``matches_df``, joined with its other columns.

    If the matches span few files, their file IDs are collected so that other files are pruned at planning time.
    """
    matches_df, approx_file_count = checkpoint_and_measure(
        matches_df, approx_count_distinct("file")
    )
    documents_df = scan_df.withColumn("file", _file_id())
    if approx_file_count <= _MOST_LISTED_FILES:
        file_ids = (
            [row.file for row in matches_df.select("file").distinct().collect()]
            if approx_file_count
            else []
        )
        documents_df = documents_df.filter(col("file").isin(file_ids))
    return lookup_join(documents_df, matches_df, join_keys, few_match=True)


def _file_id() -> Column:
    return xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
    )


def _shard(key: Column, shards: int) -> Column:
    return pmod(F.hash(key), lit(shards))
