"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new directory (a "part") under ``data/``. A small JSON manifest under ``_versions/``
then lists the parts that make up the table. A job that fails mid-write leaves the previous version intact, and
files are never overwritten or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when
from pyspark.sql.types import StructType

from rowsteward.operators.updates import merge_into
from rowsteward.plans.shaping import union_all
from rowsteward.sources.files import Folder
from rowsteward.sources.upserts import UpsertRule

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    rule: dict[str, Any] | None = None


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    ``layout`` is applied to rows before they are written. A new table persists its ``rule``, which readers use
    to merge appends on read, so an upsert writes only its own batch. When there are more than ``max_parts`` parts,
    the newest are compacted. Extra keyword arguments to a write are saved as commit metadata in ``notes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        layout: Transform | None = None,
        rule: UpsertRule | None = None,
        max_parts: int = 16,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._layout = layout
        self._max_parts = max_parts
        self._folder = Folder(spark, path)
        latest_manifest = self._folder.last_match("_versions", "*.json")
        self._current = (
            self._load(int(latest_manifest.removesuffix(".json")))
            if latest_manifest
            else Version()
        )
        self._rule = UpsertRule(**self._current.rule) if self._current.rule else rule

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def has_data(self) -> bool:
        """Whether the current version has any data parts."""
        return bool(self._current.parts)

    @property
    def version(self) -> int:
        return self._current.number

    @property
    def notes(self) -> dict[str, Any]:
        return self._current.notes

    @property
    def location(self) -> str:
        """The single directory containing all rows after a ``replace``, for readers that need a plain path."""
        (part,) = self._current.parts
        return f"{self.path}/{part}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the current version."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        snapshot = self._current if version is None else self._load(version)
        schema = StructType.fromJson(snapshot.schema)
        merged_df = self._read_parts(snapshot.parts, schema)
        return (
            self._rule.visible(merged_df, self._scan(snapshot.parts, schema))
            if self._rule
            else merged_df
        )

    def written_after(self, version: int) -> DataFrame:
        """Read the files written after ``version``, including any older rows rewritten by compaction."""
        return self._scan(
            [part for part in self._current.parts if part > _part_prefix(version + 1)],
            self._schema,
        )

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read ``files`` (paths as returned by ``data_file``), skipping any that are no longer in the table."""
        return self._scan(
            [file for file in files if file.rpartition("/")[0] in self._current.parts],
            self._schema,
        )

    def create(self, schema: StructType, **notes: Any) -> "StoredTable":
        """Create an empty table if it does not already exist."""
        return self if self.exists else self._commit(schema, [], notes)

    def replace(self, rows: DataFrame, **notes: Any) -> "StoredTable":
        return self._commit(rows.schema, [self._write_part(rows)], notes)

    def append(self, rows: DataFrame, **notes: Any) -> "StoredTable":
        return self._commit(
            rows.schema, [*self._current.parts, self._write_part(rows)], notes
        )

    def annotate(self, **notes: Any) -> "StoredTable":
        return self._commit(self._schema, self._current.parts, notes)

    def upsert(self, rows: DataFrame, **notes: Any) -> "StoredTable":
        """Merge duplicate keys within the batch using the table's upsert rule, then append it."""
        return self.append(self._rule.merged(rows), **notes)

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> "StoredTable":
        """Append the rows whose keys are not already in the table."""
        return self.append(self.missing(rows, keys))

    def missing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not in the table."""
        if not self.has_data:
            return rows
        return rows.join(self.read().select(*keys), list(keys), "left_anti").select(
            *rows.columns
        )

    def adopt(
        self, source: str | None, schema: StructType, *, append: bool, **notes: Any
    ) -> None:
        """Move a Parquet directory staged by this run into the table and commit it. ``None`` means no rows."""
        parts = list(self._current.parts) if append else []
        if source:
            parts.append(self._new_part())
            self._folder.move_in(source, parts[-1])
        self._commit(schema, parts, notes)

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._current.schema)

    def _compact(self, schema: StructType) -> None:
        # Include an older part only if it is no larger than all newer parts combined: O(log n) rewrites per row.
        parts = self._current.parts
        sizes = [self._folder.size(part) for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._commit(
            schema,
            [*parts[:start], self._write_part(self._read_parts(parts[start:], schema))],
            {},
        )

    def _read_parts(self, parts: list[str], schema: StructType) -> DataFrame:
        if not self._rule or len(parts) <= 1:
            return self._scan(parts, schema)
        base_df = self._scan(parts[:1], schema)
        updates_df = self._scan(parts[1:], schema)
        return merge_into(
            base_df, updates_df, self._rule.keys, self._rule.merged
        ).select(*schema.names)

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.path}/{part}" for part in parts]
        reader = self.spark.read.schema(schema)
        if not self._partition_by:
            return reader.parquet(*paths)
        # Partition discovery supports only one root directory per scan.
        return union_all(reader.parquet(path) for path in paths).select(*schema.names)

    def _new_part(self) -> str:
        return _part_prefix(self.version + 1) + uuid.uuid4().hex[:12]

    def _write_part(self, rows: DataFrame) -> str:
        part = self._new_part()
        output_df = self._layout(rows) if self._layout else rows
        output_df.write.partitionBy(*self._partition_by).parquet(f"{self.path}/{part}")
        return part

    def _load(self, version: int) -> Version:
        return Version(
            **json.loads(self._folder.read_text(f"_versions/{version:010d}.json"))
        )

    def _commit(
        self, schema: StructType, parts: list[str], notes: dict[str, Any]
    ) -> "StoredTable":
        rule = self._rule and asdict(self._rule)
        snapshot = Version(
            self.version + 1, schema.jsonValue(), parts, {**self.notes, **notes}, rule
        )
        self._folder.create_text(
            f"_versions/{snapshot.number:010d}.json",
            json.dumps(asdict(snapshot)),
            f"_versions/{uuid.uuid4().hex}.draft",
        )
        self._current = snapshot
        if len(parts) > self._max_parts:
            self._compact(schema)
        return self


def data_file() -> Column:
    """Return each row's data file path relative to the table root. For unpartitioned tables only."""
    return substring_index("_metadata.file_path", "/", -3)


def _part_prefix(version: int) -> str:
    return f"data/{version:010d}-"


@dataclass(frozen=True)
class WriteTarget:
    """Destination table, columns and write mode for one output of ``write_split``."""

    table: StoredTable
    columns: Sequence[str]
    append: bool = False


def write_split(
    rows: DataFrame, is_rejected: Column, accepted: WriteTarget, rejected: WriteTarget
) -> None:
    """Write accepted and rejected rows to two unpartitioned tables in a single pass over ``rows``.

    Rejected rows are committed first, so accepted rows are never visible before the rejected ones are quarantined.
    """
    staging = Folder(
        rows.sparkSession, f"{accepted.table.path}/_staging/{uuid.uuid4().hex}"
    )
    tagged_df = rows.withColumn(
        "side", when(is_rejected, "rejected").otherwise("accepted")
    )
    # Both outputs share one file schema. Columns used by only one output are null in the other.
    exclusive_cols = [
        when(col("side") == side, col(name)).alias(name)
        for side, this_target, other_target in (
            ("accepted", accepted, rejected),
            ("rejected", rejected, accepted),
        )
        for name in this_target.columns
        if name not in other_target.columns
    ]
    shared_cols = [name for name in accepted.columns if name in rejected.columns]
    tagged_df.select("side", *shared_cols, *exclusive_cols).write.partitionBy(
        "side"
    ).parquet(staging.path)
    for partition_dir, target in (
        ("side=rejected", rejected),
        ("side=accepted", accepted),
    ):
        source = (
            f"{staging.path}/{partition_dir}" if staging.has(partition_dir) else None
        )
        target.table.adopt(
            source, rows.select(*target.columns).schema, append=target.append
        )
