"""A copy-on-write table where updates and deletes rewrite only the affected partitions."""

import sys
import uuid
from collections.abc import Collection, Mapping
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rowsteward.operators.updates import (
    UPDATED_COLUMN,
    delete_where,
    is_true,
    update_where,
)
from rowsteward.sources.stored_table import StoredTable

# The two partition directory levels under ``data/``.
_PARTITION, _WRITE = "partition_label", "write_id"


class ChangeResult(NamedTuple):
    """Row counts and rewritten partitions for a change. ``moved`` counts updated rows that changed partition."""

    updated: int
    moved: int
    deleted: int
    rewritten: list[str]


class PartitionedTable(StoredTable):
    """A table partitioned by ``column``, computed from ``label``, a string expression that is never null or empty.

    Each version lists one directory per partition. A change writes new directories for partitions with added, removed
    or updated rows, and commits them together with the unchanged ones. Filters on ``column`` prune partitions.
    """

    def __init__(self, spark: SparkSession, path: str, column: str, label: Column):
        super().__init__(spark, path, max_parts=sys.maxsize)
        self._column = column
        self._label = label

    @property
    def partitions(self) -> dict[str, str]:
        """Mapping from partition label to directory, relative to the table path."""
        return {
            unquote(part.split("/")[1].partition("=")[2]): part
            for part in self._current.parts
        }

    def replace(self, rows: DataFrame, **notes: Any) -> "PartitionedTable":
        return self._swap(
            rows.select(self._label.alias(self._column), "*"), self.partitions, notes
        )

    def modify(
        self,
        change_id: str,
        delete: Column,
        update: Column,
        assignments: Mapping[str, Column],
    ) -> ChangeResult:
        """Atomically delete rows matching ``delete`` and apply ``assignments`` to remaining rows matching ``update``.

        All expressions see pre-update values, and null predicates count as false. Replaying a committed
        ``change_id`` is a no-op that returns the original result, so an interrupted job is safe to retry.
        """
        applied = self.notes.get("applied", {})
        if change_id in applied:
            return ChangeResult(*applied[change_id])
        result = self._plan(delete, update, assignments)
        affected_df = self.read().filter(col(self._column).isin(result.rewritten))
        updated_df = self._updated(
            delete_where(affected_df, delete), update, assignments
        ).drop(UPDATED_COLUMN)
        self._swap(
            updated_df, result.rewritten, {"applied": applied | {change_id: result}}
        )
        return result

    def _plan(
        self, delete: Column, update: Column, assignments: Mapping[str, Column]
    ) -> ChangeResult:
        """Compute the row counts and affected partition labels in a single scan with predicate pushdown."""
        row = struct(*self._schema.names)
        label = col(self._column)
        is_deleted = col("_is_deleted")
        old_row = col("_old")
        matched_df = (
            self.read()
            .filter(delete | update)
            .withColumns({"_is_deleted": is_true(delete), "_old": row})
        )
        is_changed = is_deleted | ~old_row.eqNullSafe(row)
        labels = (
            collect_set(when(is_changed, label_col))
            for label_col in (old_row[self._column], label)
        )
        counts = map(
            count_if, (col(UPDATED_COLUMN), old_row[self._column] != label, is_deleted)
        )
        return ChangeResult(
            *self._updated(matched_df, ~is_deleted, assignments)
            .agg(*counts, _sorted_union(*labels))
            .first()
        )

    def _updated(
        self, rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
    ) -> DataFrame:
        return update_where(rows, condition, assignments).withColumn(
            self._column, self._label
        )

    def _swap(
        self, rows: DataFrame, replaced_labels: Collection[str], notes: dict[str, Any]
    ) -> "PartitionedTable":
        """Replace partitions. Each task writes its own rows, avoiding a shuffle and single-task partition writes."""
        write_id = uuid.uuid4().hex
        output_df = rows.withColumns(
            {_PARTITION: col(self._column), _WRITE: lit(write_id)}
        )
        output_df.write.partitionBy(_PARTITION, _WRITE).parquet(
            f"{self.path}/data", mode="append"
        )
        unchanged = [
            part
            for label, part in self.partitions.items()
            if label not in replaced_labels
        ]
        return self._commit(
            rows.schema,
            sorted([*unchanged, *self._folder.matches(f"data/*/{_WRITE}={write_id}")]),
            notes,
        )

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        if not parts:
            return super()._scan(parts, schema)
        # The label is also stored in the data files, for readers that do not use partition discovery.
        reader = self.spark.read.schema(
            f"{schema.toDDL()}, {_PARTITION} string, {_WRITE} string"
        )
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *(f"{self.path}/{part}" for part in parts)
        )
        return df.withColumn(self._column, col(_PARTITION)).select(*schema.names)


def _sorted_union(left: Column, right: Column) -> Column:
    return sort_array(array_union(left, right))
