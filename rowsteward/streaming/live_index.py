"""Incrementally maintained bitmap indexes over a stored table.

An index maps each ``term`` to bitmap *words* covering 64 consecutive row IDs, with a bit set for each row that has
the term. A batch is applied by XORing in the bits for the before and after images of the affected rows. Unchanged
terms cancel out, the existing index is never read, and the amount written depends only on the batch.

Each index records the table version it reflects, so a crash or replayed batch cannot apply a change twice.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    bit_xor,
    col,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftright,
)

from rowsteward.functions.bits import set_bit_positions, bit_mask
from rowsteward.operators.joins import lookup_join
from rowsteward.plans.checkpoints import (
    write_scratch_table,
    write_scratch_table_and_measure,
)
from rowsteward.plans.shaping import run_concurrently, union_all
from rowsteward.sources.stored_table import StoredTable, Transform
from rowsteward.sources.upserts import UpsertRule
from rowsteward.sources.workspace import Workspace

_WORD_SHIFT = 6

# Row lookups filter on about 2**5 ID ranges, so Parquet predicate pushdown can skip the remaining data.
_RANGE_BITS = 5


def sorted_by(*columns: str) -> Transform:
    """Return a layout giving each file a narrow range of the first column. Later columns split skewed values."""
    return lambda df: df.repartitionByRange(*columns).sortWithinPartitions(*columns)


class IndexedTable:
    """A ``table`` keyed by ``scope`` and the integer ``row_id``, with one bitmap index per entry in ``terms``.

    ``terms`` maps each index name to an array of a row's distinct terms; null terms are ignored. A write with a null
    row ID is a truncate and affects its entire scope. For best performance, lay out the table ``sorted_by`` row ID.
    """

    def __init__(
        self,
        workspace: Workspace,
        table: StoredTable,
        row_id: str,
        terms: Mapping[str, Column],
        scope: Sequence[str] = (),
    ):
        self.table = table
        self.word = [*scope, "word"]
        self._row_id = row_id
        self._scope = list(scope)
        self._key = [*scope, row_id]
        self._terms = terms
        rule = UpsertRule(
            ["term", *self.word], {"bits": "bit_xor(bits)"}, where="bits <> 0"
        )
        self.indexes = {
            name: workspace.table(name, rule=rule, layout=sorted_by("term", "word"))
            for name in terms
        }

    def refresh(self) -> None:
        """Update all indexes to the table's current version. New indexes are built from the full table."""
        versions = {
            name: index.notes.get("reflects", 0) for name, index in self.indexes.items()
        }
        for version in set(versions.values()) - {self.table.version}:
            changes_df = self._both_states(version) if version else self.table.read()
            refresh_tasks = (
                partial(self._flip, name, changes_df)
                for name in versions
                if versions[name] == version
            )
            run_concurrently(self.table.spark, *refresh_tasks)

    def words(self, index_name: str, condition: Column) -> DataFrame:
        """Return a bitmap (``bits`` per word) of the rows with a ``term`` matching ``condition``."""
        return (
            self.indexes[index_name]
            .read()
            .filter(condition)
            .groupBy(*self.word)
            .agg(bit_or("bits").alias("bits"))
        )

    def both(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Intersect two bitmaps returned by ``words``."""
        joined_df = left_df.join(
            right_df.withColumnRenamed("bits", "other_bits"), self.word
        )
        return joined_df.select(
            *self.word, col("bits").bitwiseAND(col("other_bits")).alias("bits")
        ).filter("bits <> 0")

    def fetch(self, bitmap_df: DataFrame, *derived_cols: Column) -> DataFrame:
        """Fetch the current row for each set bit, adding ``derived_cols`` and any extra columns of ``bitmap_df``."""
        positions_df = bitmap_df.withColumn(
            "place", explode(set_bit_positions(col("bits")))
        )
        ids_df = positions_df.withColumn(
            self._row_id, shiftleft("word", _WORD_SHIFT) + col("place")
        )
        matches_df, in_range = self._stored_with_ranges(
            ids_df.drop("word", "bits", "place")
        )
        keys_df = matches_df.select(*self._key).distinct()
        current_df = lookup_join(
            self.table.read().filter(in_range), keys_df, self._key, "left_semi"
        )
        return matches_df.join(current_df.select("*", *derived_cols), self._key)

    def _both_states(self, version: int) -> DataFrame:
        """Return the before and after images of the rows that may have changed since ``version``."""
        written_df = self.table.written_after(version).select(*self._key)
        keys_df, in_range = self._stored_with_ranges(written_df.dropna().distinct())
        truncates_df = (
            written_df.filter(col(self._row_id).isNull())
            .select(*self._scope)
            .distinct()
        )
        has_truncates = bool(self._scope) and not truncates_df.isEmpty()

        def filter_affected(df: DataFrame) -> DataFrame:
            rewritten_df = lookup_join(
                df.filter(in_range), keys_df, self._key, "left_semi"
            )
            if not has_truncates:
                return rewritten_df
            untruncated_df = lookup_join(
                rewritten_df, truncates_df, self._scope, "left_anti"
            )
            return untruncated_df.unionByName(
                lookup_join(df, truncates_df, self._scope, "left_semi")
            )

        row_images = run_concurrently(
            self.table.spark,
            lambda: filter_affected(self.table.read(version)),
            lambda: filter_affected(self.table.read()),
        )
        return write_scratch_table(union_all(row_images))

    def _flip(self, index_name: str, changes_df: DataFrame) -> None:
        row_id = col(self._row_id)
        masks_df = changes_df.select(
            explode(array_compact(self._terms[index_name])).alias("term"),
            *self._scope,
            shiftright(row_id, _WORD_SHIFT).alias("word"),
            bit_mask(pmod(row_id, lit(1 << _WORD_SHIFT))).alias("bits"),
        )
        delta_df = (
            masks_df.groupBy("term", *self.word)
            .agg(bit_xor("bits").alias("bits"))
            .filter("bits <> 0")
        )
        self.indexes[index_name].append(delta_df, reflects=self.table.version)

    def _stored_with_ranges(self, keys_df: DataFrame) -> tuple[DataFrame, Column]:
        """Materialize ``keys_df`` and return it with a predicate that covers all its row IDs in a few ranges."""
        row_id = col(self._row_id)
        min_max = array(F.min(row_id), F.max(row_id))
        keys_df, (min_id, max_id) = write_scratch_table_and_measure(keys_df, min_max)
        if min_id is None:
            return keys_df, lit(False)
        bucket = shiftright(
            row_id, max((max_id - min_id).bit_length() - _RANGE_BITS, 0)
        )
        predicates = (
            row_id.between(*bounds)
            for _, bounds in keys_df.groupBy(bucket).agg(min_max).collect()
        )
        return keys_df, reduce(operator.or_, predicates)
