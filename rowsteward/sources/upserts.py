"""Merge-on-read rules that combine upserted batches into a table's current state.

Rules are stored with the table as plain text, so readers do not depend on the source feed or the writer job.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowsteward.operators.updates import filter_after_last_truncate


@dataclass(frozen=True)
class UpsertRule:
    """Merges rows with the same ``keys``, using the SQL aggregate in ``merge`` for each non-key column.

    Aggregates must accept their own output as input. Readers see the merged rows filtered by ``where`` and
    projected to ``shown``. Rows matching ``truncate`` hide earlier rows (by ``seq``) in the same ``scope``.
    """

    keys: Sequence[str]
    merge: Mapping[str, str] = field(default_factory=dict)
    shown: Sequence[str] = ("*",)
    where: str = "true"
    truncate: str | None = None
    scope: Sequence[str] = ()

    def merged(self, df: DataFrame) -> DataFrame:
        if not self.merge:
            return df.select(*self.keys).distinct()
        return df.groupBy(*self.keys).agg(
            *(expr(agg_sql).alias(name) for name, agg_sql in self.merge.items())
        )

    def visible(self, merged_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        """Return the rows visible to readers. Truncates are read from ``raw_df`` to allow predicate pushdown."""
        visible_df = merged_df.filter(self.where)
        if self.truncate:
            visible_df = filter_after_last_truncate(
                visible_df, raw_df.filter(self.truncate), self.scope
            )
        return visible_df.selectExpr(*self.shown)


def latest_by(position: str, columns: Sequence[str]) -> dict[str, str]:
    """Build aggregates that keep the row with the highest ``position``. Tied rows must be exact duplicates."""
    return {name: f"max_by({name}, {position})" for name in columns} | {
        position: f"max({position})"
    }
