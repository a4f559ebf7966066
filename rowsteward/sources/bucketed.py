"""Standard catalog tables, bucketed by key so that joins and merges do not shuffle them."""

import logging
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from rowsteward.settings import shuffle_partitions
from rowsteward.sources.catalog import CatalogSchema
from rowsteward.sources.workspace import Workspace

log = logging.getLogger(__name__)


class BucketedTable:
    """A bucketed table in a catalog schema. Its location holds exactly its current rows, so readers need no library.

    Each snapshot is written to a new directory, and the catalog entry is then pointed at it; earlier snapshots stay
    readable as versions of the stored table. The bucket count is the shuffle partition count at the first write.
    A catalog entry that is missing, or stale after a crash, is repaired when the table is opened.
    """

    def __init__(
        self,
        workspace: Workspace,
        schema: CatalogSchema,
        name: str,
        keys: Sequence[str],
    ):
        self.keys = list(keys)
        self._schema = schema
        self._name = name
        self._stored = workspace.table(name)
        if self.exists:
            self._publish()

    @property
    def exists(self) -> bool:
        return self._stored.exists

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata, also exposed as table properties in the catalog."""
        return self._stored.notes

    def read(self) -> DataFrame:
        return self._schema.read(self._name)

    def replace(self, rows: DataFrame, is_bucketed: bool = False, **notes: Any) -> None:
        """Write a new snapshot. Set ``is_bucketed`` if ``rows`` comes from a join with this table on its keys."""
        num_buckets = self.notes.get("buckets", shuffle_partitions(rows.sparkSession))
        staging_table = f"draft_{uuid.uuid4().hex}"
        staging_path = f"{self._stored.path}/drafts/{staging_table}"
        partitioned_df = (
            rows if is_bucketed else rows.repartition(num_buckets, *self.keys)
        )
        writer = partitioned_df.write.bucketBy(num_buckets, self.keys).sortBy(self.keys)
        writer.saveAsTable(
            self._schema.qualified(staging_table), "parquet", path=staging_path
        )
        rows.sparkSession.sql(f"DROP TABLE {self._schema.qualified(staging_table)}")
        self._stored.adopt(
            staging_path, rows.schema, append=False, buckets=num_buckets, **notes
        )
        self._publish()

    def _publish(self) -> None:
        stored_table = self._stored
        layout = (
            stored_table.location,
            stored_table.read().schema,
            self.keys,
            self.notes["buckets"],
        )
        self._schema.attach_bucketed(self._name, stored_table.path, *layout)
        self._schema.set_properties(self._name, self.notes)
        log.info(
            "Table %s is at version %d",
            self._schema.qualified(self._name),
            stored_table.version,
        )
