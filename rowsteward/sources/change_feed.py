"""A file-based change feed that subscribers consume as a stream."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from rowsteward.sources.files import Folder
from rowsteward.sources.inputs import stream_files
from rowsteward.sources.schemas import SCHEMAS

_CHANGES_SCHEMA = SCHEMAS["sale_changes"]


class ChangeFeed:
    """A feed with one Parquet directory per batch under ``published/``, named after its first sequence number.

    Each batch is staged under ``drafts/`` and committed with a rename, so readers never see a partial batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def last_publication(self) -> DataFrame | None:
        latest_batch = self._folder.last_match("published", "*")
        return (
            self.spark.read.schema(_CHANGES_SCHEMA).parquet(
                f"{self.path}/published/{latest_batch}"
            )
            if latest_batch
            else None
        )

    def append(self, changes_df: DataFrame, first_seq: int) -> None:
        """Publish a batch of changes numbered from ``first_seq``. Fails if a batch already starts at that number."""
        staging_path = f"{self.path}/drafts/{uuid.uuid4().hex}"
        changes_df.write.parquet(staging_path)
        self._folder.move_in(staging_path, f"published/{first_seq:019d}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(_CHANGES_SCHEMA).parquet(
            f"{self.path}/published/*"
        )

    def follow(self) -> DataFrame:
        return stream_files(self.spark, f"{self.path}/published/*", _CHANGES_SCHEMA)
