"""The output directory for a job's tables, quarantined rows and streaming checkpoints."""

import hashlib
import logging
import uuid
from typing import Any

from pyspark.sql import SparkSession

from rowsteward.plans.checkpoints import get_shared_checkpoint_dir
from rowsteward.sources.files import Folder
from rowsteward.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


class Workspace:
    """A job's output directory. Rerunning a job with the same directory resumes it.

    If ``output_dir`` is omitted, a new directory under the cluster's shared checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        root_dir = str(
            output_dir
            or f"{get_shared_checkpoint_dir(spark)}/rowsteward-{uuid.uuid4().hex}"
        ).rstrip("/")
        # Use an absolute path, since the catalog resolves relative paths against its warehouse directory.
        self.path = Folder(spark, root_dir).absolute()
        log.info("Output folder: %s", self.path)

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str, **options: Any) -> StoredTable:
        return StoredTable(self.spark, self.folder(name), **options)

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.folder(f"_progress/{stream_name}")

    def schema_name(self, prefix: str) -> str:
        """Return a catalog schema name unique to this workspace, so that separate runs do not collide."""
        return f"{prefix}_{hashlib.sha256(self.path.encode()).hexdigest()[:12]}"
