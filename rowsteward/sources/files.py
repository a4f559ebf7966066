"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. All file names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return this directory's path, resolved against the working directory if it is relative."""
        hadoop_path = self._hadoop_path(self.path)
        return (
            self.path
            if hadoop_path.isAbsolute()
            else self._files.makeQualified(hadoop_path).toString()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def last_match(self, subdir: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``subdir`` that matches a glob pattern, or None."""
        statuses = self._files.globStatus(self._at(f"{subdir}/{pattern}"))
        return statuses[-1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        split_paths = (
            status.getPath().toString().split("/")
            for status in self._files.globStatus(self._at(pattern)) or ()
        )
        return [
            "/".join(segments[-pattern.count("/") - 1 :]) for segments in split_paths
        ]

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, staging_name: str) -> None:
        """Create a file atomically by writing to ``staging_name`` and then renaming it."""
        stream = self._files.create(self._at(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(f"{self.path}/{staging_name}", name)

    def remove(self) -> None:
        """Delete this directory recursively. Only use on directories created by the current run."""
        self._files.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Delete this directory when the application exits. Only use on directories created by the current run."""
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def move_in(self, source_path: str, name: str) -> None:
        """Move ``source_path`` to ``name`` in this directory. Never overwrites an existing path."""
        target_path = self._at(name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._hadoop_path(source_path), target_path
        ):
            raise FileExistsError(
                f"Cannot create {self.path}/{name}; is another job writing here?"
            )
