"""Small-file operations on Spark's configured Hadoop file system."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Length of the random hex suffix that makes a new folder name unique.
TAG_DIGITS = 16


class HadoopPath:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def matches(self) -> list[str]:
        """Return the paths matching this glob pattern, sorted by name."""
        return [status.getPath().toString() for status in self._glob()]

    def last_match(self) -> str | None:
        """Return the last glob match, or None, without fetching the others from the JVM."""
        statuses = self._glob()
        return (
            statuses[len(statuses) - 1].getPath().toString() if len(statuses) else None
        )

    def exists(self) -> bool:
        return len(self._glob()) > 0

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or [] if it does not exist."""
        statuses = (
            self._system.listStatus(self._path)
            if self._system.exists(self._path)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def move_to(self, path: str) -> None:
        """Rename to a path on the same file system. The target must not exist."""
        target = HadoopPath(self._spark, path)._path
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"cannot move {self} to {path}")

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically, raising FileExistsError if it already exists.

        Only file systems like HDFS guarantee that one of two concurrent writers is rejected.
        """
        temp_file = HadoopPath(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_file._path, self._path
        ):
            self._system.delete(temp_file._path, False)
            raise FileExistsError(str(self))

    def _glob(self) -> Sequence:
        return self._system.globStatus(self._path) or []


class ManagedFolder(HadoopPath):
    """A uniquely named folder created by this run. A run may only delete its managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:TAG_DIGITS]}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
