"""Folder operations built on the Hadoop FileSystem API, so they work wherever Spark can write."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def names(self, pattern: str = "*") -> list[str]:
        """List the sorted entry names matching a glob pattern; empty if the folder is missing."""
        statuses = self._files.globStatus(self._location.suffix(f"/{pattern}")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self._files.createNewFile(self._location.suffix(f"/{name}"))

    def move_to(self, target: "Folder") -> None:
        """Rename the folder or file at this path to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A newly created folder with a random suffix. This library deletes no other folders."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)
