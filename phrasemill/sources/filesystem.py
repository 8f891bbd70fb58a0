"""File operations missing from the DataFrame API, for any file system that Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]

    def create_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted recursively when the application exits."""
        if self._files.exists(self._path):
            raise FileExistsError(self.uri())
        self.create_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def passing_folder(self) -> Iterator[None]:
        """Create a temporary folder and delete it recursively when the ``with`` block exits."""
        self.create_temporary_folder()
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def create_empty_file(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()
