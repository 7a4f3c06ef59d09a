"""Read and write small text files on any file system that Spark can access."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, name: str = "") -> str:
        """Return the full path of `name`, or of the folder itself by default."""
        return f"{self._root}/{name}" if name else self._root

    def uri(self) -> str:
        """Return the folder's fully qualified URI, for readers that do not use Hadoop's defaults."""
        return self._files.makeQualified(self._locate("")).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._locate(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )

    def usage(self, name: str = "") -> tuple[int, int, int]:
        """Return a subfolder's size in bytes, file count and directory count."""
        summary = self._files.getContentSummary(self._locate(name))
        return summary.getLength(), summary.getFileCount(), summary.getDirectoryCount()

    def read(self, name: str) -> str:
        """Read a UTF-8 text file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.unfinished"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._locate(name))

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder. The destination must not exist."""
        self._files.mkdirs(self._locate(new_name).getParent())
        if self.exists(new_name):
            raise FileExistsError(
                f"Another job has already written {self.path(new_name)}"
            )
        if not self._files.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not move {self.path(name)} to {self.path(new_name)}")

    def _locate(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))


class StagingFolder(Folder):
    """A subfolder with a randomly generated name, so that it contains only this run's output.

    This is the only folder type that supports deletion.
    """

    def __init__(self, parent: Folder, prefix: str):
        self.name = prefix + uuid.uuid4().hex[:12]
        self.spark = parent.spark
        self._path_class = parent._path_class
        self._files = parent._files
        self._root = parent.path(self.name)

    def remove(self) -> None:
        """Recursively delete the staging folder."""
        self._files.delete(self._locate(""), True)
