"""File operations that PySpark does not expose, using the Hadoop FileSystem for the given path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


class SharedFolder:
    """A directory accessible to all executors. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves to the same location on every node."""
        return self._system.makeQualified(self._at("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists. By default, check the directory itself."""
        return self._system.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file. Fails if the file already exists."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def commit(self, name: str) -> None:
        """Write a commit marker to a subdirectory. Creating an empty file is atomic even where renaming is not."""
        self.write_text(f"{name}/{_COMMIT_MARKER}", "")

    def committed(self) -> list[str]:
        """Return the sorted names of the committed subdirectories."""
        entries = self._system.listStatus(self._at("")) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if self.exists(f"{name}/{_COMMIT_MARKER}"))

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(SharedFolder):
    """A randomly named temporary directory under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/cardtrail-scratch-{uuid.uuid4().hex}")
        self._system.mkdirs(self._at(""))
        self._system.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._at(""), True)
        self._system.cancelDeleteOnExit(self._at(""))
