"""File system helpers for publishing to any storage that Spark can access."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def entries(self) -> list[str]:
        """Return the sorted names of the files and subdirectories in this directory."""
        fs, path = self._locate(self.path)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        fs, path = self._locate(f"{self.path}/{name}")
        return fs.exists(path)

    def address(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._locate(self.path)
        return fs.makeQualified(path).toUri().toString()

    def write_bytes(self, name: str, content: bytes) -> str:
        """Create a small file and return its fully qualified URI. Fails if the file exists."""
        fs, path = self._locate(f"{self.path}/{name}")
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return fs.makeQualified(path).toUri().toString()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if the file exists."""
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        fs, path = self._locate(f"{self.path}/{name}")
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _locate(self, location: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ScratchFolder(Folder):
    """A uniquely named temporary directory under ``parent``, deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        fs, path = self._locate(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        fs, path = self._locate(self.path)
        fs.delete(path, True)
