"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def __truediv__(self, name: str) -> FileSystemPath:
        return FileSystemPath(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for APIs that would resolve a relative path against a different base."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry name in sort order that matches a glob pattern, without fetching the others."""
        matches = self._file_system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_path = FileSystemPath(self._spark, f"{self.path}.{uuid4().hex}.pending")
        with closing(self._file_system.create(temp_path._path, False)) as stream:
            stream.write(content)
        temp_path.move_to(self)

    def move_to(self, target: FileSystemPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(target.path)


class ManagedPath(FileSystemPath):
    """A ``ManagedDirectory`` or a path inside one. These are the only paths that this library ever deletes."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


class ManagedDirectory(ManagedPath):
    """A newly created directory with a unique name."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self._file_system.mkdirs(self._path)

    def entries(self) -> list[ManagedPath]:
        return [
            ManagedPath(self._spark, f"{self.path}/{name}") for name in self.names()
        ]

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
