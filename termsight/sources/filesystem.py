"""Small-file I/O and directory listing on any storage that Spark supports: HDFS, object stores or local disk."""

from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    n_bytes: int
    modified_at: datetime


class FileSystem:
    """Wrapper around the Hadoop FileSystem for ``root``, which PySpark does not expose publicly."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._tools = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._fs = self._path(str(root)).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def walk(self, folder: str) -> Iterator[FileInfo]:
        """Recursively yield every file under a folder, including hidden and empty files."""
        entries = self._fs.listStatus(self._path(str(folder)))
        for entry in (entries[i] for i in range(len(entries))):
            path = entry.getPath().toString()
            if entry.isDirectory():
                yield from self.walk(path)
            else:
                yield FileInfo(
                    path,
                    entry.getLen(),
                    datetime.fromtimestamp(entry.getModificationTime() / 1000, UTC),
                )

    def n_bytes(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def copy(self, path: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        target_path = self._path(target)
        hadoop_conf = self._fs.getConf()
        self._tools.copy(
            self._fs,
            self._path(path),
            target_path.getFileSystem(hadoop_conf),
            target_path,
            False,
            False,
            hadoop_conf,
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        return self._fs.makeQualified(self._path(str(path))).toString()

    def signature(self, path: str) -> str:
        summary = self._fs.getContentSummary(self._path(path))
        modified_ms = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return f"{path}:{summary.getFileCount()}:{summary.getLength()}:{modified_ms}"

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)
