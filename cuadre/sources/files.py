"""File utilities for any file system that Spark is configured to use (HDFS, S3, local)."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden ones such as ``_SUCCESS``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. The file must not already exist."""
        temp_name = f"_{uuid4().hex}"
        stream = self._files.create(self._new_path(self._path, temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        source, target = (
            self._new_path(self._path, child) for child in (name, new_name)
        )
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(
                f"cannot move {source.toString()} to {target.toString()}"
            )

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


class RecordLog:
    """An append-only log of small JSON files, numbered from 1. ``latest`` is None if it is empty.

    Opening the log takes O(log n) existence checks and no directory listing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        self._count = bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=self._lacks
        )
        filename = self._name(self._count)
        self.latest = (
            json.loads(self._folder.read_text(filename)) if self._count else None
        )

    def append(self, record: Any) -> None:
        """Atomically append a record. Fails if another writer has appended in the meantime."""
        self._folder.publish_text(self._name(self._count + 1), json.dumps(record))
        self._count, self.latest = self._count + 1, record

    def _lacks(self, sequence_number: int) -> bool:
        return not self._folder.has(self._name(sequence_number))

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:012d}.json"
