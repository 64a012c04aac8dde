"""Utilities for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.url: str = self._fs.makeQualified(path).toString()

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.url = f"{self.url}/{name}"
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path(self.url))

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        matches = self._fs.globStatus(self._path(f"{self.url}/{pattern}")) or []
        return sorted(
            match.getPath().toString()[len(self.url) + 1 :] for match in matches
        )

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._fs.getContentSummary(self._path(self.url)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(f"{self.url}/{name}"))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{self.url}/.{uuid.uuid4().hex}")
        target_path = self._path(f"{self.url}/{name}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.url}/{name} was written by another run")


class ScratchFolder:
    """A uniquely named temporary subfolder, deleted when the Spark application exits unless removed earlier."""

    def __init__(self, parent: Folder):
        self.url = (parent / uuid.uuid4().hex).url
        self._fs, self._location = parent._fs, parent._path(self.url)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)


class Journal:
    """An append-only log of JSON entries, numbered from 1 and stored one per file. Assumes a single writer.

    Only an empty journal is treated as a first run; an unreadable entry raises an error.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._known = 0

    def __len__(self) -> int:
        """Count the entries by exponential search, because listing a long journal would be slow."""
        step = 1
        while step:
            if (self.folder / self._name(self._known + step)).exists():
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def entry(self, entry_no: int) -> dict[str, Any]:
        return json.loads(self.folder.read_text(self._name(entry_no)))

    def entries(self, after: int = 0) -> list[dict[str, Any]]:
        return [self.entry(entry_no) for entry_no in range(after + 1, len(self) + 1)]

    def last(self) -> dict[str, Any] | None:
        entry_no = len(self)
        return self.entry(entry_no) if entry_no else None

    def write(self, entry_no: int, entry: dict[str, Any]) -> None:
        """Write entry `entry_no`. Fails if a concurrent run has already written it."""
        self.folder.create_text(self._name(entry_no), json.dumps(entry))

    @staticmethod
    def _name(entry_no: int) -> str:
        return f"{entry_no:010d}.json"
