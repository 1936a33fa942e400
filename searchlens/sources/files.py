"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the absolute URI, including scheme and authority, with local symlinks resolved."""
        fs, path = self._open()
        uri = fs.makeQualified(path).toUri()
        return (
            Path(uri.getPath()).resolve().as_uri()
            if uri.getScheme() == "file"
            else uri.toASCIIString()
        )

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._open()
        return fs.getFileStatus(path).isFile()

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def child_names(self) -> Iterator[str]:
        """List the entry names in this folder. A missing path yields nothing, and a file yields its own name."""
        fs, path = self._open()
        return (
            entry.getPath().getName()
            for entry in (fs.listStatus(path) if fs.exists(path) else [])
        )

    def complete_children(self, pattern: str) -> list[Location]:
        """Return the subfolders that match a glob pattern and have a ``_SUCCESS`` marker."""
        fs, marker_glob = (self / pattern / "_SUCCESS")._open()
        return [
            self / marker.getPath().getParent().getName()
            for marker in fs.globStatus(marker_glob) or []
        ]

    def read_json(self) -> Any:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a small JSON file. The file must not already exist."""
        fs, path = self._open()
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.uri)

    def move_to(self, target: Location) -> None:
        """Move this file within the same file system. ``target`` must not already exist."""
        (fs, path), (_, destination) = self._open(), target._open()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise FileExistsError(target.uri)


class TemporaryFolder(Location):
    """A new, uniquely named subfolder that is deleted by ``discard`` or on application exit.

    If ``outlasts_a_stop`` is true, only ``discard`` deletes it.
    """

    def __init__(self, parent: Location, prefix: str, outlasts_a_stop: bool = False):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        fs, path = self._open()
        fs.mkdirs(path)
        if not outlasts_a_stop:
            fs.deleteOnExit(path)

    def discard(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
