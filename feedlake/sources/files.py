"""Directory listings, renames and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from functools import cached_property, lru_cache
from types import SimpleNamespace
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext) -> SimpleNamespace:
    """Return cached Py4J handles to the Hadoop file system API."""
    hadoop_fs = context._jvm.org.apache.hadoop.fs
    return SimpleNamespace(
        path=hadoop_fs.Path,
        paths_of=hadoop_fs.FileUtil.stat2Paths,
        as_sequence=context._jvm.scala.Predef.genericWrapArray,
        configuration=context._jsc.hadoopConfiguration(),
    )


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = _hadoop(spark.sparkContext)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Spark readers."""
        qualified = self._fs.makeQualified(self._hadoop_path).toString()
        return self._hadoop.path(qualified).toUri().toASCIIString()

    def contains(self, other: Location) -> bool:
        """Return whether `other` is this location or one of its descendants."""
        return f"{other.uri()}/".startswith(f"{self.uri()}/")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        matches = self._fs.globStatus((self / pattern)._hadoop_path)
        if not matches:
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per path.
        paths = (
            self._hadoop.as_sequence(self._hadoop.paths_of(matches))
            .mkString("\0")
            .split("\0")
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def move_to(self, target: Location) -> None:
        """Rename to `target`. Raises FileExistsError if it already exists."""
        if self._fs.exists(target._hadoop_path):
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def merge_into(self, target: Location, depth: int) -> None:
        """Move partitions that are missing from `target` into it, recursing up to `depth` levels.

        Whole subtrees are moved where possible to minimize renames.
        """
        if not target.exists():
            self.move_to(target)
        elif depth:
            for name in self.glob("*=*"):
                (self / name).merge_into(target / name, depth - 1)

    def touch(self) -> None:
        """Create an empty marker file."""
        self._fs.createNewFile(self._hadoop_path)

    def write_json(self, content: Any) -> None:
        """Atomically create a small JSON marker file."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        stream = self._fs.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @cached_property
    def _hadoop_path(self) -> Any:
        return self._hadoop.path(self.path)

    @cached_property
    def _fs(self) -> Any:
        return self._hadoop_path.getFileSystem(self._hadoop.configuration)


class TempFolder(Location):
    """A temporary directory with a unique random name under `parent`.

    This is the only location type that supports deletion, since it can't hold pre-existing data.
    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_part(self, name: str) -> None:
        """Delete a file or subdirectory within this directory."""
        if not self.contains(self / name):
            raise ValueError(f"{name} does not lie within {self}")
        self._fs.delete((self / name)._hadoop_path, True)

    def __enter__(self) -> TempFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()
