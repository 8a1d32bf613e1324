"""Folder operations for sinks, on any file system that Spark can write to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Folders this process has created and not yet deleted. Only these may be deleted.
_created_paths: set[str] = set()


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def is_own(self) -> bool:
        """Whether this process created the folder and is therefore allowed to delete it."""
        return self.path in _created_paths

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the URI that tasks use to access the folder through Arrow file systems."""
        return re.sub(r"^s3[an]:", "s3:", self.uri())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Concatenate the paths in the JVM, because one Py4J call per entry is slow for large listings.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def make(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path) and file_system.mkdirs(path):
            _created_paths.add(self.path)

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist yet."""
        file_system, path = self._resolve()
        destination = target._resolve()[1]
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(path, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def publish(self, target: Folder, subfolders: Sequence[str] = ()) -> None:
        """Move staged output to ``target`` and record it and its ``subfolders`` as owned by this process."""
        self.move_to(target)
        _created_paths.update(
            [target.path, *((target / name).path for name in subfolders)]
        )

    def discard_on_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must have been created by this process."""
        file_system, path = self._own()
        file_system.deleteOnExit(path)

    def discard(self) -> None:
        """Delete the folder recursively. It must have been created by this process."""
        file_system, path = self._own()
        file_system.delete(path, True)
        _created_paths.discard(self.path)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new staging subfolder that is hidden from readers and deleted when the context exits."""
        folder = self / f"_staging-{uuid.uuid4().hex}"
        folder.make()
        try:
            yield folder
        finally:
            folder.discard()

    def _own(self):
        if not self.is_own:
            raise PermissionError(f"{self.path} was not made by this run")
        return self._resolve()
