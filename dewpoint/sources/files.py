"""Folder operations on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path in cluster storage. `folder / "name"` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def is_local(self) -> bool:
        """Return whether the path is on the local file system rather than distributed storage."""
        return self._resolve()[0].getUri().getScheme() == "file"

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def children(self) -> list[str]:
        """Return sorted child names, excluding those that Spark's readers treat as hidden."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not exist."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_once(self, write_fn: Callable[[str], None]) -> None:
        """Create this folder with `write_fn(path)`, unless an earlier attempt committed it.

        Data is staged in a hidden sibling folder and then renamed, so readers never see a partial
        write. Like Spark's streaming checkpoints, this relies on an atomic rename.
        """
        if not self.exists():
            parent = posixpath.dirname(self.path.rstrip("/"))
            staging = Folder(
                self.spark, posixpath.join(parent, f".pending-{uuid.uuid4().hex}")
            )
            write_fn(staging.path)
            staging.move_to(self)

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Yield a uniquely named hidden subfolder, and delete only that subfolder on exit."""
        child = (self / f".temporary-{uuid.uuid4().hex}").create()
        try:
            yield child
        finally:
            file_system, path = child._resolve()
            file_system.delete(path, True)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
