"""Utilities for folders and small metadata files on any file system Spark is configured for.

The library only deletes folders created by the current process. Folders left over from earlier runs
are reported, and cleanup is left to the storage administrator.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Unique names of the folders that this process has created and not yet deleted.
_OWN_NAMES: set[str] = set()


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._own_path = self._hadoop_path(self.path)
        self._files = self._own_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path with its scheme, independent of the working directory."""
        return self._files.makeQualified(self._own_path).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._own_path)

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called ``name``."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, or an empty list if the folder is missing."""
        entries = self._files.listStatus(self._own_path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._own_path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another job has written {self.path}/{name}")

    def move_to(self, target: "Folder") -> None:
        """Move the folder or file at this path to ``target``, which must not exist."""
        self._files.mkdirs(target._own_path.getParent())
        if target.exists() or not self._files.rename(self._own_path, target._own_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def new_folder(self, prefix: str) -> "Folder":
        """Return a uniquely named subfolder owned by this process, without creating it."""
        name = f"{prefix}-{uuid4().hex}"
        _OWN_NAMES.add(name)
        return self / name

    def remove_if_own(self) -> bool:
        """Delete the folder if this process owns it via ``new_folder``; return True if deleted."""
        if self.name not in _OWN_NAMES:
            return False
        if not self._files.delete(self._own_path, True) and self.exists():
            raise OSError(f"cannot remove {self.path}")
        _OWN_NAMES.discard(self.name)
        return True

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self.new_folder(prefix)
        self._files.mkdirs(folder._own_path)
        self._files.deleteOnExit(folder._own_path)
        return folder.path

    @contextmanager
    def brief_folder(self, prefix: str) -> Iterator["Folder"]:
        """Yield a subfolder from ``new_folder`` and delete it when the context exits."""
        folder = self.new_folder(prefix)
        try:
            yield folder
        finally:
            folder.remove_if_own()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
