"""Folder operations on any file system that Spark can write to."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_VISIBLE_FILES_GLOB = "[!_.]*"


class Folder:
    """File operations missing from the DataFrame API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(path)
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(raw_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str = _VISIBLE_FILES_GLOB) -> list[str]:
        """Return sorted entry names matching a glob; by default, those visible to Spark readers."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def is_empty(self, pattern: str = _VISIBLE_FILES_GLOB) -> bool:
        """Return whether the folder is missing or has no entries matching the glob."""
        return len(self._entries(pattern)) == 0

    def _entries(self, pattern: str):
        if not self._files.exists(self._location):
            return []
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return self._files.listStatus(self._location, glob_filter)

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two folders are the same or one contains the other."""
        self_prefix = f"{self.path}/"
        other_prefix = f"{other.path}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._child(name)).close()

    def write_note(self, name: str, value: object) -> None:
        """Write a small JSON file atomically by renaming a temporary file."""
        output_stream = self._files.create(self._child(f"_draft-{name}"))
        output_stream.write(json.dumps(value).encode())
        output_stream.close()
        self._rename(f"_draft-{name}", self, name)

    def read_note(self, name: str, default: object = None) -> object:
        """Read a small JSON file, or return `default` if it does not exist."""
        if not self.has(name):
            return default
        input_stream = self._files.open(self._child(name))
        try:
            return json.loads(
                self._spark._jvm.org.apache.commons.io.IOUtils.toByteArray(input_stream)
            )
        finally:
            input_stream.close()

    def move(self, name: str, target: "Folder", new_name: str | None = None) -> None:
        """Move an entry to a folder on the same file system, failing if the destination exists."""
        self._rename(name, target, new_name or name)

    def _rename(self, name: str, target: "Folder", new_name: str) -> None:
        source = self._child(name)
        destination = target._child(new_name)
        self._files.mkdirs(target._location)
        if target.has(new_name) or not self._files.rename(source, destination):
            raise OSError(
                f"could not move {self.path}/{name} to {target.path}/{new_name}"
            )


class TemporaryFolder(Folder):
    """A newly created folder that is deleted when the application exits."""

    def __init__(self, parent: Folder, name: str):
        if parent.has(name):
            raise FileExistsError(f"{parent.path}/{name}")
        super().__init__(parent._spark, f"{parent.path}/{name}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


class FolderTracker:
    """Tracks the folders created by a run so that cleanup never deletes any others."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    @contextmanager
    def making(self, folder: Folder) -> Iterator[None]:
        """Track a folder created within this context. Pre-existing folders are not tracked."""
        is_new = not folder._files.exists(folder._location)
        yield
        if is_new:
            self._made.add(folder.path)

    def remove_among(self, folders: Iterable[Folder]) -> None:
        """Delete each given folder if this run created it or its immediate parent."""
        for folder in folders:
            if self._made & {folder.path, folder.path.rpartition("/")[0]}:
                folder._files.delete(folder._location, True)
                self._made.discard(folder.path)
