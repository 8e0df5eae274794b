"""File operations not covered by the DataFrame API, for any file system that Spark is configured to use."""

import re
from contextlib import closing
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark interprets input paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Entry:
    """A file or folder in a directory listing."""

    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def folder(self) -> str:
        return self.path.rsplit("/", 1)[0]


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node and in every session."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, folder: str) -> list[Entry]:
        """List a folder, skipping hidden entries as Spark does. Return an empty list if it does not exist."""
        return (
            self._visible(self._fs.listStatus(self._path(folder)))
            if self.exists(folder)
            else []
        )

    def matching(self, pattern: str) -> list[Entry]:
        """List the non-hidden entries that match a glob pattern."""
        return self._visible(self._fs.globStatus(self._path(pattern)) or [])

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, path: str, content: bytes) -> bool:
        """Write a file atomically by renaming a hidden temporary file. Return False if the target already exists."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f"_{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if not self._fs.exists(target) and self._fs.rename(temp_path, target):
            return True
        self._fs.delete(temp_path, False)
        return False

    def rename(self, source: str, target: str) -> None:
        """Rename a file, creating the target's parent folders as needed."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Return a uniquely named folder under ``parent``. It is not created until the first write."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        return OwnFolder(path, self._fs, self._path(path))

    @staticmethod
    def _visible(statuses) -> list[Entry]:
        entries = (
            Entry(status.getPath().toString(), status.getLen(), status.isDirectory())
            for status in statuses
        )
        return sorted(
            (entry for entry in entries if not entry.name.startswith(("_", "."))),
            key=lambda e: e.path,
        )


class OwnFolder:
    """A folder created and written by the current run. The library never deletes any other folders."""

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self.name = path.rsplit("/", 1)[-1]
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)
