"""Directory operations using the Hadoop FileSystem API, for any path that Spark can write to."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._files.exists(self._entry(name))

    def qualified_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._files.isFile(self._root)

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes, including any nested files."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        temp_name = f"_draft-{uuid4().hex}"
        with closing(self._files.create(self._entry(temp_name), False)) as stream:
            stream.write(content)
        if self.holds(name):
            raise FileExistsError(self.child(name))
        if not self._files.rename(self._entry(temp_name), self._entry(name)):
            raise OSError(
                f"Could not move {self.child(temp_name)} to {self.child(name)}"
            )

    def remember(self, name: str, default: str) -> str:
        """Read a small text file, first creating it with `default` if it does not exist."""
        if not self.holds(name):
            self.publish_text(name, default)
        return self.read_text(name)

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))


class VersionLog:
    """A log of small files numbered consecutively from 0. The latest holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known = 0

    def count(self) -> int:
        """Count the versions, using exponential search to avoid listing the directory."""
        step = 1
        while step:
            if self._folder.holds(self._name(self._known + step - 1)):
                self._known, step = self._known + step, step * 2
            else:
                step //= 2
        return self._known

    def read(self, version: int) -> str:
        """Return the content of the given version."""
        return self._folder.read_text(self._name(version))

    def add(self, version: int, text: str) -> None:
        """Commit the next version. Fails if another writer has already committed it."""
        self._folder.publish_text(self._name(version), text)
        self._known = version + 1

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}"


class ScratchFolder(Folder):
    """A uniquely named scratch directory. This is the only kind that the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        """Delete the directory and everything this run wrote to it."""
        self._files.delete(self._root, True)
