"""Lightweight metadata operations on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")


class SharedPath:
    """A file or folder on storage shared across the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """List non-hidden entry names, sorted. A missing path has no entries; a file returns its own name."""
        joined_paths = (
            self._joined(self._fs.listStatus(self._path), "\0") if self.exists() else ""
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def find_below(self, pattern: str, separator: str) -> str:
        """Search recursively with file system globs and return the matching paths joined by ``separator``."""
        matches, glob_prefix = [], ""
        while self._glob(f"{glob_prefix}*"):
            matches.append(self._joined(self._glob(glob_prefix + pattern), separator))
            glob_prefix += "*/"
        return separator.join(filter(None, matches))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> bool:
        """Rename this path unless ``target`` exists. Return whether the rename succeeded."""
        return not target.exists() and self._fs.rename(self._path, target._path)

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self))
        return self._fs.globStatus(
            SharedPath(self._spark, f"{escaped_path}/{pattern}")._path
        )

    def _joined(self, statuses, separator: str) -> str:
        """Join the paths into one string in the JVM, since each Py4J call takes about a millisecond."""
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return jvm.scala.Predef.genericWrapArray(paths).mkString(separator)


class TemporaryFolder(SharedPath):
    """A uniquely named folder created by this run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/wakeline-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
