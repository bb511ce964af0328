"""Basic file operations for any file system that Spark can read.

Publishing a file requires an atomic rename. Object stores rename by copying, so two concurrent writers could both
appear to succeed. Publishing to them is rejected unless ``SINGLE_WRITER_SETTING`` declares a single writer.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

SINGLE_WRITER_SETTING = "spark.playstar.singleWriter"
# URI schemes of file systems that support atomic rename.
_ATOMIC_RENAME = (
    "file",
    "hdfs",
    "viewfs",
    "webhdfs",
    "swebhdfs",
    "abfs",
    "abfss",
    "ofs",
)


def as_strings(jvm, java_array) -> list[str]:
    """Convert a Java array to a list of strings, fetching all elements in a single Py4J call."""
    joined = getattr(jvm, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    return joined.split("\0") if joined else []


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._settings, self._jvm = spark.conf, spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(path)
        self._own_names: list[str] = []
        self.uri: str = self._root.toString()

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def make(self) -> None:
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in this directory, or in its subdirectory ``subdir``."""
        path = self._path(subdir)
        if not self._fs.exists(path):
            return []
        return sorted(
            location.rpartition("/")[2]
            for location in self._locations(self._fs.listStatus(path))
        )

    def _locations(self, statuses) -> list[str]:
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return as_strings(self._jvm, paths) if paths else []

    def _glob(self, pattern: str):
        escaped_uri = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.uri)
        return self._fs.globStatus(self._new_path(f"{escaped_uri}/{pattern}"))

    def has_match(self, pattern: str) -> bool:
        """Return whether any file or directory matches a glob pattern relative to this directory."""
        return bool(self._glob(pattern))

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs of files and directories that match a glob pattern relative to this directory."""
        return self._locations(self._glob(pattern))

    def files_at(self, location: str) -> list[str]:
        """Recursively list the file URIs at ``location``, which may be a directory or a single file."""
        uris = []
        statuses = self._fs.listFiles(self._new_path(location), True)
        while statuses.hasNext():
            uris.append(statuses.next().getPath().toString())
        return uris

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        scheme = self.uri.partition(":")[0]
        if (
            scheme not in _ATOMIC_RENAME
            and self._settings.get(SINGLE_WRITER_SETTING, None) != "true"
        ):
            raise ValueError(
                f"{scheme} cannot rename atomically; set {SINGLE_WRITER_SETTING} if only one job writes"
            )
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.pending")
        target_path = self._path(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name} was written by someone else")

    def take(self, source: str, name: str) -> None:
        """Move the ``source`` directory into this one as ``name``, which must not already exist."""
        self.make()
        if self.has(name) or not self._fs.rename(
            self._new_path(source), self._path(name)
        ):
            raise OSError(f"could not move {source} to {self.uri}/{name}")

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and track it for :meth:`remove_own`."""
        self._own_names.append(f"{prefix}-{uuid.uuid4().hex}")
        return self._own_names[-1]

    def remove_own(self) -> None:
        """Delete only the subdirectories named by this instance's :meth:`new_name`."""
        while self._own_names:
            self._fs.delete(self._path(self._own_names.pop()), True)
