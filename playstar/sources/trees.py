"""Distributed listing and reading of directory trees with too many files to track on the driver.

Tasks list the directories and open the files, and the listing remains a DataFrame. The same files are included as
in :mod:`playstar.sources.folders`, which is the fallback for file systems that only Spark can access.
"""

from __future__ import annotations

import codecs
import gzip
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from io import BytesIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playstar.operators.frames import create_literal_df, union_all
from playstar.operators.sizing import estimate_write_partitions
from playstar.sources.folders import IGNORED_NAME_PATTERN, SourceFiles, is_hidden
from playstar.storage.files import Folder
from playstar.storage.scratch import materialize, materialize_with_metrics

_ENTRY_DDL = "file_path string, size bigint, modified_ms bigint, is_folder boolean"
# Maximum number of subdirectories a task lists beyond its input. The rest are repartitioned for the next round.
_FURTHER_FOLDERS = 256
_SMALL_FILE_BYTES = 4 * 1024 * 1024
_TASK_BYTES = 128 * 1024 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_OTHER_CODECS = r"(?i)\.(bz2|deflate|gzip|lz4|lzo|snappy|zst|zstd)$"


def _open_filesystem(root: str) -> tuple[FileSystem, Callable[[str], str]]:
    """Return the Arrow file system for ``root`` and a function converting URIs under ``root`` to paths on it."""
    fs, root_path = FileSystem.from_uri(quote(root, safe="/:@"))
    return fs, lambda location: root_path + location.removeprefix(root)


def _arrow_can_list(root: str) -> bool:
    try:
        fs, to_fs_path = _open_filesystem(root)
        return fs.get_file_info(to_fs_path(root)).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _map_partitions(
    entries: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition of ``entries``, emitting its rows in Arrow batches of bounded size."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in func(entry for batch in batches for entry in batch.to_pylist()):
            rows.append(row)
            batch_bytes += sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if batch_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return entries.mapInArrow(process_partition, ddl)


def _list_files_distributed(spark: SparkSession, root: str) -> DataFrame:
    fs, to_fs_path = _open_filesystem(root)

    def walk(folders: Iterator[dict]) -> Iterator[tuple]:
        remaining_quota = _FURTHER_FOLDERS
        for start_folder in folders:
            queue = deque([start_folder["file_path"]])
            while queue:
                folder = queue.popleft()
                for entry in fs.get_file_info(
                    FileSelector(to_fs_path(folder), allow_not_found=True)
                ):
                    location = f"{folder}/{entry.base_name}"
                    if IGNORED_NAME_PATTERN.fullmatch(entry.base_name):
                        continue
                    if entry.is_file:
                        yield location, entry.size, entry.mtime_ns // 1_000_000, False
                    elif entry.type == FileType.Directory and remaining_quota:
                        queue.append(location)
                        remaining_quota -= 1
                    elif entry.type == FileType.Directory:
                        yield location, None, None, True

    folders_df = create_literal_df(spark, [(root,)], "file_path string")
    file_dfs = []
    while True:
        entries, metrics = materialize_with_metrics(
            _map_partitions(folders_df, walk, _ENTRY_DDL), folders=count_if("is_folder")
        )
        file_dfs.append(entries.where("NOT is_folder").drop("is_folder"))
        if not metrics["folders"]:
            return union_all(file_dfs)
        folders_df = (
            entries.where("is_folder")
            .select("file_path")
            .repartition(estimate_write_partitions(entries), "file_path")
        )


@dataclass(frozen=True)
class FileTree:
    """A recursive listing of ``root``, with one row per file in ``entries``."""

    root: str
    entries: DataFrame
    open_in_tasks: bool

    @classmethod
    def below(cls, spark: SparkSession, location: str) -> FileTree:
        """Take a snapshot of the recursive file listing of ``location``."""
        root = Folder(spark, location).uri
        if _arrow_can_list(root):
            return cls(root, _list_files_distributed(spark, root), True)
        return cls(root, SourceFiles.below(spark, location).listing(), False)

    def listing(self) -> DataFrame:
        """Return a DataFrame with the ``file_path`` of every file."""
        return self.entries.select("file_path")

    def only(self, paths_df: DataFrame) -> FileTree:
        """Return a copy filtered to the files whose ``file_path`` is in ``paths_df``."""
        return replace(
            self,
            entries=materialize(
                self.entries.join(paths_df.hint("merge"), "file_path", "left_semi")
            ),
        )

    def lines(self) -> DataFrame:
        """Read lines like :meth:`SourceFiles.lines`, delegating to it for files that need splitting or a Spark codec."""
        if not self.open_in_tasks:
            return self._for_spark(self.entries).lines()

        def split_lines(entry: dict, content: bytes) -> Iterator[tuple]:
            stream = (
                gzip.open(BytesIO(content))
                if entry["file_path"].endswith(".gz")
                else BytesIO(content)
            )
            for line_index, line in enumerate(stream):
                if line := line if line_index else line.removeprefix(codecs.BOM_UTF8):
                    yield entry["file_path"], line.removesuffix(b"\n")

        use_arrow = (col("size") <= _SMALL_FILE_BYTES) & ~col("file_path").rlike(
            _OTHER_CODECS
        )
        lines_df = self._read(
            self.entries.where(use_arrow),
            split_lines,
            "file_path string, content binary",
        )
        return lines_df.unionByName(
            self._for_spark(self.entries.where(~use_arrow)).lines()
        )

    def contents(self) -> DataFrame:
        """Read each file as one row, like :meth:`SourceFiles.contents`."""
        if not self.open_in_tasks:
            return self._for_spark(self.entries).contents()

        def to_file_row(entry: dict, content: bytes) -> Iterator[tuple]:
            yield entry["file_path"], (
                entry["modified_ms"] * 1000 if content else None
            ), content

        return self._read(
            self.entries,
            to_file_row,
            "file_path string, modified_at timestamp_ntz, content binary",
        )

    def _read(
        self,
        entries: DataFrame,
        parse_file: Callable[[dict, bytes], Iterable[tuple]],
        ddl: str,
    ) -> DataFrame:
        fs, to_fs_path = _open_filesystem(self.root)

        def read_partition(partition: Iterator[dict]) -> Iterator[tuple]:
            for entry in partition:
                with fs.open_input_file(to_fs_path(entry["file_path"])) as file:
                    yield from parse_file(entry, file.read())

        (total_bytes,) = entries.selectExpr("coalesce(sum(size), 0)").first()
        return _map_partitions(
            entries.repartition(
                max(estimate_write_partitions(entries), total_bytes // _TASK_BYTES),
                "file_path",
            ),
            read_partition,
            ddl,
        )

    def _for_spark(self, entries: DataFrame) -> SourceFiles:
        visible, hidden = [], []
        for path in entries.select("file_path").toArrow()["file_path"].to_pylist():
            (hidden if is_hidden(path.removeprefix(self.root)) else visible).append(
                path
            )
        return SourceFiles(entries.sparkSession, visible, hidden)
