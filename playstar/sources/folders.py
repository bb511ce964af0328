"""Recursive file listing and reading, including files that Spark's readers skip.

Spark skips empty files and treats names starting with ``_`` as hidden, but a load must account for both. This module
excludes only ``_SUCCESS`` markers and common artifacts of incomplete writes: ``_temporary`` directories and names
that start with a dot or end in ``._COPYING_``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from playstar.operators.frames import create_literal_df, union_all
from playstar.storage.files import Folder, as_strings

_MARKER_NAMES = ("_SUCCESS", "_temporary")
IGNORED_NAME_PATTERN = re.compile(
    "|".join([*_MARKER_NAMES, r"\..*", r".*\._COPYING_"]), re.DOTALL
)
# Disable glob expansion of paths, and partition discovery for directories such as ``day=1``.
_LITERAL_PATH_OPTIONS = {"__globPaths__": False, "recursiveFileLookup": True}
_DATASOURCES_PACKAGE = "org.apache.spark.sql.execution.datasources"
_TEXT = f"{_DATASOURCES_PACKAGE}.text.TextFileFormat"
_BINARY_FILE = f"{_DATASOURCES_PACKAGE}.binaryfile.BinaryFileFormat"
_DDL = {
    _TEXT: "value string",
    _BINARY_FILE: "path string, modificationTime timestamp, length bigint, content binary",
}
_METADATA_DDL = "file_path string, file_modification_time timestamp"


def source_path() -> Column:
    """Return the source path of each row in a file scan, normalized to match :class:`SourceFiles` paths."""
    return expr(
        "replace(url_decode(replace(_metadata.file_path, '+', '%2B')), ':///', ':/')"
    )


def is_hidden(relative_path: str) -> bool:
    """Return whether Spark's file listing hides this path, given relative to the listed directory."""
    return any(
        segment.startswith("_") and "=" not in segment
        for segment in relative_path.split("/")
    )


@dataclass(frozen=True)
class SourceFiles:
    """Source file paths, split into those ``visible`` to Spark's listing and those ``hidden`` from it."""

    spark: SparkSession
    visible: Sequence[str]
    hidden: Sequence[str]

    @classmethod
    def below(cls, spark: SparkSession, location: str) -> SourceFiles:
        """List files recursively. Spark lists in parallel, and paths are fetched from the JVM in bulk."""
        root = Folder(spark, location)

        def split_path(path: str) -> list[str]:
            return path.removeprefix(root.uri).split("/")

        input_files = (
            spark.read.options(**_LITERAL_PATH_OPTIONS).text(location)._jdf.inputFiles()
        )
        paths = [
            unquote(path).replace(":///", ":/")
            for path in as_strings(spark._jvm, input_files)
        ]
        hidden_candidates, depth = set(), 0
        while root.has_match("*/" * depth + "*"):
            for match in root.matching("*/" * depth + "_*"):
                if is_hidden(match.removeprefix(root.uri)) and not any(
                    segment in _MARKER_NAMES for segment in split_path(match)
                ):
                    hidden_candidates.update(root.files_at(match))
            depth += 1
        hidden = [
            path
            for path in sorted(hidden_candidates)
            if not any(map(IGNORED_NAME_PATTERN.fullmatch, split_path(path)))
        ]
        return cls(
            spark,
            [path for path in paths if not is_hidden(path.removeprefix(root.uri))],
            hidden,
        )

    def listing(self) -> DataFrame:
        """Return a DataFrame with the ``file_path`` of every file."""
        return create_literal_df(
            self.spark,
            [(path,) for path in [*self.visible, *self.hidden]],
            "file_path string",
        )

    def lines(self) -> DataFrame:
        """Read each line's ``file_path`` and ``content``. LF is the only line separator, and large files are split."""
        return self._read(_TEXT, "binary(value)", lineSep="\n").drop("modified_at")

    def contents(self) -> DataFrame:
        """Read each file's ``file_path``, ``modified_at`` (UTC, null for empty files) and ``content``."""
        files_df = self._read(_BINARY_FILE, "content")
        empty_files_df = self.listing().join(
            files_df.select("file_path"), "file_path", "left_anti"
        )
        return files_df.unionByName(
            empty_files_df.withColumn("content", lit(b"")), allowMissingColumns=True
        )

    def _read(self, format_class: str, content_expr: str, **options: str) -> DataFrame:
        string_utils = getattr(self.spark._jvm, "org.apache.commons.lang3.StringUtils")
        java_paths = string_utils.splitByWholeSeparator("\0".join(self.visible), "\0")
        reader = (
            self.spark.read.format(format_class)
            .schema(_DDL[format_class])
            .options(**_LITERAL_PATH_OPTIONS, **options)
        )
        scans = [DataFrame(reader._jreader.load(java_paths), self.spark)]
        if self.hidden:
            scans.append(
                _scan_without_listing(self.spark, self.hidden, format_class, options)
            )
        modified_ms_expr = "unix_millis(_metadata.file_modification_time)"
        columns = (
            source_path().alias("file_path"),
            expr(
                f"timestampadd(MILLISECOND, {modified_ms_expr}, TIMESTAMP_NTZ '1970-01-01') AS modified_at"
            ),
            expr(content_expr).alias("content"),
        )
        return union_all(scan.select(*columns) for scan in scans)


def _scan_without_listing(
    spark: SparkSession,
    paths: Sequence[str],
    format_class: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Scan files in place on executors, regardless of file name, and return their rows with ``_metadata``.

    Spark filters out hidden names during listing, and no option disables that. To bypass the listing, this function
    builds the file splits and partitions directly, using the same JVM classes as a regular scan.
    """
    jvm = spark._jvm
    session = spark._jsparkSession
    sql = spark._jvm.org.apache.spark.sql
    datasources = sql.execution.datasources
    to_seq = jvm.PythonUtils.toSeq
    file_format = getattr(jvm, format_class)()
    scala_options = jvm.PythonUtils.toScalaMap(options)
    hadoop_conf = session.sessionState().newHadoopConfWithOptions(scala_options)
    path_cls = jvm.org.apache.hadoop.fs.Path
    file_status_cls = datasources.FileStatusWithMetadata
    empty_row = sql.catalyst.InternalRow.empty()
    empty_metadata = jvm.PythonUtils.toScalaMap({})

    statuses = [
        (path, path.getFileSystem(hadoop_conf).getFileStatus(path))
        for path in map(path_cls, paths)
    ]
    files = [
        (path, file_status_cls(status, empty_metadata))
        for path, status in statuses
        if status.getLen()
    ]
    partition_dir = datasources.PartitionDirectory(
        empty_row, to_seq([file for _, file in files])
    )
    split_bytes = datasources.FilePartition.maxSplitBytes(
        session, to_seq([partition_dir])
    )
    split_files = sql.execution.PartitionedFileUtil.splitFiles
    splits = jvm.scala.collection.mutable.ArrayBuffer()
    for path, file in files:
        splits.addAll(
            split_files(
                file,
                path,
                file_format.isSplitable(session, scala_options, path),
                split_bytes,
                empty_row,
            )
        )

    schema, metadata_schema = map(
        sql.types.StructType.fromDDL, (_DDL[format_class], _METADATA_DDL)
    )
    scan_rdd = datasources.FileScanRDD(
        session,
        file_format.buildReaderWithPartitionValues(
            session,
            schema,
            sql.types.StructType(),
            schema,
            to_seq([]),
            scala_options,
            hadoop_conf,
        ),
        datasources.FilePartition.getFilePartitions(
            session, splits.toSeq(), split_bytes
        ),
        schema,
        sql.catalyst.types.DataTypeUtils.toAttributes(metadata_schema),
        file_format.fileConstantMetadataExtractors(),
        sql.catalyst.FileSourceOptions(scala_options),
    )
    jdf = session.internalCreateDataFrame(
        scan_rdd, schema.merge(metadata_schema, True), False
    )
    return DataFrame(jdf, spark).withColumn(
        "_metadata", struct("file_path", "file_modification_time")
    )
