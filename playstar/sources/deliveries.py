"""Readers for raw input: the activity log (one JSON record per line) and the song catalog (one per file).

Both can be read from nested directories of JSON files or from a Parquet table of undecoded records.
Content stays binary because encoding is validated during the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from playstar.sources.folders import SourceFiles, source_path
from playstar.sources.records import EVENT_FORMAT, RecordFormat
from playstar.storage.files import Folder

LOG_LINES_DDL = "line_id bigint, file_path string, content binary"
CATALOG_FILES_DDL = "file_path string, modified_at timestamp_ntz, content binary"

LOG_FOLDER_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def as_log_lines(text_df: DataFrame) -> DataFrame:
    """Select the ``file_path`` and raw ``content`` of each line from a streaming text source."""
    return text_df.select(
        source_path().alias("file_path"), expr("binary(value) AS content")
    )


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_id`` that is unique within a single read."""
    return lines_df.select(monotonically_increasing_id().alias("line_id"), "*")


def read_log_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read all files under ``location`` as lines. Large files are split across tasks unless gzipped."""
    return with_line_ids(SourceFiles.below(spark, location).lines())


def read_catalog_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read each file under ``location`` as one row, including its UTC modification time."""
    return SourceFiles.below(spark, location).contents()


def read_log_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(LOG_LINES_DDL).parquet(location)


def read_catalog_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(CATALOG_FILES_DDL).parquet(location)


@dataclass(frozen=True)
class Delivery:
    """The input batch for one load: raw records, the log's record format and the source locations."""

    log_lines: DataFrame
    catalog_files: DataFrame
    log_format: RecordFormat = EVENT_FORMAT
    sources: Sequence[str] = ()

    @classmethod
    def from_folders(
        cls, spark: SparkSession, log_path: str, catalog_path: str
    ) -> Delivery:
        sources = Folder(spark, log_path).uri, Folder(spark, catalog_path).uri
        return cls(
            read_log_folder(spark, log_path),
            read_catalog_folder(spark, catalog_path),
            sources=sources,
        )

    @classmethod
    def from_tables(
        cls, spark: SparkSession, log_path: str, catalog_path: str
    ) -> Delivery:
        sources = Folder(spark, log_path).uri, Folder(spark, catalog_path).uri
        return cls(
            read_log_table(spark, log_path),
            read_catalog_table(spark, catalog_path),
            sources=sources,
        )

    def with_log_paths(self, json_paths: Sequence[str]) -> Delivery:
        """Return a copy that maps ``json_paths`` to log columns by position. Invalid lists raise before any load."""
        return replace(self, log_format=replace(self.log_format, paths=json_paths))

    def fingerprint(self) -> str:
        """Return a count and checksum of all records and their paths, to distinguish batches at the same location."""
        records_df = self.log_lines.unionByName(
            self.catalog_files, allowMissingColumns=True
        )
        count, checksum = records_df.selectExpr(
            "count(*)", "sum(cast(xxhash64(file_path, content) AS decimal(38)))"
        ).first()
        return f"{count} records, checksum {checksum}"
