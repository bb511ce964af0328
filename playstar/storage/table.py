"""A versioned Parquet table with atomic commits.

Rows are first written to new directories that are invisible to readers. A numbered version file then lists
the directories that make up the table, and readers use the highest version. A job that fails at any point
therefore leaves either the old or the new version. A table supports one writer at a time: a write is
rejected if another commit happens while it is in progress.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from playstar.operators.changes import latest
from playstar.operators.frames import create_literal_df
from playstar.schemas import to_ddl
from playstar.storage.files import Folder
from playstar.storage.layout import Layout

_VERSIONS_FOLDER = "_versions"
_PARTITION_COLUMN = "_part"
_CODEC = "zstd"


@dataclass(frozen=True)
class Batch:
    """A writer's numbered batch. Tables record committed batches so that commits are idempotent across restarts."""

    writer: str
    number: int


@dataclass(frozen=True)
class PendingWrite:
    """An uncommitted directory of Parquet files and the table version it is based on."""

    location: str
    types: Mapping[str, str]
    parts: Sequence[str] | None = None
    base: int | None = None


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot. ``types`` is ``None`` if the table does not exist.

    ``folders`` maps each directory to the partitions it contains, such as days, if known. ``same_rows`` marks
    a version that only reorganizes the previous version's files without changing the data.
    """

    number: int = 0
    types: dict[str, str] | None = None
    folders: dict[str, Sequence[str] | None] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    layout: Layout = Layout()
    same_rows: bool = False


def scan_parquet(
    spark: SparkSession, locations: Iterable[str], schema: Mapping[str, str]
) -> DataFrame:
    """Read Parquet directories with the given schema, returning an empty DataFrame if there are none."""
    if locations := list(locations):
        return spark.read.schema(to_ddl(schema)).parquet(*locations)
    return create_literal_df(spark, [], to_ddl(schema))


def folder_column() -> Column:
    """Return each row's directory name in a table scan, or an empty string for attached data."""
    return regexp_extract(
        "_metadata.file_path", rf"/(data-\w+(?:/{_PARTITION_COLUMN}=[^/]+)?)/[^/]+$", 1
    )


def partition_column() -> Column:
    """Return each row's partition value in a table scan, or an empty string if its directory is unpartitioned."""
    return regexp_extract(
        "_metadata.file_path", rf"/{_PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
    )


class Table:
    """A versioned Parquet table at a storage location.

    The schema is set on creation or taken from the first write. Additional columns in a write, such as
    lineage metadata, are stored in the files but only read on request.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.uri
        self._latest = Version()

    @staticmethod
    def _version_file(number: int) -> str:
        return f"{_VERSIONS_FOLDER}/{number:010d}.json"

    def _load(self, number: int) -> Version:
        if not number:
            return Version()
        metadata = json.loads(self._folder.read_text(self._version_file(number)))
        known_fields = {
            name: metadata[name]
            for name in Version.__dataclass_fields__.keys() & metadata
        }
        return Version(
            **known_fields | {"layout": Layout(**metadata.get("layout", {}))}
        )

    def _publish(self, version: Version) -> None:
        self._folder.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._latest = version

    def _types(self, version: Version) -> dict[str, str]:
        if version.types is None:
            raise FileNotFoundError(f"there is no table at {self.location}")
        return version.types

    def _locations(self, folders: Iterable[str]) -> list[str]:
        return [
            folder if ":" in folder else f"{self.location}/{folder}"
            for folder in folders
        ]

    def version(self) -> Version:
        """Return the latest version from any writer, using exponential search to avoid listing version files."""
        number, step = self._latest.number, 1
        while step:
            found = self._folder.has(self._version_file(number + step))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if number != self._latest.number:
            self._latest = self._load(number)
        return self._latest

    def exists(self) -> bool:
        return self.version().types is not None

    def has_committed(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self.version().batches.get(batch.writer, -1) >= batch.number
        )

    def parts(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return {
            partition
            for partitions in self.version().folders.values()
            for partition in partitions or ()
        }

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the directories that may contain the given partitions, or all directories by default."""
        return [
            folder
            for folder, folder_partitions in self.version().folders.items()
            if partitions is None
            or folder_partitions is None
            or any(name in partitions for name in folder_partitions)
        ]

    def read(
        self,
        partitions: Collection[str] | None = None,
        extra: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the current snapshot with any ``extra`` typed columns, pruning directories by ``partitions``."""
        version = self.version()
        read_schema = {**self._types(version), **(extra or {})}
        order_cols = version.layout.newest_by
        df = scan_parquet(
            self.spark,
            self._locations(self.folders(partitions)),
            read_schema | dict.fromkeys(order_cols, "bigint"),
        )
        key_col, *value_cols = read_schema
        return latest(df, key_col, order_cols, value_cols) if order_cols else df

    def read_key(self, value: object) -> DataFrame:
        """Return rows whose bucket key equals ``value``, scanning only the matching bucket."""
        version = self.version()
        key_literal = lit(value).cast(self._types(version)[version.layout.key])
        (bucket,) = (
            self.spark.range(1).select(version.layout.bucket(key_literal)).first()
        )
        partitions = {
            partition for partition in self.parts() if partition.endswith(f"_{bucket}")
        }
        return self.read(partitions).filter(col(version.layout.key) == key_literal)

    def read_bucketed(self) -> DataFrame:
        """Read a bucketed table so that joins and aggregations on the bucket key avoid a shuffle.

        Each task reads a whole bucket, so prefer :meth:`read` if keys may be skewed. Spark only gets bucketing
        metadata from its catalog, so this registers the current directories as an external table.
        """
        version = self.version()
        table_name = f"playstar_{uuid.uuid4().hex}"
        layout = version.layout
        if not (layout.key and version.folders and all(version.folders.values())):
            return self.read()
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({to_ddl(version.types)}, {_PARTITION_COLUMN} int) USING parquet PARTITIONED BY ({_PARTITION_COLUMN})
                CLUSTERED BY (`{layout.key}`) INTO {layout.buckets} BUCKETS LOCATION {self.location!r}"""
        )
        indexed_locations = enumerate(self._locations(version.folders))
        partition_specs = " ".join(
            f"PARTITION ({_PARTITION_COLUMN} = {n}) LOCATION {location!r}"
            for n, location in indexed_locations
        )
        self.spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
        return self.spark.table(table_name).drop(_PARTITION_COLUMN)

    def read_as_written(self, folders: Collection[str]) -> DataFrame:
        """Read all stored rows and columns from the given directories, for jobs that rewrite them."""
        return self.spark.read.parquet(*self._locations(folders), mergeSchema=True)

    def read_drafts(self, drafts: Iterable[PendingWrite]) -> DataFrame:
        """Read pending writes using the table's schema."""
        return scan_parquet(
            self.spark, [draft.location for draft in drafts], self.version().types
        )

    def appended_between(
        self,
        start_version: int,
        end_version: int,
        extra: Mapping[str, str] | None = None,
    ) -> DataFrame | None:
        """Return the rows appended between two versions, or ``None`` if they cannot be read incrementally."""
        previous, end_snapshot = self._load(start_version), self._load(end_version)
        added = [
            folder for folder in end_snapshot.folders if folder not in previous.folders
        ]
        if not previous.folders.keys() <= end_snapshot.folders.keys():
            added = []
            for version in map(self._load, range(start_version + 1, end_version + 1)):
                removed = previous.folders.keys() - version.folders.keys()
                if removed.intersection(added) or (removed and not version.same_rows):
                    return None
                added += (
                    []
                    if version.same_rows
                    else version.folders.keys() - previous.folders.keys()
                )
                previous = version
        return scan_parquet(
            self.spark,
            self._locations(added),
            {**self._types(end_snapshot), **(extra or {})},
        )

    def create(self, schema: Mapping[str, str], layout: Layout = Layout()) -> None:
        """Create an empty table if it does not exist."""
        version = self.version()
        if version.types is None:
            self._publish(Version(version.number + 1, dict(schema), layout=layout))

    def drop(self) -> None:
        """Drop the table if it exists, deleting files this instance wrote and leaving the rest for later cleanup."""
        version = self.version()
        if version.types is not None:
            self._publish(Version(version.number + 1))
            self._folder.remove_own()

    def retired_folders(self) -> list[str]:
        """List unreferenced directories for an external retention job to delete while no jobs are running."""
        referenced = self.version().folders.keys()
        partitioned_roots = {
            folder.split("/")[0] for folder in referenced if "/" in folder
        }
        candidates = []
        for name in self._folder.names():
            if name in partitioned_roots:
                candidates += [
                    f"{name}/{child}"
                    for child in self._folder.names(name)
                    if child.startswith(_PARTITION_COLUMN)
                ]
            elif name != _VERSIONS_FOLDER:
                candidates.append(name)
        return [
            f"{self.location}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def _new_location(self) -> str:
        return f"{self.location}/{self._folder.new_name('data')}"

    def write(self, df: DataFrame) -> PendingWrite:
        """Write rows to a new directory without committing them."""
        draft = PendingWrite(
            self._new_location(), dict(df.dtypes), base=self.version().number
        )
        df.write.parquet(draft.location, compression=_CODEC)
        return draft

    def write_parts(
        self, df: DataFrame, partition_expr: Column, layout: Layout | None = None
    ) -> dict[str, PendingWrite]:
        """Write rows partitioned by ``partition_expr`` in one pass, returning a pending write per partition.

        Partition values must be non-null words, numbers or dates. Files are sorted and bucketed according to
        ``layout``, which defaults to the table's layout. The rows are not shuffled.
        """
        version = self.version()
        location = self._new_location()
        prefix = f"{_PARTITION_COLUMN}="
        layout = layout or version.layout
        schema = dict(df.dtypes)
        output_df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        if layout.key:
            # Bucketed writes require a catalog table. It is external, so dropping it preserves the files.
            name = f"playstar_{uuid.uuid4().hex}"
            writer = output_df.write.bucketBy(layout.buckets, layout.key)
            writer = writer.sortBy(layout.order).option("compression", _CODEC)
            writer.saveAsTable(
                name, "parquet", partitionBy=_PARTITION_COLUMN, path=location
            )
            self.spark.sql(f"DROP TABLE {name}")
        else:
            sorted_df = output_df.sortWithinPartitions(
                _PARTITION_COLUMN, *filter(None, [layout.order])
            )
            sorted_df.write.parquet(
                location, partitionBy=_PARTITION_COLUMN, compression=_CODEC
            )
        partitions = [
            name.removeprefix(prefix)
            for name in self._folder.names(location)
            if name.startswith(prefix)
        ]
        return {
            value: PendingWrite(
                f"{location}/{prefix}{value}", schema, [value], version.number
            )
            for value in partitions
        }

    def _write_laid_out(self, df: DataFrame) -> list[PendingWrite]:
        layout = self.version().layout
        if not layout.order:
            return [self.write(df)]
        return list(self.write_parts(layout.arrange(df), layout.part()).values())

    def adopt(self, draft: PendingWrite) -> PendingWrite:
        """Move another table's pending write into this table's directory."""
        name = self._folder.new_name("data")
        self._folder.take(draft.location, name)
        return PendingWrite(f"{self.location}/{name}", draft.types)

    def commit(
        self,
        drafts: Collection[PendingWrite],
        *,
        replace_all: bool = False,
        replace_folders: Collection[str] = (),
        batch: Batch | None = None,
        properties: Mapping | None = None,
        refiled_as: Layout | None = None,
    ) -> None:
        """Atomically commit pending writes, optionally replacing all existing directories or the given ones.

        Recommitting a ``batch`` is a no-op. ``properties`` apply only to the new version and are not inherited
        by later ones. ``refiled_as`` declares that the writes contain exactly the rows they replace, rewritten
        in that layout; the existing properties are then preserved.
        """
        if self.has_committed(batch):
            return
        current = self.version()
        replaced = set(replace_folders)
        if any(draft.base not in (None, current.number) for draft in drafts):
            raise FileExistsError(
                f"{self.location} was changed by someone else during the write"
            )
        folders = {
            folder: partitions
            for folder, partitions in current.folders.items()
            if not (replace_all or folder in replaced)
        }
        folders |= {
            draft.location.removeprefix(f"{self.location}/"): draft.parts
            for draft in drafts
        }
        batches = current.batches | ({batch.writer: batch.number} if batch else {})
        schema = current.types or dict(next(iter(drafts)).types)
        updated = Version(
            current.number + 1,
            schema,
            folders,
            batches,
            dict(properties or {}),
            current.layout,
        )
        self._publish(
            replace(
                updated,
                properties=current.properties,
                layout=refiled_as,
                same_rows=True,
            )
            if refiled_as
            else updated
        )

    def attach(self, location: str, schema: Mapping[str, str]) -> None:
        """Register existing Parquet data in place. Its files are never copied, modified or deleted."""
        self.commit([PendingWrite(Folder(self.spark, location).uri, schema)])

    def _store(
        self, df: DataFrame, extra: Collection[str] = (), **commit_kwargs
    ) -> DataFrame:
        table_schema = {name: dtype for name, dtype in df.dtypes if name not in extra}
        drafts = [
            replace(draft, types=table_schema) for draft in self._write_laid_out(df)
        ]
        self.commit(drafts, **commit_kwargs)
        return scan_parquet(
            self.spark, [draft.location for draft in drafts], dict(df.dtypes)
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append rows and return a DataFrame over the written files."""
        return self._store(df, batch=batch)

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        properties: Mapping | None = None,
        extra: Collection[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the written rows.

        The ``extra`` columns are excluded from the table schema, even on the first write.
        """
        return self._store(
            df, extra, replace_all=True, batch=batch, properties=properties
        )

    def replace_parts(
        self,
        df: DataFrame,
        partition_expr: Column | None,
        partitions: Collection[str],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the data that :meth:`read` returns for ``partitions``.

        New rows are partitioned by ``partition_expr``, or by the table's layout if it is ``None``.
        """
        self.create(dict(df.dtypes))
        replaced = self.folders(partitions)
        drafts = (
            self._write_laid_out(df)
            if partition_expr is None
            else self.write_parts(df, partition_expr).values()
        )
        self.commit(drafts, replace_folders=replaced, batch=batch)


def refresh_summary(
    summary: Table,
    source: Table,
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Refresh a summary table from its source, incrementally where possible.

    ``combine`` reduces the union of two summaries to the summary of both inputs.
    """
    processed_version = summary.version().properties.get("source_version")
    current_version = source.version().number
    if processed_version == current_version:
        return
    appended_df = (
        None
        if processed_version is None
        else source.appended_between(processed_version, current_version)
    )
    if appended_df is None:
        summary_df = summarize(source.appended_between(0, current_version))
    else:
        summary_df = combine(summary.read().unionByName(summarize(appended_df)))
    summary.replace(summary_df, properties={"source_version": current_version})
