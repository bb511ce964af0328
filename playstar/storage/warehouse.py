"""Warehouse storage. A job only needs the root location to open an existing warehouse.

<location>/tables/<name>        the seven core tables and those maintained by other jobs
<location>/rejected/<name>      quarantined rows with their rejection reasons
<location>/blank/<name>         empty source records
<location>/statistics/<name>    column profiles
<location>/files/<name>         source files incrementally ingested into a staging table
<location>/runs                 the pipeline run log
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from playstar.operators.constraints import ACCEPTED, BLANK, REJECTED
from playstar.operators.ids import with_dense_ids, with_unique_ids
from playstar.operators.sketches import (
    estimate_distinct_count,
    merge_profiles,
    profile_columns,
)
from playstar.schemas import (
    ALL_TABLES,
    DIMENSIONS,
    IDENTITY_COLUMN,
    SONGPLAYS,
    STAGING_TABLES,
    TableSpec,
)
from playstar.session import run_concurrently
from playstar.storage.files import Folder
from playstar.storage.table import (
    Batch,
    PendingWrite,
    Table,
    refresh_summary,
    scan_parquet,
)

TABLES = "tables"
STATISTICS = "statistics"
FILES = "files"
_AREAS = (TABLES, REJECTED, BLANK, STATISTICS, FILES)

# Matches string literals, comments and quoted identifiers; only double-quoted identifiers are captured.
_QUOTED = re.compile(
    r"""'(?:[^'\\]|\\.)*'|--[^\n]*|/\*.*?\*/|`[^`]*`|"((?:[^"]|"")*)\"""", re.DOTALL
)


@dataclass(frozen=True)
class InsertResult:
    """The rows written by one insert, grouped by validation outcome and including all written columns."""

    spark: SparkSession
    table_name: str
    types: Mapping[str, str]
    drafts: Mapping[str, Sequence[PendingWrite]]
    accepted_count: int
    rejected_count: int

    def rows(self, outcome: str) -> DataFrame:
        return scan_parquet(
            self.spark,
            [draft.location for draft in self.drafts.get(outcome, ())],
            self.types,
        )

    @property
    def accepted(self) -> DataFrame:
        return self.rows(ACCEPTED)

    @property
    def rejected(self) -> DataFrame:
        return self.rows(REJECTED)


class TableError(RuntimeError):
    """An update to the named table failed. The table is unchanged and no subsequent step has run."""

    def __init__(self, table_name: str, message: str) -> None:
        super().__init__(f"{table_name}: {message}")
        self.table_name = table_name


class ConstraintViolation(TableError):
    """A strict insert contained invalid rows, which are available in ``insert.rejected``."""

    def __init__(self, insert: InsertResult) -> None:
        super().__init__(
            insert.table_name,
            f"{insert.rejected_count} rows were rejected, so none were stored",
        )
        self.insert = insert


def all_or_nothing(insert: InsertResult) -> None:
    """Fail the whole insert if any row was rejected. Use as the audit callback for strict validation."""
    if insert.rejected_count:
        raise ConstraintViolation(insert)


@contextmanager
def changing(table_name: str) -> Iterator[None]:
    """Wrap any exception raised in the block in a :class:`TableError` that names the table."""
    try:
        yield
    except TableError:
        raise
    except Exception as error:
        raise TableError(table_name, str(error)) from error


def run_sql(
    spark: SparkSession,
    table_names: Iterable[str],
    read_table: Callable[[str], DataFrame],
    query: str,
) -> DataFrame:
    """Run a Spark SQL query, registering temporary views only for the tables it mentions.

    As in ANSI SQL, double quotes delimit identifiers rather than strings, regardless of session settings.
    """
    for name in table_names:
        if re.search(rf"\b{re.escape(name)}\b", query, re.IGNORECASE):
            read_table(name).createOrReplaceTempView(f"`{name}`")

    def requote_identifier(match: re.Match) -> str:
        return (
            match[0]
            if match[1] is None
            else "`" + match[1].replace('""', '"').replace("`", "``") + "`"
        )

    return spark.sql(_QUOTED.sub(requote_identifier, query))


class Warehouse:
    """A collection of tables under one root location.

    Inserts follow the write-audit-publish pattern. ``audit`` receives each written insert and can abort it
    by raising. Without an audit, rejected rows are quarantined and accepted rows are committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        audit: Callable[[InsertResult], None] | None = None,
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._audit = audit
        self._tables: dict[tuple[str, str], Table] = {}

    def table(self, name: str, area: str = TABLES) -> Table:
        if (area, name) not in self._tables:
            self._tables[area, name] = Table(
                self.spark, f"{self.location}/{area}/{name}"
            )
        return self._tables[area, name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_all(self) -> dict[str, DataFrame]:
        """Return the seven core tables, keyed by name."""
        return {spec.name: self.read(spec.name) for spec in ALL_TABLES}

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that can reference any existing table by name."""
        return run_sql(self.spark, self.names(), self.read, query)

    def names(self, area: str = TABLES) -> list[str]:
        """List the names of existing tables in ``area``."""
        return [
            name
            for name in Folder(self.spark, self.location).names(area)
            if self.table(name, area).exists()
        ]

    def create(self, spec: TableSpec) -> Table:
        """Return the table, creating it with the spec's schema and layout if it does not exist."""
        with changing(spec.name):
            self.table(spec.name).create(spec.types, spec.layout)
        return self.table(spec.name)

    def create_tables(self) -> None:
        """Create any missing core tables: staging first, then dimensions, then the fact table."""
        for spec in ALL_TABLES:
            self.create(spec)

    def drop_tables(self) -> None:
        """Drop existing core tables and their auxiliary tables, with the fact table before its dimensions."""
        for spec in (*STAGING_TABLES, SONGPLAYS, *DIMENSIONS):
            with changing(spec.name):
                for area in _AREAS:
                    self.table(spec.name, area).drop()

    def reset(self) -> list[str]:
        """Drop the seven core tables and recreate them empty.

        Data written by this instance is deleted. Data from earlier runs is no longer readable through the tables,
        and its directories are returned for cleanup.
        """
        self.drop_tables()
        self.create_tables()
        return self.retired_folders()

    def retired_folders(self) -> list[str]:
        """List directories no longer referenced by any table. Deleting them is the caller's responsibility."""
        root = Folder(self.spark, self.location)
        tables = [
            self.table(name, area) for area in _AREAS for name in root.names(area)
        ]
        return [folder for table in tables for folder in table.retired_folders()]

    def insert(
        self,
        spec: TableSpec,
        validated_df: DataFrame,
        *,
        batch: Batch | None = None,
        dense_ids: bool = False,
    ) -> InsertResult:
        """Append the accepted rows of ``validated_df`` and quarantine the rest, based on the ``outcome`` column.

        All outcomes are computed, counted and written in one pass, using the table's stored layout. New IDs start
        above the existing ones and have gaps unless ``dense_ids`` is set, which requires a second write.
        """
        return self.insert_all(
            [(spec, lambda: validated_df)], batch=batch, dense_ids=dense_ids
        )[0]

    def insert_all(
        self,
        steps: Sequence[tuple[TableSpec, Callable[[], DataFrame]]],
        *,
        batch: Batch | None = None,
        dense_ids: bool = False,
    ) -> list[InsertResult]:
        """Run :meth:`insert` for several tables, each paired with a function that returns its validated rows.

        Tables are written concurrently but committed in order, stopping at the first failure.
        """

        def write_table(
            spec: TableSpec, build_validated_df: Callable[[], DataFrame]
        ) -> tuple[InsertResult, dict]:
            with changing(spec.name):
                return self._write(
                    self.create(spec), spec, build_validated_df(), dense_ids
                )

        pending_inserts = run_concurrently(
            self.spark, [partial(write_table, *step) for step in steps]
        )
        return [
            self._commit(insert, properties, batch)
            for insert, properties in pending_inserts
        ]

    def _commit(
        self, insert: InsertResult, properties: Mapping, batch: Batch | None
    ) -> InsertResult:
        name = insert.table_name
        with changing(name):
            if self._audit:
                self._audit(insert)
            drafts = {
                outcome: (
                    writes
                    if outcome == ACCEPTED
                    else [self._set_aside(name, outcome, writes[0], batch)]
                )
                for outcome, writes in insert.drafts.items()
            }
            self.table(name).commit(
                drafts[ACCEPTED], batch=batch, properties=properties
            )
            return replace(insert, drafts=drafts)

    def _write(
        self, table: Table, spec: TableSpec, df: DataFrame, dense_ids: bool
    ) -> tuple[InsertResult, dict]:
        """Write rows without committing, returning the insert result and the table properties to commit."""
        metric_exprs = [
            expr(f"count_if(outcome = '{outcome}') AS {outcome}")
            for outcome in (ACCEPTED, REJECTED)
        ]
        layout = table.version().layout
        is_accepted = col("outcome") == ACCEPTED
        df = layout.arrange(df)
        if spec.has_identity:
            start_id = self._next_id(table)
            assign_ids = with_dense_ids if dense_ids else with_unique_ids
            df = assign_ids(df, IDENTITY_COLUMN, start_id, is_accepted)
            metric_exprs.append(
                expr(f"coalesce(max({IDENTITY_COLUMN}) + 1, {start_id}) AS next_id")
            )

        observation = Observation()
        partition_expr = when(is_accepted, layout.part()).otherwise(col("outcome"))
        writes = table.write_parts(
            df.observe(observation, *metric_exprs), partition_expr
        )
        metrics = observation.get
        drafts = {
            outcome: [writes.pop(outcome)]
            for outcome in (REJECTED, BLANK)
            if outcome in writes
        }
        drafts[ACCEPTED] = list(writes.values())
        insert = InsertResult(
            self.spark,
            spec.name,
            dict(df.dtypes),
            drafts,
            metrics[ACCEPTED],
            metrics[REJECTED],
        )
        return insert, {"next_id": metrics["next_id"]} if spec.has_identity else {}

    def _set_aside(
        self, name: str, outcome: str, draft: PendingWrite, batch: Batch | None
    ) -> PendingWrite:
        quarantine_table = self.table(name, outcome)
        if not quarantine_table.has_committed(batch):
            draft = quarantine_table.adopt(draft)
            quarantine_table.commit([draft], batch=batch)
        return draft

    @staticmethod
    def _next_id(table: Table) -> int:
        version = table.version()
        if "next_id" in version.properties or not version.folders:
            return version.properties.get("next_id", 0)
        return (
            table.read()
            .selectExpr(f"coalesce(max({IDENTITY_COLUMN}) + 1, 0)")
            .first()[0]
        )

    def refresh_statistics(self, name: str) -> None:
        """Refresh the table's stored statistics. After an append, only the new rows are read."""
        with changing(name):
            refresh_summary(
                self.table(name, STATISTICS),
                self.table(name),
                profile_columns,
                merge_profiles,
            )

    def statistics(self, name: str) -> DataFrame:
        """Return the stored statistics, one row per column. Only ``distinct_count`` is approximate."""
        return (
            self.table(name, STATISTICS)
            .read()
            .select(
                lit(name).alias("table_name"),
                "column_name",
                "row_count",
                "null_count",
                estimate_distinct_count("sketch").alias("distinct_count"),
                "min_number",
                "max_number",
                "max_bytes",
            )
        )
