"""Incremental, exactly-once ingestion of new source files into the staging tables.

A run first registers its files in a ledger, then loads them and records its run number in the staging table's commit.
If it is interrupted, the next call detects the missing commits and completes the run with the files it registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playstar.operators.constraints import BLANK, REJECTED
from playstar.operators.frames import union_all, union_labeled
from playstar.plans.staging import load_catalog, load_log
from playstar.schemas import STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES
from playstar.sources.deliveries import with_line_ids
from playstar.sources.records import EVENT_FORMAT, RecordFormat
from playstar.sources.trees import FileTree
from playstar.storage.table import Batch
from playstar.storage.warehouse import FILES, TABLES, InsertResult, Warehouse, changing

_SOURCE_FILE_TYPES = {"file_path": "string"}
_COUNT_COLUMNS = {
    TABLES: "loaded_count",
    REJECTED: "rejected_count",
    BLANK: "blank_count",
}


def load_new_files(
    warehouse: Warehouse,
    log_dir: str,
    catalog_dir: str,
    log_format: RecordFormat = EVENT_FORMAT,
) -> list[InsertResult]:
    """Stage the new files under both directories, without reopening files that earlier runs ingested.

    Files are identified by path, so each must be complete when it appears. On the first run, files already
    staged by other jobs are recorded as ingested in run 0.
    """
    spark = warehouse.spark
    files_by_table = {
        STAGING_EVENTS.name: FileTree.below(spark, log_dir),
        STAGING_SONGS.name: FileTree.below(spark, catalog_dir),
    }
    last_completed_run = min(
        warehouse.create(spec).version().batches.get(FILES, 0)
        for spec in STAGING_TABLES
    )
    batch = Batch(FILES, last_completed_run + 1)
    results = []
    has_pending_files = False
    for name, files in files_by_table.items():
        table = warehouse.table(name)
        ledger = warehouse.table(name, FILES)
        with changing(name):
            if not ledger.exists():
                staged_files_df = (
                    table.read(extra=_SOURCE_FILE_TYPES)
                    .select("file_path")
                    .dropna()
                    .distinct()
                )
                ledger.append(staged_files_df.withColumn("loaded_in_run", lit(0)))
            # Force a sort-merge join: paths compress so well that Spark would otherwise broadcast an oversized ledger.
            new_files_df = files.listing().join(
                ledger.read().hint("merge"), "file_path", "left_anti"
            )
            if ledger.has_committed(batch):
                has_pending_files |= not new_files_df.isEmpty()
            else:
                ledger.append(
                    new_files_df.withColumn("loaded_in_run", lit(batch.number)), batch
                )
        if table.has_committed(batch):
            warehouse.refresh_statistics(name)
            continue
        files = files.only(ledger.read().filter(col("loaded_in_run") == batch.number))
        if name == STAGING_EVENTS.name:
            results.append(
                load_log(
                    warehouse, with_line_ids(files.lines()), log_format, batch=batch
                )
            )
        else:
            results.append(load_catalog(warehouse, files.contents(), batch=batch))
    return (
        results + load_new_files(warehouse, log_dir, catalog_dir, log_format)
        if has_pending_files
        else results
    )


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return each ingested file's run number and its loaded, rejected and blank counts, based on stored rows."""

    def summarize_table(name: str) -> DataFrame:
        outcome_dfs = [
            table.read(extra=_SOURCE_FILE_TYPES).select(
                "file_path", lit(1).alias(count_column)
            )
            for area, count_column in _COUNT_COLUMNS.items()
            if (table := warehouse.table(name, area)).exists()
        ]
        files_df = (
            warehouse.table(name, FILES)
            .read()
            .withColumns(dict.fromkeys(_COUNT_COLUMNS.values(), lit(0)))
        )
        aggregations = [
            F.max("loaded_in_run").alias("loaded_in_run"),
            *[F.sum(column).alias(column) for column in _COUNT_COLUMNS.values()],
        ]
        return (
            union_all([files_df, *outcome_dfs]).groupBy("file_path").agg(*aggregations)
        )

    return union_labeled(
        "table_name", {spec.name: summarize_table(spec.name) for spec in STAGING_TABLES}
    )
