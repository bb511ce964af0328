"""Helpers for reading input tables from a data directory and creating warehouses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playstar.schemas import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TableSpec,
)
from playstar.sources.deliveries import Delivery, read_catalog_table, read_log_table
from playstar.star import StagingTables
from playstar.storage.files import Folder
from playstar.storage.scratch import scratch_folder
from playstar.storage.warehouse import InsertResult, Warehouse


def _input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.ddl).parquet(_input_path(data_dir, spec.name))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, STAGING_EVENTS)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, STAGING_SONGS)


def staged(spark: SparkSession, data_dir: str) -> StagingTables:
    return StagingTables(events(spark, data_dir), catalog(spark, data_dir))


def songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).rows(SONGPLAYS)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_table(spark, _input_path(data_dir, "log_lines"))


def catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog_table(spark, _input_path(data_dir, "catalog_files"))


def delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery(log_lines(spark, data_dir), catalog_files(spark, data_dir))


def create_warehouse(
    spark: SparkSession,
    location: str | None = None,
    audit: Callable[[InsertResult], None] | None = None,
) -> Warehouse:
    """Create an empty warehouse, persisted at ``location`` if given and otherwise in scratch space."""
    if location and Folder(spark, location).names():
        raise ValueError(
            f"{location} is not empty; a named job builds its warehouse from the start"
        )
    return Warehouse(spark, location or scratch_folder(spark, "warehouse"), audit)


def create_staged_warehouse(
    spark: SparkSession, data_dir: str, location: str | None, *specs: TableSpec
) -> Warehouse:
    """Create a warehouse and attach the staging tables in ``data_dir``, or only ``specs``, without copying data."""
    warehouse = create_warehouse(spark, location)
    for spec in specs or STAGING_TABLES:
        warehouse.table(spec.name).attach(_input_path(data_dir, spec.name), spec.types)
    return warehouse


def create_warehouse_with_staging_copy(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    """Create a warehouse with its own copies of the staging tables in ``data_dir``."""
    warehouse = create_warehouse(spark, location)
    for spec in STAGING_TABLES:
        warehouse.table(spec.name).replace(read_input_table(spark, data_dir, spec))
    return warehouse


def stored(df: DataFrame, name: str, location: str | None) -> DataFrame:
    """Overwrite a table in the warehouse at ``location``, or in a new scratch warehouse, and read it back."""
    spark = df.sparkSession
    return (
        (Warehouse(spark, location) if location else create_warehouse(spark))
        .table(name)
        .replace(df)
    )
