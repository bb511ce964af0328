"""Erasure of user data from warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from playstar.operators.constraints import REJECTED
from playstar.operators.sizing import can_broadcast
from playstar.operators.sketches import split_by_bloom_filter
from playstar.operators.skew import lookup_join
from playstar.schemas import STAGING_EVENTS, TIME
from playstar.session import broadcast_limit, tuned
from playstar.star import plays
from playstar.storage.scratch import materialize
from playstar.storage.table import PendingWrite, Table, folder_column, partition_column
from playstar.storage.warehouse import TABLES, Warehouse, changing

# Keep input splits small enough for each rewrite task to sort in memory.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}


def erase_users(warehouse: Warehouse, users_df: DataFrame) -> list[str]:
    """Delete rows with the given ``user_id`` values from every table with that column, including rejected records.

    Timestamps that no remaining play references are deleted from the time dimension. Other rows keep their values,
    IDs and layout. Each table commits independently, and a rerun completes an interrupted erasure. Aggregates with
    no user ID, and raw records too malformed to identify a user, are left unchanged.

    Returns the retired folders. They still contain the erased rows, so the caller must delete them.
    """
    user_ids_df = materialize(
        users_df.select(col("user_id").cast("bigint")).dropna().distinct()
    )
    for area in (TABLES, REJECTED):
        for table_name in warehouse.names(area):
            with changing(table_name):
                _delete_by_keys(warehouse.table(table_name, area), user_ids_df)
    if warehouse.table(STAGING_EVENTS.name).exists():
        if warehouse.table(TIME.name).exists():
            referenced_df = (
                plays(warehouse.read(STAGING_EVENTS.name))
                .selectExpr("ts AS start_time")
                .distinct()
            )
            orphaned_df = (
                warehouse.read(TIME.name)
                .select("start_time")
                .join(referenced_df, "start_time", "left_anti")
            )
            with changing(TIME.name):
                _delete_by_keys(
                    warehouse.table(TIME.name), materialize(orphaned_df.distinct())
                )
        warehouse.refresh_statistics(STAGING_EVENTS.name)
    return warehouse.retired_folders()


def _delete_by_keys(table: Table, keys_df: DataFrame) -> None:
    """Delete rows matching ``keys_df``, rewriting only affected folders. No-op if the table lacks the key columns."""
    version = table.version()
    if not version.folders:
        return
    df = table.read_as_written(version.folders)
    if not set(keys_df.columns) <= set(df.columns):
        return
    matched_df = lookup_join(
        df.select(*keys_df.columns, folder_column().alias("folder")),
        keys_df,
        keys_df.columns,
        "left_semi",
    )
    matched_folders = {
        row.folder for row in matched_df.select("folder").distinct().collect()
    }
    in_attached_data = not matched_folders <= version.folders.keys()
    folders = [
        folder
        for folder in version.folders
        if folder in matched_folders or (in_attached_data and ":" in folder)
    ]
    if not folders:
        return
    table.commit(
        _rewrite_excluding_keys(table, folders, keys_df),
        replace_folders=folders,
        properties=version.properties,
    )


def _rewrite_excluding_keys(
    table: Table, folders: Sequence[str], keys_df: DataFrame
) -> list[PendingWrite]:
    """Rewrite ``folders`` without the rows matching ``keys_df``. Existing partitioning is kept without a shuffle."""
    version = table.version()
    df = table.read_as_written(folders)
    layout = version.layout
    partitions = {
        partition
        for folder in folders
        for partition in version.folders[folder] or [None]
    }
    if len(partitions) == 1:
        # Spark skips the sort on a constant partition value.
        partition = layout.part() if None in partitions else lit(*partitions)
    else:
        df = df.withColumn(
            "_part", coalesce(nullif(partition_column(), lit("")), layout.part())
        )
        partition = col("_part")
    retained_df = (
        layout.arrange(_exclude_keys(df, keys_df))
        if None in partitions
        else _exclude_keys(df, keys_df, layout.arrange)
    )
    with tuned(
        table.spark, _SMALL_SPLIT_CONF if layout.order or len(partitions) > 1 else {}
    ):
        return list(table.write_parts(retained_df, partition).values())


def _exclude_keys(
    df: DataFrame,
    keys_df: DataFrame,
    apply_layout: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Anti-join ``df`` to ``keys_df`` with minimal shuffling. ``apply_layout`` repartitions only the shuffled rows."""
    if can_broadcast(keys_df):
        return lookup_join(df, keys_df, keys_df.columns, "left_anti")
    # Values of different types can be equal in a join but cause false negatives in a Bloom filter.
    types_match = df.select(*keys_df.columns).dtypes == keys_df.dtypes
    use_bloom_filter = (
        types_match and not can_broadcast(df) and broadcast_limit(df.sparkSession) >= 0
    )
    candidates_df, unmatched_df = (
        split_by_bloom_filter(df, keys_df) if use_bloom_filter else (df, df.limit(0))
    )
    shuffled_df = lookup_join(candidates_df, keys_df, keys_df.columns, "left_anti")
    return unmatched_df.unionByName(
        apply_layout(shuffled_df) if apply_layout else shuffled_df
    )
