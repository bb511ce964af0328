"""Table maintenance jobs that change the physical layout or compact files without changing the data."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from playstar.functions.epoch import day_to_date, day_number
from playstar.operators.frames import create_literal_df
from playstar.operators.sizing import (
    repartition_by_balanced_range,
    can_broadcast,
    estimate_write_partitions,
)
from playstar.session import run_concurrently
from playstar.storage.table import (
    PendingWrite,
    Table,
    scan_parquet,
    folder_column,
    partition_column,
)

ROWS_PER_FILE = 1_000_000


def bucket_by_key(table: Table, key: str, sort_column: str, buckets: int) -> None:
    """Rewrite the table into ``buckets`` buckets by ``key``, with each file sorted by ``sort_column``.

    A hot key's bucket is written and read by multiple tasks. Day partitioning is preserved if the sort column is
    unchanged, and later inserts use the same bucketing.
    """
    old_layout = table.version().layout
    layout = replace(
        old_layout,
        key=key,
        order=sort_column,
        buckets=buckets,
        by_day=old_layout.by_day and sort_column == old_layout.order,
    )
    df = table.read()
    pending_writes = table.write_parts(
        layout.arrange(df, estimate_write_partitions(df)), layout.part(), layout
    )
    table.commit(pending_writes.values(), replace_all=True, refiled_as=layout)


def sort_across_files(table: Table, column: str) -> None:
    """Rewrite the table sorted by ``column``, so file ranges within a bucket overlap only at their boundaries."""
    old_layout = table.version().layout
    layout = replace(
        old_layout,
        order=column,
        by_day=old_layout.by_day and column == old_layout.order,
    )
    pending_writes = table.write_parts(
        repartition_by_balanced_range(table.read(), column), layout.part(), layout
    )
    table.commit(pending_writes.values(), replace_all=True, refiled_as=layout)


def compact(
    table: Table,
    rows_per_file: int = ROWS_PER_FILE,
    folders: Sequence[str] | None = None,
) -> list[str]:
    """Compact small files so that a partition with n rows has at most ``1 + n / rows_per_file`` files.

    Partitions within that limit and folders of full files are skipped. Rows, ids and layout are preserved. Pass
    ``folders`` to limit the scope. Returns the replaced folders, which can be deleted once no reader uses them.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    version, folders = table.version(), table.folders() if folders is None else folders
    if not folders:
        return []
    # Unpartitioned folders can only be rewritten together with all the other folders.
    all_partitioned = all(version.folders[folder] for folder in folders)
    partition_expr = partition_column() if all_partitioned else version.layout.part()
    folder_stats = (
        table.read_as_written(folders)
        .groupBy(partition_expr.alias("part"), folder_column().alias("folder"))
        .agg(
            count_distinct("_metadata.file_path").alias("files"),
            F.count("*").alias("rows"),
        )
        .collect()
    )
    spare_capacity = Counter()
    rewrite_row_counts = Counter()
    for stats in folder_stats:
        spare_capacity[stats.part] += stats.files * rows_per_file - stats.rows
    undersized = [
        stats
        for stats in folder_stats
        if spare_capacity[stats.part] > rows_per_file
        and stats.files * rows_per_file > stats.rows
    ]
    if not undersized:
        return []
    for stats in undersized if all_partitioned else folder_stats:
        rewrite_row_counts[stats.part] += stats.rows

    replaced_folders = (
        [stats.folder for stats in undersized] if all_partitioned else folders
    )
    df = table.read_as_written(replaced_folders)
    file_counts = {
        partition: max(count // rows_per_file, 1)
        for partition, count in rewrite_row_counts.items()
    }
    if all_partitioned and not can_broadcast(df):
        pending_writes = _compact_per_partition(
            table, replaced_folders, dict(df.dtypes), file_counts
        )
    else:
        pending_writes = _compact_with_shuffle(
            table, df.withColumn("_part", partition_expr), file_counts
        )
    table.commit(
        pending_writes, replace_folders=replaced_folders, refiled_as=version.layout
    )
    return [
        f"{table.location}/{folder}" for folder in replaced_folders if ":" not in folder
    ]


def _compact_per_partition(
    table: Table,
    folders: Sequence[str],
    column_types: Mapping[str, str],
    file_counts: Mapping[str, int],
) -> list[PendingWrite]:
    """Coalesce each partition to its target file count in a separate Spark job, avoiding a shuffle."""
    partitions_by_folder = table.version().folders
    paths_by_partition = {partition: [] for partition in file_counts}
    for folder in folders:
        (partition,) = partitions_by_folder[folder]
        paths_by_partition[partition].append(f"{table.location}/{folder}")

    def compact_partition(partition: str) -> PendingWrite:
        return table.write_parts(
            scan_parquet(
                table.spark, paths_by_partition[partition], column_types
            ).coalesce(file_counts[partition]),
            lit(partition),
        )[partition]

    parallelism = table.spark.sparkContext.defaultParallelism
    return list(
        run_concurrently(
            table.spark,
            [partial(compact_partition, partition) for partition in file_counts],
            most=parallelism,
        )
    )


def _compact_with_shuffle(
    table: Table, df: DataFrame, file_counts: Mapping[str, int]
) -> list[PendingWrite]:
    """Shuffle the rows into the target file count for each ``_part`` and write them in a single Spark job."""
    file_counts_df = create_literal_df(
        table.spark, file_counts.items(), "_part string, _files bigint"
    )
    file_index = pmod(xxhash64(*df.columns), col("_files"))
    repartitioned_df = df.join(broadcast(file_counts_df), "_part").repartition(
        estimate_write_partitions(df), "_part", file_index
    )
    return list(
        table.write_parts(repartitioned_df.drop("_files"), col("_part")).values()
    )


def compact_periodically(table: Table, every: int = 32) -> None:
    """Run :func:`compact` on each partition's recent folders once per ``every`` commits. Cost scales with new data."""
    version, recent_by_partition = table.version(), {}
    if version.number % every == 0:
        for folder, partitions in version.folders.items():
            for partition in partitions or ():
                recent_by_partition.setdefault(
                    partition, deque(maxlen=2 * every)
                ).append(folder)
        compact(
            table,
            folders=[
                folder
                for folders in recent_by_partition.values()
                if len(folders) > 1
                for folder in folders
            ],
        )


def with_row_locations(table: Table) -> DataFrame:
    """Return the table's rows with their ``bucket``, ``file_path`` and ``position`` within the file."""
    bucket = coalesce(
        substring_index(partition_column(), "_", -1).try_cast("int"), lit(0)
    )
    # A table with no folders is read as a literal DataFrame, which has no file metadata columns.
    df = (
        table.read()
        if table.folders()
        else table.spark.read.schema(table.read().schema).parquet()
    )
    return df.select(
        "*",
        bucket.alias("bucket"),
        "_metadata.file_path",
        col("_metadata.row_index").alias("position"),
    )


def count_keys_by_bucket(table: Table) -> DataFrame:
    """Count the rows of a bucketed table by key and bucket, deriving the bucket from the file path."""
    key = col(table.version().layout.key).cast("string").alias("key_value")
    return (
        with_row_locations(table)
        .groupBy(key, "bucket")
        .agg(F.count("*").alias("row_count"))
    )


def summarize_by_day(table: Table, column: str) -> DataFrame:
    """Return the row count and the min and max of ``column`` (epoch milliseconds) for each UTC day."""
    return (
        table.read()
        .groupBy(day_number(column).alias("play_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(column).alias(f"first_{column}"),
            F.max(column).alias(f"last_{column}"),
        )
        .withColumn("play_date", day_to_date("play_date"))
    )
