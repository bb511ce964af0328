"""Size-based heuristics for choosing join strategies and partition counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.session import broadcast_limit, shuffle_partitions

_FILE_BYTES = 128 * 1024 * 1024
# Rows expand to roughly 20x their on-disk size during a sort or aggregation.
_SHUFFLE_TASK_BYTES = 8 * 1024 * 1024
_SHUFFLE_TASK_ROWS = 250_000
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_SMALLEST_TASK_BYTES = 384 * 1024


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    return _estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def estimate_write_partitions(df: DataFrame) -> int:
    """Return the partition count for a write: one per core, or more if the output files would be too large."""
    spark = df.sparkSession
    target_partitions = max(
        _estimate_size_bytes(df) // _FILE_BYTES, spark.sparkContext.defaultParallelism
    )
    return min(target_partitions, shuffle_partitions(spark))


def estimate_shuffle_partitions(scan_df: DataFrame) -> int:
    """Return the shuffle partition count for a file scan: the default, or more if partitions would be too large."""
    return max(
        _estimate_size_bytes(scan_df) // _SHUFFLE_TASK_BYTES,
        shuffle_partitions(scan_df.sparkSession),
    )


def estimate_shuffle_partitions_by_count(df: DataFrame) -> int:
    """Like :func:`estimate_shuffle_partitions`, for inputs that may lack size statistics. Triggers a count."""
    return max(df.count() // _SHUFFLE_TASK_ROWS, shuffle_partitions(df.sparkSession))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input that would leave most cores idle. Use before expensive per-row work."""
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(
        size_bytes // _SMALLEST_TASK_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * (size_bytes // _SMALLEST_SPLIT_BYTES + 1)
        else df
    )


def repartition_by_balanced_range(
    df: DataFrame, *keys: Column | str, partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``keys``, using a row hash as a tiebreaker so that a hot key can span partitions."""
    partition_args = [partitions] if partitions else []
    return df.repartitionByRange(*partition_args, *keys, F.hash(*df.columns))
