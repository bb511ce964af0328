"""Generate surrogate ids without a global sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from playstar.operators.frames import create_literal_df
from playstar.storage.scratch import materialize

# monotonically_increasing_id() stores the row's position in the lower 33 bits and the partition id in the upper bits.
_POSITION_BITS = 33


def with_unique_ids(
    rows: DataFrame, name: str, start: int, eligible: Column
) -> DataFrame:
    """Assign the ``eligible`` rows unique ids from ``start`` upwards, with gaps, without an extra pass or shuffle.

    The ids are nondeterministic until the rows are written. A bigint has room for a billion write tasks.
    """
    return rows.withColumn(name, monotonically_increasing_id() + start).withColumn(
        name, when(eligible, col(name))
    )


def with_dense_ids(
    rows: DataFrame, name: str, start: int, eligible: Column
) -> DataFrame:
    """Assign the ``eligible`` rows consecutive ids beginning at ``start``."""
    return _assign_sequential_ids(
        rows.sortWithinPartitions(~eligible), name, start, eligible
    )


def with_global_rank(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Number all rows from 1 in the given total order, using a range-partitioned sort."""
    return _assign_sequential_ids(
        rows.repartitionByRange(*order).sortWithinPartitions(*order), name, 1, lit(True)
    )


def _assign_sequential_ids(
    rows: DataFrame, name: str, start: int, eligible: Column
) -> DataFrame:
    """Number the eligible rows in their current order. They must come first in each partition.

    Positions are materialized before they are counted, so task retries cannot change the ids.
    Only one count per partition is collected to the driver.
    """
    indexed_df = materialize(rows.withColumn(name, monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_task", shiftright(name, _POSITION_BITS))
    partition_sizes = sorted(
        indexed_df.filter(eligible).groupBy("_task").count().collect()
    )
    first_ids = zip(
        (partition_id for partition_id, _ in partition_sizes),
        accumulate((size for _, size in partition_sizes), initial=start),
    )
    offsets = create_literal_df(
        rows.sparkSession, first_ids, "_task bigint, _first_id bigint"
    )
    position = col(name) % (1 << _POSITION_BITS)
    return (
        indexed_df.join(broadcast(offsets), "_task", "left")
        .withColumn(name, when(eligible, col("_first_id") + position))
        .drop("_task", "_first_id")
    )
