"""Table partitioning, bucketing and sort order. The layout is stored with the table and applies to every write."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, pmod, when

from playstar.functions.epoch import FIRST_DAY, LAST_DAY, day_number
from playstar.operators.sizing import repartition_by_balanced_range

_ALL_DAYS_PARTITION = "all"


def partition_day(epoch_ms: Column | str) -> Column:
    """Return the partition day for a timestamp, clamped between ``FIRST_DAY`` and ``LAST_DAY``.

    Clamping only limits the number of partition directories; rows keep their original timestamps.
    """
    day = day_number(epoch_ms)
    return (
        when(day < FIRST_DAY, FIRST_DAY).when(day > LAST_DAY, LAST_DAY).otherwise(day)
    )


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: one partition per day and bucket, with each file belonging to one partition.

    - ``order``: the sort column within each file.
    - ``by_day``: partition by the UTC day of ``order``, which must hold epoch milliseconds.
    - ``key`` and ``buckets``: the bucketing column and bucket count. Bucket assignment matches Spark's bucketing.
    - ``newest_by``: bigint columns used to deduplicate on read, so appended rows supersede stored ones. For each
      value of the first column, readers see the row with the greatest values in these columns.
    """

    order: str | None = None
    by_day: bool = False
    key: str | None = None
    buckets: int = 1
    newest_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.buckets < 1 or ((self.by_day or self.key) and not self.order):
            raise ValueError(
                "a layout needs at least one bucket, and an order to go with its days or its key"
            )

    def bucket(self, key_value: Column | None = None) -> Column:
        """Return the bucket ID of each row, or of ``key_value`` if given."""
        return (
            pmod(
                F.hash(self.key if key_value is None else key_value), lit(self.buckets)
            )
            if self.key
            else lit(0)
        )

    def part(self) -> Column:
        """Return each row's partition name."""
        day = partition_day(self.order).cast("string") if self.by_day else lit(None)
        return concat_ws("_", coalesce(day, lit(_ALL_DAYS_PARTITION)), self.bucket())

    def parts_of_days(self, days: Iterable[int]) -> set[str]:
        """Return the names of the partitions that may contain rows for the given partition days."""
        return {
            f"{day if self.by_day else _ALL_DAYS_PARTITION}_{bucket}"
            for day in days
            for bucket in range(self.buckets)
        }

    @staticmethod
    def day_of(partition_name: str) -> int:
        """Parse the day from the name of a daily partition."""
        return int(partition_name.partition("_")[0])

    def arrange(self, df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Range-partition evenly by table partition and sort column, so larger partitions get more files."""
        if not (self.by_day or self.key):
            return df
        return repartition_by_balanced_range(
            df, *[self.part()] if self.key else [], self.order, partitions=num_tasks
        )
