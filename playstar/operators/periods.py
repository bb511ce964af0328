"""Partition pruning and range filters for reading only the time ranges that new rows can affect."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame

from playstar.functions.epoch import DAY_MS, FIRST_DAY, LAST_DAY
from playstar.storage.layout import partition_day
from playstar.storage.table import Table

_MAX_RANGES = 32


def collect_distinct_days(df: DataFrame, column: str) -> list[int]:
    """Collect the distinct UTC partition days of an epoch-millisecond ``column``, bounded by the supported dates."""
    return sorted(
        day
        for (day,) in df.select(partition_day(column)).distinct().collect()
        if day is not None
    )


def read_days(
    table: Table, column: str, days: Collection[int], margin_ms: int = 0
) -> DataFrame:
    """Apply :func:`filter_by_days` to a stored table, without listing partitions that contain only other days."""
    margin_days = math.ceil(margin_ms / DAY_MS)
    days_to_read = {
        day + offset for day in days for offset in range(-margin_days, margin_days + 1)
    }
    return filter_by_days(
        table.read(table.version().layout.parts_of_days(days_to_read)),
        column,
        days,
        margin_ms,
    )


def read_since(table: Table, column: str, start_ms: int) -> DataFrame:
    """Read a superset of the rows at or after ``start_ms``, without listing the partitions of earlier days."""
    layout = table.version().layout
    start_day = min(start_ms // DAY_MS, LAST_DAY)
    if not (layout.by_day and layout.order == column):
        return table.read()
    return table.read(
        {
            partition
            for partition in table.parts()
            if layout.day_of(partition) >= start_day
        }
    )


def filter_by_days(
    df: DataFrame, column: str, days: Iterable[int], margin_ms: int = 0
) -> DataFrame:
    """Return a superset of the rows on or within ``margin_ms`` of the given days.

    Uses range predicates so that Parquet can skip data. If there are too many ranges, they are merged into fewer,
    wider ones that exclude only the largest gaps.
    """
    days = sorted(days)
    if not days:
        return df.limit(0)
    gaps = sorted(
        (pair for pair in pairwise(days) if pair[1] - pair[0] > 1),
        key=lambda pair: pair[0] - pair[1],
    )
    gaps = sorted(gaps[: _MAX_RANGES - 1])
    range_starts = [days[0], *[next_day for _, next_day in gaps]]
    range_ends = [*[prev_day for prev_day, _ in gaps], days[-1]]

    def build_range_predicate(start_day: int, end_day: int) -> str:
        # Out-of-range timestamps are clamped to FIRST_DAY or LAST_DAY, so ranges reaching those days are open-ended.
        lower_bound = (
            f"`{column}` >= {start_day * DAY_MS - margin_ms}"
            if start_day > FIRST_DAY
            else "true"
        )
        upper_bound = (
            f"`{column}` < {(end_day + 1) * DAY_MS + margin_ms}"
            if end_day < LAST_DAY
            else "true"
        )
        return f"({lower_bound} AND {upper_bound})"

    return df.filter(" OR ".join(map(build_range_predicate, range_starts, range_ends)))
