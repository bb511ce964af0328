"""Top-k queries with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number


def descending_order(measure: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then ``tiebreakers`` ascending with nulls last."""
    return [desc(measure), *[asc_nulls_last(name) for name in tiebreakers]]


def top(df: DataFrame, k: int, measure: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by ``measure``. Each task keeps only ``k`` rows, avoiding a full sort."""
    return df.orderBy(*descending_order(measure, tiebreakers)).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by ``measure`` in each group, with their 1-based rank as ``place``.

    Spark also applies the limit map-side, so even the largest group shuffles only ``k`` rows per task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(
        *descending_order(measure, tiebreakers)
    )
    return df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )
