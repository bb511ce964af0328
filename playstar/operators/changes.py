"""Deduplication, change detection and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, struct


def deduplicate_with_counts(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on all columns except ``id_col``, treating nulls as equal.

    Keeps the smallest id of each group and adds ``copy_count`` and the largest id as ``last_id``.
    """
    value_cols = [name for name in df.columns if name != id_col]
    return (
        df.groupBy(*value_cols)
        .agg(
            F.min(id_col).alias(id_col),
            count("*").alias("copy_count"),
            F.max(id_col).alias("last_id"),
        )
        .select(*df.columns, "copy_count", "last_id")
    )


def latest(
    df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the key and ``columns`` of the latest row per key. Partial aggregation reduces hot keys map-side."""
    latest_record = max_by(struct(*columns), struct(*order))
    return df.groupBy(key).agg(latest_record.alias("_last")).select(key, "_last.*")


def not_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming rows that are not already stored, using a null-safe anti join on all incoming columns."""
    join_condition = " AND ".join(
        f"incoming.`{name}` <=> stored.`{name}`" for name in incoming.columns
    )
    return incoming.alias("incoming").join(
        stored.alias("stored"), expr(join_condition), "left_anti"
    )


def upsert(
    stored: DataFrame, incoming: DataFrame, key: str, version_col: str | None = None
) -> DataFrame:
    """Merge two tables with one row per key, adding an ``outcome``: inserted, updated or unchanged.

    An incoming row replaces the entire stored row unless its ``version_col`` is lower. A change to the version
    alone is reported as unchanged.
    """
    value_cols = [name for name in stored.columns if name != key]
    is_unchanged = " AND ".join(
        f"_old.`{name}` <=> _winner.`{name}`"
        for name in value_cols
        if name != version_col
    )
    is_stale = (
        f"_new.`{version_col}` < _old.`{version_col}`" if version_col else "false"
    )
    return (
        stored.select(key, struct(*value_cols).alias("_old"))
        .join(incoming.select(key, struct(*value_cols).alias("_new")), key, "full")
        .withColumn("_winner", expr(f"IF(_new IS NULL OR {is_stale}, _old, _new)"))
        .selectExpr(
            key,
            "_winner.*",
            f"CASE WHEN _old IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS outcome",
        )
    )
