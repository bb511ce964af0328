"""Order-dependent operations on groups that may be too large for one task.

A plain window sorts each group in a single task. These operators split each group into ordered slices, such as
the hours of a session. Rows are sorted only within a slice, and results that cross slice boundaries are computed
from one summary row per slice. A task's load is therefore bounded by the distinct positions in a slice and
by the number of slices, not by the size of the group.

``slice_of`` must be non-decreasing in the sort order, and neither it nor the keys may be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from playstar.storage.scratch import materialize

_SLICE_COLUMN = "_slice"


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    value: Column,
    *,
    following: str,
    preceding: str | None = None,
) -> DataFrame:
    """Add each row's next non-null ``value`` within its group, and optionally the previous one.

    ``following`` and ``preceding`` name the new columns.
    """
    directions = {following: (F.min, "lead")} | (
        {preceding: (F.max, "lag")} if preceding else {}
    )
    sliced_df = df.withColumns({_SLICE_COLUMN: slice_of, "_value": value})
    # Unlike min_by, a plain min lets Spark skip any upstream deduplication when computing the slice summary.
    sortable_value = when(col("_value").isNotNull(), struct(*order, "_value"))
    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)

    def get_nearest_non_null(offset_fn: str, column: str, window: WindowSpec) -> Column:
        return expr(f"{offset_fn}({column}) IGNORE NULLS").over(window)

    boundary_values = (
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(
            *[
                agg_fn(sortable_value)["_value"].alias(name)
                for name, (agg_fn, _) in directions.items()
            ]
        )
        .withColumns(
            {
                name: get_nearest_non_null(offset_fn, name, group_window)
                for name, (_, offset_fn) in directions.items()
            }
        )
        .dropna(how="all", subset=list(directions))
    )
    return (
        sliced_df.join(boundary_values, [*keys, _SLICE_COLUMN], "left")
        .withColumns(
            {
                name: coalesce(
                    get_nearest_non_null(offset_fn, "_value", slice_window), name
                )
                for name, (_, offset_fn) in directions.items()
            }
        )
        .drop(_SLICE_COLUMN, "_value")
    )


def runs(
    df: DataFrame, keys: Sequence[str], order: str, slice_of: Column, value_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same non-null ``value_col`` into runs (gaps and islands).

    ``order`` must be unique within a group. The result has the keys, ``run`` numbered from 1, the value,
    ``run_start``, ``next_start`` (null for the last run) and ``row_count``.
    """
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(order)
    change_flag = (~col(value_col).eqNullSafe(lag(value_col).over(slice_window))).cast(
        "int"
    )
    partial_runs = materialize(
        df.withColumn(_SLICE_COLUMN, slice_of)
        .withColumns({"_changes": change_flag, "_next": lead(order).over(slice_window)})
        .withColumn("_piece", F.sum("_changes").over(slice_window))
        .groupBy(*keys, _SLICE_COLUMN, "_piece", value_col)
        .agg(
            F.min(order).alias("run_start"),
            max_by("_next", order).alias("_next"),
            count("*").alias("row_count"),
        )
    )

    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    slice_summaries = (
        partial_runs.groupBy(*keys, _SLICE_COLUMN)
        .agg(
            F.min("run_start").alias("_start"),
            min_by(value_col, "_piece").alias("_first"),
            max_by(value_col, "_piece").alias("_last"),
            count("*").alias("_pieces"),
        )
        .withColumn(
            "_continues",
            col("_first").eqNullSafe(lag("_last").over(group_window)).cast("int"),
        )
        .select(
            *keys,
            _SLICE_COLUMN,
            (
                F.sum(col("_pieces") - col("_continues")).over(group_window)
                - col("_pieces")
            ).alias("_offset"),
            lead("_start").over(group_window).alias("_next_slice"),
        )
    )
    return (
        partial_runs.join(slice_summaries, [*keys, _SLICE_COLUMN])
        .groupBy(*keys, (col("_offset") + col("_piece")).alias("run"), value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            max_by(coalesce("_next", "_next_slice"), "run_start").alias("next_start"),
            F.sum("row_count").alias("row_count"),
        )
    )


def peak_running_total(
    changes: DataFrame, keys: Sequence[str], order: str, slice_of: Column, change: str
) -> DataFrame:
    """Return each group's maximum running total of ``change`` as ``peak``, and where it first occurs as ``peak_at``.

    Changes with the same ``order`` value are applied together.
    """
    slice_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    peak_sort_key = struct((-col("peak")).alias("negated"), "peak_at")
    peak_aggs = [
        F.max("peak").alias("peak"),
        min_by("peak_at", peak_sort_key).alias("peak_at"),
    ]
    return (
        changes.groupBy(*keys, order)
        .agg(F.sum(change).alias("_net"))
        .withColumn(_SLICE_COLUMN, slice_of)
        .withColumns({"peak": F.sum("_net").over(slice_window), "peak_at": col(order)})
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(*peak_aggs, F.sum("_net").alias("_net"))
        .withColumn(
            "peak", col("peak") + F.sum("_net").over(group_window) - col("_net")
        )
        .groupBy(*keys)
        .agg(*peak_aggs)
    )
