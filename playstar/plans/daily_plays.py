"""An incrementally maintained daily listening summary that handles late-arriving records without a rebuild.

The listens and the summary are both partitioned by UTC date, and a batch rewrites only the partitions it adds to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
)

from playstar.functions.epoch import utc_date
from playstar.operators.changes import not_stored
from playstar.operators.sizing import (
    repartition_by_balanced_range,
    estimate_write_partitions,
)
from playstar.operators.skew import prefilter_by_keys
from playstar.plans.staging import load_log
from playstar.star import listens, plays, filter_complete_plays
from playstar.storage.scratch import materialize_with_metrics
from playstar.storage.warehouse import Warehouse, changing

LISTENS = "listens"
DAILY_PLAYS = "daily_plays"

_LISTEN_TYPES = {
    "user_id": "bigint",
    "ts": "bigint",
    "song": "string",
    "play_date": "date",
}
_SUMMARY_TYPES = {"play_date": "date", "listens": "bigint", "listeners": "bigint"}


def _day() -> Column:
    """Return a row's partition name. Out-of-range timestamps have a null date and go to ``undated``."""
    return coalesce(col("play_date").cast("string"), lit("undated"))


def _materialize_with_dates(df: DataFrame) -> tuple[DataFrame, set[str]]:
    """Materialize ``df`` and return it with its partition names, a set bounded by the number of valid dates."""
    materialized_df, metrics = materialize_with_metrics(df, days=collect_set(_day()))
    return materialized_df, set(metrics["days"])


def merge_listens(warehouse: Warehouse, events_df: DataFrame) -> set[str]:
    """Merge the listens in ``events_df`` into the listens and summary tables and return the rewritten days."""
    listens_table = warehouse.table(LISTENS)
    summary_table = warehouse.table(DAILY_PLAYS)
    with changing(DAILY_PLAYS):
        listens_table.create(_LISTEN_TYPES)
        summary_table.create(_SUMMARY_TYPES)
        new_df, days = listens(events_df).withColumn("play_date", utc_date("ts")), set()
        # The initial load has no existing partitions to look up, so its days come from the write result.
        if listens_table.folders():
            dates_df = filter_complete_plays(events_df, "user_id", "ts", "song").select(
                utc_date("ts").alias("play_date")
            )
            days = {day for (day,) in dates_df.distinct().select(_day()).collect()}
            if days & listens_table.parts():
                existing_df = prefilter_by_keys(
                    listens_table.read(days), plays(events_df).select("user_id", "ts")
                )
                new_df, days = _materialize_with_dates(not_stored(new_df, existing_df))
            if not days:
                return days

        merged_df = listens_table.read(days).unionByName(new_df)
        day = _day()
        num_partitions = estimate_write_partitions(merged_df)
        # Range-partition by timestamp so high-volume days get many files and low-volume days get one.
        writes = listens_table.write_parts(
            repartition_by_balanced_range(merged_df, "ts", partitions=num_partitions),
            day,
        )
        days, pending_writes = set(writes), writes.values()
        if not days:
            return days
        totals_df = (
            listens_table.read_drafts(pending_writes)
            .groupBy("play_date")
            .agg(
                count("*").alias("listens"),
                count_distinct("user_id").alias("listeners"),
            )
        )
        # Commit the summary first: if the job fails between commits, the listens are still new and get reprocessed.
        summary_table.replace_parts(
            totals_df.repartition(min(num_partitions, len(days))), day, days
        )
        listens_table.commit(
            pending_writes, replace_folders=listens_table.folders(days)
        )
        return days


def refresh_daily_plays(warehouse: Warehouse, log_lines_df: DataFrame) -> DataFrame:
    """Stage log lines, merge them into the summary, and return before and after counts for every day."""
    summary_table = warehouse.table(DAILY_PLAYS)
    summary_table.create(_SUMMARY_TYPES)
    before_df = summary_table.read().selectExpr(
        "play_date AS same_date", "listens AS before"
    )
    merge_listens(warehouse, load_log(warehouse, log_lines_df).accepted)
    return (
        summary_table.read()
        .join(before_df, expr("play_date <=> same_date"), "left")
        .selectExpr(
            "play_date",
            "coalesce(before, 0) AS listens_before",
            "listens AS listens_after",
            "listeners AS listeners_after",
            "listens > coalesce(before, 0) AS rewritten",
        )
    )
