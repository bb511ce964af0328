"""Streaming ingestion into the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstar.analytics.reports import plays_by_weekday
from playstar.plans.layout import compact_periodically
from playstar.plans.merges import (
    CURRENT_USER_LAYOUT,
    CURRENT_USER_TYPES,
    CURRENT_USERS,
    insert_new_plays,
    get_latest_users,
)
from playstar.plans.staging import load_log
from playstar.schemas import SONGPLAYS, STAGING_EVENTS, USERS
from playstar.sources.deliveries import with_line_ids
from playstar.star import FACT_SOURCE_COLUMNS, plays
from playstar.storage.table import Batch, refresh_summary
from playstar.storage.warehouse import Warehouse
from playstar.streaming.runner import start_merge_stream

WEEKDAY_REPORT = "plays_by_weekday"

_MOST_USER_FOLDERS = 32


def start_log_load(
    warehouse: Warehouse, log_lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load raw lines into ``staging_events`` exactly once, quarantining rejected lines without failing the stream."""

    def load_batch(lines_df: DataFrame, batch: Batch) -> None:
        load_log(
            warehouse,
            lines_df if "line_id" in lines_df.columns else with_line_ids(lines_df),
            batch=batch,
        )

    def run_maintenance() -> None:
        warehouse.refresh_statistics(STAGING_EVENTS.name)
        compact_periodically(staging_table)

    staging_table = warehouse.create(STAGING_EVENTS)
    return start_merge_stream(
        warehouse, STAGING_EVENTS.name, log_lines, load_batch, interval, run_maintenance
    )


def refresh_weekday_report(warehouse: Warehouse) -> None:
    """Update the stored play counts per weekday with fact rows inserted since the last refresh."""

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("week_day").agg(
            F.sum("count_songplays").alias("count_songplays")
        )

    refresh_summary(
        warehouse.table(WEEKDAY_REPORT),
        warehouse.table(SONGPLAYS.name),
        plays_by_weekday,
        sum_counts,
    )


def start_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    interval: str | None = None,
    *,
    weekday_report: bool = False,
) -> StreamingQuery:
    """Join plays to a static catalog and insert new rows into the fact table.

    Each micro-batch reads only the day partitions it covers, and partitions with many appends are compacted. With
    ``weekday_report``, the ``plays_by_weekday`` table is refreshed after every batch.
    """

    def run_maintenance() -> None:
        if weekday_report:
            refresh_weekday_report(warehouse)
        compact_periodically(fact_table)

    fact_table = warehouse.create(SONGPLAYS)
    if weekday_report:
        warehouse.table(WEEKDAY_REPORT).create(
            {"week_day": "smallint", "count_songplays": "bigint"}
        )
    return start_merge_stream(
        warehouse,
        SONGPLAYS.name,
        plays(events).select("page", *FACT_SOURCE_COLUMNS),
        lambda batch_df, batch: insert_new_plays(warehouse, batch_df, catalog, batch),
        interval,
        afterwards=run_maintenance,
    )


def start_current_users(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert ``current_users`` from each user's latest valid play. Late events never overwrite newer data.

    The table is merge-on-read: each micro-batch appends its users, and readers see the latest row per user.
    Periodic compaction removes superseded rows.
    """
    table = warehouse.table(CURRENT_USERS)
    table.create(CURRENT_USER_TYPES, CURRENT_USER_LAYOUT)

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        if len(table.folders()) >= _MOST_USER_FOLDERS:
            table.replace(table.read(extra={"id": "bigint"}))
        table.append(get_latest_users(batch_df), batch)

    plays_stream = plays(events).select("page", "id", "ts", *USERS.types)
    return start_merge_stream(warehouse, CURRENT_USERS, plays_stream, upsert, interval)
