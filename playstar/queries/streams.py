"""Streaming jobs that replay the stored tables as input and restart between deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playstar.plans.merges import CURRENT_USERS
from playstar.queries import inputs
from playstar.queries.shared_sql import DELIVERY_CTES
from playstar.queries.upkeep import latest_users_sql
from playstar.schemas import IDENTITY_COLUMN, SONGPLAYS, STAGING_EVENTS
from playstar.storage.warehouse import Warehouse
from playstar.streaming import activity, loads
from playstar.streaming.runner import replay


def _replay_staged_log(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    start_query: Callable[..., StreamingQuery],
    **options,
) -> Warehouse:
    """Replay all staged events through a streaming query into a new warehouse and return the warehouse."""
    warehouse = inputs.create_warehouse(spark, location)
    replay(
        inputs.events(spark, data_dir),
        IDENTITY_COLUMN,
        lambda events_df: start_query(warehouse, events_df, **options),
    )
    return warehouse


STAGED_LINES_SQL = f"WITH {DELIVERY_CTES} SELECT line_id, file_path, ts, user_id, session_id, page, song FROM new_events"


def stream_load_event_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream raw log lines into the staging table with exactly-once semantics."""
    warehouse = inputs.create_warehouse(spark, location)
    replay(
        inputs.log_lines(spark, data_dir),
        "line_id",
        lambda lines_df: loads.start_log_load(warehouse, lines_df),
    )
    staged_df = warehouse.table(STAGING_EVENTS.name).read(
        extra={"line_id": "bigint", "file_path": "string"}
    )
    return staged_df.select(
        "line_id", "file_path", "ts", "user_id", "session_id", "page", "song"
    )


def stream_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the songplays fact table from the event stream; the final result matches the batch load."""
    warehouse = _replay_staged_log(
        spark,
        data_dir,
        location,
        loads.start_songplays,
        catalog=inputs.catalog(spark, data_dir),
    )
    return warehouse.read(SONGPLAYS.name).drop(IDENTITY_COLUMN)


def stream_plays_by_weekday(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain play counts per weekday from the event stream; the final result matches the batch report."""
    catalog_df = inputs.catalog(spark, data_dir)
    warehouse = _replay_staged_log(
        spark,
        data_dir,
        location,
        loads.start_songplays,
        catalog=catalog_df,
        weekday_report=True,
    )
    return warehouse.read(loads.WEEKDAY_REPORT)


CURRENT_USERS_SQL = latest_users_sql("staging_events", "id")


def stream_current_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each user's latest name and level from streaming play events."""
    return _replay_staged_log(
        spark, data_dir, location, loads.start_current_users
    ).read(CURRENT_USERS)


TRENDING_ARTISTS_SQL = """
WITH counts AS (
    SELECT epoch_ms(time_bucket(INTERVAL 6 HOURS, epoch_ms(ts))) - back * 21600000 AS window_start,
           artist, count(*) AS play_count
    FROM (SELECT ts, artist, unnest(range(4)) AS back FROM staging_events
          WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL)
    GROUP BY ALL)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY play_count DESC, artist))::INT AS place,
       artist, play_count
FROM counts QUALIFY place <= 10
"""


def stream_trending_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Track the top ten artists by play count in 24-hour windows that slide every six hours."""
    return activity.trending_artists(
        _replay_staged_log(spark, data_dir, location, activity.start_artist_windows)
    )


LISTENING_SESSIONS_SQL = """
WITH marked AS (
    SELECT user_id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS begins
    FROM staging_events WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS play_count
FROM (SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM marked)
GROUP BY user_id, number
"""


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each user's streaming play events with a 30-minute inactivity gap."""
    return _replay_staged_log(
        spark, data_dir, location, activity.start_listening_sessions
    ).read(activity.LISTENING_SESSIONS)


ERRORS_AFTER_PLAY_SQL = """
SELECT e.id AS error_id, p.id AS play_id, e.session_id, e.status, p.song, e.ts - p.ts AS delay_ms
FROM staging_events e JOIN staging_events p ON e.session_id = p.session_id AND e.id != p.id
WHERE e.status >= 400 AND p.page = 'NextSong' AND delay_ms BETWEEN 0 AND 300000
"""


def stream_errors_after_play(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join streaming error events to plays that started up to five minutes earlier in the same session."""
    return _replay_staged_log(
        spark, data_dir, location, activity.start_error_links
    ).read(activity.ERRORS_AFTER_PLAY)
