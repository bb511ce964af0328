"""Incremental loads that merge the raw delivery into tables built from the staged history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.plans import daily_plays, merges
from playstar.plans.refresh import populate_table, read_staging
from playstar.queries import inputs
from playstar.queries.shared_sql import DELIVERY_CTES, LISTENS_CTE, STAR_CTES, star_ctes
from playstar.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playstar.storage.warehouse import Warehouse


def _warehouse_with_fact(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    warehouse = inputs.create_staged_warehouse(spark, data_dir, location)
    populate_table(warehouse, SONGPLAYS, read_staging(warehouse))
    return warehouse


MERGE_SONGPLAYS_SQL = f"""
WITH {DELIVERY_CTES}, all_songs AS (FROM staging_songs UNION ALL BY NAME FROM new_songs)
(WITH {star_ctes("new_events", "all_songs")} FROM songplays) EXCEPT (WITH {STAR_CTES} FROM songplays)
"""


def merge_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the delivery into the songplays fact table and return the inserted rows."""
    warehouse = _warehouse_with_fact(spark, data_dir, location)
    *_, insert_result = merges.merge_delivery(
        warehouse, inputs.delivery(spark, data_dir)
    )
    return insert_result.accepted.select(*SONGPLAYS.value_types)


BACKFILL_LATE_SONGS_SQL = f"""
WITH {DELIVERY_CTES}
(WITH {star_ctes("staging_events", "new_songs")} FROM songplays) EXCEPT (WITH {STAR_CTES} FROM songplays)
"""


def backfill_late_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill fact rows for historical plays of late-arriving songs and return the inserted rows."""
    warehouse = _warehouse_with_fact(spark, data_dir, location)
    insert_result = merges.backfill_songs(
        warehouse, inputs.catalog_files(spark, data_dir)
    )
    return insert_result.accepted.select(*SONGPLAYS.value_types)


def latest_users_sql(events_table: str, tiebreaker_col: str) -> str:
    return f"""
    SELECT user_id, first_name, last_name, gender, level, ts AS last_ts FROM {events_table}
    WHERE page = 'NextSong' AND COLUMNS(['user_id', 'first_name', 'last_name', 'ts']) IS NOT NULL
      AND coalesce(strlen(gender), 0) <= 4 AND coalesce(strlen(level), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, {tiebreaker_col} DESC) = 1"""


UPSERT_USERS_SQL = f"""
WITH {DELIVERY_CTES},
stored AS ({latest_users_sql("staging_events", "id")}),
delivered AS ({latest_users_sql("new_events", "line_id")}),
winners AS (
    FROM (SELECT *, 0 AS turn FROM stored UNION ALL SELECT *, 1 FROM delivered)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC, turn DESC) = 1)
SELECT w.* EXCLUDE (turn),
       CASE WHEN s.user_id IS NULL THEN 'inserted'
            WHEN (w.first_name, w.last_name, w.gender, w.level)
                 IS DISTINCT FROM (s.first_name, s.last_name, s.gender, s.level) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM winners w LEFT JOIN stored s ON s.user_id = w.user_id
"""


def upsert_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert users from the delivery's event log, keeping the latest record for each user."""
    warehouse = inputs.create_staged_warehouse(
        spark, data_dir, location, STAGING_EVENTS
    )
    return merges.upsert_users(warehouse, inputs.log_lines(spark, data_dir))


UPSERT_SONGS_SQL = f"""
WITH {DELIVERY_CTES},
stored AS (
    SELECT song_id, title, artist_id, year, duration FROM staging_songs
    WHERE COLUMNS(['song_id', 'title', 'artist_id']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY id DESC) = 1),
delivered AS (
    SELECT song_id, title, artist_id, year, duration FROM new_songs
    WHERE COLUMNS(['song_id', 'title', 'artist_id']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, file_path DESC) = 1)
SELECT w.*,
       CASE WHEN s.song_id IS NULL THEN 'inserted'
            WHEN w IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (FROM delivered UNION ALL FROM stored ANTI JOIN delivered USING (song_id)) w
LEFT JOIN stored s ON s.song_id = w.song_id
"""


def upsert_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert songs from new and corrected catalog files, keeping the latest record for each song."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir, location, STAGING_SONGS)
    return merges.upsert_songs(warehouse, inputs.catalog_files(spark, data_dir))


REFRESH_DAILY_PLAYS_SQL = f"""
WITH {DELIVERY_CTES}, {LISTENS_CTE},
added AS (
    SELECT user_id, ts, song FROM new_events
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL AND song IS NOT NULL
    EXCEPT FROM listens)
SELECT epoch_ms(ts)::DATE AS play_date, count(*) FILTER (NOT is_new) AS listens_before, count(*) AS listens_after,
       count(DISTINCT user_id) AS listeners_after, bool_or(is_new) AS rewritten
FROM (SELECT *, false AS is_new FROM listens UNION ALL SELECT *, true FROM added) GROUP BY ALL
"""


def refresh_daily_plays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally refresh the daily summary table from the delivery, rewriting only the days that change."""
    warehouse = inputs.create_warehouse(spark, location)
    daily_plays.merge_listens(warehouse, inputs.events(spark, data_dir))
    return daily_plays.refresh_daily_plays(warehouse, inputs.log_lines(spark, data_dir))
