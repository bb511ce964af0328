"""Exploratory queries, standard reports and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.analytics import charts, reports
from playstar.queries import inputs
from playstar.queries.shared_sql import STAR_CTES
from playstar.schemas import ARTISTS, SONGPLAYS, SONGS, SPECS
from playstar.storage.warehouse import run_sql

WAREHOUSE_ROW_COUNTS_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count FROM "{name}" """
    for name in SPECS
)


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the seven warehouse tables."""
    return reports.row_counts(inputs.staged(spark, data_dir).tables())


PLAYS_BY_LEVEL_AND_HOUR = """
SELECT level, hour, count(*) AS play_count, count(DISTINCT user_id) AS user_count
FROM songplays JOIN time USING (start_time)
GROUP BY level, hour
"""
PLAYS_BY_LEVEL_AND_HOUR_SQL = f"WITH {STAR_CTES} {PLAYS_BY_LEVEL_AND_HOUR}"


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = PLAYS_BY_LEVEL_AND_HOUR
) -> DataFrame:
    """Run a SQL query against the warehouse tables. The default counts plays and listeners by level and hour."""
    return run_sql(spark, SPECS, inputs.staged(spark, data_dir).table, query)


COUNT_TITLE_MATCHES_SQL = "SELECT count(*) AS row_count FROM staging_events JOIN staging_songs ON song = title"


def count_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows produced by joining staged events to the catalog on title."""
    return reports.count_title_matches(
        inputs.events(spark, data_dir), inputs.catalog(spark, data_dir)
    )


TOP_STAGED_ARTISTS_SQL = """
SELECT artist, count(artist) AS event_count FROM staging_events WHERE song != 'None' AND user_id != 0
GROUP BY ALL ORDER BY event_count DESC, artist NULLS LAST LIMIT 10
"""


def top_staged_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten artists by staged event count."""
    return reports.top_staged_artists(inputs.events(spark, data_dir))


EVENTS_PER_USER_SQL = (
    "SELECT user_id, count(*) AS event_count FROM staging_events GROUP BY ALL"
)


def events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged events per user."""
    return reports.events_per_user(inputs.events(spark, data_dir))


POPULAR_SONGS_SQL = f"""
WITH {STAR_CTES}
SELECT title, count(*) AS play_count FROM songplays JOIN songs USING (song_id)
GROUP BY ALL ORDER BY play_count DESC, title LIMIT 10
"""


def popular_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most played titles."""
    staged = inputs.staged(spark, data_dir)
    return reports.get_top_songs(staged.rows(SONGPLAYS), staged.rows(SONGS))


POPULAR_ARTISTS_SQL = f"""
WITH {STAR_CTES}
SELECT artist_id AS artist_name, count(*) AS play_count FROM songplays
GROUP BY ALL ORDER BY play_count DESC, artist_name LIMIT 10
"""


def popular_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most played artists, grouped by the artist name in the event log."""
    return reports.get_top_artists(inputs.songplays(spark, data_dir))


POPULAR_SONGS_WITH_ARTIST_SQL = f"""
WITH {STAR_CTES}
SELECT title AS song_title, name AS artist_name, count(*) AS listen_count
FROM songplays JOIN (songs JOIN artists USING (artist_id)) USING (song_id)
GROUP BY ALL ORDER BY listen_count DESC, song_title, artist_name LIMIT 10
"""


def popular_songs_with_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most played (title, catalog artist) pairs."""
    staged = inputs.staged(spark, data_dir)
    return reports.get_top_songs_with_artist(
        *map(staged.rows, (SONGPLAYS, SONGS, ARTISTS))
    )


PLAYS_BY_WEEKDAY_SQL = f"""
WITH {STAR_CTES}
SELECT week_day, count(*) AS count_songplays FROM songplays JOIN "time" USING (start_time) GROUP BY ALL ORDER BY ALL
"""


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays in the fact table by day of week."""
    return reports.plays_by_weekday(inputs.songplays(spark, data_dir))


PLAYS_CALENDAR_ROLLUP_SQL = f"""
WITH {STAR_CTES}
SELECT CASE grouping(year, month, day, hour)
           WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'month' WHEN 7 THEN 'year' ELSE 'all' END AS grain,
       year, month, day, hour, count(*) AS play_count, count(*) FILTER (level = 'paid') AS paid_count,
       count(DISTINCT user_id) AS user_count
FROM songplays JOIN "time" USING (start_time)
GROUP BY ROLLUP (year, month, day, hour) HAVING play_count > 0
"""


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up play and distinct listener counts by hour, day, month and year, with a grand total."""
    return charts.build_calendar_rollup(inputs.songplays(spark, data_dir))


WEEKLY_SONG_CHART_SQL = f"""
WITH {STAR_CTES},
weekly AS (
    SELECT date_trunc('week', epoch_ms(start_time))::DATE AS week_start, song_id, count(*) AS play_count
    FROM songplays GROUP BY ALL),
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, song_id))::INT AS place
    FROM weekly)
SELECT now.week_start, now.place, now.song_id, now.play_count, earlier.place AS previous_place
FROM placed now LEFT JOIN placed earlier ON earlier.song_id = now.song_id AND earlier.week_start = now.week_start - 7
WHERE now.place <= 10
"""


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's ten most played songs with their rank in the previous week."""
    return charts.weekly_song_chart(inputs.songplays(spark, data_dir))


TOP_ARTISTS_BY_LOCATION_SQL = f"""
WITH {STAR_CTES}
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id))::INT AS place,
       artist_id AS artist_name, count(*) AS play_count,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM songplays WHERE location != '' GROUP BY location, artist_id QUALIFY place <= 3
"""


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most played artists in each listener location."""
    return charts.top_artists_by_location(inputs.songplays(spark, data_dir))


CATALOG_REACH_BY_DECADE_SQL = f"""
WITH {STAR_CTES},
years AS (SELECT song_id, arg_max_null(year, id) AS year FROM staging_songs WHERE song_id IS NOT NULL GROUP BY ALL)
SELECT if(year > 0, year // 10 * 10, NULL)::INT AS decade, count(DISTINCT years.song_id) AS song_count,
       count(DISTINCT songplays.song_id) AS played_songs, count(start_time) AS play_count,
       played_songs / song_count AS played_share
FROM years LEFT JOIN songplays ON years.song_id = songplays.song_id GROUP BY decade
"""


def catalog_reach_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of catalog songs with at least one play, by release decade."""
    staged = inputs.staged(spark, data_dir)
    return charts.catalog_reach_by_decade(staged.rows(SONGPLAYS), staged.catalog)
