"""Data quality checks for the star schema and entity resolution across the event log and song catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.analytics import artists, audits, matching
from playstar.queries import inputs
from playstar.queries.shared_sql import STAR_CTES
from playstar.schemas import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS
from playstar.star import plays

CHECK_NOT_NULL_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS candidate_count,
               count(*) - count({column}) AS null_count FROM {spec.name}_candidates"""
    for spec in STAR_TABLES
    for column in spec.required
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the star schema before any rows are written."""
    return audits.count_missing_values(inputs.staged(spark, data_dir))


CHECK_STRING_WIDTH_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table.removesuffix("_candidates")}' AS table_name, '{column}' AS column_name, {limit} AS limit_bytes,
               count(*) FILTER (strlen({column}) > {limit}) AS too_wide_count, max(strlen({column}))::INT AS max_bytes
        FROM {table}"""
    for table, column, limit in [
        ("staging_events", "gender", 3),
        ("staging_events", "method", 3),
        ("users_candidates", "gender", 4),
        ("users_candidates", "level", 20),
    ]
)


def check_string_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count string values that exceed their column's declared byte limit."""
    return audits.count_length_violations(inputs.events(spark, data_dir))


AUDIT_PRIMARY_KEYS_SQL = f"""
WITH {STAR_CTES}
SELECT table_name, key_value, count(*) AS row_count
FROM (SELECT 'users' AS table_name, user_id::VARCHAR AS key_value FROM users
      UNION ALL SELECT 'songs', song_id FROM songs
      UNION ALL SELECT 'artists', artist_id FROM artists)
GROUP BY ALL HAVING row_count > 1
"""


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys in the users, songs and artists tables."""
    staged = inputs.staged(spark, data_dir)
    return audits.find_duplicate_primary_keys(
        {spec.name: staged.rows(spec) for spec in (USERS, SONGS, ARTISTS)}
    )


AUDIT_FOREIGN_KEYS_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{table}' AS referenced_table,
               (SELECT count(*) FROM songplays) AS checked_rows,
               count(*) AS orphan_rows, count(DISTINCT {column}) AS orphan_values
        FROM songplays ANTI JOIN "{table}" USING ({column})"""
    for column, table in SONGPLAYS.references.items()
)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key in the fact table."""
    staged = inputs.staged(spark, data_dir)
    # Duplicate keys do not affect this audit, so skip deduplicating the largest dimension.
    time_keys_df = plays(staged.events).selectExpr("ts AS start_time")
    return audits.orphaned_plays(staged.tables() | {TIME.name: time_keys_df})


RECONCILE_PLAYS_TO_FACT_SQL = f"""
WITH {STAR_CTES},
classed AS (
    SELECT epoch_ms(ts)::DATE AS play_date,
           if(ts IS NULL OR user_id IS NULL OR level IS NULL OR artist IS NULL OR session_id IS NULL, NULL,
              (SELECT count(DISTINCT song_id) FROM staging_songs WHERE title = song)) AS matches
    FROM plays)
SELECT play_date, count(*) AS play_count, count(*) FILTER (matches IS NULL) AS incomplete_plays,
       count(*) FILTER (matches = 0) AS unmatched_plays, count(*) FILTER (matches = 1) AS single_match_plays,
       count(*) FILTER (matches > 1) AS multi_match_plays,
       (SELECT count(*) FROM songplays WHERE epoch_ms(start_time)::DATE = play_date) AS fact_rows
FROM classed GROUP BY play_date
"""


def reconcile_plays_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily logged plays with fact table row counts, broken down by match outcome."""
    staged = inputs.staged(spark, data_dir)
    return audits.reconcile_plays(staged, staged.rows(SONGPLAYS))


UNMATCHED_TITLES_SQL = """
SELECT song, artist, count(*) AS play_count, count(DISTINCT user_id) AS user_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM staging_events ANTI JOIN staging_songs ON song = title
WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY ALL
"""


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played songs with no matching title in the catalog."""
    return matching.unmatched_titles(
        inputs.events(spark, data_dir), inputs.catalog(spark, data_dir)
    )


RESOLVE_PLAYS_TO_SONGS_SQL = """
SELECT e.id AS event_id,
       first(song_id ORDER BY nullif(abs(duration - length), 'nan'::DOUBLE) NULLS LAST, s.id) AS song_id,
       first(artist_id ORDER BY nullif(abs(duration - length), 'nan'::DOUBLE) NULLS LAST, s.id) AS artist_id,
       count(DISTINCT song_id) AS candidate_songs
FROM staging_events e
LEFT JOIN (FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) s
  ON regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g') = regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g')
 AND regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g')
   = regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g')
WHERE page = 'NextSong' GROUP BY e.id
"""


def resolve_plays_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each play to at most one catalog song by title, artist and length."""
    return matching.resolve_plays(
        inputs.events(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def fuzzy_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best fuzzy match in the catalog for each misspelled played title."""
    return matching.find_fuzzy_title_matches(
        inputs.events(spark, data_dir), inputs.catalog(spark, data_dir)
    )


CONSOLIDATE_ARTISTS_SQL = """
WITH records AS (
    SELECT DISTINCT * EXCLUDE (id) FROM staging_songs WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL),
voted AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id, artist_name) AS name_votes,
           count(*) OVER (PARTITION BY artist_id, artist_location) AS location_votes,
           count(*) OVER (PARTITION BY artist_id, artist_latitude, artist_longitude) AS place_votes,
           artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL AS has_place
    FROM records)
SELECT artist_id, first(artist_name ORDER BY name_votes DESC, artist_name) AS name,
       first(artist_location ORDER BY location_votes DESC, artist_location) FILTER (artist_location != '') AS location,
       first(artist_latitude ORDER BY place_votes DESC, artist_latitude) FILTER (has_place) AS latitude,
       first(artist_longitude ORDER BY place_votes DESC, artist_latitude, artist_longitude)
           FILTER (has_place) AS longitude,
       count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variant_count
FROM voted GROUP BY artist_id
"""


def consolidate_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write one row per artist ID, using its most frequent attribute values in the catalog."""
    return inputs.stored(
        artists.consolidate_artists(inputs.catalog(spark, data_dir)),
        "consolidated_artists",
        location,
    )


ARTIST_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name
    FROM staging_songs WHERE artist_id IS NOT NULL),
reach (artist_id, other) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT reach.artist_id, b.artist_id
    FROM reach JOIN credits a ON a.artist_id = reach.other JOIN credits b ON b.name = a.name)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog artist IDs into connected components linked by shared names."""
    return artists.resolve_artist_identities(inputs.catalog(spark, data_dir))
