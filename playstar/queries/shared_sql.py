"""Common table expressions shared by the DuckDB queries."""

from __future__ import annotations


def star_ctes(
    events_table: str = "staging_events", songs_table: str = "staging_songs"
) -> str:
    """Build CTEs for the five star tables and their unvalidated ``<table>_candidates`` from the given staging tables."""
    return f"""
plays AS (SELECT * FROM {events_table} WHERE page = 'NextSong'),
users_candidates AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays),
songs_candidates AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM {songs_table}),
artists_candidates (artist_id, name, location, latitude, longitude) AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM {songs_table}),
time_candidates (start_time, hour, day, week, month, year, week_day) AS (
    SELECT DISTINCT ts, hour(t)::SMALLINT, day(t)::SMALLINT, week(t)::SMALLINT, month(t)::SMALLINT,
           year(t)::SMALLINT, dayofweek(t)::SMALLINT
    FROM (SELECT ts, epoch_ms(ts // 1000 * 1000) AS t FROM plays)),
songplays_candidates (start_time, user_id, level, song_id, artist_id, session_id, location, user_agent) AS (
    SELECT DISTINCT ts, user_id, level, song_id, artist, session_id, location, user_agent
    FROM plays JOIN {songs_table} ON song = title),
users AS (
    FROM users_candidates
    WHERE COLUMNS(['user_id', 'first_name', 'last_name']) IS NOT NULL
      AND coalesce(strlen(gender), 0) <= 4 AND coalesce(strlen(level), 0) <= 20),
songs AS (FROM songs_candidates WHERE COLUMNS(['song_id', 'title', 'artist_id']) IS NOT NULL),
artists AS (FROM artists_candidates WHERE artist_id IS NOT NULL AND name IS NOT NULL),
"time" AS (FROM time_candidates WHERE start_time IS NOT NULL),
songplays AS (FROM songplays_candidates WHERE COLUMNS(* EXCLUDE (location, user_agent)) IS NOT NULL)"""


STAR_CTES = star_ctes()

LISTENS_CTE = """
listens AS (
    SELECT DISTINCT user_id, ts, song FROM staging_events
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL AND song IS NOT NULL)"""

# Field mappings for each source: (column name, JSON key, SQL type), in table column order.
LOG_FIELDS = (
    ("artist", "artist", "VARCHAR"),
    ("auth", "auth", "VARCHAR"),
    ("first_name", "firstName", "VARCHAR"),
    ("gender", "gender", "VARCHAR"),
    ("item_in_session", "itemInSession", "SMALLINT"),
    ("last_name", "lastName", "VARCHAR"),
    ("length", "length", "DOUBLE"),
    ("level", "level", "VARCHAR"),
    ("location", "location", "VARCHAR"),
    ("method", "method", "VARCHAR"),
    ("page", "page", "VARCHAR"),
    ("registration", "registration", "DOUBLE"),
    ("session_id", "sessionId", "BIGINT"),
    ("song", "song", "VARCHAR"),
    ("status", "status", "SMALLINT"),
    ("ts", "ts", "BIGINT"),
    ("user_agent", "userAgent", "VARCHAR"),
    ("user_id", "userId", "BIGINT"),
)
CATALOG_FIELDS = (
    ("num_songs", "num_songs", "INTEGER"),
    ("artist_id", "artist_id", "VARCHAR"),
    ("artist_latitude", "artist_latitude", "DOUBLE"),
    ("artist_longitude", "artist_longitude", "DOUBLE"),
    ("artist_location", "artist_location", "VARCHAR"),
    ("artist_name", "artist_name", "VARCHAR"),
    ("song_id", "song_id", "VARCHAR"),
    ("title", "title", "VARCHAR"),
    ("duration", "duration", "DOUBLE"),
    ("year", "year", "SMALLINT"),
)


def json_value(path: str, sql_type: str) -> str:
    """Build SQL that extracts ``path`` from the JSON column ``object``; null if missing or invalid for ``sql_type``."""
    extract_expr = f"json_extract_string(object, '$.{path}')"
    if sql_type == "VARCHAR":
        return extract_expr
    float_suffix_pattern = (
        r"(\.[0-9]+)?([eE][+-]?[0-9]+)?" if sql_type == "DOUBLE" else ""
    )
    cast_expr = f"try_cast({extract_expr} AS {sql_type})"
    return f"if(regexp_full_match({extract_expr}, '-?(0|[1-9][0-9]*){float_suffix_pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def is_bad_number(path: str, sql_type: str) -> str:
    return f"(coalesce({json_value(path, 'VARCHAR')}, '') != '' AND {json_value(path, sql_type)} IS NULL)"


def _parse_records_sql(
    source_table: str, fields: tuple[tuple[str, str, str], ...], width_check: str
) -> str:
    select_exprs = ", ".join(
        f'{json_value(key, sql_type)} AS "{name}"' for name, key, sql_type in fields
    )
    numeric_checks = " ".join(
        f"WHEN {is_bad_number(key, sql_type)} THEN '{name}'"
        for name, key, sql_type in fields
        if sql_type != "VARCHAR"
    )
    return rf"""
    SELECT *, {select_exprs}, CASE {numeric_checks} END AS bad_number, coalesce(bad_number, {width_check}) AS column_name,
           CASE WHEN text IS NULL THEN 'encoding'
                WHEN regexp_full_match(text, '[ \t\r\n]*') THEN 'blank'
                WHEN object IS NULL THEN 'not_one_object'
                WHEN bad_number IS NOT NULL THEN 'bad_number'
                WHEN column_name IS NOT NULL THEN 'too_wide' END AS reason
    FROM (SELECT *, if(try(json_type(text)) = 'OBJECT', text, NULL) AS object FROM {source_table})"""


# Matches one valid multi-byte UTF-8 character in a hex string, falling back to any single byte.
_UTF8_CHAR_HEX_PATTERN = (
    "(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).[89AB]."
    "|(?:F0[9AB]|F[1-3][89AB]|F48).[89AB].[89AB].|.."
)
_LOG_WIDTH_CHECK = "CASE WHEN strlen(gender) > 3 THEN 'gender' WHEN strlen(method) > 3 THEN 'method' END"

# ``log_records`` and ``catalog_records`` contain all raw records; ``new_*`` contain only the valid ones.
DELIVERY_CTES = f"""
log_texts AS (SELECT *, try(decode(content)) AS text FROM log_lines),
catalog_texts AS (
    SELECT *, regexp_extract_all(hex(content), '{_UTF8_CHAR_HEX_PATTERN}') AS characters,
           len([c FOR c IN characters IF length(c) = 2 AND c >= '80']) AS replaced_bytes,
           decode(unhex(coalesce(array_to_string(
               [if(length(c) = 2 AND c >= '80', hex('^'), c) FOR c IN characters], ''), ''))) AS text
    FROM catalog_files),
log_records AS ({_parse_records_sql("log_texts", LOG_FIELDS, _LOG_WIDTH_CHECK)}),
catalog_records AS ({_parse_records_sql("catalog_texts", CATALOG_FIELDS, "NULL")}),
new_events AS (
    SELECT line_id, file_path, {", ".join(name for name, _, _ in LOG_FIELDS)}
    FROM log_records WHERE reason IS NULL),
new_songs AS (
    SELECT file_path, modified_at, {", ".join(name for name, _, _ in CATALOG_FIELDS)}
    FROM catalog_records WHERE reason IS NULL)"""
