"""Queries that parse, validate and stage raw source data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playstar.plans import staging
from playstar.plans.refresh import summarize_strict_load
from playstar.queries import inputs
from playstar.queries.shared_sql import (
    CATALOG_FIELDS,
    DELIVERY_CTES,
    LOG_FIELDS,
    is_bad_number,
    json_value,
)
from playstar.schemas import STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES
from playstar.sources.records import (
    EVENT_FORMAT,
    SONG_FORMAT,
    RecordFormat,
    get_repaired_records,
)
from playstar.storage.warehouse import ConstraintViolation, all_or_nothing

PLAYER_CONTEXT_FORMAT = RecordFormat(
    {"ts": "bigint", "network": "string", "bitrate": "int", "second_flag": "string"},
    [
        "$['ts']",
        "$['context']['player']['network']",
        "$['context']['player']['bitrate']",
        "$['context']['flags'][1]",
    ],
)

LOAD_EVENT_LOG_SQL = (
    f"WITH {DELIVERY_CTES} SELECT * EXCLUDE (file_path) FROM new_events"
)


def load_event_log(
    spark: SparkSession,
    data_dir: str,
    paths: Sequence[str] = EVENT_FORMAT.paths,
    location: str | None = None,
) -> DataFrame:
    """Parse the raw log using one JSON path per column, in column order, and return the accepted staging rows."""
    warehouse = inputs.create_warehouse(spark, location)
    result = staging.load_log(
        warehouse, inputs.log_lines(spark, data_dir), replace(EVENT_FORMAT, paths=paths)
    )
    return result.accepted.select("line_id", *STAGING_EVENTS.value_types)


LOAD_SONG_CATALOG_SQL = (
    f"WITH {DELIVERY_CTES} SELECT * EXCLUDE (modified_at) FROM new_songs"
)


def load_song_catalog(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse the raw catalog, repairing invalid UTF-8, and return the accepted staging rows."""
    warehouse = inputs.create_warehouse(spark, location)
    result = staging.load_catalog(warehouse, inputs.catalog_files(spark, data_dir))
    return result.accepted.select("file_path", *STAGING_SONGS.value_types)


LOAD_NESTED_PATHS_SQL = f"""
WITH {DELIVERY_CTES}
SELECT line_id, ts,
       {json_value("context.player.network", "VARCHAR")} AS network,
       {json_value("context.player.bitrate", "INTEGER")} AS bitrate,
       {json_value("context.flags[1]", "VARCHAR")} AS second_flag
FROM log_records
WHERE object IS NOT NULL
  AND NOT {is_bad_number("ts", "BIGINT")} AND NOT {is_bad_number("context.player.bitrate", "INTEGER")}
"""


def load_nested_paths(
    spark: SparkSession,
    data_dir: str,
    record_format: RecordFormat = PLAYER_CONTEXT_FORMAT,
    location: str | None = None,
) -> DataFrame:
    """Load nested fields and array elements from the raw log using custom JSON paths."""
    lines_df = inputs.log_lines(spark, data_dir)
    result = staging.load_records(
        inputs.create_warehouse(spark, location),
        "player_context",
        lines_df,
        record_format,
    )
    return result.accepted.select("line_id", *record_format.types)


LOAD_STAGING_SQL = f"""
WITH {DELIVERY_CTES}
SELECT table_name, file_path,
       count(*) FILTER (reason IS NULL) AS loaded_count,
       count(*) FILTER (reason != 'blank') AS rejected_count,
       count(*) FILTER (reason = 'blank') AS blank_count,
       sum(octet_length(content))::BIGINT AS byte_count
FROM (SELECT 'staging_events' AS table_name, file_path, reason, content FROM log_records
      UNION ALL SELECT 'staging_songs', file_path, reason, content FROM catalog_records)
GROUP BY ALL
"""


def load_staging(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load both staging tables and count loaded, rejected and blank records per source file."""
    warehouse = inputs.create_warehouse(spark, location)
    return staging.count_outcomes_by_file(
        staging.load_staging(warehouse, inputs.delivery(spark, data_dir))
    )


STRICT_STAGING_LOAD_SQL = f"""
WITH {DELIVERY_CTES},
steps (step, table_name, bad, first_bad, good) AS (
    SELECT 1, 'staging_events', count(*) FILTER (reason != 'blank'), min(file_path) FILTER (reason != 'blank'),
           count(*) FILTER (reason IS NULL) FROM log_records
    UNION ALL
    SELECT 2, 'staging_songs', count(*) FILTER (reason != 'blank'), min(file_path) FILTER (reason != 'blank'),
           count(*) FILTER (reason IS NULL) FROM catalog_records)
SELECT step, table_name,
       CASE WHEN bad_before > 0 THEN 'not_run' WHEN bad > 0 THEN 'failed' ELSE 'loaded' END AS status,
       if(status = 'not_run', NULL, bad) AS bad_count,
       if(status = 'failed', first_bad, NULL) AS first_bad_file,
       if(status = 'loaded', good, 0) AS row_count
FROM (SELECT *, sum(bad) OVER (ORDER BY step) - bad AS bad_before FROM steps)
"""


def strict_staging_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load each staging table atomically and report the status of every step, even after a constraint violation."""
    warehouse = inputs.create_warehouse(spark, location, all_or_nothing)
    violation = None
    warehouse.create_tables()
    try:
        staging.load_staging(warehouse, inputs.delivery(spark, data_dir))
    except ConstraintViolation as error:
        violation = error
    return summarize_strict_load(warehouse, STAGING_TABLES, violation)


LOAD_REJECTS_SQL = f"""
WITH {DELIVERY_CTES}
SELECT source, record_id, reason, column_name, octet_length(content) AS byte_count
FROM (SELECT 'log_lines' AS source, line_id::VARCHAR AS record_id, reason, column_name, content FROM log_records
      UNION ALL SELECT 'catalog_files', file_path, reason, column_name, content FROM catalog_records)
WHERE reason != 'blank'
"""


def load_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine invalid raw records with the rejection reason and the column that failed validation."""
    rejected_df = staging.quarantine(
        inputs.create_warehouse(spark, location), inputs.delivery(spark, data_dir)
    )
    return rejected_df.drop("file_path", "content")


REPAIR_INVALID_UTF8_SQL = f"""
WITH {DELIVERY_CTES}
SELECT file_path, replaced_bytes, text AS repaired_text FROM catalog_texts WHERE replaced_bytes > 0
"""


def repair_invalid_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each catalog file with invalid UTF-8, as repaired during loading."""
    return get_repaired_records(
        inputs.catalog_files(spark, data_dir), SONG_FORMAT.repair_with
    )


SOURCE_SCHEMA_DRIFT_SQL = f"""
WITH {DELIVERY_CTES},
entries AS (
    SELECT 'log_lines' AS source, key, type, key IN {tuple(key for _, key, _ in LOG_FIELDS)} AS is_declared
    FROM log_records, json_each(object)
    UNION ALL
    SELECT 'catalog_files', key, type, key IN {tuple(key for _, key, _ in CATALOG_FIELDS)}
    FROM catalog_records, json_each(object))
SELECT source, key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS json_type,
       count(*) AS record_count, is_declared
FROM entries GROUP BY ALL
"""


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source records by JSON key and type, flagging undeclared keys that are ignored during loading."""
    return staging.detect_schema_drift(inputs.delivery(spark, data_dir))


DELIVERY_LATENESS_SQL = f"""
WITH {DELIVERY_CTES},
dated AS (
    SELECT try_strptime(regexp_extract(file_path, '[0-9]+/[0-9]+/[0-9]+'), '%Y/%m/%d')::DATE AS delivery_date,
           epoch_ms(ts)::DATE AS event_date
    FROM new_events)
SELECT delivery_date, count(*) AS record_count, count(*) FILTER (event_date < delivery_date) AS late_count,
       count(DISTINCT event_date) AS days_touched, max(delivery_date - event_date)::INT AS most_days_late
FROM dated GROUP BY delivery_date
"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of late-arriving events and the maximum delay in days per delivery date."""
    return staging.measure_lateness(inputs.delivery(spark, data_dir))


def staging_column_statistics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh and report the column statistics of both staging tables."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir, location)
    for spec in STAGING_TABLES:
        warehouse.refresh_statistics(spec.name)
    return warehouse.statistics(STAGING_EVENTS.name).union(
        warehouse.statistics(STAGING_SONGS.name)
    )


DEDUPE_STAGED_EVENTS_SQL = f"""
SELECT min(id) AS id, count(*) AS copy_count, max(id) AS last_id
FROM staging_events GROUP BY {", ".join(name for name, _, _ in LOG_FIELDS)}
"""


def dedupe_staged_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate staged events that were delivered or loaded more than once and write the result."""
    return staging.dedupe_events(
        inputs.create_warehouse(spark, location), inputs.events(spark, data_dir)
    )


def append_with_surrogate_ids(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the raw log to a copy of the staged events, continuing the surrogate ID sequence without gaps."""
    warehouse = inputs.create_warehouse(spark, location)
    warehouse.table(STAGING_EVENTS.name).replace(inputs.events(spark, data_dir))
    result = staging.load_log(
        warehouse, inputs.log_lines(spark, data_dir), dense_ids=True
    )
    return result.accepted.select("line_id", "id", "ts", "user_id")
