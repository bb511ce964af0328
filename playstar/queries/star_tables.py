"""Jobs that build and denormalize the star tables and manage their storage layout."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, regexp_extract, when, xxhash64

from playstar.analytics import reports
from playstar.operators.frames import union_labeled
from playstar.plans import layout, merges
from playstar.plans.refresh import populate_table
from playstar.queries import inputs
from playstar.queries.shared_sql import DELIVERY_CTES, STAR_CTES, star_ctes
from playstar.queries.upkeep import MERGE_SONGPLAYS_SQL
from playstar.schemas import (
    ARTISTS,
    IDENTITY_COLUMN,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playstar.star import StagingTables
from playstar.storage.warehouse import Warehouse

BUCKETS = 4

_MERGES = 10
_BUCKET_KEYS = ((SONGPLAYS, "song_id"), (SONGS, "artist_id"))


def _build_star_tables(
    spark: SparkSession, data_dir: str, location: str | None, *specs: TableSpec
) -> Warehouse:
    warehouse = inputs.create_warehouse(spark, location)
    staging = inputs.staged(spark, data_dir)
    for spec in specs:
        populate_table(warehouse, spec, staging)
    return warehouse


DIM_USERS_SQL = f"WITH {STAR_CTES} FROM users"


def dim_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the users dimension: one row per distinct user, name, gender and level in the play events."""
    return _build_star_tables(spark, data_dir, location, USERS).read(USERS.name)


DIM_SONGS_SQL = f"WITH {STAR_CTES} FROM songs"


def dim_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the songs dimension: one row per distinct version of a song in the catalog."""
    return _build_star_tables(spark, data_dir, location, SONGS).read(SONGS.name)


DIM_ARTISTS_SQL = f"WITH {STAR_CTES} FROM artists"


def dim_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the artists dimension: one row per distinct combination of artist attributes in the catalog."""
    return _build_star_tables(spark, data_dir, location, ARTISTS).read(ARTISTS.name)


DIM_TIME_SQL = f'WITH {STAR_CTES} FROM "time"'


def dim_time(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the time dimension: UTC date parts for each distinct play start time, at millisecond grain."""
    return _build_star_tables(spark, data_dir, location, TIME).read(TIME.name)


SONGPLAYS_WITHOUT_IDS_SQL = f"WITH {STAR_CTES} FROM songplays"


def fact_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the songplays fact table: play events joined to the song catalog on title."""
    return _build_star_tables(spark, data_dir, location, SONGPLAYS).read(SONGPLAYS.name)


ROWS_PER_PLACEMENT_KEY_SQL = f"""
WITH {STAR_CTES}
SELECT 'songplays' AS table_name, song_id AS key_value, count(*) AS row_count FROM songplays GROUP BY ALL
UNION ALL SELECT 'songs', artist_id, count(*) FROM songs GROUP BY ALL
"""


def layout_by_key(
    spark: SparkSession,
    data_dir: str,
    num_buckets: int = BUCKETS,
    location: str | None = None,
) -> DataFrame:
    """Bucket songplays by ``song_id`` and songs by ``artist_id``, and return row counts per bucket and key."""
    warehouse = _build_star_tables(spark, data_dir, location, SONGS, SONGPLAYS)
    counts_by_table = {}
    for spec, key in _BUCKET_KEYS:
        table = warehouse.table(spec.name)
        layout.bucket_by_key(table, key, spec.layout.order, num_buckets)
        counts_by_table[spec.name] = layout.count_keys_by_bucket(table)
    return union_labeled("table_name", counts_by_table)


LAYOUT_BY_TIME_SQL = f"""
WITH {STAR_CTES}
SELECT table_name, epoch_ms(start_time)::DATE AS play_date, count(*) AS row_count,
       min(start_time) AS first_start_time, max(start_time) AS last_start_time
FROM (SELECT 'songplays' AS table_name, start_time FROM songplays UNION ALL SELECT 'time', start_time FROM "time")
GROUP BY ALL
"""


def layout_by_time(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load songplays and the time dimension, both sorted by time on every insert, and summarize them by day."""
    warehouse = _build_star_tables(spark, data_dir, location, TIME, SONGPLAYS)
    tables = {name: warehouse.table(name) for name in (SONGPLAYS.name, TIME.name)}
    return union_labeled(
        "table_name",
        {
            name: layout.summarize_by_day(table, "start_time")
            for name, table in tables.items()
        },
    )


ROWS_PER_INSERT_SQL = f"""
WITH {STAR_CTES}
SELECT 'songplays' AS table_name, song_id AS key_value, start_time, 1 AS added_in FROM songplays
UNION ALL SELECT 'songplays', song_id, start_time, 3 FROM ({MERGE_SONGPLAYS_SQL})
UNION ALL SELECT 'songs', artist_id, NULL, 1 FROM songs
UNION ALL SELECT 'songs', artist_id, NULL, 3
          FROM ((WITH {DELIVERY_CTES}, {star_ctes("new_events", "new_songs")} FROM songs) EXCEPT FROM songs)
"""


def keep_layout_on_insert(
    spark: SparkSession,
    data_dir: str,
    num_buckets: int = BUCKETS,
    location: str | None = None,
) -> DataFrame:
    """Create bucketed tables, insert the history, an empty batch and the delivery, and return each row's location."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir, location)
    tables = {
        spec.name: warehouse.create(
            replace(spec, layout=replace(spec.layout, key=key, buckets=num_buckets))
        )
        for spec, key in _BUCKET_KEYS
    }
    history = inputs.staged(spark, data_dir)
    for batch in (
        history,
        StagingTables(history.events.filter("false"), history.catalog.filter("false")),
    ):
        for spec, _ in _BUCKET_KEYS:
            populate_table(Warehouse(spark, warehouse.location), spec, batch)
    initial_load_dirs = {
        folder.partition("/")[0]
        for table in tables.values()
        for folder in table.folders()
    }

    reopened_warehouse = Warehouse(spark, warehouse.location)
    log_result, catalog_result, _ = merges.merge_delivery(
        reopened_warehouse, inputs.delivery(spark, data_dir)
    )
    merges.insert_new(
        reopened_warehouse,
        SONGS,
        StagingTables(log_result.accepted, catalog_result.accepted),
        reopened_warehouse.read(SONGS.name),
    )

    is_initial_load = regexp_extract("file_path", r"/([^/]+)/[^/]+/[^/]+$", 1).isin(
        *initial_load_dirs
    )
    row_locations = {
        spec.name: layout.with_row_locations(tables[spec.name]).withColumn(
            "key_value", col(key)
        )
        for spec, key in _BUCKET_KEYS
    }
    return (
        union_labeled("table_name", row_locations)
        .withColumn("added_in", when(is_initial_load, 1).otherwise(3))
        .select(
            "table_name",
            "key_value",
            "start_time",
            "added_in",
            "bucket",
            "file_path",
            "position",
        )
    )


def compact_songplays(
    spark: SparkSession,
    data_dir: str,
    rows_per_file: int = layout.ROWS_PER_FILE,
    location: str | None = None,
) -> DataFrame:
    """Load songplays in ten merges that each span all days, compact it, and return each row's old and new file."""
    warehouse = inputs.create_warehouse(spark, location)
    staging = inputs.staged(spark, data_dir)
    batch_id_col = pmod(xxhash64(IDENTITY_COLUMN), lit(_MERGES))
    for batch_id in range(_MERGES):
        merges.insert_new_plays(
            warehouse, staging.events.filter(batch_id_col == batch_id), staging.catalog
        )
    fact_table = Warehouse(spark, warehouse.location).table(SONGPLAYS.name)
    # Join on id and row hash so that a row matches only if compaction preserved both its id and its values.
    hash_expr = f"xxhash64({', '.join(SONGPLAYS.value_types)})"
    before_df = layout.with_row_locations(fact_table).selectExpr(
        f"{hash_expr} AS digest", "id AS id_before", "file_path AS file_before"
    )
    layout.compact(fact_table, rows_per_file)
    after_df = layout.with_row_locations(fact_table).withColumnRenamed(
        "file_path", "file_after"
    )
    joined_df = after_df.join(
        before_df, expr(f"id = id_before AND {hash_expr} = digest"), "left"
    )
    return joined_df.select(
        *SONGPLAYS.types, "id_before", "bucket", "file_before", "file_after"
    )


SONGPLAYS_WIDE_SQL = f"""
WITH {STAR_CTES}
SELECT start_time, user_id, level, session_id, song_id, last_name, gender, title, name AS artist_name, hour, week_day
FROM songplays
JOIN "time" USING (start_time)
LEFT JOIN users USING (user_id, level)
LEFT JOIN (songs LEFT JOIN artists USING (artist_id)) USING (song_id)
"""


def songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every fact row to its user, song, artist and time attributes."""
    staging = inputs.staged(spark, data_dir)
    return reports.songplays_wide(
        *map(staging.rows, (SONGPLAYS, USERS, SONGS, ARTISTS)), staging.fact_skew()
    )
