"""Incremental loads that idempotently merge a delivery into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playstar.operators.changes import latest, not_stored, upsert
from playstar.operators.constraints import validate_rows, filter_valid_rows
from playstar.operators.periods import collect_distinct_days, read_days
from playstar.operators.sizing import can_broadcast
from playstar.operators.sketches import fits_bloom_filter
from playstar.operators.skew import prefilter_by_keys
from playstar.plans.journal import Run
from playstar.plans.staging import load_catalog, load_log, load_staging
from playstar.schemas import (
    DIMENSIONS,
    IDENTITY_COLUMN,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    TableSpec,
)
from playstar.sources.deliveries import Delivery
from playstar.star import (
    FACT_SOURCE_COLUMNS,
    StagingTables,
    plays,
    filter_complete_plays,
)
from playstar.storage.layout import Layout
from playstar.storage.scratch import is_plain_scan, materialize, scratch_scope
from playstar.storage.table import Batch, Table
from playstar.storage.warehouse import InsertResult, Warehouse, changing

MERGE = "merge"
CURRENT_USERS = "current_users"
CURRENT_SONGS = "current_songs"
CURRENT_USER_TYPES = {**USERS.types, "last_ts": "bigint"}
# Persist the id of each user's latest play so timestamp ties are broken consistently within and across appends.
CURRENT_USER_LAYOUT = Layout(newest_by=("last_ts", IDENTITY_COLUMN))


def insert_new(
    warehouse: Warehouse,
    spec: TableSpec,
    staged: StagingTables,
    existing_df: DataFrame,
    batch: Batch | None = None,
) -> InsertResult:
    """Insert a star table's candidate rows that are not already in ``existing_df``."""
    with changing(spec.name):
        return warehouse.insert(
            spec,
            validate_rows(not_stored(staged.candidates(spec), existing_df), spec),
            batch=batch,
        )


def _prune_by_event_times(table: Table, events: DataFrame) -> DataFrame:
    """Return a superset of the rows whose ``start_time`` matches a play, scanning only the affected days."""
    start_times_df = plays(events).selectExpr("ts AS start_time")
    return prefilter_by_keys(
        read_days(
            table, "start_time", collect_distinct_days(start_times_df, "start_time")
        ),
        start_times_df,
    )


def _prune_fact_by_play_keys(fact_table: Table, events: DataFrame) -> DataFrame:
    """Return a superset of the fact rows matching a play's time, user and session, scanning only the affected days.

    Filtered rows are materialized so Spark has an accurate size estimate and can join without shuffling the new rows.
    """
    plays_df = plays(events)
    observation = Observation()
    days = collect_distinct_days(
        plays_df.select("ts").observe(observation, count("*").alias("plays")), "ts"
    )
    existing_df = read_days(fact_table, "start_time", days)
    if can_broadcast(existing_df):
        return existing_df
    play_keys_df = plays_df.selectExpr(
        "xxhash64(bigint(ts), bigint(user_id), bigint(session_id)) AS _play"
    )
    hashed_df = existing_df.selectExpr(
        "*",
        "xxhash64(bigint(start_time), bigint(user_id), bigint(session_id)) AS _play",
    )
    if days and not (
        can_broadcast(play_keys_df) or fits_bloom_filter(observation.get["plays"])
    ):
        # A batch this large causes many Bloom filter false positives, so semi-join on the hash column alone first.
        matched_keys_df = prefilter_by_keys(
            hashed_df.select("_play"), play_keys_df
        ).join(play_keys_df, "_play", "left_semi")
        play_keys_df = materialize(matched_keys_df.distinct())
    return materialize(
        prefilter_by_keys(hashed_df, play_keys_df)
        .join(play_keys_df, "_play", "left_semi")
        .select(*SONGPLAYS.value_types)
    )


def insert_new_plays(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    batch: Batch | None = None,
) -> InsertResult:
    """Insert the missing fact rows for new ``events``, checking for duplicates only on the affected days.

    The plays are read several times, so they are materialized first unless ``events`` is a plain scan.
    """
    fact_table = warehouse.create(SONGPLAYS)

    def insert(events_df: DataFrame) -> InsertResult:
        return insert_new(
            warehouse,
            SONGPLAYS,
            StagingTables(events_df, catalog),
            _prune_fact_by_play_keys(fact_table, events_df),
            batch,
        )

    if is_plain_scan(events):
        return insert(events)
    with scratch_scope(warehouse.spark):
        return insert(materialize(plays(events).select("page", *FACT_SOURCE_COLUMNS)))


def insert_plays_for_new_songs(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    batch: Batch | None = None,
) -> InsertResult:
    """Insert fact rows for ``events`` that match new catalog records, checking only those songs for duplicates."""
    existing_df = prefilter_by_keys(
        warehouse.read(SONGPLAYS.name), songs.select("song_id")
    )
    candidate_events = prefilter_by_keys(events, songs.selectExpr("title AS song"))
    return insert_new(
        warehouse, SONGPLAYS, StagingTables(candidate_events, songs), existing_df, batch
    )


def merge_delivery(warehouse: Warehouse, delivery: Delivery) -> list[InsertResult]:
    """Stage a delivery and insert its new plays, including late arrivals, matched against the full catalog.

    Returns the insert results for ``staging_events``, ``staging_songs`` and the fact table.
    """
    log_result = load_log(warehouse, delivery.log_lines, delivery.log_format)
    catalog_result = load_catalog(warehouse, delivery.catalog_files)
    return [
        log_result,
        catalog_result,
        insert_new_plays(
            warehouse, log_result.accepted, warehouse.read(STAGING_SONGS.name)
        ),
    ]


def backfill_songs(warehouse: Warehouse, catalog_files: DataFrame) -> InsertResult:
    """Stage catalog files and backfill fact rows for the staged plays that match them."""
    new_songs = load_catalog(warehouse, catalog_files).accepted
    return insert_plays_for_new_songs(
        warehouse, warehouse.read(STAGING_EVENTS.name), new_songs
    )


def merge_star(warehouse: Warehouse, delivery: Delivery) -> list[InsertResult]:
    """Stage a delivery and insert the missing rows into every star table.

    The result matches a full rebuild from staging. If interrupted, resume the run to avoid staging duplicates.
    """
    return finish_merge(Run.begin(warehouse, MERGE, delivery.sources), delivery)


def finish_merge(run: Run, delivery: Delivery) -> list[InsertResult]:
    results = stage_and_merge(run, delivery)
    run.finish()
    return results


def stage_and_merge(run: Run, delivery: Delivery) -> list[InsertResult]:
    """Run the staging and star table inserts that this run has not yet committed."""
    warehouse = run.warehouse
    batch = run.batch()
    backfill_batch = run.batch("backfill")
    warehouse.create_tables()
    results = load_staging(warehouse, delivery, batch)
    newly_staged = StagingTables(
        run.new_rows(STAGING_EVENTS), run.new_rows(STAGING_SONGS)
    )
    for spec in DIMENSIONS:
        table = warehouse.table(spec.name)
        if not table.has_committed(batch):
            existing_df = (
                _prune_by_event_times(table, newly_staged.events)
                if spec.layout.by_day
                else table.read()
            )
            results.append(
                insert_new(warehouse, spec, newly_staged, existing_df, batch)
            )
    fact_table = warehouse.table(SONGPLAYS.name)
    if not fact_table.has_committed(backfill_batch):
        # Ids increase across loads, so predicate pushdown can skip the new rows. The next step joins them to all songs.
        (min_new_id,) = newly_staged.events.agg(F.min(IDENTITY_COLUMN)).first()
        prior_events = warehouse.read(STAGING_EVENTS.name).filter(
            "true" if min_new_id is None else f"id < {min_new_id}"
        )
        results.append(
            insert_plays_for_new_songs(
                warehouse, prior_events, newly_staged.catalog, backfill_batch
            )
        )
    if not fact_table.has_committed(batch):
        results.append(
            insert_new_plays(
                warehouse,
                newly_staged.events,
                warehouse.read(STAGING_SONGS.name),
                batch,
            )
        )
    return results


def get_latest_users(
    events: DataFrame, tiebreak_column: str = IDENTITY_COLUMN
) -> DataFrame:
    """Return each user's attributes from their latest valid play, with its ``last_ts`` and ``tiebreak_column``."""
    valid_df = filter_valid_rows(
        filter_complete_plays(events, "ts"), USERS
    ).withColumnRenamed("ts", "last_ts")
    order = ["last_ts", tiebreak_column]
    return latest(
        valid_df,
        "user_id",
        order,
        ["first_name", "last_name", "gender", "level", *order],
    )


def get_latest_songs(catalog: DataFrame, *order: str) -> DataFrame:
    """Return the latest valid record for each song."""
    return latest(
        filter_valid_rows(catalog, SONGS),
        "song_id",
        order,
        ["title", "artist_id", "year", "duration"],
    )


def create_current_users(warehouse: Warehouse) -> None:
    """Build ``current_users`` (one row per user) from the staged log, unless it is already populated."""
    table = warehouse.table(CURRENT_USERS)
    with changing(CURRENT_USERS):
        table.create(CURRENT_USER_TYPES, CURRENT_USER_LAYOUT)
        if not table.folders():
            table.replace(get_latest_users(warehouse.read(STAGING_EVENTS.name)))


def create_current_songs(warehouse: Warehouse) -> None:
    """Build ``current_songs`` (one row per song) from the staged catalog, unless it already exists."""
    with changing(CURRENT_SONGS):
        if not warehouse.table(CURRENT_SONGS).exists():
            warehouse.table(CURRENT_SONGS).replace(
                get_latest_songs(warehouse.read(STAGING_SONGS.name), IDENTITY_COLUMN)
            )


def merge_current_users(
    warehouse: Warehouse, loaded_events: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Upsert newly staged records into ``current_users``. A late-arriving play never overwrites a newer one.

    Returns the updated table with each user's ``outcome``.
    """
    table = warehouse.table(CURRENT_USERS)
    with changing(CURRENT_USERS):
        return table.replace(
            upsert(
                table.read(),
                get_latest_users(loaded_events, "line_id"),
                "user_id",
                "last_ts",
            ),
            batch,
        )


def merge_current_songs(
    warehouse: Warehouse, loaded_songs: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Upsert newly staged records into ``current_songs``. The newest file overwrites a song's entire row.

    No rows are deleted. Returns the updated table with each song's ``outcome``.
    """
    table = warehouse.table(CURRENT_SONGS)
    updates_df = get_latest_songs(loaded_songs, "modified_at", "file_path")
    with changing(CURRENT_SONGS):
        return table.replace(upsert(table.read(), updates_df, "song_id"), batch)


def upsert_users(warehouse: Warehouse, log_lines: DataFrame) -> DataFrame:
    """Stage log lines and run :func:`merge_current_users`, first building the table if it is missing."""
    create_current_users(warehouse)
    return merge_current_users(warehouse, load_log(warehouse, log_lines).accepted)


def upsert_songs(warehouse: Warehouse, catalog_files: DataFrame) -> DataFrame:
    """Stage catalog files and run :func:`merge_current_songs`, first building the table if it is missing."""
    create_current_songs(warehouse)
    return merge_current_songs(
        warehouse, load_catalog(warehouse, catalog_files).accepted
    )
