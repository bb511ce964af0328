"""Test warehouse jobs for idempotency, failure recovery and file layout."""

from __future__ import annotations

from dataclasses import replace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from playstar.analytics.reports import row_counts
from playstar.functions.epoch import DAY_MS
from playstar.operators.periods import read_days
from playstar.plans import daily_plays, layout, merges, nightly, refresh, staging
from playstar.queries.loading import LOAD_EVENT_LOG_SQL, append_with_surrogate_ids
from playstar.queries.runs import reset_warehouse
from playstar.schemas import (
    ALL_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
)
from playstar.sources.deliveries import Delivery
from playstar.star import StagingTables
from playstar.storage.table import Table
from playstar.storage.warehouse import (
    ConstraintViolation,
    TableError,
    Warehouse,
    all_or_nothing,
)
from tests.support import (
    assert_rows_equal,
    at,
    make_catalog_files,
    make_catalog,
    connect_duckdb,
    make_events,
    make_log_lines,
    generate_edge_case_events,
    get_executed_plan,
    make_play,
    settings,
    song,
)

TABLE_NAMES = [spec.name for spec in ALL_TABLES]
EXPECTED_ROW_COUNTS = dict(zip(TABLE_NAMES, [3, 2, 2, 2, 1, 3, 3]))
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def delivery(spark):
    # The truncated JSON line is synthetic test data.
    lines = [
        make_play(ts=1),
        make_play(ts=2, level="paid", song="Beta"),
        make_play(ts=3, first_name=None),
        b"{",
    ]
    return Delivery(
        make_log_lines(spark, lines),
        make_catalog_files(spark, [song(), song(song_id="SO2", title="Beta")]),
    )


def get_row_counts(warehouse):
    return dict(row_counts(warehouse.read_all()).collect())


def make_failing_audit(table_name):
    def audit(insert):
        if insert.table_name == table_name:
            raise OSError("the job was stopped")

    return audit


def read_column_per_file(df, column):
    return [
        pq.ParquetFile(urlparse(path).path).read([column])[column].to_pylist()
        for path in df.inputFiles()
    ]


def test_full_refresh_is_idempotent(warehouse, delivery):
    for _ in range(2):
        refresh.full_refresh(warehouse, delivery)
        summary = {
            row.table_name: row for row in refresh.summarize_load(warehouse).collect()
        }
        assert {
            name: row.row_count for name, row in summary.items()
        } == EXPECTED_ROW_COUNTS
        assert [summary[name].rejected_count for name in TABLE_NAMES] == [
            1,
            0,
            1,
            0,
            0,
            0,
            0,
        ]
    assert nightly.resume(warehouse, delivery) == []


@pytest.mark.parametrize("position", [0, 2, 6])
def test_interrupted_refresh_resumes_uncommitted_steps(
    spark, warehouse, delivery, position
):
    with pytest.raises(TableError) as exc_info:
        refresh.full_refresh(
            Warehouse(
                spark, warehouse.location, make_failing_audit(TABLE_NAMES[position])
            ),
            delivery,
        )
    assert exc_info.value.table_name == TABLE_NAMES[position]
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS | dict.fromkeys(
        TABLE_NAMES[position:], 0
    )

    assert [
        insert.table_name for insert in nightly.resume(warehouse, delivery)
    ] == TABLE_NAMES[position:]
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS


def test_resumed_append_writes_each_table_exactly_once(spark, warehouse, delivery):
    refresh.full_refresh(warehouse, delivery)
    with pytest.raises(TableError):
        refresh.append_delivery(
            Warehouse(spark, warehouse.location, make_failing_audit("songs")), delivery
        )
    nightly.resume(warehouse, delivery)
    assert get_row_counts(warehouse) == {
        name: 2 * count for name, count in EXPECTED_ROW_COUNTS.items()
    }
    assert_rows_equal(warehouse.sql("SELECT count(DISTINCT id) FROM songplays"), [(6,)])


def test_strict_load_keeps_tables_committed_before_failure(spark, tmp_path):
    strict_warehouse = Warehouse(spark, str(tmp_path), all_or_nothing)
    delivery = Delivery(
        make_log_lines(spark, [make_play(), b""]),
        make_catalog_files(spark, [song(artist_name=None)]),
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        refresh.full_refresh(strict_warehouse, delivery)
    assert_rows_equal(
        refresh.summarize_strict_load(
            strict_warehouse, ALL_TABLES, exc_info.value
        ).select("step", "status", "bad_count", "row_count"),
        [(step, "loaded", 0, 1) for step in (1, 2, 3, 4)]
        + [(5, "failed", 1, 0), (6, "not_run", None, 0), (7, "not_run", None, 0)],
    )


def test_reset_warehouse_reports_row_counts_and_columns(spark, data_root):
    data_dir = data_root / "sf0.001"
    staging_counts = {
        name: len(connect_duckdb(data_dir).sql(f"FROM {name}").fetchall())
        for name in TABLE_NAMES[:2]
    }
    columns_by_table = {
        name: ",".join(connect_duckdb(data_dir).sql(f"FROM {name}").columns)
        for name in staging_counts
    } | {
        "users": "user_id,first_name,last_name,gender,level",
        "songs": "song_id,title,artist_id,year,duration",
        "artists": "artist_id,name,location,latitude,longitude",
        "time": "start_time,hour,day,week,month,year,week_day",
        "songplays": "id,start_time,user_id,level,song_id,artist_id,session_id,location,user_agent",
    }
    expected = [
        (name, staging_counts.get(name), 0, columns)
        for name, columns in columns_by_table.items()
    ]
    assert_rows_equal(reset_warehouse(spark, str(data_dir)), expected)


def test_appended_surrogate_ids_continue_from_max_id(spark, data_root):
    connection = connect_duckdb(data_root / "sf0.001")
    expected = connection.sql(
        f"SELECT line_id, ts, user_id FROM ({LOAD_EVENT_LOG_SQL})"
    ).fetchall()
    ((max_id,),) = connection.sql("SELECT max(id) FROM staging_events").fetchall()
    appended_df = append_with_surrogate_ids(spark, str(data_root / "sf0.001"))
    assert_rows_equal(appended_df.drop("id"), expected)
    assert sorted(row.id - max_id for row in appended_df.collect()) == list(
        range(1, len(expected) + 1)
    )


def test_dedupe_events_is_idempotent(spark, warehouse):
    first_pass_rows = staging.dedupe_events(
        warehouse, make_events(spark, generate_edge_case_events(3, 50))
    ).collect()
    second_pass_df = staging.dedupe_events(
        warehouse, warehouse.read(STAGING_EVENTS.name)
    )
    assert sum(row.copy_count for row in first_pass_rows) == 60
    assert_rows_equal(second_pass_df, [(row.id, 1, row.id) for row in first_pass_rows])


def test_merge_delivery_is_idempotent(warehouse, delivery):
    assert [
        merges.merge_delivery(warehouse, delivery)[-1].accepted_count for _ in range(2)
    ] == [3, 0]


def test_retried_star_merge_matches_full_rebuild(spark, warehouse, delivery):
    refresh.full_refresh(warehouse, delivery)
    lines_df = make_log_lines(
        spark, [make_play(ts=1), make_play(ts=9, user_id=2, song="Beta")]
    )
    next_delivery = Delivery(
        lines_df,
        make_catalog_files(spark, [song(), song(song_id="SO3", artist_id="AR2")]),
    )
    with pytest.raises(TableError):
        merges.merge_star(
            Warehouse(spark, warehouse.location, make_failing_audit("artists")),
            next_delivery,
        )
    merges.merge_star(warehouse, next_delivery)
    for spec in STAR_TABLES:
        assert_rows_equal(
            warehouse.read(spec.name).drop("id"),
            refresh.read_staging(warehouse).rows(spec),
        )


def test_resume_does_not_rebuild_incrementally_loaded_warehouse(
    spark, warehouse, delivery
):
    empty_delivery = Delivery(make_log_lines(spark, []), make_catalog_files(spark, []))
    merges.merge_delivery(warehouse, delivery)
    with pytest.raises(ValueError, match="no run"):
        nightly.resume(warehouse, empty_delivery)
    merges.merge_star(warehouse, empty_delivery)
    assert nightly.resume(warehouse, empty_delivery) == []
    assert warehouse.read(SONGPLAYS.name).count() == 3


def test_resumed_merge_requires_same_sources_and_does_not_restage_rows(
    spark, warehouse, delivery
):
    delivery = replace(delivery, sources=("log", "catalog"))
    with pytest.raises(TableError):
        merges.merge_star(
            Warehouse(spark, warehouse.location, make_failing_audit("artists")),
            delivery,
        )
    with pytest.raises(ValueError, match="loads from"):
        nightly.resume(warehouse, replace(delivery, sources=("another log", "catalog")))
    nightly.resume(warehouse, delivery)
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS


def test_next_merge_processes_rows_staged_by_interrupted_merge(
    spark, warehouse, delivery
):
    with pytest.raises(TableError):
        merges.merge_star(
            Warehouse(spark, warehouse.location, make_failing_audit("users")), delivery
        )
    merges.merge_star(
        warehouse, Delivery(make_log_lines(spark, []), make_catalog_files(spark, []))
    )
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS


def test_merge_after_full_refresh_scans_only_affected_day(
    spark, warehouse, monkeypatch
):
    lines_df = make_log_lines(
        spark,
        [
            make_play(ts=day * DAY_MS + offset)
            for day in range(9)
            for offset in range(3)
        ],
    )
    refresh.full_refresh(
        warehouse, Delivery(lines_df, make_catalog_files(spark, [song()]))
    )
    scanned_files = []
    original_not_stored = merges.not_stored
    monkeypatch.setattr(
        merges,
        "not_stored",
        lambda new_df, existing_df: scanned_files.extend(existing_df.inputFiles())
        or original_not_stored(new_df, existing_df),
    )
    late_delivery = Delivery(
        make_log_lines(spark, [make_play(ts=4 * DAY_MS), make_play(ts=4 * DAY_MS + 9)]),
        make_catalog_files(spark, []),
    )
    assert merges.merge_delivery(warehouse, late_delivery)[-1].accepted_count == 1
    assert {
        row.start_time // DAY_MS for row in spark.read.parquet(*scanned_files).collect()
    } == {4}
    assert warehouse.statistics(STAGING_EVENTS.name).first().row_count == 29


def test_read_days_scans_only_inserts_containing_requested_day(spark, warehouse):
    catalog_df = make_catalog(spark, [song()])
    fact_table = warehouse.table(SONGPLAYS.name)
    inserts = [
        merges.insert_new_plays(
            warehouse,
            make_events(spark, [make_play(ts=day * DAY_MS) for day in days]),
            catalog_df,
        )
        for days in ([1, 3], [2])
    ]
    assert set(read_days(fact_table, "start_time", [2]).inputFiles()) == set(
        inserts[1].accepted.inputFiles()
    )
    assert read_days(fact_table, "start_time", [2], margin_ms=1).count() == 2
    layout.sort_across_files(fact_table, "start_time")
    assert read_days(fact_table, "start_time", [2]).count() == 1


def test_backfill_inserts_missing_fact_rows_once(spark, warehouse):
    events_df = make_events(spark, [make_play(), make_play(song="Beta", ts=5)])
    late_songs = [song(song_id="SO2"), song(song_id="SO3", title="Beta"), song()]
    warehouse.table(STAGING_EVENTS.name).replace(events_df)
    refresh.populate_table(
        warehouse, SONGPLAYS, StagingTables(events_df, make_catalog(spark, [song()]))
    )

    assert [
        merges.backfill_songs(
            warehouse, make_catalog_files(spark, late_songs)
        ).accepted_count
        for _ in range(2)
    ] == [2, 0]
    fact_df = warehouse.read(SONGPLAYS.name)
    assert_rows_equal(
        fact_df.drop("id"),
        StagingTables(events_df, make_catalog(spark, late_songs)).rows(SONGPLAYS),
    )
    assert fact_df.select("id").distinct().count() == 3


def test_upsert_users_is_idempotent(spark, warehouse):
    warehouse.table(STAGING_EVENTS.name).replace(
        make_events(spark, [make_play(user_id=user_id, ts=10) for user_id in (1, 2, 3)])
    )
    changes = [(1, 9, "paid"), (2, 10, None), (3, 11, "free"), (4, 1, "paid")]
    lines_df = make_log_lines(
        spark,
        [
            make_play(user_id=user_id, ts=ts, level=level)
            for user_id, ts, level in changes
        ],
    )
    expected = [(1, 10, "free"), *changes[1:]]
    for outcomes in (
        ["unchanged", "updated", "unchanged", "inserted"],
        ["unchanged"] * 4,
    ):
        merged_df = merges.upsert_users(warehouse, lines_df).select(
            "user_id", "last_ts", "level", "outcome"
        )
        assert_rows_equal(
            merged_df, [(*row, outcome) for row, outcome in zip(expected, outcomes)]
        )
    assert (
        dict(warehouse.read(merges.CURRENT_USERS).dtypes) == merges.CURRENT_USER_TYPES
    )


def test_upsert_songs_replaces_entire_row(spark, warehouse):
    warehouse.table(STAGING_SONGS.name).replace(make_catalog(spark, [song(year=1999)]))
    files_df = make_catalog_files(spark, [song(year=2000), song(year=None)])
    for outcome in ("updated", "unchanged"):
        assert_rows_equal(
            merges.upsert_songs(warehouse, files_df).select("year", "outcome"),
            [(None, outcome)],
        )


def test_only_partitions_with_new_listens_are_rewritten(spark, warehouse):
    def list_partition_files(day):
        table_names = daily_plays.LISTENS, daily_plays.DAILY_PLAYS
        return [warehouse.table(name).read([day]).inputFiles() for name in table_names]

    first_day, second_day = "2021-01-01", "2021-01-02"
    daily_plays.merge_listens(
        warehouse,
        make_events(spark, [make_play(ts=at(first_day)), make_play(ts=at(second_day))]),
    )
    files_before = list_partition_files(first_day), list_partition_files(second_day)
    lines_df = make_log_lines(
        spark, [make_play(ts=at(first_day)), make_play(ts=at(second_day), user_id=2)]
    )

    report_df = daily_plays.refresh_daily_plays(warehouse, lines_df)
    assert_rows_equal(report_df.drop("play_date"), [(1, 1, 1, False), (1, 2, 2, True)])
    files_after = list_partition_files(first_day), list_partition_files(second_day)
    assert files_after[0] == files_before[0] and files_after[1] != files_before[1]
    assert (
        daily_plays.refresh_daily_plays(warehouse, lines_df)
        .filter("rewritten")
        .isEmpty()
    )
    assert (
        list_partition_files(first_day),
        list_partition_files(second_day),
    ) == files_after


def test_later_job_aggregates_bucketed_table_without_shuffle(spark, warehouse):
    table = warehouse.table("placed")
    table.append(
        spark.range(3000).selectExpr(
            "IF(id % 2 = 0, 'hit', string(id % 50)) AS key", "hash(id) AS time"
        )
    )
    layout.bucket_by_key(table, "key", "time", buckets=8)

    key_counts = layout.count_keys_by_bucket(table).collect()
    assert len(key_counts) == 26 and sum(row.row_count for row in key_counts) == 3000
    assert {row.bucket for row in key_counts} <= set(range(8))
    assert all(
        times == sorted(times) for times in read_column_per_file(table.read(), "time")
    )
    assert sum("hit" in keys for keys in read_column_per_file(table.read(), "key")) > 1

    for catalog_table in spark.catalog.listTables(pattern="playstar_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    grouped_df = Table(spark, table.location).read_bucketed().groupBy("key").count()
    assert "Exchange" not in get_executed_plan(grouped_df) and grouped_df.count() == 26
    table.append(table.read().limit(1))
    assert table.read().count() == 3001
    grouped_df = table.read_bucketed().groupBy("key").count()
    assert "Exchange" not in get_executed_plan(grouped_df) and grouped_df.count() == 26
    assert sum(row["count"] for row in grouped_df.collect()) == 3001


def test_sort_across_files_splits_skewed_timestamp(spark, warehouse):
    table = warehouse.table("sorted")
    table.append(
        spark.range(4000).selectExpr("id", "IF(id % 2 = 0, 0, abs(hash(id))) AS time")
    )
    with settings(spark, NO_COALESCE_CONF):
        layout.sort_across_files(table, "time")
    values_per_file = sorted(
        read_column_per_file(table.read(), "time"),
        key=lambda values: (values[0], values[-1]),
    )
    assert [value for values in values_per_file for value in values] == sorted(
        row.time for row in table.read().collect()
    )
    assert max(map(len, values_per_file)) < 1500


def test_time_dimension_is_sorted_across_files(spark, warehouse):
    events_df = make_events(spark, [make_play(ts=i * 7919 % 500) for i in range(500)])
    with settings(spark, NO_COALESCE_CONF):
        refresh.populate_table(
            warehouse, TIME, StagingTables(events_df, make_catalog(spark, []))
        )
    values_per_file = sorted(
        read_column_per_file(warehouse.read(TIME.name), "start_time")
    )
    assert len(values_per_file) > 2 and [
        value for values in values_per_file for value in values
    ] == list(range(500))
