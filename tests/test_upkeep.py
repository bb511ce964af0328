"""Test maintenance jobs on a persistent warehouse. The malformed records are synthetic test data."""

from __future__ import annotations

import json
import math
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pytest

from playstar.functions.epoch import DAY_MS
from playstar.operators.constraints import REJECTED
from playstar.operators.frames import create_literal_df
from playstar.operators.periods import read_days
from playstar.plans import (
    comparison,
    erasure,
    layout,
    merges,
    new_files,
    nightly,
    refresh,
)
from playstar.schemas import (
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
)
from playstar.sources.deliveries import Delivery
from playstar.storage.layout import Layout
from playstar.storage.table import Table
from playstar.storage.warehouse import FILES, TableError, Warehouse
from playstar.streaming.loads import WEEKDAY_REPORT, refresh_weekday_report
from tests.support import (
    assert_rows_equal,
    make_catalog_files,
    make_catalog,
    make_events,
    make_log_line,
    make_log_lines,
    make_play,
    song,
)

BUCKETED_SONGPLAYS = replace(
    SONGPLAYS, layout=replace(SONGPLAYS.layout, key="song_id", buckets=2)
)
SONGS_BY_TITLE = [song(song_id=f"SO{title}", title=title) for title in "ABCDEF"]


@pytest.fixture
def with_stops(spark, warehouse, monkeypatch):
    """Retry a warehouse job until it completes, injecting one failure before each of its commits."""
    original_commit = Table.commit
    attempted_commits = set()

    def fail_once_then_commit(table, *args, **kwargs):
        commit_key = table.location, kwargs.get("batch")
        if commit_key not in attempted_commits:
            attempted_commits.add(commit_key)
            raise TableError("any", "the job was stopped")
        original_commit(table, *args, **kwargs)

    def run(job):
        for _ in range(40):
            with monkeypatch.context() as patcher, suppress(TableError):
                patcher.setattr(Table, "commit", fail_once_then_commit)
                return job(Warehouse(spark, warehouse.location))
        pytest.fail("the job does not get through")

    return run


def populate_warehouse(spark, warehouse, events, songs):
    warehouse.table(STAGING_EVENTS.name).replace(make_events(spark, events))
    warehouse.table(STAGING_SONGS.name).replace(make_catalog(spark, songs))
    refresh.populate_star(warehouse, refresh.read_staging(warehouse))


def assert_star_matches_staging(warehouse):
    for spec in STAR_TABLES:
        assert_rows_equal(
            warehouse.read(spec.name).drop("id"),
            refresh.read_staging(warehouse).rows(spec),
        )


def assert_file_layout(table):
    """Assert that each song maps to one of two buckets and each file holds a single day sorted by start time."""
    row_locations = layout.with_row_locations(table).toPandas().sort_values("position")
    assert (
        row_locations.groupby("song_id").bucket.nunique() == 1
    ).all() and row_locations.bucket.nunique() == 2
    for _, file_rows in row_locations.groupby("file_path"):
        assert (
            file_rows.start_time.is_monotonic_increasing
            and (file_rows.start_time // DAY_MS).nunique() == 1
        )


def test_nightly_run_recovers_from_failure_before_every_commit(
    spark, warehouse, with_stops
):
    populate_warehouse(
        spark,
        warehouse,
        [make_play(ts=1), make_play(ts=2, song="Beta")],
        [song(year=1999)],
    )
    lines = [
        make_play(ts=1),
        make_play(ts=DAY_MS, level="paid"),
        make_play(ts=3, user_id=2),
        b"{",
        b"",
    ]
    files = [song(year=2000), song(song_id="SO2", title="Beta"), b"[]"]
    delivery = Delivery(make_log_lines(spark, lines), make_catalog_files(spark, files))
    with_stops(lambda reopened: nightly.nightly_run(reopened, delivery))
    assert nightly.nightly_run(warehouse, delivery) == []

    assert_star_matches_staging(warehouse)
    assert [
        warehouse.statistics(spec.name).first().row_count
        for spec in (STAGING_EVENTS, STAGING_SONGS)
    ] == [5, 3]
    assert_rows_equal(
        warehouse.sql("SELECT record_id FROM quarantine"), [("3",), ("0002.json",)]
    )
    assert_rows_equal(
        warehouse.sql("SELECT user_id, level FROM current_users"),
        [(1, "paid"), (2, "free")],
    )
    assert_rows_equal(
        warehouse.sql("SELECT song_id, year FROM current_songs"),
        [("SO1", 2000), ("SO2", None)],
    )
    assert_rows_equal(
        warehouse.sql("SELECT listens, listeners FROM daily_plays"), [(3, 2), (1, 1)]
    )

    nightly.nightly_run(
        warehouse, replace(delivery, log_lines=make_log_lines(spark, [make_play(ts=7)]))
    )
    assert (
        warehouse.read(STAGING_EVENTS.name).count(),
        warehouse.read("quarantine").count(),
    ) == (6, 3)


def test_new_files_are_ingested_exactly_once_despite_failures(
    warehouse, tmp_path, with_stops
):
    def write_files(files):
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_bytes(content)

    def load(target_warehouse):
        return new_files.load_new_files(
            target_warehouse, str(tmp_path / "log"), str(tmp_path / "catalog")
        )

    line = make_log_line(make_play())
    record = json.dumps(song()).encode()
    write_files(
        {
            "log/1/a.json": line + b"\n\n{\n",
            "log/1/empty.json": b"",
            "catalog/A/_b.json": record,
        }
    )
    with_stops(load)
    next_batch_id = 1 + warehouse.table(STAGING_EVENTS.name).version().batches[FILES]
    write_files(
        {
            "log/1/a.json": b"not read again",
            "log/2/_x.json": line,
            "catalog/e.json": b"",
            "catalog/c.json": record,
        }
    )
    load(warehouse)
    assert [result.accepted_count for result in load(warehouse)] == [0, 0]

    file_summaries = new_files.summarize_loaded_files(warehouse).collect()
    summary_by_path = {
        row.file_path.removeprefix(f"file:{tmp_path}/"): row[2:]
        for row in file_summaries
    }
    assert summary_by_path == {
        "log/1/a.json": (1, 1, 1, 1),
        "log/1/empty.json": (1, 0, 0, 0),
        "catalog/A/_b.json": (1, 1, 0, 0),
        "log/2/_x.json": (next_batch_id, 1, 0, 0),
        "catalog/e.json": (next_batch_id, 0, 0, 1),
        "catalog/c.json": (next_batch_id, 1, 0, 0),
    }
    assert_rows_equal(
        warehouse.sql("SELECT count(*), count(DISTINCT id) FROM staging_events"),
        [(2, 2)],
    )


def test_erasure_preserves_other_rows_and_reports_folders_with_user_data(
    spark, warehouse, with_stops
):
    warehouse.create(BUCKETED_SONGPLAYS)
    other_plays = [
        make_play(user_id=2, song=title, ts=day * DAY_MS + n)
        for day in (0, 1)
        for n, title in enumerate("ABCDEF")
    ]
    plays_to_erase = [
        make_play(song="A", ts=0),
        make_play(song="A", ts=50),
        make_play(song="A", ts=60, first_name=None, level=None),
    ]
    populate_warehouse(
        spark,
        warehouse,
        [*other_plays, *plays_to_erase, make_play(user_id=None, ts=60)],
        SONGS_BY_TITLE,
    )
    fact = warehouse.table(SONGPLAYS.name)
    retained_rows = fact.read().where("user_id = 2").collect()
    next_day_files = read_days(fact, "start_time", [1]).inputFiles()

    users = create_literal_df(spark, [(1,), (1,), (None,), (77,)], "user_id int")
    retired_folders = with_stops(lambda reopened: erasure.erase_users(reopened, users))
    assert_rows_equal(fact.read(), retained_rows)
    assert_file_layout(fact)
    assert_star_matches_staging(warehouse)
    assert read_days(fact, "start_time", [1]).inputFiles() == next_day_files
    assert_rows_equal(
        warehouse.table("users", REJECTED).read().select("user_id"), [(None,)]
    )
    assert warehouse.statistics(STAGING_EVENTS.name).first().row_count == 13

    paths = [f"file:{path}" for path in Path(warehouse.location).rglob("*.parquet")]
    remaining_paths = [
        path for path in paths if not path.startswith(tuple(retired_folders))
    ]
    assert (
        spark.read.schema("user_id bigint")
        .parquet(*remaining_paths)
        .where("user_id = 1")
        .isEmpty()
    )
    version = fact.version()
    assert (
        erasure.erase_users(warehouse, users) == retired_folders
        and fact.version() == version
    )


def test_inserts_preserve_layout_and_compaction_preserves_rows_and_ids(
    spark, warehouse
):
    def merge_plays(timestamps):
        events = make_events(
            spark,
            [make_play(song=title, ts=ts) for ts in timestamps for title in "ABCDEF"],
        )
        merges.insert_new_plays(
            Warehouse(spark, warehouse.location),
            events,
            make_catalog(spark, SONGS_BY_TITLE),
        )

    fact = warehouse.create(BUCKETED_SONGPLAYS)
    for timestamps in ([5, DAY_MS + 5], [], [3, DAY_MS + 3], [4, DAY_MS + 4], [2], [1]):
        merge_plays(timestamps)
    assert_file_layout(fact)
    single_song_df = fact.read_key("SOA")
    assert (
        single_song_df.count() == 8
        and len({path.split("/")[-2][-1] for path in single_song_df.inputFiles()}) == 1
    )
    refresh_weekday_report(warehouse)

    rows_before = fact.read().collect()
    summarized_version = fact.version().number
    replaced_folders = layout.compact(fact, rows_per_file=12)
    assert replaced_folders and all(
        folder.startswith(tuple(fact.retired_folders())) for folder in replaced_folders
    )
    assert_rows_equal(fact.read(), rows_before)
    assert_file_layout(fact)
    row_locations = (
        layout.with_row_locations(fact)
        .selectExpr(f"struct(start_time div {DAY_MS}, bucket)", "file_path")
        .collect()
    )
    row_counts = Counter(partition for partition, _ in row_locations)
    file_counts = Counter(partition for partition, _ in set(row_locations))
    assert len(fact.folders()) == 4 and all(
        file_counts[partition] <= 1 + row_counts[partition] / 12
        for partition in row_counts
    )
    assert layout.compact(fact, rows_per_file=12) == []

    merge_plays([9])
    assert fact.appended_between(summarized_version, fact.version().number).count() == 6
    refresh_weekday_report(warehouse)
    assert_rows_equal(warehouse.read(WEEKDAY_REPORT), [(4, 36), (5, 18)])
    assert fact.read().select("id").distinct().count() == 54
    layout.compact_periodically(fact, every=fact.version().number)
    assert len(fact.folders()) == 4


def test_compaction_skips_files_at_target_size(spark, warehouse):
    table = warehouse.table("log")
    table.create({"id": "bigint"}, Layout("id"))
    for start, end in ((0, 10), (10, 11), (11, 12), (12, 13)):
        table.append(spark.range(start, end, numPartitions=1))
    full_folder, *small_folders = (
        f"{table.location}/{folder}" for folder in table.folders()
    )
    assert sorted(layout.compact(table, rows_per_file=10)) == sorted(small_folders)
    assert len(table.read().inputFiles()) == 2 and full_folder.endswith(
        table.folders()[0]
    )
    assert_rows_equal(table.read(), spark.range(13))


def test_comparison_matches_identical_rows_one_to_one(spark, tmp_path):
    def make_warehouse(name, songs):
        warehouse = Warehouse(spark, str(tmp_path / name))
        warehouse.create_tables()
        songs_df = create_literal_df(
            spark,
            [(*song_fields, "AR", None, math.nan) for song_fields in songs],
            SONGS.ddl,
        )
        warehouse.table(SONGS.name).append(songs_df)
        return warehouse

    old = make_warehouse(
        "old", [("same", "t"), ("copied", "t"), ("renamed", "t"), ("gone", "t")]
    )
    new = make_warehouse(
        "new", [("same", "t"), *[("copied", "t")] * 3, ("renamed", "T"), ("come", "t")]
    )
    differences = Table(spark, str(tmp_path / "differences"))
    assert_rows_equal(
        comparison.compare_warehouses(old, new, differences),
        [
            ("songs", 2, 2, 4, 1, 1, 2),
            *[(name, *[0] * 6) for name in ("users", "artists", "time", "songplays")],
        ],
    )
    assert_rows_equal(
        differences.read().select("side", "song_id"),
        [
            ("old", "renamed"),
            ("old", "gone"),
            *[("new", "copied")] * 2,
            ("new", "renamed"),
            ("new", "come"),
        ],
    )
