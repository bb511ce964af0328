"""Test the star schema and its reports on an event log small enough to verify by hand."""

from __future__ import annotations

import pytest

from playstar.analytics import audits, reports
from playstar.star import StagingTables
from tests.support import assert_rows_equal, make_catalog, make_events, make_play

CATALOG_COLUMNS = (
    "song_id",
    "title",
    "artist_id",
    "artist_name",
    "artist_location",
    "year",
    "duration",
)
CATALOG = [
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 2001, 200.5),
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 2001, 200.5),
    ("SO2", "Beta", "AR1", "Ann", "", 0, 180.0),
    ("SO3", "Alpha", "AR2", "Bo", None, 1999, 150.25),
    ("SO4", "Gamma", "AR3", "Cy", "Lima", 2010, 99.0),
]
LOG_COLUMNS = (
    "ts",
    "user_id",
    "level",
    "page",
    "song",
    "artist",
    "session_id",
    "item_in_session",
)
LOG = [
    (1541289599999, 1, "free", "NextSong", "Alpha", "Ann", 10, 0),
    (1541289599999, 1, "free", "NextSong", "Alpha", "Ann", 10, 1),
    (1541289600000, 1, "paid", "NextSong", "Beta", "Ann", 10, 2),
    (1541289600000, 2, "free", "NextSong", "Beta", "Ann", 20, 0),
    (1541289600500, 2, "free", "NextSong", "alpha", "Bo", 20, 1),
    (1546214400000, 0, "free", "NextSong", "Beta", "Ann & Co", 30, 0),
    (1609459200000, 2, "free", "NextSong", "None", "Dee", 21, 0),
    (1541289700000, None, "free", "Home", None, None, 40, 0),
    (1541289800000, 2, "free", "Error", "Gamma", None, 20, 2),
]


@pytest.fixture(scope="module")
def staged(spark):
    events_df = make_events(
        spark, [make_play(**dict(zip(LOG_COLUMNS, row))) for row in LOG]
    )
    return StagingTables(
        events_df,
        make_catalog(spark, [dict(zip(CATALOG_COLUMNS, row)) for row in CATALOG]),
    )


@pytest.fixture(scope="module")
def tables(staged):
    return staged.tables()


def test_row_counts(tables):
    assert dict(reports.row_counts(tables).collect()) == {
        "staging_events": 9,
        "staging_songs": 5,
        "users": 4,
        "songs": 4,
        "artists": 4,
        "time": 5,
        "songplays": 5,
    }


def test_time_dimension_uses_iso_week_and_calendar_year(tables):
    assert_rows_equal(
        tables["time"],
        [
            (1541289599999, 23, 3, 44, 11, 2018, 6),
            (1541289600000, 0, 4, 44, 11, 2018, 0),
            (1541289600500, 0, 4, 44, 11, 2018, 0),
            (1546214400000, 0, 31, 1, 12, 2018, 1),
            (1609459200000, 0, 1, 53, 1, 2021, 5),
        ],
    )


def test_staging_table_reports(staged):
    assert_rows_equal(
        reports.count_title_matches(staged.events, staged.catalog), [(10,)]
    )
    assert_rows_equal(
        reports.top_staged_artists(staged.events), [("Ann", 4), ("Bo", 1), (None, 0)]
    )
    assert_rows_equal(
        reports.events_per_user(staged.events), [(0, 1), (1, 3), (2, 4), (None, 1)]
    )


def test_standard_reports(tables):
    assert_rows_equal(
        reports.standard_reports(tables),
        [
            ("songs", 1, "Beta", None, None, 3),
            ("songs", 2, "Alpha", None, None, 2),
            ("artists", 1, None, "Ann", None, 4),
            ("artists", 2, None, "Ann & Co", None, 1),
            ("songs_with_artist", 1, "Beta", "Ann", None, 6),
            ("songs_with_artist", 2, "Alpha", "Ann", None, 2),
            ("songs_with_artist", 3, "Alpha", "Bo", None, 1),
            ("weekdays", 1, None, None, 0, 2),
            ("weekdays", 2, None, None, 1, 1),
            ("weekdays", 3, None, None, 6, 2),
        ],
    )


def test_plays_by_weekday_is_sorted_and_fans_out_on_duplicate_time_rows(tables):
    fact_df = tables["songplays"]
    time_df = tables["time"]
    assert [tuple(row) for row in reports.plays_by_weekday(fact_df).collect()] == [
        (0, 2),
        (1, 1),
        (6, 2),
    ]
    assert_rows_equal(
        reports.plays_by_weekday(fact_df, time_df.union(time_df)),
        [(0, 4), (1, 2), (6, 4)],
    )


def test_top_songs_aggregates_across_artist_ids_with_same_name(spark):
    songs = [
        ("SO1", "Split", "AR1"),
        ("SO2", "Split", "AR2"),
        ("SO3", "Split", "AR3"),
        ("SO4", "Single", "AR4"),
    ]
    catalog = [
        dict(song_id=song_id, title=title, artist_id=artist_id, artist_name="Ann")
        for song_id, title, artist_id in songs
    ]
    events = [
        make_play(song="Split"),
        make_play(song="Single", ts=1),
        make_play(song="Single", ts=2),
    ]
    tables = StagingTables(
        make_events(spark, events), make_catalog(spark, catalog)
    ).tables()
    top_song_df = reports.get_top_songs_with_artist(
        tables["songplays"], tables["songs"], tables["artists"], k=1
    )
    assert_rows_equal(top_song_df, [("Split", "Ann", 3)])


def test_audits_report_primary_and_foreign_key_violations(tables):
    assert_rows_equal(
        audits.find_duplicate_primary_keys(tables),
        [("users", "1", 2), ("artists", "AR1", 2)],
    )
    assert_rows_equal(
        audits.orphaned_plays(tables),
        [
            ("start_time", "time", 5, 0, 0),
            ("user_id", "users", 5, 0, 0),
            ("song_id", "songs", 5, 0, 0),
            ("artist_id", "artists", 5, 5, 2),
        ],
    )
