"""Test reports against hand-computed results for a small event log."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from playstar.analytics import listeners, reports, sessions
from playstar.functions.epoch import DAY_MS, HOUR_MS, WEEK_MS
from playstar.plans.staging import measure_lateness
from playstar.queries import all_queries, reporting, star_tables
from playstar.schemas import SONGPLAYS
from playstar.sources.deliveries import Delivery
from playstar.star import StagingTables
from playstar.streaming.activity import count_plays_by_window
from tests.support import (
    MONDAY,
    assert_rows_equal,
    make_catalog,
    make_events,
    make_log_lines,
    make_play,
    run_queries_concurrently,
    song,
    write_data_folder,
)

JAN_4 = date(2021, 1, 4)
JAN_11 = date(2021, 1, 11)
JAN_16 = date(2021, 1, 16)
SECOND = MONDAY + 50_000
THIRD = MONDAY + 150_000
SATURDAY = MONDAY + WEEK_MS + 5 * DAY_MS

# User 1 skips from Alpha to Beta, replays Alpha, and returns as a paid user on Saturday of the following week. The
# first play is duplicated. On the same Saturday, user 2 plays a song that is missing from the catalog.
EVENTS = [
    *[make_play(length=200.0, location="Oslo")] * 2,
    make_play(ts=SECOND, song="Beta", artist="Bo", length=100.0, location="Oslo"),
    make_play(ts=THIRD, length=200.0, location="Oslo"),
    make_play(ts=THIRD + 1, page="Error", status=500, song=None, method="POST"),
    make_play(
        ts=SATURDAY, song="Beta", artist=" BO", level="paid", session_id=2, length=290.0
    ),
    make_play(
        ts=SATURDAY,
        song="Gamma",
        user_id=2,
        session_id=3,
        first_name=None,
        gender="ööö",
    ),
]
# Two songs share the title Beta, and the first artist appears both with and without a location.
SONGS = [
    song(year=1999),
    song(year=2004, artist_location="Lima"),
    song(
        song_id="SO2",
        title="Beta",
        artist_id="AR2",
        artist_name="Bo",
        duration=110.0,
        year=2009,
    ),
    song(
        song_id="SO3",
        title="Beta",
        artist_id="AR2",
        artist_name="Bo",
        duration=300.0,
        year=0,
    ),
    song(song_id="SO4", title="Unheard", artist_id=None, year=2000),
]


def make_wide_row(ts, level, session_id, song_id, title, artist, week_day):
    return ts, 1, level, session_id, song_id, "Last", None, title, artist, 0, week_day


def compute_gamma_pagerank():
    """Compute the expected PageRank for Gamma.

    Alpha and Beta link only to each other. Gamma is a dangling node, so it receives a third of its own score.
    """
    score = 1 / 3
    for _ in range(10):
        score = 0.05 + 0.85 * score / 3
    return score


GAMMA_PAGERANK = compute_gamma_pagerank()
EXPECTED = {
    "check_not_null": [
        *[
            ("users", "user_id", 3, 0),
            ("users", "first_name", 3, 1),
            ("users", "last_name", 3, 0),
        ],
        *[
            ("songs", "song_id", 5, 0),
            ("songs", "title", 5, 0),
            ("songs", "artist_id", 5, 1),
        ],
        *[("artists", "artist_id", 4, 1), ("artists", "name", 4, 0)],
        *[
            ("time", name, 4, 0)
            for name in "start_time hour day week month year week_day".split()
        ],
        *[
            ("songplays", name, 6, 0)
            for name in "start_time user_id level song_id artist_id session_id".split()
        ],
    ],
    "check_string_width": [
        ("staging_events", "gender", 3, 1, 6),
        ("staging_events", "method", 3, 1, 4),
        ("users", "gender", 4, 1, 6),
        ("users", "level", 20, 0, 4),
    ],
    "songplays_wide": [
        *[
            make_wide_row(ts, "free", 1, "SO1", "Alpha", "Ann", 1)
            for ts in (MONDAY, THIRD)
        ]
        * 4,
        *[
            make_wide_row(SECOND, "free", 1, song_id, "Beta", "Bo", 1)
            for song_id in ("SO2", "SO3")
        ],
        *[
            make_wide_row(SATURDAY, "paid", 2, song_id, "Beta", "Bo", 6)
            for song_id in ("SO2", "SO3")
        ],
    ],
    "plays_calendar_rollup": [
        *[("hour", 2021, 1, 4, 0, 4, 0, 1), ("hour", 2021, 1, 16, 0, 2, 2, 1)],
        *[("day", 2021, 1, 4, None, 4, 0, 1), ("day", 2021, 1, 16, None, 2, 2, 1)],
        *[
            ("month", 2021, 1, None, None, 6, 2, 1),
            ("year", 2021, None, None, None, 6, 2, 1),
        ],
        ("all", None, None, None, None, 6, 2, 1),
    ],
    "weekly_song_chart": [
        *[
            (JAN_4, 1, "SO1", 2, None),
            (JAN_4, 2, "SO2", 1, None),
            (JAN_4, 3, "SO3", 1, None),
        ],
        *[(JAN_11, 1, "SO2", 1, 2), (JAN_11, 2, "SO3", 1, 3)],
    ],
    "top_artists_by_location": [("Oslo", 1, "Ann", 2, 0.5), ("Oslo", 2, "Bo", 2, 0.5)],
    "catalog_reach_by_decade": [(2000, 3, 2, 4, 2 / 3), (None, 1, 1, 2, 1.0)],
    "reconcile_plays_to_fact": [(JAN_4, 4, 0, 0, 3, 1, 4), (JAN_16, 2, 0, 1, 0, 1, 2)],
    "unmatched_titles": [("Gamma", "Ann", 1, 1, SATURDAY, SATURDAY)],
    "resolve_plays_to_songs": [
        *[(event_id, "SO1", "AR1", 1) for event_id in (0, 1, 3)],
        *[(2, "SO2", "AR2", 2), (5, "SO3", "AR2", 2), (6, None, None, 0)],
    ],
    "consolidate_artists": [
        ("AR1", "Ann", "Lima", None, None, 2),
        ("AR2", "Bo", None, None, None, 1),
    ],
    "user_listening_profile": [
        (1, 4, 2, 2, MONDAY, SATURDAY, "Alpha", 0.25),
        (2, 1, 1, 1, SATURDAY, SATURDAY, "Gamma", 1.0),
    ],
    "rolling_active_listeners": [(JAN_4, 1, 1, 1), (JAN_16, 2, 2, 2)],
    "weekly_retention": [
        (JAN_4, 0, 1, 1, 1.0),
        (JAN_4, 1, 1, 1, 1.0),
        (JAN_11, 0, 1, 1, 1.0),
    ],
    "session_summary": [
        (1, 1, MONDAY, THIRD + 1, 4, 3, 1, "NextSong", "Error"),
        (2, 1, SATURDAY, SATURDAY, 1, 1, 0, "NextSong", "NextSong"),
        (3, 2, SATURDAY, SATURDAY, 1, 1, 0, "NextSong", "NextSong"),
    ],
    "song_transitions": [("Alpha", "Beta", 1, 1.0), ("Beta", "Alpha", 1, 1.0)],
    "song_skip_rates": [("Alpha", 1, 1, 1.0), ("Beta", 1, 0, 0.0)],
    "song_pagerank": [
        ("Alpha", (1 - GAMMA_PAGERANK) / 2),
        ("Beta", (1 - GAMMA_PAGERANK) / 2),
        ("Gamma", GAMMA_PAGERANK),
    ],
    "peak_concurrent_plays": [(JAN_4, 2, SECOND), (JAN_16, 1, SATURDAY)],
    "weekly_level_changes": [(JAN_11, "free", "paid", 1, 1)],
    "delivery_lateness": [(None, 2, 0, 2, None)],
    "upgrade_funnel": [
        (1, 2, None, None),
        (2, 0, 0.0, None),
        (3, 0, None, None),
        (4, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("by_hand"),
        EVENTS,
        SONGS,
        [make_play(), make_play(ts=1)],
        [],
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries_concurrently(
        spark, data_dir, {name: all_queries()[name] for name in EXPECTED}
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_rows_equal(results[name].result()[1], EXPECTED[name])


def test_lateness_is_measured_from_file_path_date(spark):
    lines_df = make_log_lines(
        spark,
        [
            make_play(),
            make_play(ts=MONDAY - 1),
            make_play(ts=MONDAY - 3 * DAY_MS),
            make_play(ts=None),
        ],
    )
    delivery = Delivery(
        lines_df.withColumn("file_path", lit("activity/2021/01/04/feed.json")), None
    )
    assert_rows_equal(measure_lateness(delivery), [(JAN_4, 4, 2, 3, 3)])


def test_funnel_requires_strict_step_order(spark):
    visits = {
        1: "ab",
        2: "ba.ab",
        3: "a......b",
        4: "a........bb",
        5: "ba",
        0: "ab",
        None: "ab",
    }
    events = [
        make_play(user_id=user, ts=ts, page=page)
        for user, pages in visits.items()
        for ts, page in enumerate(pages)
    ]
    funnel_df = listeners.compute_funnel(
        make_events(spark, [*events, make_play(user_id=5, ts=1, page="b")]),
        ["page = 'a'", "page = 'b'"],
    )
    assert_rows_equal(funnel_df, [(1, 5, None, None), (2, 4, 0.8, 3)])


def test_plays_with_microsecond_timestamps_are_grouped_separately(spark):
    timestamps = [MONDAY * 1000 + day * DAY_MS for day in range(3)]
    events_df = make_events(
        spark, [make_play(ts=ts, length=100.0) for ts in timestamps]
    )
    assert_rows_equal(
        sessions.peak_concurrent_plays(events_df), [(None, 1, ts) for ts in timestamps]
    )
    fact_df = StagingTables(events_df, make_catalog(spark, [song()])).rows(SONGPLAYS)
    assert_rows_equal(
        reports.plays_by_weekday(fact_df),
        [((ts // DAY_MS + 4) % 7, 1) for ts in timestamps],
    )
    expected_windows = [
        (ts - offset * 6 * HOUR_MS, "Ann", 1)
        for ts in timestamps
        for offset in range(4)
    ]
    assert_rows_equal(
        count_plays_by_window(events_df, 6 * HOUR_MS, 4), expected_windows
    )


@pytest.mark.parametrize(
    "query", [star_tables.songplays_wide, reporting.popular_songs_with_artist]
)
def test_fact_table_is_not_materialized_when_broadcasts_are_disabled(
    spark, data_dir, no_broadcasts, monkeypatch, query
):
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_write(writer, path),
    )
    query(spark, data_dir)
    assert len(written_dfs) == 1 and "start_time" not in written_dfs[0].columns
