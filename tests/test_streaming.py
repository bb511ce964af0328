"""Test stream recovery from failures after a batch is committed but before Spark checkpoints it."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from playstar.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from playstar.operators.constraints import REJECTED
from playstar.plans.merges import CURRENT_USERS
from playstar.schemas import STAGING_EVENTS
from playstar.storage.table import Batch, Table
from playstar.storage.warehouse import Warehouse
from playstar.streaming import activity, loads
from playstar.streaming.runner import read_log_stream, read_parquet_stream
from tests.support import (
    MONDAY,
    assert_rows_equal,
    make_catalog,
    make_events,
    make_log_line,
    make_play,
    song,
)


@pytest.fixture
def run_with_stops(spark, warehouse, monkeypatch):
    """Run a streaming job until it catches up, injecting a failure and restarting after every commit."""
    original_commit = Table.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("stopped after a commit")

    monkeypatch.setattr(Table, "commit", commit_then_fail)

    def run(start_query):
        for _ in range(6):
            try:
                return start_query(
                    Warehouse(spark, warehouse.location)
                ).awaitTermination()
            except StreamingQueryException as error:
                assert "stopped after a commit" in str(error)
        pytest.fail("the job repeats work that it has committed")

    return run


@pytest.fixture
def deliver(spark, tmp_path, run_with_stops):
    batch_ids = count()

    def write_batch_and_run(start_query, records, **options):
        make_events(spark, records).coalesce(1).write.parquet(
            str(tmp_path / "landing" / str(next(batch_ids)))
        )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "landing"), STAGING_EVENTS.ddl
        )
        run_with_stops(lambda warehouse: start_query(warehouse, stream_df, **options))

    return write_batch_and_run


def test_each_raw_line_is_loaded_or_rejected_exactly_once(
    spark, warehouse, tmp_path, run_with_stops
):
    (tmp_path / "log").mkdir()
    for name in ("one.json", "two.json"):
        # The truncated line is synthetic test data.
        (tmp_path / "log" / name).write_bytes(make_log_line(make_play()) + b"\n{\n")
        run_with_stops(
            lambda reopened: loads.start_log_load(
                reopened, read_log_stream(spark, str(tmp_path / "log"))
            )
        )
    assert_rows_equal(
        warehouse.read(STAGING_EVENTS.name).selectExpr(
            "count(*)", "count(DISTINCT id)"
        ),
        [(2, 2)],
    )
    assert warehouse.table(STAGING_EVENTS.name, REJECTED).read().count() == 2


def test_plays_are_deduplicated_across_batches(spark, warehouse, deliver):
    options = {"catalog": make_catalog(spark, [song()]), "weekday_report": True}
    deliver(loads.start_songplays, [make_play(), make_play(level=None)], **options)
    deliver(
        loads.start_songplays,
        [make_play(), make_play(ts=MONDAY - 50 * WEEK_MS - 1)],
        **options,
    )
    assert_rows_equal(warehouse.read(loads.WEEKDAY_REPORT), [(0, 1), (1, 1)])
    assert (
        warehouse.read("songplays").count(),
        warehouse.table("songplays", REJECTED).read().count(),
    ) == (2, 1)


def test_late_play_does_not_overwrite_newer_user_record(warehouse, deliver):
    deliver(loads.start_current_users, [make_play(id=5, ts=10, level="paid")])
    deliver(loads.start_current_users, [make_play(id=4, ts=10), make_play(id=9, ts=9)])
    assert_rows_equal(
        warehouse.read(CURRENT_USERS), [(1, "First", "Last", None, "paid", 10)]
    )


def test_late_play_merges_sessions_across_week_boundary(warehouse, deliver):
    gap, old_ts = 30 * MINUTE_MS, MONDAY - 3 * WEEK_MS
    deliver(
        activity.start_listening_sessions,
        [make_play(ts=old_ts), make_play(ts=MONDAY - gap), make_play(ts=MONDAY + gap)],
    )
    files_before = set(warehouse.read(activity.LISTENING_SESSIONS).inputFiles())
    deliver(
        activity.start_listening_sessions,
        [make_play(ts=MONDAY), make_play(ts=MONDAY + 2 * gap + 1)],
    )
    sessions = warehouse.read(activity.LISTENING_SESSIONS)
    assert_rows_equal(
        sessions,
        [
            (1, old_ts, old_ts, 1),
            (1, MONDAY - gap, MONDAY + gap, 3),
            (1, MONDAY + 2 * gap + 1, MONDAY + 2 * gap + 1, 1),
        ],
    )
    assert len(files_before & set(sessions.inputFiles())) == 1


def test_window_counts_accumulate_across_batches(warehouse, deliver):
    deliver(activity.start_artist_windows, [make_play(ts=MONDAY)])
    deliver(activity.start_artist_windows, [make_play(ts=MONDAY - 1)])
    counts = zip(range(-24, 1, 6), [1, 2, 2, 2, 1])
    assert_rows_equal(
        activity.trending_artists(warehouse),
        [(MONDAY + h * HOUR_MS, 1, "Ann", n) for h, n in counts],
    )


def test_errors_join_to_plays_exactly_once_regardless_of_arrival_order(
    warehouse, deliver
):
    def make_error(event_id, ts):
        return make_play(id=event_id, ts=ts, page="Error", status=500, song=None)

    deliver(
        activity.start_error_links,
        [make_error(1, MONDAY + 1), make_play(id=2, ts=MONDAY - 1)],
    )
    deliver(
        activity.start_error_links,
        [make_play(id=3, ts=MONDAY - 299_999), make_error(4, MONDAY + 299_999)],
    )
    links = warehouse.read(activity.ERRORS_AFTER_PLAY).select(
        "error_id", "play_id", "delay_ms"
    )
    assert_rows_equal(links, [(1, 2, 2), (1, 3, 300_000), (4, 2, 300_000)])


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, warehouse, tmp_path
):
    (tmp_path / "log").mkdir()
    (tmp_path / "log/new.json").write_bytes(make_log_line(make_play()))
    warehouse.create(STAGING_EVENTS).commit(
        [], batch=Batch("stream of another checkpoint", 3)
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        loads.start_log_load(
            warehouse, read_log_stream(spark, str(tmp_path / "log"))
        ).awaitTermination()


def test_batch_commits_record_streaming_query_id(spark, warehouse, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log/new.json").write_bytes(make_log_line(make_play()))
    query = loads.start_log_load(
        warehouse, read_log_stream(spark, str(tmp_path / "log"))
    )
    query.awaitTermination()
    assert warehouse.table(STAGING_EVENTS.name).version().batches == {
        f"stream {query.id}": 0
    }
    assert warehouse.statistics(STAGING_EVENTS.name).first().row_count == 1


@pytest.mark.parametrize(
    ("start", "name", "rows", "rewritten"),
    [
        (activity.start_listening_sessions, activity.LISTENING_SESSIONS, 21, 1),
        (activity.start_artist_windows, activity.ARTIST_WINDOWS, 80, 2),
        (loads.start_current_users, CURRENT_USERS, 21, 0),
    ],
)
def test_late_play_does_not_rewrite_files_of_other_days_or_users(
    warehouse, deliver, start, name, rows, rewritten
):
    def list_folders():
        return set(warehouse.table(name).folders())

    deliver(
        start, [make_play(user_id=day, ts=MONDAY + day * DAY_MS) for day in range(20)]
    )
    folders_before = list_folders()
    deliver(start, [make_play(id=99, user_id=99, ts=MONDAY + 2 * DAY_MS)])
    assert (len(folders_before - list_folders()), warehouse.read(name).count()) == (
        rewritten,
        rows,
    )


def test_periodic_compaction_removes_superseded_user_records(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(loads, "_MOST_USER_FOLDERS", 2)
    for event_id, level in ((7, "free"), (9, "paid"), (8, "free")):
        deliver(loads.start_current_users, [make_play(id=event_id, level=level)])
    assert len(warehouse.table(CURRENT_USERS).folders()) == 2
    assert_rows_equal(warehouse.read(CURRENT_USERS).select("level"), [("paid",)])
