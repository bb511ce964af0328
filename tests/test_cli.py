from __future__ import annotations

import json

import pytest

from playstar import cli
from playstar.sources.records import EVENT_FORMAT
from tests.support import assert_rows_equal, make_log_line, make_play, song


@pytest.fixture
def playstar(spark, warehouse):
    def run_cli(*args):
        return cli.run(
            spark,
            cli.build_parser().parse_args(
                [*map(str, args), "--warehouse", warehouse.location]
            ),
        )

    return run_cli


@pytest.fixture
def sources(tmp_path):
    (tmp_path / "log/2021/01").mkdir(parents=True)
    (tmp_path / "catalog/A/B").mkdir(parents=True)
    # The last line is deliberately truncated to simulate a malformed record.
    (tmp_path / "log/2021/01/feed.json").write_bytes(
        b"\n".join([make_log_line(make_play()), make_log_line(make_play(ts=1)), b"{"])
    )
    (tmp_path / "catalog/A/B/song.json").write_text(json.dumps(song(), indent=2))
    return "--log", tmp_path / "log", "--catalog", tmp_path / "catalog"


def test_json_ingestion_to_sql_end_to_end(spark, playstar, sources, tmp_path, capsys):
    assert playstar("refresh", *sources) == 0
    assert "staging_events: 2 rows stored, 1 rejected" in capsys.readouterr().out
    assert playstar("layout", "songplays", "--by-key", "song_id") == 0

    sql = "SELECT title, count(*) AS plays FROM songplays JOIN songs USING (song_id) GROUP BY title"
    assert playstar("sql", sql, "--output", tmp_path / "answer") == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "answer")), [("Alpha", 2)])
    assert playstar("report", "orphans") == 0
    assert "referenced_table" in capsys.readouterr().out


def test_strict_mode_failure_reports_table_and_sets_exit_code(
    playstar, sources, capsys
):
    assert playstar("stage", *sources, "--strict") == 1
    assert "staging_events" in capsys.readouterr().err


def test_jsonpaths_file_controls_column_mapping(playstar, warehouse, sources, tmp_path):
    (tmp_path / "paths.json").write_text(
        json.dumps({"jsonpaths": ["$.song", *EVENT_FORMAT.paths[1:]]})
    )
    assert playstar("stage", *sources, "--log-paths", tmp_path / "paths.json") == 0
    assert_rows_equal(
        warehouse.read("staging_events").select("artist"), [("Alpha",)] * 2
    )


def test_invalid_arguments_report_errors_without_dropping_tables(
    spark, playstar, warehouse, sources, tmp_path, capsys
):
    warehouse.table("users").append(spark.range(1))
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": ["$.song"]}))
    assert playstar("refresh", *sources, "--log-paths", tmp_path / "paths.json") == 2
    assert playstar("refresh", *sources, "--log", tmp_path / "nowhere") == 2
    assert playstar("sql", "SELECT typo FROM users") == 2
    stderr = capsys.readouterr().err
    assert all(
        fragment in stderr for fragment in ("1 paths for 18 columns", "nowhere", "typo")
    )
    assert playstar("sql", "SELECT id FROM users") == 0


def test_maintenance_commands_on_persistent_warehouse(
    spark, playstar, warehouse, sources, tmp_path, capsys
):
    assert playstar("resume", *sources) == 2
    for command in ("nightly", "nightly", "stage-new"):
        assert playstar(command, *sources) == 0
    assert [
        warehouse.read(name).count()
        for name in ("staging_events", "quarantine", "current_users")
    ] == [2, 1, 1]

    spark.range(1, 2).toDF("user_id").write.parquet(str(tmp_path / "users"))
    for args in (
        ("update", "current-songs", *sources),
        ("report", "title-matches"),
        ("compact", "staging_songs"),
        (
            "compare",
            "--old",
            warehouse.location,
            "--differences",
            tmp_path / "differences",
        ),
        ("erase", "--users", tmp_path / "users"),
    ):
        assert playstar(*args) == 0
    assert "left for deletion" in capsys.readouterr().out
    assert all(
        warehouse.read(name).isEmpty()
        for name in ("songplays", "current_users", "listens")
    )


def test_named_job_can_persist_its_warehouse(playstar, warehouse, data_root):
    assert playstar("query", "upsert_songs", data_root / "sf0.001") == 0
    assert not warehouse.read("current_songs").isEmpty()
    assert playstar("query", "upsert_songs", data_root / "sf0.001") == 2
    assert playstar("query", "events_per_user", data_root / "sf0.001") == 2
