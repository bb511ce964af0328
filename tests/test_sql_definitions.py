"""Test each query against its DuckDB reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import math
import sys

import pytest

from playstar.queries import all_queries, reporting, star_tables, streams
from tests.support import (
    NO_BROADCASTS,
    assert_rows_equal,
    connect_duckdb,
    generate_edge_case_events,
    generate_edge_case_songs,
    run_queries_concurrently,
    settings,
    write_data_folder,
)

QUERIES = all_queries()
SQL_DEFINITIONS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
} | {
    "adhoc_sql": reporting.PLAYS_BY_LEVEL_AND_HOUR_SQL,
    "compact_songplays": star_tables.SONGPLAYS_WITHOUT_IDS_SQL,
    "keep_layout_on_insert": star_tables.ROWS_PER_INSERT_SQL,
    "fact_songplays": star_tables.SONGPLAYS_WITHOUT_IDS_SQL,
    "layout_by_key": star_tables.ROWS_PER_PLACEMENT_KEY_SQL,
    "stream_current_users": streams.CURRENT_USERS_SQL,
    "stream_errors_after_play": streams.ERRORS_AFTER_PLAY_SQL,
    "stream_listening_sessions": streams.LISTENING_SESSIONS_SQL,
    "stream_load_event_log": streams.STAGED_LINES_SQL,
    "stream_plays_by_weekday": reporting.PLAYS_BY_WEEKDAY_SQL,
    "stream_songplays": star_tables.SONGPLAYS_WITHOUT_IDS_SQL,
    "stream_trending_artists": streams.TRENDING_ARTISTS_SQL,
}
NONDETERMINISTIC_COLUMNS = {
    "compact_songplays": ["id", "id_before", "bucket", "file_before", "file_after"],
    "fact_songplays": ["id"],
    "keep_layout_on_insert": ["bucket", "file_path", "position"],
    "layout_by_key": ["bucket"],
}

# These malformed records are synthetic test data.
MALFORMED_LINES = [
    b"",
    b" \r",
    b'{"song": "cut',
    b"[{}]",
    b"{}{}",
    b'{"title": "a\xffb"}',
    b'{"ts": 1.5, "year": 40000}',
]


def _to_json_compatible(records: list[dict]) -> list[dict]:
    def stringify_non_finite(value):
        return (
            str(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )

    return [
        {name: stringify_non_finite(value) for name, value in record.items()}
        for record in records
    ]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def outcome(request, spark, data_root, tmp_path_factory):
    """Return a DuckDB connection and the Spark query results for one dataset.

    The edge-case ("odd") dataset runs with broadcast joins and ANSI mode disabled.
    """
    tmp_dir = tmp_path_factory.mktemp(request.param)
    conf_overrides = {}
    if request.param == "sample":
        data_dir = str(data_root / "sf0.01")
    elif request.param == "odd":
        events = generate_edge_case_events(1, 900)
        songs = generate_edge_case_songs(1, 40)
        log_lines = (
            _to_json_compatible(generate_edge_case_events(2, 200) + events[:50])
            + MALFORMED_LINES
        )
        catalog_files = (
            _to_json_compatible(generate_edge_case_songs(6, 20) + songs[:10])
            + MALFORMED_LINES
        )
        data_dir = write_data_folder(
            spark, tmp_dir, events, songs, log_lines, catalog_files
        )
        conf_overrides = NO_BROADCASTS | {"spark.sql.ansi.enabled": "false"}
    else:
        data_dir = write_data_folder(spark, tmp_dir, [], [], [], [])
    with settings(spark, conf_overrides):
        return connect_duckdb(data_dir), run_queries_concurrently(
            spark, data_dir, {name: QUERIES[name] for name in SQL_DEFINITIONS}
        )


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_reference_sql(outcome, name):
    connection, results = outcome
    columns, rows = results[name].result()
    expected = connection.sql(SQL_DEFINITIONS[name])
    assert [
        column
        for column in columns
        if column not in NONDETERMINISTIC_COLUMNS.get(name, ())
    ] == expected.columns
    assert_rows_equal(
        [[row[column] for column in expected.columns] for row in rows],
        expected.fetchall(),
    )
