"""Test data builders and assertion helpers. All names and titles in the tests are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playstar.functions.epoch import DAY_MS, MINUTE_MS
from playstar.operators.frames import create_literal_df
from playstar.queries.shared_sql import LOG_FIELDS
from playstar.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec
from playstar.sources.deliveries import CATALOG_FILES_DDL, LOG_LINES_DDL

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TABLE_NAMES = ("staging_events", "staging_songs", "log_lines", "catalog_files")


def at(timestamp: str) -> int:
    """Convert an ISO-format UTC timestamp to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


MONDAY = at("2021-01-04")


def make_play(**values) -> dict:
    """Build a valid play event with the given column overrides."""
    defaults = {
        "page": "NextSong",
        "ts": MONDAY,
        "user_id": 1,
        "session_id": 1,
        "level": "free",
        "status": 200,
    }
    return (
        defaults
        | {"first_name": "First", "last_name": "Last", "song": "Alpha", "artist": "Ann"}
        | values
    )


def song(**values) -> dict:
    """Build a valid catalog record with the given column overrides."""
    return {
        "song_id": "SO1",
        "title": "Alpha",
        "artist_id": "AR1",
        "artist_name": "Ann",
    } | values


def _make_staging_df(
    spark: SparkSession, spec: TableSpec, records: Iterable[Mapping]
) -> DataFrame:
    records_with_ids = [{"id": i, **record} for i, record in enumerate(records)]
    return create_literal_df(
        spark,
        [[record.get(name) for name in spec.types] for record in records_with_ids],
        spec.ddl,
    )


def make_events(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return _make_staging_df(spark, STAGING_EVENTS, records)


def make_catalog(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return _make_staging_df(spark, STAGING_SONGS, records)


def make_log_line(record: Mapping | bytes) -> bytes:
    if isinstance(record, bytes):
        return record
    return json.dumps(
        {key: record[name] for name, key, _ in LOG_FIELDS if name in record}
    ).encode()


def make_log_lines(
    spark: SparkSession, records: Iterable[Mapping | bytes]
) -> DataFrame:
    lines = [
        (i, f"feed-{i % 2}.json", make_log_line(record))
        for i, record in enumerate(records)
    ]
    return create_literal_df(spark, lines, LOG_LINES_DDL)


def make_catalog_files(
    spark: SparkSession, records: Iterable[Mapping | bytes]
) -> DataFrame:
    contents = [
        record if isinstance(record, bytes) else json.dumps(record, indent=1).encode()
        for record in records
    ]
    files = [
        (f"{n:04}.json", datetime(2021, 2, 1, n // 2 % 24), content)
        for n, content in enumerate(contents)
    ]
    return create_literal_df(spark, files, CATALOG_FILES_DDL)


def generate_edge_case_events(seed: int, count: int) -> list[dict]:
    """Generate low-cardinality events with nulls, ties and duplicates, skewed toward one user, session and title."""
    choice = random.Random(seed).choice
    start = at("2020-12-31 23:50")
    timestamps = [
        start + day * DAY_MS + step * 5 * MINUTE_MS
        for day in (0, 4, 35)
        for step in range(24)
    ]
    domains = {
        "page": ["NextSong"] * 12 + ["Error", "nextsong", None],
        "ts": [*timestamps, timestamps[3] + 1, None, None],
        "user_id": [1, 1, 1, 1, 0, 2, 3, -4, 5, 2**40, None],
        "session_id": [1] * 8 + [*range(2, 18), None],
        "item_in_session": [0, 1, None],
        "level": ["free"] * 6
        + ["paid"] * 4
        + ["Paid", "a level of over twenty bytes", None],
        "first_name": ["First"] * 8 + ["", None],
        "last_name": ["Last"] * 8 + ["Łast", None],
        "gender": ["F"] * 8 + ["öö", "ööö", None],
        "method": ["PUT"] * 12 + ["POST", None],
        "song": ["Alpha"] * 5
        + ["alpha ", "Beta", "Gam  ma", "Ünï", "🎵", "～", "", "None", "Nowhere", None],
        "artist": ["Ann"] * 4 + ["ANN", "Bo", "🎵", "～", "", None],
        "length": [
            0.0,
            0.5,
            200.0,
            300.0,
            600.9,
            601.0,
            86400.0,
            1e9,
            math.nan,
            math.inf,
            None,
        ],
        "location": ["Oslo, A", "Lima, B", "", None],
        "user_agent": ["Player/1", None],
        "status": [200] * 6 + [400, 503, None],
    }
    records = [
        {name: choice(values) for name, values in domains.items()} for _ in range(count)
    ]
    return records + [choice(records) for _ in range(count // 5)]


def generate_edge_case_songs(seed: int, count: int) -> list[dict]:
    """Generate low-cardinality catalog records with duplicate IDs, titles and names."""
    choice = random.Random(seed).choice
    domains = {
        "song_id": [*[f"SO{i + seed}" for i in range(16)], None],
        "title": [
            "Alpha",
            "Alpha",
            "ALPHA",
            "Beta",
            "gam ma",
            "Ünï",
            "🎵",
            "～",
            "",
            "None",
            "Unplayed",
            None,
        ],
        "artist_id": [*[f"AR{i}" for i in range(12)], "Ann", None],
        "artist_name": ["Ann", "Ann", " ann", "Bo", "Cy", "Dee", "Ed", "", " ", None],
        "artist_location": ["Oslo", "Lima", "", None],
        "artist_latitude": [1.5, -2.0, None],
        "artist_longitude": [3.0, 4.0, None],
        "duration": [100.0, 300.0, 500.0, math.nan, math.inf, None],
        "year": [0, -5, 1999, 2000, 2009, None],
    }
    records = [
        {name: choice(values) for name, values in domains.items()} for _ in range(count)
    ]
    return records + records[:3]


def write_data_folder(
    spark: SparkSession, data_dir: Path, events, songs, log_lines, catalog_files
) -> str:
    """Write the four query input tables as Parquet files and return the directory path."""
    staging_dfs = make_events(spark, events), make_catalog(spark, songs)
    raw_dfs = make_log_lines(spark, log_lines), make_catalog_files(spark, catalog_files)
    for name, df in zip(TABLE_NAMES, staging_dfs + raw_dfs):
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, queries: Mapping[str, Callable]
) -> dict[str, Future]:
    """Run the queries and return a completed future of ``(columns, rows)`` for each.

    Planning dominates the runtime of small queries, so they run concurrently.
    """

    def run_query(query: Callable) -> tuple[list[str], list]:
        df = query(spark, data_dir)
        return df.columns, df.collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value:.7g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
