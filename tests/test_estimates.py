"""Test that approximate reports match the exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from playstar.analytics import estimates
from playstar.queries import listening, loading
from tests.support import assert_rows_equal, connect_duckdb, settings

SONGPLAYS_FROM_CLAUSE = "FROM staging_events WHERE page = 'NextSong'"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def exact(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda sql: connection.sql(sql).fetchall()


def assert_counts_and_listeners(actual_df, expected):
    estimates_by_key = {tuple(row[:-2]): row[-2:] for row in actual_df.collect()}
    assert estimates_by_key.keys() == {row[:-2] for row in expected}
    for *key, plays, listeners in expected:
        assert estimates_by_key[tuple(key)] == (
            plays,
            pytest.approx(listeners, rel=0.05, abs=2),
        )


def test_listeners_per_artist(spark, data_dir, exact):
    assert_counts_and_listeners(
        listening.approx_listeners_per_artist(spark, data_dir),
        exact(
            f"""SELECT artist, count(*), count(DISTINCT user_id) {SONGPLAYS_FROM_CLAUSE}
                AND artist IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""
        ),
    )


def test_listeners_by_period(spark, data_dir, exact):
    period_starts = {
        grain: f"date_trunc('{grain}', epoch_ms(ts))"
        for grain in ("day", "week", "month")
    }
    sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}::DATE, count(*), count(DISTINCT user_id) {SONGPLAYS_FROM_CLAUSE}
            AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
        for grain, start in (period_starts | {"all": "epoch_ms(min(ts))"}).items()
    )
    assert_counts_and_listeners(
        listening.approx_listeners_by_period(spark, data_dir), exact(sql)
    )


def test_listener_estimate_ignores_duplicates_and_row_order(spark):
    events_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "'NextSong' AS page", "'Ann' AS artist", "id AS user_id"
    )
    baseline_df = estimates.estimate_listeners_per_artist(events_df).select(
        "listener_estimate"
    )
    shuffled_df = estimates.estimate_listeners_per_artist(
        events_df.union(events_df).repartition(5)
    ).select("listener_estimate")
    assert_rows_equal(baseline_df, shuffled_df)
    assert baseline_df.first()[0] == pytest.approx(50_000, rel=0.03)


def test_length_quantiles(spark, data_dir, exact):
    lengths = dict(
        exact(
            f"""SELECT level, list(length ORDER BY length) {SONGPLAYS_FROM_CLAUSE}
                AND level IS NOT NULL AND length > 0 AND isfinite(length) GROUP BY ALL"""
        )
    )
    rows = listening.approx_play_length_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(lengths)
    for level, percentile, count, length in rows:
        assert count == len(lengths[level]) and length in lengths[level]
        assert (
            bisect_left(lengths[level], length)
            <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            bisect_right(lengths[level], length)
            >= (percentile / 100 - 0.002) * count - 1
        )


def test_heavy_hitter_titles_with_mostly_empty_partitions(spark, data_dir, exact):
    play_counts = dict(
        exact(
            f"SELECT song, count(*) {SONGPLAYS_FROM_CLAUSE} AND song IS NOT NULL GROUP BY ALL"
        )
    )
    total = sum(play_counts.values())
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        rows = listening.approx_heavy_titles(spark, data_dir).collect()
    assert {
        title for title, count in play_counts.items() if count >= 0.005 * total
    } <= {row.title for row in rows}
    for title, estimate, reported_total in rows:
        assert reported_total == total and play_counts[title] >= 0.004 * total
        assert abs(estimate - play_counts[title]) <= 0.001 * total


def test_similar_listeners(spark, data_dir, exact):
    expected_pairs = exact(
        f"""WITH heard AS (
                SELECT user_id, song, count(*) OVER (PARTITION BY user_id) AS titles {SONGPLAYS_FROM_CLAUSE}
                AND user_id != 0 AND song IS NOT NULL GROUP BY user_id, song QUALIFY titles >= 10)
            SELECT a.user_id, b.user_id, count(*), count(*) / (a.titles + b.titles - count(*)) AS similarity
            FROM heard a JOIN heard b ON a.song = b.song AND a.user_id < b.user_id
            GROUP BY a.user_id, b.user_id, a.titles, b.titles HAVING similarity >= 0.5"""
    )
    actual_pairs = {
        tuple(row)
        for row in listening.approx_similar_listeners(spark, data_dir).collect()
    }
    assert (
        actual_pairs <= set(expected_pairs)
        and len(actual_pairs) >= 0.9 * len(expected_pairs) > 0
    )


def test_column_statistics(spark, data_dir, exact):
    rows = loading.staging_column_statistics(spark, data_dir).collect()
    assert len(rows) == 30
    for (
        table,
        column,
        row_count,
        null_count,
        distinct_count,
        min_value,
        max_value,
        max_length,
    ) in rows:
        min_max_sql = (
            f"min({column}), max({column}), NULL"
            if max_length is None
            else f"NULL, NULL, max(strlen({column}))"
        )
        counts_sql = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        (expected,) = exact(f"SELECT {counts_sql}, {min_max_sql} FROM {table}")
        assert (
            row_count,
            null_count,
            pytest.approx(distinct_count, rel=0.09, abs=2),
            min_value,
            max_value,
            max_length,
        ) == expected
