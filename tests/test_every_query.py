"""Test that every query handles extreme and empty inputs and has a scalable physical plan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from playstar.queries import all_queries, reporting
from tests.support import (
    NO_BROADCASTS,
    generate_edge_case_events,
    generate_edge_case_songs,
    get_executed_plan,
    make_play,
    run_queries_concurrently,
    settings,
    song,
    write_data_folder,
)
from tests.test_sql_definitions import SQL_DEFINITIONS

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Window .*\n.*Sort .*\n.*SinglePartition"
)


def get_error_messages(futures):
    return {
        name: str(future.exception())[:300]
        for name, future in futures.items()
        if future.exception()
    }


@pytest.mark.parametrize(
    "changed", [{}, NO_BROADCASTS], ids=["small tables", "no broadcasts"]
)
def test_queries_handle_extreme_values_and_have_scalable_plans(
    spark, tmp_path, monkeypatch, changed
):
    boundary_values = [-(2**63), -1, 2**63 - 1]
    extreme_events = [
        make_play(ts=ts, user_id=key, session_id=key, length=300.0, status=500)
        for ts in boundary_values
        for key in boundary_values
    ]
    songs = generate_edge_case_songs(4, 30) + [
        song(song_id=f"SO{year}", year=year, duration=-1e308)
        for year in (-32768, 32767)
    ]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        generate_edge_case_events(4, 300) + extreme_events,
        songs,
        extreme_events,
        [song()],
    )

    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return df

    def capture_plan_and_write(writer, *args, **kwargs):
        capture_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    queries = {
        name: lambda *args, query=query: capture_plan(query(*args))
        for name, query in all_queries().items()
    }
    with settings(spark, changed):
        assert (
            get_error_messages(run_queries_concurrently(spark, data_dir, queries)) == {}
        )
    assert [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)] == []
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_executed_plan(spark.range(9).selectExpr("rank() OVER (ORDER BY id)"))
    )


def test_queries_without_sql_definitions_accept_empty_tables(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, [], [], [], [])
    queries = {
        name: query
        for name, query in all_queries().items()
        if name not in SQL_DEFINITIONS
    }
    assert get_error_messages(run_queries_concurrently(spark, data_dir, queries)) == {}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root):
    plan = get_executed_plan(
        reporting.plays_by_weekday(spark, str(data_root / "sf0.001"))
    )
    assert "EqualTo(page,NextSong)" in plan and "first_name" not in plan
