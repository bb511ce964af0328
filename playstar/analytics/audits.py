"""Data-quality reports. None of them blocks a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from playstar.functions.epoch import utc_date
from playstar.operators.constraints import count_nulls, count_oversized_values
from playstar.operators.frames import create_literal_df, union_all, union_labeled
from playstar.schemas import SONGPLAYS, SPECS, STAGING_EVENTS, STAR_TABLES, USERS
from playstar.star import StagingTables, plays, user_candidates


def count_missing_values(staged: StagingTables) -> DataFrame:
    """Count nulls in the required columns of each star schema table's candidate rows before a load."""
    return union_all(count_nulls(staged.candidates(spec), spec) for spec in STAR_TABLES)


def count_length_violations(events: DataFrame) -> DataFrame:
    """Count values that exceed their declared column length in the staged events and candidate user rows."""
    return count_oversized_values(events, STAGING_EVENTS).union(
        count_oversized_values(user_candidates(events), USERS)
    )


def _select_primary_keys(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    return tables[name].selectExpr(f"string({SPECS[name].primary_key}) AS key_value")


def find_duplicate_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the primary key values that occur more than once within each table."""
    keys = union_labeled(
        "table_name", {name: _select_primary_keys(tables, name) for name in tables}
    )
    return (
        keys.groupBy("table_name", "key_value")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def orphaned_plays(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct values with no dimension match for each foreign key of the fact table.

    The fact table is scanned once. Foreign keys are matched to dimension keys by aggregation rather than joins,
    which avoids skew from hot keys and fan-out from duplicate keys.
    """
    references = SONGPLAYS.references
    songplays = tables[SONGPLAYS.name]
    stack_args = ", ".join(f"'{column}', string({column})" for column in references)
    fact_keys = songplays.selectExpr(
        f"stack({len(references)}, {stack_args}) AS (column_name, key_value)",
        "1 AS uses",
    )
    dimension_keys = union_labeled(
        "column_name",
        {
            column: _select_primary_keys(tables, name)
            for column, name in references.items()
        },
    )
    orphan_counts = (
        fact_keys.unionByName(dimension_keys.withColumn("uses", lit(0)))
        .groupBy("column_name", "key_value")
        .agg(expr("sum(uses) AS uses"), expr("min(uses) = 0 AS known"))
        .groupBy("column_name")
        .agg(
            expr("sum(uses) AS checked_rows"),
            expr("sum(IF(known, 0, uses)) AS orphan_rows"),
            expr("count_if(NOT known) AS orphan_values"),
        )
    )
    foreign_keys = create_literal_df(
        songplays.sparkSession,
        references.items(),
        "column_name string, referenced_table string",
    )
    return foreign_keys.join(orphan_counts, "column_name", "left").fillna(0)


def reconcile_plays(staged: StagingTables, songplays: DataFrame) -> DataFrame:
    """Reconcile logged plays against fact table row counts per UTC day.

    A play is incomplete if it lacks a value required by the fact table. Complete plays are classified by the
    number of catalog songs matching their title: zero, one or multiple.
    """
    is_complete = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ("ts", "user_id", "level", "artist", "session_id")
    )
    songs_per_title = staged.catalog.groupBy(col("title").alias("song")).agg(
        count_distinct("song_id").alias("songs")
    )
    source_counts = (
        plays(staged.events)
        .groupBy(
            utc_date("ts").alias("play_date"),
            expr(is_complete).alias("complete"),
            "song",
        )
        .agg(count("*").alias("plays"))
        .join(songs_per_title, "song", "left")
        .selectExpr(
            "play_date",
            "plays AS play_count",
            "IF(complete, 0, plays) AS incomplete_plays",
            "IF(complete AND coalesce(songs, 0) = 0, plays, 0) AS unmatched_plays",
            "IF(complete AND songs = 1, plays, 0) AS single_match_plays",
            "IF(complete AND songs > 1, plays, 0) AS multi_match_plays",
        )
    )
    fact_rows = songplays.select(
        utc_date("start_time").alias("play_date"), lit(1).alias("fact_rows")
    )
    combined = source_counts.unionByName(fact_rows, allowMissingColumns=True)
    return combined.groupBy("play_date").agg(
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in combined.columns[1:]]
    )
