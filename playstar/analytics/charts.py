"""Fact table aggregations by calendar period, location and release decade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by

from playstar.functions.epoch import calendar_parts, week_start_date, week_number
from playstar.operators.ranking import top_k_per_group
from playstar.operators.skew import lookup_join
from playstar.storage.scratch import materialize

_GRAINS = ("year", "month", "day", "hour")


def build_calendar_rollup(songplays: DataFrame) -> DataFrame:
    """Count plays, paid plays and distinct listeners by UTC hour, day, month, year and overall.

    Plays are pre-aggregated to one row per listener and hour before the rollup.
    """
    grain_cases = " ".join(
        f"WHEN {part} IS NOT NULL THEN '{part}'" for part in reversed(_GRAINS)
    )
    return (
        songplays.withColumns(calendar_parts("start_time", "bigint"))
        .groupBy(*_GRAINS, "user_id")
        .agg(count("*").alias("plays"), expr("count_if(level = 'paid') AS paid"))
        .rollup(*_GRAINS)
        .agg(
            F.sum("plays").alias("play_count"),
            F.sum("paid").alias("paid_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .selectExpr(f"CASE {grain_cases} ELSE 'all' END AS grain", "*")
        .withColumns({part: col(part).try_cast("smallint") for part in _GRAINS})
    )


def weekly_song_chart(songplays: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` songs per week with their previous week's rank, even if it was outside the top ``k``.

    To avoid ranking a full week, the previous rank is computed by counting the songs ranked at or above each song.
    """
    weekly_counts = materialize(
        songplays.groupBy(week_number("start_time").alias("week"), "song_id").agg(
            count("*").alias("play_count")
        )
    )
    chart = top_k_per_group(weekly_counts, ["week"], k, "play_count", ["song_id"])
    previous_counts = weekly_counts.selectExpr(
        "week + 1 AS week", "song_id", "play_count AS before"
    )
    chart = materialize(chart.join(previous_counts, ["week", "song_id"], "left"))

    comparison_counts = previous_counts.toDF("week", "rival_id", "rival_before")
    previous_ranks = (
        lookup_join(comparison_counts, chart.filter("before IS NOT NULL"), ["week"])
        .filter(
            "rival_before > before OR (rival_before = before AND rival_id <= song_id)"
        )
        .groupBy("week", "place")
        .agg(count("*").cast("int").alias("previous_place"))
    )
    chart = chart.join(previous_ranks, ["week", "place"], "left")
    return chart.select(
        week_start_date("week").alias("week_start"),
        "place",
        "song_id",
        "play_count",
        "previous_place",
    )


def top_artists_by_location(songplays: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most played artists per listener location, with their share of that location's plays."""
    counts = (
        songplays.filter("location != ''")
        .groupBy("location", col("artist_id").alias("artist_name"))
        .agg(count("*").alias("play_count"))
    )
    totals = counts.groupBy("location").agg(F.sum("play_count").alias("total"))
    return (
        top_k_per_group(counts, ["location"], k, "play_count", ["artist_name"])
        .join(totals, "location")
        .selectExpr(
            "location",
            "place",
            "artist_name",
            "play_count",
            "play_count / total AS share",
        )
    )


def catalog_reach_by_decade(songplays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the songs played at least once per release decade. Songs with an unknown year have a null decade."""
    songs = (
        catalog.filter("song_id IS NOT NULL")
        .groupBy("song_id")
        .agg(max_by("year", "id").alias("year"))
    )
    return (
        songs.join(
            songplays.groupBy("song_id").agg(count("*").alias("plays")),
            "song_id",
            "left",
        )
        .groupBy(expr("IF(year > 0, int(year - year % 10), NULL)").alias("decade"))
        .agg(
            expr("count(*) AS song_count"),
            expr("count(plays) AS played_songs"),
            expr("coalesce(sum(plays), 0) AS play_count"),
            expr("count(plays) / count(*) AS played_share"),
        )
    )
