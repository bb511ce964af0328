"""Post-load checks and the four standard listening reports.

The fact table is pre-aggregated by key before joining to a dimension, so joins process counts rather than
individual plays and popular songs do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number

from playstar.functions.epoch import calendar_parts
from playstar.operators.frames import create_literal_df, union_labeled
from playstar.operators.ranking import descending_order, top
from playstar.operators.skew import lookup_join, join_lookups
from playstar.star import NOT_GUEST
from playstar.storage.scratch import materialize

_DAYS_PER_WEEK = 7


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table in a single query, with 0 for empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = create_literal_df(
        spark, [(name, 0) for name in tables], "table_name string, row_count bigint"
    )
    labeled_rows = union_labeled(
        "table_name",
        {name: df.selectExpr("1L AS row_count") for name, df in tables.items()},
    )
    return (
        zero_counts.union(labeled_rows)
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )


def count_title_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the row count of joining events to the catalog on title, without running the row-level join."""
    event_counts = events.groupBy(col("song").alias("title")).agg(
        count("*").alias("logged")
    )
    catalog_counts = catalog.groupBy("title").agg(count("*").alias("cataloged"))
    return event_counts.join(catalog_counts, "title").selectExpr(
        "coalesce(sum(logged * cataloged), 0) AS row_count"
    )


def top_staged_artists(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` artists by event count across all pages, excluding the placeholder song and guest account."""
    valid_events = events.filter("song != 'None'").filter(NOT_GUEST)
    return top(
        valid_events.groupBy("artist").agg(count("artist").alias("event_count")),
        k,
        "event_count",
        ["artist"],
    )


def events_per_user(events: DataFrame) -> DataFrame:
    """Count events per user. Logged-out events are grouped under a null ``user_id``."""
    return events.groupBy("user_id").agg(count("*").alias("event_count"))


def _join_song_play_counts(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    return songs.join(
        songplays.groupBy("song_id").agg(count("*").alias("plays")), "song_id"
    )


def get_top_songs(songplays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most played titles. Songs that share a title are counted together."""
    title_counts = (
        _join_song_play_counts(songplays, songs)
        .groupBy("title")
        .agg(F.sum("plays").alias("play_count"))
    )
    return top(title_counts, k, "play_count", ["title"])


def get_top_artists(songplays: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most played artists, grouped by the artist name in the event log."""
    artist_counts = songplays.groupBy(col("artist_id").alias("artist_name")).agg(
        count("*").alias("play_count")
    )
    return top(artist_counts, k, "play_count", ["artist_name"])


def get_top_songs_with_artist(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most played (title, catalog artist) pairs. A play counts once per matching artist row.

    An artist id such as the one for various artists has many titles and names, so titles are pruned before the
    join to limit fan-out. At least ``k`` titles have a pair whose count reaches ``threshold``, so any title with
    an upper bound below it cannot be in the top ``k``.
    """
    variant_counts = artists.groupBy("artist_id", "name").agg(
        count("*").alias("variants")
    )
    max_variants = variant_counts.groupBy("artist_id").agg(
        F.max("variants").alias("most_variants")
    )
    songs_with_variants = _join_song_play_counts(songplays, songs).join(
        max_variants, "artist_id"
    )
    play_counts = materialize(
        songs_with_variants.selectExpr(
            "title", "artist_id", "plays", "plays * most_variants AS best"
        )
    )
    bounds = play_counts.groupBy("title").agg(
        F.max("best").alias("floor"), F.sum("best").alias("ceiling")
    )
    top_lower_bounds = top(bounds, k, "floor", []).collect()
    threshold = (
        top_lower_bounds[-1].floor
        if top_lower_bounds and len(top_lower_bounds) == k
        else 0
    )
    candidates = play_counts.join(
        bounds.filter(col("ceiling") >= threshold), "title", "left_semi"
    )
    pair_counts = (
        variant_counts.join(candidates, "artist_id")
        .groupBy(col("title").alias("song_title"), col("name").alias("artist_name"))
        .agg(expr("sum(plays * variants) AS listen_count"))
    )
    return top(pair_counts, k, "listen_count", ["song_title", "artist_name"])


def plays_by_weekday(songplays: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """Count plays per UTC weekday, where Sunday is 0.

    The weekday is derived from ``start_time``, so no join is needed. Pass ``time`` to join to the time
    dimension instead, in which case a play counts once per dimension row matching its timestamp.
    """
    if time is None:
        plays_with_weekday = songplays.select(
            calendar_parts("start_time")["week_day"].alias("week_day"),
            lit(1).alias("count"),
        )
    else:
        plays_with_weekday = (
            songplays.groupBy("start_time").count().join(time, "start_time")
        )
    weekday_counts = plays_with_weekday.groupBy("week_day").agg(
        F.sum("count").alias("count_songplays")
    )
    # The limit drops no rows; it lets Spark sort the result without a range shuffle.
    return weekday_counts.orderBy("week_day").limit(_DAYS_PER_WEEK)


def standard_reports(tables: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """Union the four reports into one table with a row per ``report`` and ``place``. Unused columns are null."""
    songplays = tables["songplays"]
    songs = tables["songs"]
    songs_with_artist = get_top_songs_with_artist(
        songplays, songs, tables["artists"], k
    )
    reports = {
        "songs": get_top_songs(songplays, songs, k),
        "artists": get_top_artists(songplays, k),
        "songs_with_artist": songs_with_artist.toDF(
            "title", "artist_name", "play_count"
        ),
        "weekdays": plays_by_weekday(songplays, tables["time"]).toDF(
            "week_day", "play_count"
        ),
    }
    rank_window = Window.partitionBy("report").orderBy(
        "week_day", *descending_order("play_count", ["title", "artist_name"])
    )
    return union_labeled("report", reports).select(
        "report",
        row_number().over(rank_window).alias("place"),
        "title",
        "artist_name",
        "week_day",
        "play_count",
    )


def songplays_wide(
    songplays: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Denormalize plays with user, song, artist and time attributes, once per combination of matching dimension rows.

    Songs are joined to artists first, so the fact table needs two lookups rather than four and is never copied.
    Detecting hot user and song keys takes one extra scan of the fact table, or of ``skewed_like`` if provided.
    """
    songs_with_artist = lookup_join(
        songs.select("song_id", "title", "artist_id"),
        artists.selectExpr("artist_id", "name AS artist_name"),
        ["artist_id"],
        "left",
        spread_by=["song_id", "title"],
    )
    fact_columns = ["start_time", "user_id", "level", "session_id", "song_id"]
    user_attributes = users.select("user_id", "level", "last_name", "gender")
    lookups = {
        ("user_id", "level"): user_attributes,
        ("song_id",): materialize(songs_with_artist.drop("artist_id")),
    }
    denormalized = join_lookups(
        songplays.select(*fact_columns),
        lookups,
        spread_by=fact_columns,
        skewed_like=skewed_like,
    )
    return denormalized.withColumns(calendar_parts("start_time")).select(
        *fact_columns, "last_name", "gender", "title", "artist_name", "hour", "week_day"
    )
