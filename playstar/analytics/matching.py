"""Record linkage between plays and the catalog, for cases where the fact table's exact title join is insufficient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lower, struct

from playstar.functions.text import normalize_case_and_spaces
from playstar.operators.ordered import with_neighbors
from playstar.operators.similarity import edit_distance_join
from playstar.operators.skew import lookup_join
from playstar.star import plays, filter_complete_plays
from playstar.storage.scratch import materialize

_MATCH_COLUMNS = ["song", "artist", "seconds"]
_NAME_KEY_COLUMNS = ["title_key", "artist_key"]
_MAX_SLICE_SECONDS = 86_400


def _get_catalog_titles(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr("title AS song").distinct()


def _build_name_keys(title_column: str, artist_column: str) -> list[Column]:
    return [
        normalize_case_and_spaces(column).alias(key)
        for column, key in zip((title_column, artist_column), _NAME_KEY_COLUMNS)
    ]


def unmatched_titles(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize played songs that are excluded from the fact table because their title is not in the catalog."""
    play_events = filter_complete_plays(events, "song").select(
        "song", "artist", "user_id", "ts"
    )
    return (
        lookup_join(play_events, _get_catalog_titles(catalog), ["song"], "left_anti")
        .groupBy("song", "artist")
        .agg(
            count("*").alias("play_count"),
            count_distinct("user_id").alias("user_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def find_fuzzy_title_matches(
    events: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find each unmatched song's closest title by the same artist within ``max_distance`` edits, ignoring case."""
    play_counts = (
        filter_complete_plays(events, "song", "artist")
        .groupBy("song", "artist")
        .agg(count("*").alias("play_count"))
    )
    unmatched = lookup_join(
        play_counts, _get_catalog_titles(catalog), ["song"], "left_anti"
    )
    titles = catalog.selectExpr("artist_name AS artist", "title").dropna().distinct()
    queries = unmatched.withColumn("query", lower("song"))
    candidates = titles.withColumn("text", lower("title"))
    return (
        edit_distance_join(queries, candidates, ["artist"], max_distance)
        .groupBy("song", "artist", "play_count")
        .agg(F.min(struct("distance", "title")).alias("nearest"))
        .select("song", "artist", "nearest.title", "nearest.distance", "play_count")
    )


def resolve_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each play to at most one catalog song to obtain its catalog ``artist_id``.

    Candidates match on title and artist, ignoring case and spacing. The candidate whose duration is closest to
    the play's length is selected, with ties resolved to the earliest record. Each distinct combination of title,
    artist and length is resolved once, regardless of its play count.
    """
    # Represent unknown lengths as NaN because, unlike null, NaN equals itself in a join.
    play_events = plays(events).selectExpr(
        "id AS event_id", "song", "artist", "coalesce(length, double('nan')) AS seconds"
    )
    match_keys = (
        play_events.filter("song IS NOT NULL AND artist IS NOT NULL")
        .select(*_MATCH_COLUMNS)
        .distinct()
    )
    best_matches = materialize(_find_best_candidates(match_keys, catalog))
    return lookup_join(play_events, best_matches, _MATCH_COLUMNS, "left").selectExpr(
        "event_id",
        "song_id",
        "artist_id",
        "coalesce(candidate_songs, 0) AS candidate_songs",
    )


def _find_best_candidates(match_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the best catalog record and the candidate song count for each match key that has candidates.

    Play lengths and catalog durations are sorted together per title and artist, and each length is compared only
    with the nearest duration on either side. For n recordings and m lengths, this processes n + m rows, not n * m.
    """
    catalog_records = materialize(
        catalog.dropna(subset=["song_id", "artist_id", "title", "artist_name"]).select(
            *_build_name_keys("title", "artist_name"),
            expr("nanvl(duration, NULL) AS seconds"),
            struct("id", "song_id", "artist_id").alias("record"),
        )
    )
    candidate_summary = catalog_records.groupBy(*_NAME_KEY_COLUMNS).agg(
        expr("count(DISTINCT record.song_id) AS candidate_songs"),
        expr("min(record) AS earliest"),
        # An infinite length is equally far from every other duration.
        expr(
            "min(IF(seconds < double('inf'), record, NULL)) AS earliest_below_infinity"
        ),
        expr(
            "min(IF(seconds > double('-inf'), record, NULL)) AS earliest_above_minus_infinity"
        ),
    )
    catalog_durations = (
        catalog_records.filter("seconds IS NOT NULL")
        .groupBy(*_NAME_KEY_COLUMNS, "seconds")
        .agg(F.min("record").alias("record"))
    )
    play_lengths = match_keys.select(
        *_build_name_keys("song", "artist"), *_MATCH_COLUMNS
    )
    neighbors = with_neighbors(
        catalog_durations.unionByName(play_lengths, allowMissingColumns=True),
        _NAME_KEY_COLUMNS,
        ["seconds"],
        expr(f"int(least(greatest(seconds, 0), {_MAX_SLICE_SECONDS}))"),
        expr("IF(record IS NULL, NULL, struct(seconds, record))"),
        following="above",
        preceding="below",
    )
    nearest_record_expr = """least(
        IF(below IS NULL, NULL, struct(seconds - below.seconds AS gap, below.record AS record)),
        IF(above IS NULL, NULL, struct(above.seconds - seconds AS gap, above.record AS record))).record"""
    best_match_expr = f"""CASE WHEN seconds = double('inf') THEN earliest_below_infinity
                    WHEN seconds = double('-inf') THEN earliest_above_minus_infinity
                    WHEN NOT isnan(seconds) THEN {nearest_record_expr} END"""
    return (
        lookup_join(
            neighbors.filter("record IS NULL"), candidate_summary, _NAME_KEY_COLUMNS
        )
        .withColumn("best", expr(f"coalesce({best_match_expr}, earliest)"))
        .select(*_MATCH_COLUMNS, "best.song_id", "best.artist_id", "candidate_songs")
    )
