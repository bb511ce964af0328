"""Session analytics: summaries, song transitions, skip rates, co-occurrence and concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from playstar.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    day_to_date,
    day_number,
    period_number,
)
from playstar.operators.changes import deduplicate_with_counts
from playstar.operators.graphs import pagerank
from playstar.operators.ordered import peak_running_total, with_neighbors
from playstar.operators.similarity import find_frequent_pairs
from playstar.operators.skew import with_group_aggregates
from playstar.schemas import IDENTITY_COLUMN
from playstar.star import IS_ERROR, IS_PLAY, filter_complete_plays
from playstar.storage.scratch import materialize

_MAX_SONG_SECONDS = 86_400


def session_summary(events: DataFrame) -> DataFrame:
    """Deduplicate events and return one summary row per session.

    First and last values use aggregates rather than window functions to avoid sorting a session in a single task.
    """
    sort_key = "struct(ts, item_in_session IS NULL, item_in_session, id)"
    return (
        deduplicate_with_counts(
            events.filter("session_id IS NOT NULL AND ts IS NOT NULL"), IDENTITY_COLUMN
        )
        .groupBy("session_id")
        .agg(
            expr(f"min_by(user_id, IF(user_id IS NULL, NULL, {sort_key})) AS user_id"),
            expr("min(ts) AS start_ts"),
            expr("max(ts) AS end_ts"),
            expr("count(*) AS event_count"),
            expr(f"count_if({IS_PLAY}) AS play_count"),
            expr(f"count_if({IS_ERROR}) AS error_count"),
            expr(f"min_by(page, {sort_key}) AS first_page"),
            expr(f"max_by(page, {sort_key}) AS last_page"),
        )
    )


def get_session_plays(events: DataFrame) -> DataFrame:
    """Return plays that have the session id, timestamp and song needed to order them within a session."""
    return filter_complete_plays(events, "session_id", "ts", "song")


def _with_next_value(listens: DataFrame, column: str) -> DataFrame:
    """Add ``column`` from the session's next listen as ``next``, dropping the last listen of each session."""
    hour_bucket = period_number("ts", HOUR_MS)
    listens_with_next = with_neighbors(
        listens,
        ["session_id"],
        ["ts", "song"],
        hour_bucket,
        col(column),
        following="next",
    )
    return listens_with_next.filter("next IS NOT NULL")


def count_transitions(events: DataFrame) -> DataFrame:
    """Count how often ``to_title`` directly follows ``from_title`` within a session, regardless of the time gap."""
    listens = get_session_plays(events).select("session_id", "ts", "song").distinct()
    return (
        _with_next_value(listens, "song")
        .groupBy(col("song").alias("from_title"), col("next").alias("to_title"))
        .agg(count("*").alias("transition_count"))
    )


def song_transitions(events: DataFrame) -> DataFrame:
    """Return the output of :func:`count_transitions` with each transition's ``probability`` given ``from_title``."""
    counts = with_group_aggregates(
        materialize(count_transitions(events)),
        ["from_title"],
        total=F.sum("transition_count"),
    )
    return counts.selectExpr(
        "from_title",
        "to_title",
        "transition_count",
        "transition_count / total AS probability",
    )


def song_pagerank(
    events: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each title's PageRank in the song transition graph, excluding self-loops. Scores sum to 1."""
    nodes = get_session_plays(events).selectExpr("song AS node")
    edges = (
        count_transitions(events)
        .filter("from_title != to_title")
        .toDF("source", "target", "weight")
    )
    return pagerank(nodes, materialize(edges), iterations, damping).toDF(
        "title", "score"
    )


def song_skip_rates(events: DataFrame) -> DataFrame:
    """Compute each title's skip rate. A play is a skip if the session's next song starts before its halfway point."""
    valid_length_expr = (
        f"IF(length > 0 AND length <= {_MAX_SONG_SECONDS}, length, NULL)"
    )
    listens = (
        get_session_plays(events)
        .groupBy("session_id", "ts", "song")
        .agg(expr(f"max({valid_length_expr}) AS length"))
    )
    return (
        _with_next_value(listens, "ts")
        .filter("length IS NOT NULL")
        .groupBy(col("song").alias("title"))
        .agg(
            count("*").alias("judged_count"),
            expr(
                f"count_if(try_subtract(next, ts) < {SECOND_MS // 2} * length) AS skip_count"
            ),
        )
        .withColumn("skip_rate", col("skip_count") / col("judged_count"))
    )


def find_cooccurring_songs(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return title pairs that co-occur in at least ``min_sessions`` sessions, with their lift."""
    basket_items = filter_complete_plays(events, "session_id", "song").selectExpr(
        "session_id AS basket", "song AS item"
    )
    return find_frequent_pairs(basket_items, min_sessions).toDF(
        "title_a", "title_b", "session_count", "lift"
    )


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return the peak number of concurrent plays per UTC day and the first millisecond at which it was reached.

    Song lengths are rounded down to whole seconds. Plays that cross midnight are split at the day boundary, so
    each day's running count starts from zero and is independent of the previous day.
    """
    return (
        filter_complete_plays(events, "session_id", "ts")
        .filter(f"length BETWEEN 1 AND {_MAX_SONG_SECONDS}")
        .select("session_id", "ts", "length")
        .distinct()
        .withColumns({"day": day_number("ts"), "start": expr(f"pmod(ts, {DAY_MS})")})
        .withColumn("stop", expr(f"start + floor(length) * {SECOND_MS}"))
        .selectExpr(
            f"""stack(3, day, start, 1,
                         day + 1, IF(stop > {DAY_MS}, 0L, NULL), 1,
                         day + stop div {DAY_MS}, nullif(stop, {DAY_MS}) % {DAY_MS}, -1) AS (day, offset, change)"""
        )
        .filter("offset IS NOT NULL")
        .transform(
            peak_running_total,
            ["day"],
            "offset",
            period_number("offset", 15 * MINUTE_MS),
            "change",
        )
        .select(
            day_to_date("day").alias("play_date"),
            col("peak").alias("peak_plays"),
            expr(
                f"try_cast(cast(day AS decimal(20)) * {DAY_MS} + peak_at AS bigint) AS peak_ts"
            ),
        )
    )
