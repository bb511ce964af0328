"""Event-time views of the event log that support arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, try_add
from pyspark.sql.streaming import StreamingQuery

from playstar.functions.epoch import HOUR_MS, MINUTE_MS, period_number
from playstar.operators.periods import collect_distinct_days, read_days, read_since
from playstar.operators.ranking import top_k_per_group
from playstar.operators.skew import lookup_join, prefilter_by_keys
from playstar.plans.layout import compact_periodically
from playstar.star import IS_ERROR, IS_PLAY, filter_complete_plays
from playstar.storage.layout import Layout
from playstar.storage.scratch import materialize
from playstar.storage.table import Batch
from playstar.storage.warehouse import Warehouse
from playstar.streaming.runner import start_merge_stream

ARTIST_WINDOWS = "artist_windows"
LISTENING_SESSIONS = "listening_sessions"
ERRORS_AFTER_PLAY = "errors_after_play"
PLAYS_AND_ERRORS = "plays_and_errors"

_WINDOW_TYPES = {"window_start": "bigint", "artist": "string", "play_count": "bigint"}
_SESSION_TYPES = {
    "user_id": "bigint",
    "start_ts": "bigint",
    "end_ts": "bigint",
    "play_count": "bigint",
}
_LINK_TYPES = {
    "error_id": "bigint",
    "play_id": "bigint",
    "session_id": "bigint",
    "status": "smallint",
    "song": "string",
    "delay_ms": "bigint",
}


def count_plays_by_window(
    plays_df: DataFrame, slide_ms: int, slides_per_window: int
) -> DataFrame:
    """Return partial play counts for sliding windows, which the caller must sum by window and artist.

    Plays are pre-aggregated per slide, so only the counts are exploded into overlapping windows. Windows whose
    start would underflow a bigint are dropped.
    """
    return (
        plays_df.groupBy(period_number("ts", slide_ms).alias("slide"), "artist")
        .agg(count("*").alias("play_count"))
        .selectExpr(
            "*", f"explode(sequence(0, {slides_per_window - 1})) AS slides_back"
        )
        .selectExpr(
            f"try_multiply(slide - slides_back, {slide_ms}) AS window_start",
            "artist",
            "play_count",
        )
        .filter("window_start IS NOT NULL")
    )


def start_artist_windows(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    *,
    slide_ms: int = 6 * HOUR_MS,
    slides_per_window: int = 4,
) -> StreamingQuery:
    """Maintain sliding-window play counts per artist in ``artist_windows``, rewriting only affected day partitions."""
    table = warehouse.table(ARTIST_WINDOWS)
    layout = Layout("window_start", by_day=True)
    table.create(_WINDOW_TYPES, layout)

    def merge_batch(plays_df: DataFrame, batch: Batch) -> None:
        counts_df = count_plays_by_window(plays_df, slide_ms, slides_per_window)
        partitions = layout.parts_of_days(
            collect_distinct_days(counts_df, "window_start")
        )
        totals_df = (
            table.read(partitions)
            .unionByName(counts_df)
            .groupBy("window_start", "artist")
            .agg(F.sum("play_count").alias("play_count"))
        )
        table.replace_parts(totals_df, None, partitions, batch)

    plays_stream = filter_complete_plays(events, "ts", "artist").select("ts", "artist")
    return start_merge_stream(
        warehouse, ARTIST_WINDOWS, plays_stream, merge_batch, interval
    )


def trending_artists(warehouse: Warehouse, top_k: int = 10) -> DataFrame:
    """Return the most played artists in each stored window, including windows that are still open."""
    ranked_df = top_k_per_group(
        warehouse.read(ARTIST_WINDOWS),
        ["window_start"],
        top_k,
        "play_count",
        ["artist"],
    )
    return ranked_df.select("window_start", "place", "artist", "play_count")


def extend_sessions(
    sessions_df: DataFrame, plays_df: DataFrame, gap_ms: int
) -> DataFrame:
    """Sessionize new plays with each user's existing sessions, merging any that are at most ``gap_ms`` apart.

    Plays in the same ``gap_ms`` time bucket always share a session, so they are pre-aggregated into one interval.
    This bounds the rows sorted per user by the time range covered, regardless of the user's play count.
    """
    agg_exprs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("play_count").alias("play_count"),
    ]
    intervals_df = (
        plays_df.selectExpr(
            "user_id", "ts AS start_ts", "ts AS end_ts", "1L AS play_count"
        )
        .groupBy("user_id", period_number("start_ts", gap_ms).alias("period"))
        .agg(*agg_exprs)
        .drop("period")
    )
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    prev_max_end_ts = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.unionByName(intervals_df)
        .withColumn("begins", col("start_ts") > try_add(prev_max_end_ts, lit(gap_ms)))
        .withColumn("session", count_if("begins").over(user_window))
        .groupBy("user_id", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def start_listening_sessions(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    *,
    gap_ms: int = 30 * MINUTE_MS,
) -> StreamingQuery:
    """Maintain each user's ``listening_sessions``, which end after ``gap_ms`` without a play.

    Sessions are partitioned by end date. Each micro-batch is merged with its users' sessions that are recent
    enough to be affected, and only partitions with changed sessions are rewritten.
    """
    table = warehouse.table(LISTENING_SESSIONS)
    layout = Layout("end_ts", by_day=True)
    table.create(_SESSION_TYPES, layout)

    def merge_batch(plays_df: DataFrame, batch: Batch) -> None:
        users_df = materialize(
            plays_df.groupBy("user_id").agg(F.min("ts").alias("first_ts"))
        )
        (first_ts,) = users_df.agg(F.min("first_ts")).first()
        if first_ts is None:
            return table.commit([], batch=batch)
        existing_df = lookup_join(
            read_since(table, "end_ts", first_ts - gap_ms),
            users_df,
            ["user_id"],
            "left_semi",
        )
        changes_df = materialize(
            extend_sessions(existing_df, plays_df, gap_ms)
            .withColumn("change", lit(1))
            .unionByName(existing_df.withColumn("change", lit(-1)))
            .groupBy(*_SESSION_TYPES)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        partitions = layout.parts_of_days(collect_distinct_days(changes_df, "end_ts"))
        unchanged_df = table.read(partitions).join(
            changes_df.filter("change < 0"), ["user_id", "start_ts"], "left_anti"
        )
        table.replace_parts(
            unchanged_df.unionByName(changes_df.filter("change > 0").drop("change")),
            None,
            partitions,
            batch,
        )

    plays_stream = filter_complete_plays(events, "user_id", "ts").select(
        "user_id", "ts"
    )
    return start_merge_stream(
        warehouse, LISTENING_SESSIONS, plays_stream, merge_batch, interval
    )


def join_errors_to_plays(
    error_events: DataFrame, play_events: DataFrame, within_ms: int
) -> DataFrame:
    """Join each error to plays in the same session that started at most ``within_ms`` before it.

    The join keys are session and time bucket, so each error is compared with plays from only two buckets,
    regardless of session length.
    """
    time_bucket = period_number("ts", within_ms)
    errors_df = error_events.filter(IS_ERROR).select(
        col("id").alias("error_id"),
        "session_id",
        "status",
        col("ts").alias("error_ts"),
        explode(array(time_bucket - 1, time_bucket)).alias("period"),
    )
    plays_df = play_events.filter(IS_PLAY).select(
        col("id").alias("play_id"),
        "session_id",
        "song",
        "ts",
        time_bucket.alias("period"),
    )
    return (
        lookup_join(plays_df, errors_df, ["session_id", "period"])
        .withColumn("delay_ms", col("error_ts") - col("ts"))
        .filter(f"error_id != play_id AND delay_ms BETWEEN 0 AND {within_ms}")
        .select(*_LINK_TYPES)
    )


def start_error_links(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    *,
    within_ms: int = 5 * MINUTE_MS,
) -> StreamingQuery:
    """Match errors to recent preceding plays and append each pair to ``errors_after_play`` exactly once.

    A pair is emitted in the micro-batch where its second event arrives; ``plays_and_errors`` stores earlier arrivals.
    """
    filtered_stream = events.filter(
        f"session_id IS NOT NULL AND ts IS NOT NULL AND ({IS_PLAY} OR {IS_ERROR})"
    ).select("id", "session_id", "ts", "page", "status", "song")
    links_table = warehouse.table(ERRORS_AFTER_PLAY)
    history_table = warehouse.table(PLAYS_AND_ERRORS)
    links_table.create(_LINK_TYPES, Layout("session_id"))
    history_table.create(dict(filtered_stream.dtypes), Layout("ts", by_day=True))

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        days = collect_distinct_days(batch_df, "ts")
        if not links_table.has_committed(batch):
            history_df = prefilter_by_keys(
                read_days(history_table, "ts", days, margin_ms=within_ms),
                batch_df.select("session_id"),
            )
            links_df = join_errors_to_plays(
                batch_df, history_df.unionByName(batch_df), within_ms
            ).union(join_errors_to_plays(history_df, batch_df, within_ms))
            links_table.append(links_df, batch)
        history_table.append(batch_df, batch)

    def compact_tables() -> None:
        compact_periodically(links_table)
        compact_periodically(history_table)

    return start_merge_stream(
        warehouse,
        PLAYS_AND_ERRORS,
        filtered_stream,
        merge_batch,
        interval,
        compact_tables,
    )
