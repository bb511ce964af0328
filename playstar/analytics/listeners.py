"""Listener activity, subscription and retention reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lead,
    least,
    lit,
    max_by,
)

from playstar.functions.epoch import (
    HOUR_MS,
    day_to_date,
    day_number,
    week_start_date,
    period_number,
    utc_week_day,
    week_number,
)
from playstar.operators.frames import create_literal_df
from playstar.operators.ids import with_global_rank
from playstar.operators.ordered import runs
from playstar.operators.similarity import find_similar_sets
from playstar.operators.skew import lookup_join
from playstar.star import NOT_GUEST, listens, filter_complete_plays
from playstar.storage.scratch import materialize


def build_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level.

    ``valid_to`` is exclusive and null for the current version. If a user has multiple plays with the same
    timestamp, the last one ingested is used.
    """
    levels = (
        filter_complete_plays(events, "user_id", "ts", "level")
        .groupBy("user_id", "ts")
        .agg(max_by("level", "id").alias("level"))
    )
    return runs(
        levels, ["user_id"], "ts", period_number("ts", HOUR_MS), "level"
    ).selectExpr(
        "user_id",
        "int(run) AS version",
        "level",
        "run_start AS valid_from",
        "next_start AS valid_to",
        "row_count AS play_count",
    )


def weekly_level_changes(history: DataFrame) -> DataFrame:
    """Count level changes per UTC week from :func:`build_level_history` output, excluding the guest account."""
    user_history = history.filter(NOT_GUEST)
    previous_levels = user_history.selectExpr(
        "user_id", "version + 1 AS version", "level AS from_level"
    )
    return (
        user_history.join(previous_levels, ["user_id", "version"])
        .groupBy(
            week_number("valid_from").alias("week_start"),
            "from_level",
            col("level").alias("to_level"),
        )
        .agg(
            count("*").alias("change_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .withColumn("week_start", week_start_date("week_start"))
    )


def build_listening_profiles(events: DataFrame) -> DataFrame:
    """Summarize each user's listens, distinct titles, active days, first and last listen, top title and weekend share."""
    user_listens = listens(events)
    active_days = (
        filter_complete_plays(events, "user_id", "ts", "song")
        .groupBy("user_id")
        .agg(count_distinct(day_number("ts")).alias("active_days"))
    )
    return (
        user_listens.groupBy("user_id", "song")
        .agg(
            count("*").alias("listens"),
            count_if(utc_week_day("ts").isin(0, 6)).alias("weekend_listens"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("listens").alias("listen_count"),
            count("*").alias("title_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            expr("min(struct(-listens, song)).song AS top_title"),
            expr("sum(weekend_listens) / sum(listens) AS weekend_share"),
        )
        .join(active_days, "user_id")
        .select(
            "user_id",
            "listen_count",
            "title_count",
            "active_days",
            "first_ts",
            "last_ts",
            "top_title",
            "weekend_share",
        )
    )


def rolling_active_listeners(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact distinct listener counts over each trailing window, for every day with activity.

    On any given day, a user is counted once, based on their most recent active day. Each active day is carried
    forward until the user's next one, which turns distinct counts into sums over a table whose size depends only
    on the date range. Each window partition holds one row per active day, regardless of the user's play count.
    """
    max_window_days = max(window_days)
    next_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    return (
        filter_complete_plays(events, "user_id", "ts")
        .select("user_id", day_number("ts").alias("day"))
        .distinct()
        .withColumn("stands_for", least(next_day - col("day"), lit(max_window_days)))
        .groupBy("day", "stands_for")
        .agg(count("*").alias("users"))
        .selectExpr("day", "users", "explode(sequence(0, stands_for - 1)) AS age")
        .groupBy(expr("day + age").alias("play_date"))
        .agg(
            F.min("age").alias("youngest"),
            *[
                expr(f"sum(IF(age < {days}, users, 0)) AS users_{days}d")
                for days in window_days
            ],
        )
        .filter("youngest = 0")
        .drop("youngest")
        .withColumn("play_date", day_to_date("play_date"))
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first play.

    Weeks begin on Monday, in UTC. Both windows hold at most one row per week in each partition.
    """
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        filter_complete_plays(events, "user_id", "ts")
        .select("user_id", week_number("ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", expr("week - cohort_week").alias("week_offset"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumns(
            {
                "cohort_week": week_start_date("cohort_week"),
                "week_offset": col("week_offset").try_cast("int"),
            }
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def compute_funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Compute a conversion funnel from ``steps``, which are SQL predicates on events, excluding the guest account.

    A user reaches a step at their first matching event strictly after reaching the previous step. Each step has a
    row with its ``user_count``, the ``conversion`` from the previous step, and the exact median time to convert.
    """
    spark = events.sparkSession
    valid_events = events.filter(f"{NOT_GUEST} AND ts IS NOT NULL")
    report_rows = []
    step_users = None
    previous_count = 0
    for step, condition in enumerate(steps, start=1):
        step_events = valid_events.filter(condition).select("user_id", "ts")
        if step_users is None:
            step_events = step_events.withColumn("since", col("ts"))
        else:
            step_events = lookup_join(
                step_events, step_users.select("user_id", "since"), ["user_id"]
            ).filter("ts > since")
        step_users = materialize(
            step_events.groupBy("user_id").agg(
                F.min("ts").alias("since"),
                expr("cast(min(ts) AS decimal(20)) - min(since) AS wait"),
            )
        )
        user_count = step_users.count()
        median_wait_ms = None
        if user_count and previous_count:
            median_user = with_global_rank(
                step_users, "rank", "wait", "user_id"
            ).filter(col("rank") == (user_count + 1) // 2)
            (median_wait_ms,) = median_user.select(
                col("wait").try_cast("bigint")
            ).first()
        report_rows.append(
            (
                step,
                user_count,
                user_count / previous_count if previous_count else None,
                median_wait_ms,
            )
        )
        previous_count = user_count
    return create_literal_df(
        spark,
        report_rows,
        "step int, user_count bigint, conversion double, median_wait_ms bigint",
    )


def find_similar_listeners(
    events: DataFrame,
    threshold: float = 0.5,
    min_titles: int = 10,
    false_negative_rate: float = 0.02,
) -> DataFrame:
    """Find pairs of users whose sets of played titles have a Jaccard similarity of at least ``threshold``."""
    user_titles = (
        filter_complete_plays(events, "song")
        .filter(NOT_GUEST)
        .selectExpr("user_id AS owner", "song AS item")
    )
    return find_similar_sets(
        user_titles, threshold, min_titles, false_negative_rate
    ).toDF("user_a", "user_b", "shared_titles", "similarity")
