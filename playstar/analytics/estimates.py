"""Approximate reports that scan the event log once and shuffle sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    percentile_approx,
)

from playstar.functions.epoch import utc_date
from playstar.operators.sketches import estimate_distinct_count, find_heavy_hitters
from playstar.star import plays, filter_complete_plays

# Gives a 0.8% standard error in at most 16 KB. Low-cardinality sketches are much smaller and nearly exact.
_HLL_PRECISION = 14


def _build_sketch_aggs() -> list[Column]:
    return [
        count("*").alias("play_count"),
        hll_sketch_agg("user_id", _HLL_PRECISION).alias("listeners"),
    ]


def _merge_sketch_aggs() -> list[Column]:
    return [
        F.sum("play_count").alias("play_count"),
        hll_union_agg("listeners").alias("listeners"),
    ]


def estimate_listeners_per_artist(events: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct listener count for each artist."""
    artist_sketches = (
        filter_complete_plays(events, "artist", "user_id")
        .groupBy("artist")
        .agg(*_build_sketch_aggs())
    )
    return artist_sketches.select(
        "artist",
        "play_count",
        estimate_distinct_count("listeners").alias("listener_estimate"),
    )


def daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Return the play count and a HyperLogLog sketch of listeners for each UTC day."""
    valid_plays = filter_complete_plays(events, "user_id", "ts")
    return valid_plays.groupBy(utc_date("ts").alias("play_date")).agg(
        *_build_sketch_aggs()
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches and sum play counts into one row per day."""
    return sketches.groupBy("play_date").agg(*_merge_sketch_aggs())


def estimate_listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into play counts and listener estimates by day, week, month and overall."""
    periods_expr = """stack(4, 'day', play_date, 'week', trunc(play_date, 'week'),
                          'month', trunc(play_date, 'month'), 'all', NULL) AS (grain, period_start)"""
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(F.min("play_date").alias("first_date"), *_merge_sketch_aggs())
        .select(
            "grain",
            coalesce("period_start", "first_date").alias("period_start"),
            "play_count",
            estimate_distinct_count("listeners").alias("listener_estimate"),
        )
    )


def estimate_play_length_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of played song lengths per subscription level, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    length_quantiles = percentile_approx("length", probabilities, round(1 / rank_error))
    return (
        filter_complete_plays(events, "level")
        .filter("length > 0 AND length < double('inf')")
        .groupBy("level")
        .agg(count("*").alias("play_count"), length_quantiles.alias("length_seconds"))
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(
            "level", "play_count", "inline(arrays_zip(percentile, length_seconds))"
        )
        .select("level", "percentile", "play_count", "length_seconds")
    )


def find_frequent_titles(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find titles with at least ``min_share`` of all plays. These heavy hitters are the hot keys of the title join."""
    return find_heavy_hitters(plays(events), col("song"), min_share, tolerance).toDF(
        "title", "play_estimate", "total_plays"
    )
