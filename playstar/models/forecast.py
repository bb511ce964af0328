"""Hourly play count forecasts based on weekly seasonality.

The forecast is a level (plays per week) multiplied by each hour's share of the week. Spark aggregates the history
into a few hundred sums, and only those are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from playstar.functions.epoch import HOUR_MS, period_number, periods_since
from playstar.operators.frames import create_literal_df
from playstar.star import plays
from playstar.storage.scratch import materialize_with_metrics

_HOURS_PER_WEEK = 168


def _count_hourly_plays(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Count plays per ``hour``, expressed as an offset from the cutoff."""
    hour = periods_since("ts", cutoff_ms, HOUR_MS)
    return plays(events).groupBy(hour.alias("hour")).agg(F.count("*").alias("plays"))


def _estimate_weekly_seasonality(counts_by_parity: np.ndarray) -> np.ndarray:
    """Estimate each hour's share of weekly plays from counts of shape (week parity, day, hour of day).

    The baseline is a weekday effect times an hour effect, which is stable even on sparse data. Residuals, such as
    late weekend mornings, are shrunk toward zero according to how much even and odd weeks disagree.
    """

    def decompose(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shares = counts / max(counts.sum(), 1)
        baseline = np.outer(shares.sum(axis=1), shares.sum(axis=0))
        return baseline, shares - baseline

    baseline, residual = decompose(counts_by_parity.sum(axis=0))
    even_residual, odd_residual = (decompose(counts)[1] for counts in counts_by_parity)
    sum_squares = np.square(residual).sum()
    reliability = (
        np.clip((even_residual * odd_residual).sum() / sum_squares, 0, 1)
        if sum_squares
        else 0
    )
    return np.maximum(baseline + reliability * residual, 0).ravel()


def forecast_plays(
    events: DataFrame,
    cutoff_ms: int,
    hours: int = 2 * _HOURS_PER_WEEK,
    decay: float = 0.8,
) -> DataFrame:
    """Return ``forecast_plays`` for each ``hour_start`` from the cutoff onward, using only plays before the cutoff.

    The level is an exponentially weighted average of the weeks with plays, discounted by ``decay`` per week of age.
    """
    history, metrics = materialize_with_metrics(
        _count_hourly_plays(events.filter(col("ts") < cutoff_ms), cutoff_ms).select(
            period_number("hour", _HOURS_PER_WEEK).alias("week"),
            pmod("hour", lit(_HOURS_PER_WEEK)).alias("hour"),
            "plays",
        ),
        last_week=expr("coalesce(max(week), 0)"),
    )
    (level,) = (
        history.groupBy("week")
        .agg(F.sum("plays").alias("plays"))
        .withColumn("weight", F.pow(lit(decay), metrics["last_week"] - col("week")))
        .selectExpr("coalesce(sum(weight * plays) / sum(weight), 0)")
        .first()
    )
    counts_by_parity = np.zeros((2, _HOURS_PER_WEEK))
    for parity, hour, count in (
        history.groupBy(expr("pmod(week, 2)"), "hour").sum("plays").collect()
    ):
        counts_by_parity[parity, hour] = count
    weekly_profile = level * _estimate_weekly_seasonality(
        counts_by_parity.reshape(2, 7, 24)
    )
    forecast = [
        (cutoff_ms + hour * HOUR_MS, float(weekly_profile[hour % _HOURS_PER_WEEK]))
        for hour in range(hours)
    ]
    return create_literal_df(
        events.sparkSession, forecast, "hour_start bigint, forecast_plays double"
    )


def with_actual_plays(
    forecast: DataFrame, events: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Join actual hourly play counts to a forecast that starts at ``cutoff_ms``."""
    actual = _count_hourly_plays(
        events.filter(col("ts") >= cutoff_ms), cutoff_ms
    ).selectExpr(f"{cutoff_ms} + hour * {HOUR_MS} AS hour_start", "plays")
    return forecast.join(actual, "hour_start", "left").selectExpr(
        "hour_start", "coalesce(plays, 0) AS actual_plays", "forecast_plays"
    )
