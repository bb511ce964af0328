"""Predict which recently active listeners will lapse (churn).

A logistic regression is trained on historical snapshots of the event log, each old enough for its label to be
known by the cutoff, and then scores the snapshot taken at the cutoff.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, explode, expr, lit

from playstar.functions.epoch import DAY_MS, periods_since
from playstar.star import NOT_GUEST, plays
from playstar.storage.scratch import materialize_with_metrics

_DAYS_BETWEEN_SNAPSHOTS = 7


def _get_plays_between(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    return plays(events).filter(f"{NOT_GUEST} AND ts >= {start_ms} AND ts < {end_ms}")


def _build_feature_snapshots(
    events: DataFrame,
    cutoff_ms: int,
    active_days: int,
    horizon_days: int,
    num_snapshots: int | None,
) -> DataFrame:
    """Return one row per active user and snapshot, where ``days_back`` is the snapshot's offset from the cutoff.

    The features are days since the last play, recent play count, and active days over several lookback windows.
    """
    lookback_days = active_days + horizon_days
    step_days = _DAYS_BETWEEN_SNAPSHOTS
    history = plays(events).filter(f"{NOT_GUEST} AND ts < {cutoff_ms}")
    if num_snapshots is None:
        first_ms = history.agg(coalesce(F.min("ts"), lit(cutoff_ms))).first()[0]
        num_snapshots = (
            max(-((first_ms - cutoff_ms) // DAY_MS) - horizon_days - lookback_days, 0)
            // step_days
            + 1
        )
    else:
        history = history.filter(
            col("ts")
            >= cutoff_ms
            - (horizon_days + (num_snapshots - 1) * step_days + lookback_days) * DAY_MS
        )
    # Each day of plays affects only a few nearby snapshots, regardless of the total number of snapshots.
    snapshot_indices = f"sequence((-day - {horizon_days + lookback_days}) div {step_days}, -day div {step_days})"
    days_back = f"transform(filter({snapshot_indices}, n -> n BETWEEN 0 AND {num_snapshots - 1}), n -> {horizon_days} + n * {step_days})"
    features = [
        "min(IF(age > 0, age - 1, NULL))",
        f"sum(IF(age BETWEEN 1 AND {active_days}, plays, 0))",
        *[
            f"count_if(age BETWEEN 1 AND {window_days})"
            for window_days in (7, horizon_days, active_days, lookback_days)
        ],
    ]
    return (
        history.groupBy("user_id", periods_since("ts", cutoff_ms, DAY_MS).alias("day"))
        .agg(count("*").alias("plays"))
        .withColumn("days_back", explode(expr(f"array_prepend({days_back}, 0L)")))
        .withColumn("age", expr("-day - days_back"))
        .filter(f"age > {-horizon_days} AND age <= {lookback_days}")
        .groupBy("user_id", "days_back")
        .agg(
            expr(f"any(age BETWEEN 1 AND {active_days}) AS was_active"),
            expr("double(min(age) > 0) AS label"),
            expr(
                f"array({', '.join(f'log1p({feature})' for feature in features)}) AS features"
            ),
        )
        .filter("was_active")
    )


def lapse_scores(
    events: DataFrame,
    cutoff_ms: int,
    active_days: int = 28,
    horizon_days: int = 14,
    training_snapshots: int | None = None,
) -> DataFrame:
    """Predict the probability of no plays in the horizon for each user active in the ``active_days`` before the cutoff.

    The model is trained on all weekly snapshots with a full feature history, or on only the latest
    ``training_snapshots`` snapshots if given.
    """
    snapshots, metrics = materialize_with_metrics(
        _build_feature_snapshots(
            events, cutoff_ms, active_days, horizon_days, training_snapshots
        ),
        examples=expr("count_if(days_back > 0)"),
        lapses=expr("count_if(days_back > 0 AND label = 1)"),
    )
    scoring_df = snapshots.filter("days_back = 0")
    if metrics["lapses"] in (0, metrics["examples"]):
        base_rate = (metrics["lapses"] + 1) / (metrics["examples"] + 2)
        return scoring_df.select("user_id", lit(base_rate).alias("lapse_score"))
    training_df = snapshots.filter("days_back > 0").withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return scoring_df.select(
        "user_id", (1 / (1 + exp(-sum(terms, model.intercept)))).alias("lapse_score")
    )


def with_lapse_labels(
    scores: DataFrame, events: DataFrame, cutoff_ms: int, horizon_days: int = 14
) -> DataFrame:
    """Add the ground-truth ``lapsed`` label to each score. Only valid once the horizon has passed."""
    retained_users = (
        _get_plays_between(events, cutoff_ms, cutoff_ms + horizon_days * DAY_MS)
        .groupBy("user_id")
        .count()
    )
    return scores.join(retained_users, "user_id", "left").selectExpr(
        "user_id", "count IS NULL AS lapsed", "lapse_score"
    )
