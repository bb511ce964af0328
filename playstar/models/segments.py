"""Segment listeners by the time of day they listen."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from playstar.functions.epoch import utc_hour
from playstar.star import NOT_GUEST, listens
from playstar.storage.scratch import materialize_with_metrics

_HOURS_PER_DAY_PART = 4
_DAY_PARTS = range(24 // _HOURS_PER_DAY_PART)


def build_day_part_profiles(events: DataFrame, min_listens: int) -> DataFrame:
    """Return each user's ``listen_count`` and ``profile``, their share of listens in each four-hour UTC day part."""
    shares = ", ".join(
        f"count_if(hour div {_HOURS_PER_DAY_PART} = {day_part}) / count(*)"
        for day_part in _DAY_PARTS
    )
    return (
        listens(events.filter(NOT_GUEST))
        .withColumn("hour", utc_hour("ts"))
        .groupBy("user_id")
        .agg(count("*").alias("listen_count"), expr(f"array({shares}) AS profile"))
        .filter(col("listen_count") >= min_listens)
    )


def segment_listeners(
    events: DataFrame, num_segments: int = 4, min_listens: int = 10, num_inits: int = 3
) -> DataFrame:
    """Return :func:`build_day_part_profiles` with each user's k-means ``segment``. Users are weighted equally.

    A single initialization can converge to a local optimum that merges two real segments, so the lowest-cost model
    of ``num_inits`` runs is used.
    """
    profiles, metrics = materialize_with_metrics(
        build_day_part_profiles(events, min_listens), users=count("*")
    )
    if not metrics["users"]:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    # The block solver fails when there are fewer distinct profiles than segments.
    kmeans = KMeans(
        k=num_segments, maxIter=100, tol=1e-3, solver="row", predictionCol="segment"
    )
    models = [kmeans.setSeed(seed).fit(features_df) for seed in range(num_inits)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return each segment's ``user_count`` and mean ``profile``."""
    means = ", ".join(f"avg(profile[{day_part}])" for day_part in _DAY_PARTS)
    return assignments.groupBy("segment").agg(
        count("*").alias("user_count"), expr(f"array({means}) AS profile")
    )
