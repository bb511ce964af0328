"""Impute missing release years in the song catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from playstar.operators.changes import latest
from playstar.operators.skew import lookup_join
from playstar.schemas import IDENTITY_COLUMN
from playstar.storage.scratch import materialize_with_metrics

# Smoothing weight of the parent group's mean, expressed as a pseudo-count of songs.
_PRIOR_WEIGHT = 0.1


def estimate_years(catalog: DataFrame) -> DataFrame:
    """Return each song's ``known_year``, if any, and a leave-one-out ``estimated_year``.

    The estimate is the mean year for the artist id. Small groups are smoothed toward the mean for the artist name,
    which is in turn smoothed toward the catalog mean. A song's own year is excluded from every mean, so the error
    on known years indicates the accuracy to expect on missing ones.
    """
    songs, metrics = materialize_with_metrics(
        latest(
            catalog.filter("song_id IS NOT NULL"),
            "song_id",
            [IDENTITY_COLUMN],
            ["artist_id", "artist_name", "year"],
        )
        .withColumn("known_year", expr("IF(year > 0, year, NULL)"))
        .withColumns(
            {
                "own_year": expr("coalesce(known_year, 0)"),
                "own": expr("int(known_year IS NOT NULL)"),
            }
        ),
        years=expr("coalesce(sum(own_year), 0)"),
        known=count("known_year"),
    )
    catalog_mean = try_divide(
        metrics["years"] - col("own_year"), metrics["known"] - col("own")
    )
    estimates = songs.withColumn("estimate", catalog_mean)
    for group_key in ("artist_name", "artist_id"):
        totals = songs.groupBy(group_key).agg(
            F.sum("own_year").alias("years"), F.sum("own").alias("known")
        )
        smoothed_mean = f"(years - own_year + {_PRIOR_WEIGHT}D * estimate) / (known - own + {_PRIOR_WEIGHT}D)"
        estimates = (
            lookup_join(estimates, totals, [group_key], "left")
            .withColumn("estimate", expr(f"coalesce({smoothed_mean}, estimate)"))
            .drop("years", "known")
        )
    return estimates.select(
        "song_id", "known_year", F.round("estimate", 2).alias("estimated_year")
    )
