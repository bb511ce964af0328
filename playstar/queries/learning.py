"""Machine learning jobs. Predictive models train on data up to a cutoff and are compared with the later actuals."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from playstar.models import (
    communities,
    embeddings,
    forecast,
    lapse,
    recommendations,
    segments,
    song_year,
)
from playstar.queries import inputs

DEFAULT_CUTOFF_MS = int(datetime(2021, 1, 11, tzinfo=UTC).timestamp()) * 1000


def recommend_songs(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = DEFAULT_CUTOFF_MS,
    location: str | None = None,
) -> DataFrame:
    """Store the top ten recommended catalog titles for each listener, excluding titles they have already played."""
    staged = inputs.staged(spark, data_dir)
    recommendations_df = recommendations.recommend_songs(
        staged.events, staged.catalog, cutoff_ms
    )
    return inputs.stored(recommendations_df, "recommendations", location)


def predict_lapsed_listeners(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = DEFAULT_CUTOFF_MS,
    training_snapshots: int | None = None,
    location: str | None = None,
) -> DataFrame:
    """Store each recently active listener's churn probability, where churn means no plays in the next two weeks.

    The model trains on weekly snapshots of the full log, or only the latest ``training_snapshots`` if given.
    """
    events = inputs.events(spark, data_dir)
    scores_df = lapse.lapse_scores(
        events, cutoff_ms, training_snapshots=training_snapshots
    )
    return lapse.with_lapse_labels(
        inputs.stored(scores_df, "lapse_scores", location), events, cutoff_ms
    )


def forecast_hourly_plays(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = DEFAULT_CUTOFF_MS,
    location: str | None = None,
) -> DataFrame:
    """Store a forecast of hourly play counts for the next two weeks."""
    events = inputs.events(spark, data_dir)
    forecast_df = inputs.stored(
        forecast.forecast_plays(events, cutoff_ms), "hourly_forecast", location
    )
    return forecast.with_actual_plays(forecast_df, events, cutoff_ms)


def segment_listeners(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cluster listeners into four segments by time of day, and store the assignments and mean segment profiles."""
    warehouse = inputs.create_warehouse(spark, location)
    assignments_df = warehouse.table("listener_segments").replace(
        segments.segment_listeners(inputs.events(spark, data_dir))
    )
    warehouse.table("segment_profiles").replace(
        segments.segment_profiles(assignments_df)
    )
    return assignments_df.select("user_id", "listen_count", "segment")


def estimate_song_year(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store an estimated release year for every song, alongside the catalog year where available."""
    return inputs.stored(
        song_year.estimate_years(inputs.catalog(spark, data_dir)),
        "song_years",
        location,
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities based on shared listeners."""
    return communities.detect_artist_communities(inputs.events(spark, data_dir))


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each title from the play sequences within sessions."""
    return embeddings.train_song_embeddings(inputs.events(spark, data_dir))
