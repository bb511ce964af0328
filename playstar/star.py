"""Build the star schema from the staged log and catalog.

Each table holds the *distinct* rows of its source and is not deduplicated by key: a user seen at two levels
has two rows, as does an artist with two locations. Rows are called candidates until they pass the
table's constraints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from playstar.functions.epoch import calendar_parts
from playstar.operators.constraints import filter_valid_rows
from playstar.operators.skew import distinct_join, join_hot_keys
from playstar.schemas import (
    ARTISTS,
    IDENTITY_COLUMN,
    SONGPLAYS,
    SONGS,
    SPECS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)

IS_PLAY = "page = 'NextSong'"
IS_ERROR = "status >= 400"
# User 0 is a shared guest account. The comparison also drops logged-out events, whose user_id is null.
NOT_GUEST = "user_id != 0"

FACT_SOURCE_COLUMNS = (
    "song",
    "ts",
    "user_id",
    "level",
    "artist",
    "session_id",
    "location",
    "user_agent",
)


def plays(events_df: DataFrame) -> DataFrame:
    """Return the events that mark the start of a song play."""
    return events_df.filter(IS_PLAY)


def filter_complete_plays(events_df: DataFrame, *columns: str) -> DataFrame:
    """Return the play events where all of the given columns are non-null."""
    return events_df.filter(
        " AND ".join([IS_PLAY, *[f"{name} IS NOT NULL" for name in columns]])
    )


def listens(events_df: DataFrame) -> DataFrame:
    """Return deduplicated ``(user_id, ts, song)`` rows for the plays where all three are non-null."""
    return (
        filter_complete_plays(events_df, "user_id", "ts", "song")
        .select("user_id", "ts", "song")
        .distinct()
    )


def user_candidates(events_df: DataFrame) -> DataFrame:
    """Return the distinct user rows from play events, whether or not the song is in the catalog."""
    return plays(events_df).select(*USERS.types).distinct()


def song_candidates(catalog_df: DataFrame) -> DataFrame:
    """Return the distinct songs in the catalog, including those never played."""
    return catalog_df.select(*SONGS.types).distinct()


def artist_candidates(catalog_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of artist attributes in the catalog."""
    artists_df = catalog_df.select(
        "artist_id",
        "artist_name",
        "artist_location",
        "artist_latitude",
        "artist_longitude",
    )
    return artists_df.toDF(*ARTISTS.types).distinct()


def time_candidates(events_df: DataFrame) -> DataFrame:
    """Return the distinct play start times, in epoch milliseconds, with their UTC calendar fields."""
    return (
        plays(events_df)
        .selectExpr("ts AS start_time")
        .distinct()
        .withColumns(calendar_parts("start_time"))
    )


def songplay_candidates(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Join plays to catalog songs, using the title as the only join key.

    A play produces one row per song with that title, and unmatched plays are dropped. ``artist_id``
    holds the artist name from the log; :mod:`playstar.analytics.matching` resolves the catalog ID.
    """
    plays_df = filter_complete_plays(events_df, "song").select(*FACT_SOURCE_COLUMNS)
    matched_df = distinct_join(
        plays_df, catalog_df.selectExpr("title AS song", "song_id"), "song"
    )
    return matched_df.withColumnsRenamed(
        {"ts": "start_time", "artist": "artist_id"}
    ).select(*SONGPLAYS.value_types)


@dataclass(frozen=True)
class StagingTables:
    """The staged log and catalog, with methods to derive the star schema tables."""

    events: DataFrame
    catalog: DataFrame

    def candidates(self, spec: TableSpec) -> DataFrame:
        """Return the distinct rows for a star schema table, before validation."""
        match spec.name:
            case USERS.name:
                return user_candidates(self.events)
            case SONGS.name:
                return song_candidates(self.catalog)
            case ARTISTS.name:
                return artist_candidates(self.catalog)
            case TIME.name:
                return time_candidates(self.events)
            case SONGPLAYS.name:
                return songplay_candidates(self.events, self.catalog)
        raise ValueError(f"{spec.name} is not a star table")

    def rows(self, spec: TableSpec) -> DataFrame:
        """Return the valid rows for a star schema table, without assigning surrogate keys or writing them."""
        return filter_valid_rows(self.candidates(spec), spec)

    def fact_skew(self) -> DataFrame:
        """Return each play's user, level and, for hot titles, songs, to find skew without building the fact table."""
        plays_df = filter_complete_plays(self.events, "song").select(
            "song", "user_id", "level"
        )
        return join_hot_keys(
            plays_df, self.catalog.selectExpr("title AS song", "song_id"), "song"
        )

    def table(self, name: str) -> DataFrame:
        """Compute one of the seven tables on demand. Fact table IDs are stable only within a single query."""
        match name:
            case STAGING_EVENTS.name:
                return self.events
            case STAGING_SONGS.name:
                return self.catalog
            case SONGPLAYS.name:
                return self.rows(SONGPLAYS).select(
                    monotonically_increasing_id().alias(IDENTITY_COLUMN), "*"
                )
        return self.rows(SPECS[name])

    def tables(self) -> dict[str, DataFrame]:
        """Return all seven tables, keyed by name."""
        return {name: self.table(name) for name in SPECS}
