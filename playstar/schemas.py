"""Schemas, constraints and storage layouts for the seven warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from playstar.storage.layout import Layout

IDENTITY_COLUMN = "id"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format a mapping of column names to Spark SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    ``required`` and ``max_bytes`` are enforced on every insert. Key constraints are informational:
    audits report violations, but inserts do not enforce them. The first column is the primary key, and
    ``references`` maps each foreign key column to the table it references. With ``has_identity``, inserts
    generate the ``id``. ``layout`` is the initial layout, which applies until a layout job changes it.
    """

    name: str
    types: Mapping[str, str]
    has_identity: bool = False
    required: tuple[str, ...] = ()
    max_bytes: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)
    layout: Layout = Layout()

    @property
    def ddl(self) -> str:
        return to_ddl(self.types)

    @property
    def primary_key(self) -> str:
        return next(iter(self.types))

    @property
    def value_types(self) -> dict[str, str]:
        """Names and types of the columns a writer supplies, excluding the generated identity column."""
        return {
            name: sql_type
            for name, sql_type in self.types.items()
            if not (self.has_identity and name == IDENTITY_COLUMN)
        }


STAGING_EVENTS = TableSpec(
    "staging_events",
    {
        "id": "bigint",
        "artist": "string",
        "auth": "string",
        "first_name": "string",
        "gender": "string",
        "item_in_session": "smallint",
        "last_name": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "double",
        "session_id": "bigint",
        "song": "string",
        "status": "smallint",
        "ts": "bigint",
        "user_agent": "string",
        "user_id": "bigint",
    },
    has_identity=True,
    max_bytes={"gender": 3, "method": 3},
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    {
        "id": "bigint",
        "num_songs": "int",
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
        "artist_location": "string",
        "artist_name": "string",
        "song_id": "string",
        "title": "string",
        "duration": "double",
        "year": "smallint",
    },
    has_identity=True,
)

USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    required=("user_id", "first_name", "last_name"),
    max_bytes={"gender": 4, "level": 20},
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "smallint",
        "duration": "double",
    },
    required=("song_id", "title", "artist_id"),
    layout=Layout("artist_id"),
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    required=("artist_id", "name"),
)

TIME = TableSpec(
    "time",
    {
        "start_time": "bigint",
        "hour": "smallint",
        "day": "smallint",
        "week": "smallint",
        "month": "smallint",
        "year": "smallint",
        "week_day": "smallint",
    },
    required=("start_time", "hour", "day", "week", "month", "year", "week_day"),
    layout=Layout("start_time", by_day=True),
)

SONGPLAYS = TableSpec(
    "songplays",
    {
        "id": "bigint",
        "start_time": "bigint",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    has_identity=True,
    required=("start_time", "user_id", "level", "song_id", "artist_id", "session_id"),
    references={
        "start_time": "time",
        "user_id": "users",
        "song_id": "songs",
        "artist_id": "artists",
    },
    layout=Layout("start_time", by_day=True),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (*DIMENSIONS, SONGPLAYS)
ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES)
SPECS = {spec.name: spec for spec in ALL_TABLES}
