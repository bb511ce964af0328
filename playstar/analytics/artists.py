"""Deduplication and entity resolution for catalog artists, whose ids and names do not map one to one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, grouping_id, struct, when

from playstar.functions.text import normalize_case
from playstar.operators.graphs import connected_components
from playstar.operators.skew import with_group_aggregates
from playstar.schemas import IDENTITY_COLUMN
from playstar.storage.scratch import materialize


def consolidate_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per ``artist_id`` with its most frequent name, location and coordinates.

    Each distinct catalog record counts once, and ties resolve to the smallest value. Joining to this table
    instead of ``artists`` avoids duplicating plays.
    """
    attributes = ("name", "location", "latitude", "longitude")
    grouping_sets = {
        "name": ["name"],
        "location": ["location"],
        "place": ["latitude", "longitude"],
        "variant": attributes,
    }

    def in_grouping_set(name: str) -> Column:
        """Check whether a row belongs to the named grouping set. Its grouping id has a bit set per excluded column."""
        excluded_bits = [
            position
            for position, column in enumerate(reversed(attributes))
            if column not in grouping_sets[name]
        ]
        return col("ballot") == sum(1 << position for position in excluded_bits)

    def build_mode_agg(name: str, condition: str) -> Column:
        return F.min(
            when(
                in_grouping_set(name) & expr(condition),
                struct(-col("votes"), *grouping_sets[name]),
            )
        ).alias(name)

    return (
        catalog.filter("artist_id IS NOT NULL AND artist_name IS NOT NULL")
        .drop(IDENTITY_COLUMN)
        .distinct()
        .selectExpr(
            "artist_id", *[f"artist_{column} AS {column}" for column in attributes]
        )
        .groupingSets(
            [["artist_id", *columns] for columns in grouping_sets.values()],
            "artist_id",
            *attributes,
        )
        .agg(grouping_id().alias("ballot"), count("*").alias("votes"))
        .groupBy("artist_id")
        .agg(
            build_mode_agg("name", "true"),
            build_mode_agg("location", "location != ''"),
            build_mode_agg("place", "latitude IS NOT NULL AND longitude IS NOT NULL"),
            count_if(in_grouping_set("variant")).alias("variant_count"),
        )
        .select(
            "artist_id",
            "name.name",
            "location.location",
            "place.latitude",
            "place.longitude",
            "variant_count",
        )
    )


def resolve_artist_identities(catalog: DataFrame) -> DataFrame:
    """Group artist ids linked directly or transitively by shared names, using the smallest id as the group id.

    Name matching ignores case and surrounding spaces. Each id is linked only to the smallest id with the same
    name, so the edge count grows linearly rather than quadratically with the number of ids sharing a name.
    """
    artist_names = materialize(
        catalog.filter("artist_id IS NOT NULL")
        .select("artist_id", normalize_case("artist_name").alias("name"))
        .distinct()
    )
    edges = with_group_aggregates(
        artist_names.filter("name != ''"), ["name"], smallest=F.min("artist_id")
    )
    components = connected_components(edges.select("artist_id", "smallest")).toDF(
        "artist_id", "group_id"
    )
    groups = (
        artist_names.selectExpr("artist_id", "artist_id AS group_id")
        .union(components)
        .groupBy("artist_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    groups_with_size = with_group_aggregates(
        materialize(groups), ["group_id"], group_size=count("*")
    )
    return groups_with_size.select("artist_id", "group_id", "group_size")
