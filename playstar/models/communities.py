"""Artist communities based on shared listeners, used as a proxy for the genres missing from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from playstar.operators.graphs import detect_bipartite_communities
from playstar.operators.skew import with_group_aggregates
from playstar.star import NOT_GUEST, plays
from playstar.storage.scratch import materialize


def detect_artist_communities(events: DataFrame) -> DataFrame:
    """Return each played ``artist`` with its ``listener_count``, ``community`` and ``community_size`` in artists.

    A community is named after its artist with the most listeners. The shared guest account and placeholder
    artist names are excluded because they carry no preference signal.
    """
    user_artists = (
        plays(events)
        .filter(NOT_GUEST)
        .filter("artist NOT IN ('', 'None')")
        .select("user_id", "artist")
    )
    _, artists = detect_bipartite_communities(materialize(user_artists.distinct()))
    artist_communities = with_group_aggregates(
        artists,
        ["community"],
        leader=expr("min(struct(-degree, node)).node"),
        community_size=count("*"),
    )
    return artist_communities.selectExpr(
        "node AS artist",
        "leader AS community",
        "community_size",
        "degree AS listener_count",
    )
