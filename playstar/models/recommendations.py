"""Song recommendations based on popularity within a listener's community.

Listeners are clustered by the titles they have in common. Each community has a chart of titles ranked by listen
count. A listener is recommended its top unheard titles, backfilled from the global chart if there are too few.

For a listener who has heard ``n`` titles, the top ``k`` unheard titles are within a chart's first ``n + k``
entries. Limiting candidates to those entries leaves the result unchanged and makes the cost scale with the number
of listens rather than with listeners times titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from playstar.operators.graphs import detect_bipartite_communities
from playstar.operators.ids import with_global_rank
from playstar.operators.ranking import top_k_per_group
from playstar.operators.skew import lookup_join
from playstar.session import shuffle_partitions
from playstar.star import NOT_GUEST, listens
from playstar.storage.scratch import materialize

_ENTRIES_PER_BLOCK = 10_000


def recommend_songs(
    events: DataFrame, catalog: DataFrame, cutoff_ms: int, k: int = 10
) -> DataFrame:
    """Recommend ``k`` unheard catalog titles to each listener, using only events before the cutoff.

    ``score`` estimates the title's share of the listens in the listener's community.
    """
    listen_counts = (
        listens(events.filter(NOT_GUEST).filter(col("ts") < cutoff_ms))
        .groupBy("user_id", col("song").alias("title"))
        .agg(count("*").alias("listens"))
    )
    interactions = materialize(
        lookup_join(
            listen_counts, catalog.select("title").distinct(), ["title"], "left_semi"
        )
    )
    users = detect_bipartite_communities(interactions.select("user_id", "title"))[
        0
    ].toDF("user_id", "titles_heard", "community")
    chart_entries = _build_chart_entries(interactions, users)
    candidates = (
        lookup_join(
            _get_candidate_positions(users, chart_entries, k),
            chart_entries.drop("community"),
            ["position"],
        )
        .selectExpr(
            "user_id", "title", "listens * weight AS score", "false AS was_heard"
        )
        .unionByName(
            interactions.selectExpr(
                "user_id", "title", "0D AS score", "true AS was_heard"
            )
        )
        .groupBy("user_id", "title")
        .agg(F.max("score").alias("score"), F.max("was_heard").alias("was_heard"))
        .filter("NOT was_heard")
    )
    return top_k_per_group(candidates, ["user_id"], k, "score", ["title"]).select(
        "user_id", "place", "title", "score"
    )


def _build_chart_entries(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build all charts with one consecutive ``position`` across them. The global chart has a null community."""
    charts = (
        lookup_join(interactions, users.select("user_id", "community"), ["user_id"])
        .groupingSets([["community", "title"], ["title"]], "community", "title")
        .agg(F.sum("listens").alias("listens"))
    )
    return materialize(
        with_global_rank(charts, "position", "community", desc("listens"), "title")
    )


def _get_candidate_positions(
    users: DataFrame, chart_entries: DataFrame, k: int
) -> DataFrame:
    """Return each user's candidate chart positions, with the per-listen ``weight`` used to score them."""
    chart_stats = chart_entries.groupBy("community").agg(
        F.min("position").alias("first"),
        count("*").alias("size"),
        F.sum("listens").alias("total"),
    )
    global_stats = (
        chart_stats.filter("community IS NULL")
        .selectExpr("struct(first, size, total)")
        .scalar()
    )
    # The global chart's total weight is less than that of one community listen, so it only acts as a fallback.
    candidate_ranges = f"""stack(2, first, size, 1 / (total + 1),
                          overall.first, IF(size < titles_heard + {k}, overall.size, 0),
                          1 / (total + 1) / (overall.total + 1)) AS (start, available, weight)"""
    return (
        lookup_join(users, chart_stats, ["community"])
        .withColumn("overall", global_stats)
        .selectExpr("user_id", "titles_heard", candidate_ranges)
        .filter("available > 0")
        .withColumn("stop", expr(f"start + least(available, titles_heard + {k}) - 1"))
        .selectExpr(
            "user_id",
            "weight",
            "stop",
            f"explode(sequence(start, stop, {_ENTRIES_PER_BLOCK})) AS block",
        )
        .repartition(shuffle_partitions(users.sparkSession), "user_id", "block")
        .selectExpr(
            "user_id",
            "weight",
            f"explode(sequence(block, least(stop, block + {_ENTRIES_PER_BLOCK - 1}))) AS position",
        )
    )
