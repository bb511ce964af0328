"""Song embeddings learned from title-to-title transitions within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playstar.analytics.sessions import get_session_plays, count_transitions
from playstar.operators.graphs import propagate_vectors
from playstar.operators.ids import with_global_rank
from playstar.operators.ranking import top
from playstar.operators.skew import lookup_join, join_lookups
from playstar.storage.scratch import materialize, materialize_with_metrics

_MIN_ASSOCIATION = 0.001
_SELF_WEIGHT = 0.5


def train_song_embeddings(
    events: DataFrame, dimensions: int = 32, iterations: int = 4
) -> DataFrame:
    """Return a unit ``vector`` for every played ``title``; the dot product of two vectors is their cosine similarity.

    Transition counts are weighted by pointwise mutual information (PMI), so a popular song that co-occurs with
    everything does not collapse the embeddings. A title with no neighbors keeps its random initial direction.
    """
    session_plays = get_session_plays(events).select("page", "session_id", "ts", "song")
    # Integer IDs are cheaper to shuffle than titles. They preserve title order, which breaks timestamp ties.
    titles = materialize(
        with_global_rank(session_plays.select("song").distinct(), "number", "song")
    )
    encoded_plays = materialize(
        lookup_join(session_plays, titles, ["song"])
        .drop("song")
        .withColumnRenamed("number", "song")
    )
    cooccurrences, metrics = materialize_with_metrics(
        count_transitions(encoded_plays)
        .filter("from_title != to_title")
        .selectExpr(
            "stack(2, from_title, to_title, to_title, from_title) AS (source, target)",
            "transition_count",
        )
        .groupBy("source", "target")
        .agg(F.sum("transition_count").alias("meetings")),
        total=expr("coalesce(sum(meetings), 0)"),
    )
    totals = materialize(
        cooccurrences.groupBy("source").agg(F.sum("meetings").alias("total"))
    )
    join_keys = ["source", "target"]
    cooccurrences = join_lookups(
        cooccurrences,
        {(key,): totals.toDF(key, f"{key}_total") for key in join_keys},
        spread_by=join_keys,
    )
    clipped_pmi = f"greatest(ln(meetings / source_total * {metrics['total']} / target_total), {_MIN_ASSOCIATION}D)"
    weighted_edges = materialize(
        cooccurrences.selectExpr(
            "source", "target", f"meetings * {clipped_pmi} AS weight"
        )
    )

    self_loops = (
        titles.selectExpr("number AS source", "0D AS weight")
        .unionByName(weighted_edges.drop("target"))
        .groupBy("source")
        .agg(
            expr(
                f"greatest({_SELF_WEIGHT} * sqrt(sum(weight * weight)), {_MIN_ASSOCIATION}D) AS weight"
            )
        )
        .withColumn("target", col("source"))
    )
    edges = weighted_edges.unionByName(materialize(self_loops))
    node_names = titles.selectExpr("number AS node", "song AS name")
    return propagate_vectors(edges, dimensions, iterations, node_names).toDF(
        "title", "vector"
    )


def find_similar_titles(embeddings: DataFrame, title: str, k: int = 10) -> DataFrame:
    """Return the ``k`` other titles nearest to ``title``, with their ``similarity``, scoring the vectors in one scan."""
    query_vector = embeddings.filter(col("title") == title).select("vector").scalar()
    scored = (
        embeddings.filter(col("title") != title)
        .withColumn("wanted", query_vector)
        .filter("wanted IS NOT NULL")
        .selectExpr(
            "title", "zip_with(vector, wanted, (one, other) -> one * other) AS products"
        )
        .selectExpr(
            "title",
            "aggregate(products, 0D, (total, product) -> total + product) AS similarity",
        )
    )
    return top(scored, k, "similarity", ["title"])
