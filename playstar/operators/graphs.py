"""Iterative graph algorithms. Steps are checkpointed to shared storage, so losing an executor costs at most one step."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from playstar.operators.sizing import estimate_write_partitions
from playstar.operators.skew import (
    SALT_COLUMN,
    MultiLookupJoiner,
    SaltedFrame,
    lookup_join,
    with_group_aggregates,
)
from playstar.session import tuned
from playstar.storage.scratch import materialize, materialize_with_metrics

_EDGES_PER_BLOCK = 6_000_000
# Allows tables co-partitioned by block to be joined on the block plus another key without a shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its smallest neighbor."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbors, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    return with_group_aggregates(edges, ["high"], lowest=F.min("low")).selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which never add edges and shorten paths exponentially. Runs until
    neither step changes an edge, regardless of path length.
    """
    endpoint_cols = edges.columns
    canonical_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(canonical_edges.filter("high != low").distinct())
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_edges = (
            next(steps)(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        materialized_edges, metrics = materialize_with_metrics(
            updated_edges, moved=count_if("moved")
        )
        edges = materialized_edges.drop("moved")
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return edges.toDF("node", "root")


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over a fixed number of iterations, starting from uniform scores.

    ``edges`` has ``source``, ``target`` and ``weight``, and is read several times. A node distributes its score
    over its outgoing edges in proportion to their weights. A sink distributes its score uniformly to all nodes.
    """
    transitions = materialize(
        with_group_aggregates(edges, ["source"], total=F.sum("weight")).selectExpr(
            "source AS node", "target", "weight / total AS share"
        )
    )
    nodes, node_counts = materialize_with_metrics(
        nodes.selectExpr("node", "true AS is_sink")
        .unionByName(transitions.selectExpr("node", "false AS is_sink"))
        .groupBy("node")
        .agg(F.min("is_sink").alias("is_sink")),
        nodes=count("*"),
        sinks=count_if("is_sink"),
    )
    uniform_score = 1 / max(node_counts["nodes"], 1)
    scores = nodes.withColumn("score", lit(uniform_score))
    sink_mass = node_counts["sinks"] * uniform_score
    zero_contributions = nodes.withColumn("received", lit(0.0))

    with MultiLookupJoiner(transitions, ["node"]) as edge_joiner:
        for _ in range(iterations):
            contributions = edge_joiner.join(scores.select("node", "score")).selectExpr(
                "target AS node", "false AS is_sink", "score * share AS received"
            )
            score = (
                1 - damping + damping * sink_mass
            ) * uniform_score + damping * F.sum("received")
            scores, metrics = materialize_with_metrics(
                contributions.unionByName(zero_contributions)
                .groupBy("node")
                .agg(F.max("is_sink").alias("is_sink"), score.alias("score")),
                sunk=expr("coalesce(sum(IF(is_sink, score, 0)), 0)"),
            )
            sink_mass = metrics["sunk"]
    return scores.select("node", "score")


def detect_bipartite_communities(
    edges: DataFrame, min_gain: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Detect high-modularity communities in a bipartite graph, given as a two-column list of distinct edges.

    Each left node starts in its own community. Label propagation then alternates between the sides, assigning each
    node to the neighboring community where its edge count most exceeds the expected count (Barber and Clark,
    "Detecting network communities by propagating labels under constraints", 2009). The number of communities is
    learned, and no same-side node pairs are generated. Iteration stops when the relative modularity gain of a pass
    over both sides is at most ``min_gain``, which is guaranteed to happen because modularity cannot exceed 1.

    ``edges`` is read several times. Each side is returned as ``node``, ``degree`` and ``community``.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    edges = edges.toDF("left", "right")
    left_degrees, right_degrees = (
        edges.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        for side in edges.columns
    )
    edges, metrics = materialize_with_metrics(
        lookup_join(
            lookup_join(edges, left_degrees, ["left"]), right_degrees, ["right"]
        ),
        edges=count("*"),
    )
    edge_count = max(metrics["edges"], 1)
    left_nodes = left_degrees.toDF("node", "degree").withColumn(
        "community", xxhash64("node")
    )
    to_right = edges.selectExpr(
        "left AS node", "right AS target", "right_degree AS target_degree"
    )
    to_left = edges.selectExpr(
        "right AS node", "left AS target", "left_degree AS target_degree"
    )

    modularity = 0.0
    with MultiLookupJoiner(to_right, ["node"]) as left_joiner, MultiLookupJoiner(
        to_left, ["node"]
    ) as right_joiner:
        while True:
            right_nodes, _ = _assign_best_communities(
                left_nodes, left_joiner, edge_count
            )
            left_nodes, new_modularity = _assign_best_communities(
                right_nodes, right_joiner, edge_count
            )
            if new_modularity <= modularity * (1 + min_gain):
                return left_nodes, right_nodes
            modularity = new_modularity


def _assign_best_communities(
    nodes: DataFrame, edges: MultiLookupJoiner, edge_count: int
) -> tuple[DataFrame, float]:
    """Assign each node on the opposite side to its best community. Return the assignments and their modularity."""
    labels = with_group_aggregates(nodes, ["community"], volume=F.sum("degree")).drop(
        "degree"
    )
    assignments, metrics = materialize_with_metrics(
        edges.join(labels, as_large_as=nodes)
        .groupBy("target", "target_degree", "community", "volume")
        .agg(expr(f"count(*) - target_degree * (volume / {edge_count}) AS surplus"))
        .groupBy("target", "target_degree")
        .agg(expr("max(struct(surplus, community)) AS best"))
        .selectExpr("target AS node", "target_degree AS degree", "best.*"),
        surplus=expr("coalesce(sum(surplus), 0)"),
    )
    return assignments.drop("surplus"), metrics["surplus"] / edge_count


def propagate_vectors(
    edges: DataFrame, dimensions: int, iterations: int, names: DataFrame | None = None
) -> DataFrame:
    """Embed each ``node`` as a unit ``vector``, so that nodes with similar neighborhoods have similar vectors.

    Vectors are initialized with random signs. Each iteration replaces a vector with the L2-normalized weighted sum
    of its in-neighbors' vectors. This is a random projection of the graph's multi-hop neighborhoods (Chen et
    al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019), so no model has to fit
    on a single machine. ``edges`` has ``source``, ``target`` and ``weight``, must include a self-loop for every
    node, and is read several times. If the nodes are surrogate ids, ``names`` maps each ``node`` to its ``name``,
    and the result is the same as if the edges had used the names.

    Edges are partitioned once by target into blocks of bounded size. Each vector is then shuffled once per block
    that needs it, rather than once per edge, and aggregated locally. Only hubs, whose edges are salted across
    several blocks, need a second aggregation stage.
    """
    initial_vector = expr(
        f"transform(sequence(1, {dimensions}), axis -> IF(xxhash64(name, axis) < 0, -1F, 1F))"
    )
    num_blocks = max(
        estimate_write_partitions(edges), edges.count() // _EDGES_PER_BLOCK
    )
    salted_edges = SaltedFrame.of(edges, ["target"], spread_by=["source"])
    is_hub = xxhash64("node").isin([key for key, _ in salted_edges.hot_keys.collect()])
    block_id = pmod(
        pmod(F.hash("target"), num_blocks) + col(SALT_COLUMN), num_blocks
    ).alias("block")

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_blocks, "block").hint("merge")

    def sum_vectors(vector_sql: str) -> Column:
        return expr(
            f"array({', '.join(f'sum({vector_sql}[{axis}])' for axis in range(dimensions))}) AS sums"
        )

    block_edges = salted_edges.rows().select(
        block_id, col("source").alias("node"), "target", "weight"
    )
    partitioned_edges = (
        block_edges.repartitionById(num_blocks, "block")
        .sortWithinPartitions("block", "node")
        .persist()
    )
    try:
        with tuned(edges.sparkSession, _COPARTITIONED_JOIN_CONF):
            nodes = partitioned_edges.groupBy("node").agg(
                collect_set("block").alias("needed_in")
            )
            nodes = materialize(
                nodes.withColumn("name", col("node"))
                if names is None
                else nodes.join(names, "node")
            )
            replicated_nodes = salted_edges.replicate(
                nodes.withColumn("target", col("node"))
            )
            routing_table = replicated_nodes.filter(
                col(SALT_COLUMN) < num_blocks
            ).select(block_id, *nodes.columns)
            vectors = nodes.withColumn("vector", initial_vector)
            for iteration in range(iterations):
                payload_col = "vector" if iteration else "name"
                messages = partition_by_block(
                    vectors.select(
                        explode("needed_in").alias("block"), "node", payload_col
                    )
                )
                block_sums = (
                    partitioned_edges.join(
                        (
                            messages
                            if iteration
                            else messages.withColumn("vector", initial_vector)
                        ),
                        ["block", "node"],
                    )
                    .groupBy("block", col("target").alias("node"))
                    .agg(sum_vectors("weight * vector"))
                    .join(partition_by_block(routing_table), ["block", "node"])
                )
                block_vectors = materialize(
                    _with_unit_vector(block_sums).withColumn(
                        "sums", when(is_hub, col("sums"))
                    )
                )
                hub_sums = (
                    block_vectors.filter("sums IS NOT NULL")
                    .groupBy(*nodes.columns)
                    .agg(sum_vectors("sums"))
                )
                vectors = (
                    block_vectors.filter("sums IS NULL")
                    .drop("block")
                    .unionByName(_with_unit_vector(hub_sums))
                )
    finally:
        partitioned_edges.unpersist()
    return vectors.selectExpr("name AS node", "vector")


def _with_unit_vector(df: DataFrame) -> DataFrame:
    """Add the L2-normalized ``sums`` as ``vector``."""
    return (
        df.withColumn(
            "length", expr("sqrt(aggregate(sums, 0D, (total, x) -> total + x * x))")
        )
        .withColumn(
            "vector", expr("transform(sums, x -> float(IF(length > 0, x / length, 0)))")
        )
        .drop("length")
    )
