"""Distributed depth-first ordering for trees of any size and depth, without loading a tree into a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from playstar.operators.frames import union_all
from playstar.operators.ordered import with_neighbors
from playstar.storage.scratch import materialize, stored_step

_SIBLINGS_PER_SLICE = 4096


@stored_step
def depth_first_order(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its zero-based preorder ``position`` and ``depth``, visiting children in ID order.

    ``nodes`` has a non-negative ``node``, its ``parent`` (null for a root) and ``tree_size``, and is read several
    times. An Euler tour of a tree enters and leaves each node once, and each step's predecessor is known locally.
    Pointer jumping then computes prefix sums over the tour (Tarjan and Vishkin, 1985), quadrupling the jump
    distance per pass. A tree is excluded from later passes once the jump distance covers its tour.
    """
    children = nodes.filter("parent IS NOT NULL").select(
        "node", "parent", (-col("node")).alias("reversed")
    )
    slice_id = floor(col("reversed") / _SIBLINGS_PER_SLICE)
    previous_siblings = with_neighbors(
        children, ["parent"], ["reversed"], slice_id, col("node"), following="elder"
    )
    last_children = (
        children.groupBy("parent")
        .agg(F.max("node").alias("youngest"))
        .withColumnRenamed("parent", "node")
    )
    # Step 2n enters node n and step 2n + 1 leaves it.
    steps = materialize(
        nodes.join(previous_siblings.select("node", "elder"), "node", "left")
        .join(last_children, "node", "left")
        .selectExpr(
            "tree_size",
            """stack(2, 2 * node, coalesce(2 * elder + 1, 2 * parent), 1L, 1L,
                        2 * node + 1, coalesce(2 * youngest + 1, 2 * node), 0L, -1L)
               AS (step, before, entered, depth)""",
        )
    )
    max_tour_length = 2 * (nodes.agg(F.max("tree_size")).first()[0] or 0)
    finished, jump_distance = [], 1
    while jump_distance < max_tour_length:
        finished.append(steps.filter(2 * col("tree_size") <= jump_distance))
        steps = materialize(
            _jump_pointers(
                _jump_pointers(steps.filter(2 * col("tree_size") > jump_distance))
            )
        )
        jump_distance *= 4
    entry_steps = union_all([*finished, steps]).filter("step % 2 = 0")
    return entry_steps.selectExpr(
        "step div 2 AS node", "entered - 1 AS position", "depth - 1 AS depth"
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Run one round of pointer jumping: each step adds its target's partial sums and takes its target's pointer."""
    targets = steps.selectExpr(
        "step AS target", "before AS farther", "entered AS more", "depth AS deeper"
    )
    # Give null pointers unique join keys to avoid skewing them all into one partition.
    return steps.join(
        targets, expr("coalesce(before, -1 - step) = target"), "left"
    ).selectExpr(
        "tree_size",
        "step",
        "farther AS before",
        "entered + nvl(more, 0) AS entered",
        "depth + nvl(deeper, 0) AS depth",
    )
