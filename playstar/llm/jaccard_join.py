"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

Jaccard distance satisfies the triangle inequality, so regions can be partitioned into Voronoi cells around pivots,
with documents near a boundary replicated to the neighboring cell. Cells are partitioned recursively, first by Spark
until they fit in a task and then within the task (Jacox and Samet, "Metric space similarity joins", 2008; Silva and
Reed, "Exploiting MapReduce-based similarity joins", 2012).

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them and starting from a single
region would compare all pairs. The initial pivots are therefore selected using rare shingles, which assigns each
document a pivot among its own neighbors without missing any matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from playstar.llm.arrays import from_arrow_lists
from playstar.llm.columns import join_documents, to_utf8_bytes
from playstar.llm.shingles import (
    min_required_overlap,
    private_shingle_counts,
    rare_shingles,
    compute_set_fingerprints,
    build_shingle_sets,
)
from playstar.llm.voronoi import (
    NUM_PIVOTS,
    ROUNDING_TOLERANCE,
    JaccardSpace,
    find_component_roots,
)
from playstar.operators.frames import union_all
from playstar.operators.graphs import connected_components
from playstar.operators.skew import lookup_join
from playstar.storage.scratch import materialize, stored_step

_MIN_TASK_LOAD = 1000


@stored_step
def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    task_shingles: int = 1_000_000,
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its distinct shingles
    of ``shingle_words`` words, compared by 64-bit hash. A shorter document forms a single shingle. The result
    has one row per document:

    - ``doc_id`` and ``n_shingles``: the document ID and the size of its shingle set.
    - ``component_id``: the smallest ``doc_id`` in its connected component, including its own.
    - ``n_links``: the number of other documents it is directly linked to.

    Texts that are null or contain no words have no shingles and no links. Duplicate rows count once, rows with a
    null ``doc_id`` are excluded, and other columns are ignored. ``task_shingles`` limits how much data a task
    compares at once and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes().alias("bytes")
    ).filter("doc_id IS NOT NULL")
    members = _classes_of_equal_sets(texts, shingle_words)
    shingle_sets = _linkable_sets(texts, members, shingle_words, exact_threshold)
    regions = _seed_regions(rare_shingles(shingle_sets, exact_threshold)).join(
        shingle_sets, "doc_id"
    )
    links = materialize(
        union_all(
            _join_within_regions(leaf_regions, exact_threshold, task_shingles)
            for leaf_regions in _split_regions(regions, exact_threshold, task_shingles)
        )
    )
    roots = connected_components(links.select("doc_id", "root")).toDF(
        "class_id", "root"
    )
    degrees = links.groupBy(col("doc_id").alias("class_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked_classes = materialize(degrees.join(roots, "class_id", "left"))
    return lookup_join(members, linked_classes, ["class_id"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, class_id) AS component_id",
        "copies - 1 + nvl(n_links, 0) AS n_links",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each :func:`near_duplicates` group, and rows with a null ID."""
    duplicate_ids = (
        near_duplicates(docs, **options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return join_documents(docs, duplicate_ids, "left_anti")


@stored_step
def _classes_of_equal_sets(texts: DataFrame, words: int) -> DataFrame:
    """Group documents by shingle set, labelling each with the group's smallest ID (``class_id``) and size."""
    fingerprints = materialize(compute_set_fingerprints(texts, words).distinct())
    duplicate_classes = materialize(
        fingerprints.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup_join(
        fingerprints, duplicate_classes, ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(copies, 1) AS copies",
    )


@stored_step
def _linkable_sets(
    texts: DataFrame, members: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return one shingle set per class, pruning sets with too few shared shingles to reach the threshold."""
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = (
        members.filter("doc_id = class_id AND n_shingles > 0")
        .join(private_shingle_counts(texts, words, total_shingles), "doc_id", "left")
        .filter(
            expr("n_shingles - nvl(n_private, 0)")
            >= min_required_overlap(col("n_shingles"), threshold)
        )
    )
    candidate_docs = materialize(candidates.select("doc_id", "copies"))
    return build_shingle_sets(
        join_documents(texts, candidate_docs).dropDuplicates(["doc_id"]), words
    )


@stored_step
def _seed_regions(rare: DataFrame) -> DataFrame:
    """Assign documents to regions keyed by pivot ID, with ``native`` marking each document's home region.

    A document's pivot is the lowest-ID document containing its most frequent rare shingle. The document is also
    replicated to lower-ID regions whose native members share any of its rare shingles, so each matching pair is
    compared in exactly one region.
    """
    shared_shingles = materialize(
        rare.groupBy("shingle")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    pivot = expr("min(struct(-count, first))").over(Window.partitionBy("doc_id"))[
        "first"
    ]
    assignments = materialize(
        lookup_join(rare, shared_shingles, ["shingle"]).select(
            "doc_id", "shingle", pivot.alias("home")
        )
    )
    regions = materialize(
        assignments.selectExpr("shingle", "home AS region").distinct()
    )
    return (
        lookup_join(assignments, regions, ["shingle"])
        .filter("region <= home")
        .selectExpr("doc_id", "region", "region = home AS native")
        .distinct()
    )


def _load(condition: str) -> Column:
    """Estimate the memory use, in shingles, of the region members matching ``condition``.

    Small sets are counted at a minimum size because they still generate pairs.
    """
    return expr(f"sum(IF({condition}, greatest(size(shingles), {_MIN_TASK_LOAD}), 0))")


def _split_regions(
    members: DataFrame, threshold: Fraction, capacity: int
) -> Iterator[DataFrame]:
    """Recursively partition regions into cells, yielding one DataFrame of leaf regions per level.

    Splitting stops when a region's native members fit in a task or the previous split failed to halve its load.
    ``core`` marks native members within half a radius of their pivot, which are all linked to each other.
    """
    members = members.withColumns(
        {"core": lit(False), "parent_load": lit(None).cast("long")}
    )
    for level in count():
        members = materialize(members)
        oversized_regions = materialize(
            members.groupBy("region", "parent_load")
            .agg(_load("true").alias("load"), _load("native").alias("native_load"))
            .filter(
                f"native_load > {capacity} AND (parent_load IS NULL OR 2 * load <= parent_load)"
            )
            .selectExpr("region", "load", f"ceil(load / {capacity}) AS slices")
        )
        if oversized_regions.isEmpty():
            yield members
            return
        yield lookup_join(members, oversized_regions, ["region"], "left_anti")
        members = _assign_voronoi_cells(
            lookup_join(members, oversized_regions, ["region"]), threshold, level
        )


def _assign_voronoi_cells(
    members: DataFrame, threshold: Fraction, level: int
) -> DataFrame:
    """Split each region once, hash-partitioning its members into slices and replicating its pivots to each slice."""
    sample_hash = xxhash64("doc_id", lit(level))
    pivot_candidates = (
        members.filter("native")
        .groupBy("region", "slices", pmod(sample_hash, lit(NUM_PIVOTS)).alias("slot"))
        .agg(min_by(struct("doc_id", "shingles"), sample_hash).alias("drawn"))
        .selectExpr(
            "region AS parent",
            "explode(sequence(0, slices - 1)) AS slice",
            "slot",
            "drawn.*",
        )
    )

    def assign_cells(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("slot")
        space = JaccardSpace(
            from_arrow_lists(candidates["shingles"])
            + from_arrow_lists(rows["shingles"]),
            threshold,
        )
        pivots = space.choose_pivots(np.arange(len(candidates)))
        distances = space.distances(np.arange(len(candidates) + len(rows)), pivots)[
            len(candidates) :
        ]
        is_native, is_replica = space.cells(distances, rows["native"].to_numpy())
        row_idx, cell_idx = np.nonzero(is_native | is_replica)
        assigned_rows = rows.take(row_idx)
        return pa.table(
            {
                **{
                    name: assigned_rows[name]
                    for name in ("doc_id", "copies", "shingles")
                },
                "region": candidates["doc_id"].take(pivots[cell_idx]),
                "native": is_native[row_idx, cell_idx],
                "core": (
                    is_native & (distances <= space.radius / 2 - ROUNDING_TOLERANCE)
                )[row_idx, cell_idx],
                "parent_load": assigned_rows["load"],
            }
        )

    return (
        members.withColumn("slice", pmod(xxhash64("doc_id"), col("slices")))
        .groupBy("region", "slice")
        .cogroup(pivot_candidates.groupBy("parent", "slice"))
        .applyInArrow(
            assign_cells,
            "doc_id long, copies long, shingles array<long>, region long, native boolean, core boolean, "
            "parent_load long",
        )
    )


def _join_within_regions(
    members: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    """Self-join each region, emitting link counts and a spanning forest instead of all matching pairs.

    Regions that are still oversized are partitioned into separate slices of core members, other native members and
    replicas, and each task compares a pair of slices. Core members are linked to each other without comparison,
    and replicas are never compared with each other.
    """
    region_layouts = materialize(
        members.groupBy("region")
        .agg(
            ceil(_load("core") / capacity).alias("cores"),
            ceil(_load("native AND NOT core") / capacity).alias("rims"),
            ceil(_load("NOT native") / capacity).alias("guests"),
            expr("sum(IF(core, copies, 0)) AS core_copies"),
            _load("true").alias("load"),
        )
        .filter(col("load") > capacity)
    )
    sliced_members = lookup_join(
        members, region_layouts, ["region"], "left", spread_by=["doc_id"]
    ).withColumn(
        "slice",
        expr("""CASE WHEN load IS NULL THEN 0
                    WHEN core THEN pmod(xxhash64(doc_id), cores)
                    WHEN native THEN cores + pmod(xxhash64(doc_id), rims)
                    ELSE cores + rims + pmod(xxhash64(doc_id), guests) END"""),
    )
    partner_slices_sql = """IF(load IS NULL, array(0L), filter(
        sequence(0, cores + rims + guests - 1), n -> greatest(n, slice) >= cores AND least(n, slice) < cores + rims))"""
    tiles = sliced_members.withColumn(
        "partner", explode(expr(partner_slices_sql))
    ).selectExpr(
        "region",
        "least(slice, partner) AS low",
        "greatest(slice, partner) AS high",
        "native AND slice <= partner AS native",
        "doc_id",
        "copies",
        "shingles",
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        is_native = tile["native"].to_numpy()
        copies = tile["copies"].to_numpy()
        space = JaccardSpace(from_arrow_lists(tile["shingles"]), threshold)
        link_batches = space.links(
            np.flatnonzero(is_native),
            np.flatnonzero(~is_native),
            tile["low"][0] == tile["high"][0],
        )
        links = np.concatenate([np.empty((2, 0), int), *link_batches], axis=1)
        degrees = np.bincount(
            links.ravel(), copies[links[::-1].ravel()], len(tile)
        ).astype(np.int64)
        doc_ids = tile["doc_id"].to_numpy()
        has_links = degrees > 0
        roots = doc_ids[find_component_roots(len(tile), links)]
        return pa.table(
            {
                "doc_id": doc_ids[has_links],
                "root": roots[has_links],
                "n_links": degrees[has_links],
            }
        )

    tile_links = tiles.groupBy("region", "low", "high").applyInArrow(
        join_tile, "doc_id long, root long, n_links long"
    )
    core_members = sliced_members.filter("core AND load IS NOT NULL")
    return tile_links.union(
        core_members.selectExpr(
            "doc_id", "region AS root", "core_copies - copies AS n_links"
        )
    )
