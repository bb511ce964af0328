"""Similarity joins that generate candidate pairs from signatures to avoid an all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    levenshtein,
    monotonically_increasing_id,
    pmod,
)

from playstar.operators.ranking import top_k_per_group
from playstar.operators.skew import lookup_join, tiled_join, with_group_aggregates
from playstar.session import shuffle_partitions
from playstar.storage.scratch import materialize

_HASHES_PER_BAND = 5
_BANDS_PER_ROW = 8
_ITEMS_PER_TASK = 10_000


def edit_distance_join(
    queries_df: DataFrame, texts_df: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Join each ``query`` to every ``text`` with matching keys and an edit ``distance`` of at most ``max_edits``.

    Each text is split into ``max_edits + 1`` segments. Any match leaves at least one segment intact and shifts it
    by a bounded offset, so a query is compared only with texts that share a segment near the expected position
    (Li et al., "Pass-Join", 2011). There are no false negatives; a pair appears once per matching segment.
    """
    num_segments = max_edits + 1
    start = f"(size * segment div {num_segments})"
    length = f"(size * (segment + 1) div {num_segments} - {start})"
    alignments_sql = ", ".join(
        f"struct({segment} AS segment, {shift} AS shift, length(query) - ({length_diff}) AS size)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    probes_df = (
        queries_df.selectExpr("*", f"inline(array({alignments_sql}))")
        .filter(
            f"size >= 0 AND {start} + shift >= 0 AND {start} + shift + {length} <= length(query)"
        )
        .withColumn(
            "_signature",
            expr(
                f"xxhash64(size, segment, substr(query, {start} + shift + 1, {length}))"
            ),
        )
        .drop("segment", "shift", "size")
    )
    index_df = (
        texts_df.selectExpr(
            "*", "length(text) AS size", f"explode(sequence(0, {max_edits})) AS segment"
        )
        .withColumn(
            "_signature",
            expr(f"xxhash64(size, segment, substr(text, {start} + 1, {length}))"),
        )
        .drop("segment", "size")
    )
    return (
        lookup_join(probes_df, index_df, [*keys, "_signature"])
        .withColumn("distance", levenshtein("query", "text", max_edits))
        .filter("distance >= 0")
        .drop("_signature")
    )


def _build_weighted_baskets(members_df: DataFrame, min_copies: int) -> DataFrame:
    """Return each multi-item basket's ``size`` and ``weight``, collapsing ``min_copies`` or more identical baskets."""
    fingerprint = expr(
        "struct(bit_xor(xxhash64(item)), bit_xor(xxhash64(1, item))) AS content"
    )
    baskets_df = materialize(
        members_df.groupBy("basket")
        .agg(count("*").alias("size"), fingerprint)
        .filter("size > 1")
    )
    groups_df = baskets_df.groupBy("content").agg(
        F.min("basket").alias("first"), count("*").alias("weight")
    )
    weighted_df = lookup_join(
        baskets_df,
        materialize(groups_df.filter(col("weight") >= min_copies)),
        ["content"],
        "left",
    )
    return materialize(
        weighted_df.filter("first IS NULL OR first = basket").selectExpr(
            "basket", "size", "nvl(weight, 1) AS weight"
        )
    )


def find_frequent_pairs(members_df: DataFrame, min_count: int) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_count`` baskets, with their exact ``count`` and ``lift``.

    ``members_df`` has ``basket`` and ``item`` columns. Each result pair is ordered so that ``item_a < item_b``.

    Items below the minimum support are pruned first. Each remaining item defers its ``min_count - 1`` largest
    baskets, and no pair is generated from a basket that both items defer. A qualifying pair must co-occur in at
    least one other basket, and its skipped baskets are added back by intersecting the two short deferred lists.
    The largest baskets are therefore fully counted without generating any pairs. Identical baskets that occur at
    least ``min_count`` times are expanded once, with a weight; all of their pairs qualify.
    """
    if min_count < 1:
        raise ValueError("min_count must be at least 1")
    members_df = materialize(members_df.select("basket", "item").distinct())
    (basket_count,) = members_df.agg(count_distinct("basket")).first()
    support_df = materialize(
        members_df.groupBy("item")
        .agg(count("*").alias("support"))
        .filter(f"support >= {min_count}")
    )
    members_df = materialize(lookup_join(members_df, support_df, ["item"], "left_semi"))
    weighted_df = lookup_join(
        members_df, _build_weighted_baskets(members_df, min_count), ["basket"]
    )
    deferred_df = top_k_per_group(
        weighted_df.filter("weight = 1"), ["item"], min_count - 1, "size", ["basket"]
    )
    items_df = materialize(
        support_df.join(
            deferred_df.groupBy("item").agg(collect_list("basket").alias("aside")),
            "item",
            "left",
        )
        .withColumn("aside", coalesce("aside", array()))
        .withColumn("code", monotonically_increasing_id())
    )

    encoded_df = lookup_join(
        weighted_df, items_df.drop("support"), ["item"]
    ).selectExpr(
        "basket",
        "size",
        "weight",
        "code",
        "aside",
        "array_contains(aside, basket) AS is_aside",
    )
    probes_df = encoded_df.filter("NOT is_aside").selectExpr(
        "basket", "size", "code AS probe", "aside AS probe_aside"
    )
    pairs_df = (
        tiled_join(probes_df, encoded_df, "basket", "size", "code")
        .filter("is_aside OR probe < code")
        .selectExpr(
            "least(probe, code) AS one",
            "greatest(probe, code) AS other",
            "weight",
            "IF(arrays_overlap(aside, probe_aside), size(array_intersect(aside, probe_aside)), 0) AS skipped",
        )
        .groupBy("one", "other", "skipped")
        .agg((F.sum("weight") + col("skipped")).alias("count"))
        .filter(col("count") >= min_count)
    )
    for side in ("one", "other"):
        lookup_df = items_df.selectExpr(
            f"code AS {side}",
            f"item AS {side}_item",
            f"double(support) AS {side}_support",
        )
        pairs_df = lookup_join(pairs_df, lookup_df, [side])
    return pairs_df.selectExpr(
        "least(one_item, other_item) AS item_a",
        "greatest(one_item, other_item) AS item_b",
        "count",
        f"double(count) * {basket_count} / (one_support * other_support) AS lift",
    )


def find_similar_sets(
    members_df: DataFrame, threshold: float, min_size: int, miss_rate: float
) -> DataFrame:
    """Return pairs of owners whose sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``members_df`` has ``owner`` and ``item`` columns. Each result has ``owner_a < owner_b`` and their ``shared``
    item count. MinHash candidates are verified against the full sets, so reported values are exact. The false
    negative rate is ``miss_rate`` for pairs at the threshold and much lower for more similar pairs.
    Identical sets are deduplicated before the search.
    """
    members_df = materialize(members_df.select("owner", "item").distinct())
    fingerprint = expr(
        "struct(bit_xor(xxhash64(0, item)) AS low, bit_xor(xxhash64(1, item)) AS high)"
    )
    owners_df = materialize(
        members_df.groupBy("owner")
        .agg(count("*").alias("size"), fingerprint.alias("fingerprint"))
        .filter(col("size") >= min_size)
    )
    owners_df = materialize(
        with_group_aggregates(
            owners_df, ["size", "fingerprint"], leader=F.min("owner"), copies=count("*")
        )
    )
    representatives_df = owners_df.filter("owner = leader")

    unique_sets_df = lookup_join(
        members_df, representatives_df.select("owner", "size"), ["owner"]
    )
    candidates_df = materialize(
        _find_minhash_candidates(unique_sets_df, threshold, miss_rate)
    )
    verified_df = (
        lookup_join(members_df, candidates_df, ["owner"])
        .join(
            members_df.withColumnRenamed("owner", "other"),
            ["other", "item"],
            "left_semi",
        )
        .groupBy("owner", "other", "both_sizes")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "owner AS leader",
            "other",
            "shared",
            "shared / (both_sizes - shared) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )
    identical_df = representatives_df.filter("copies > 1").selectExpr(
        "leader", "leader AS other", "size AS shared", "1D AS similarity"
    )
    return _expand_to_owner_pairs(
        materialize(verified_df.unionByName(identical_df)), owners_df
    )


def _find_minhash_candidates(
    members_df: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return pairs of owners with compatible set sizes whose MinHash signatures match in at least one LSH band."""
    band_match_prob = threshold**_HASHES_PER_BAND
    num_bands = (
        1
        if band_match_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob))
    )
    # Pack several bands into each aggregate row, because the group lookup costs more than the hashing.
    seeds = batched(range(_BANDS_PER_ROW * _HASHES_PER_BAND), _HASHES_PER_BAND)
    signatures = [
        f"xxhash64({', '.join(f'min(xxhash64(hash + {seed}))' for seed in band)})"
        for band in seeds
    ]
    # Keep each set in few partitions so its hashes are aggregated map-side; only very large sets span many.
    salt = pmod(F.hash("item"), ceil(col("size") / _ITEMS_PER_TASK))
    buckets_df = materialize(
        members_df.repartition(
            shuffle_partitions(members_df.sparkSession), "owner", salt
        )
        .selectExpr("owner", "size", "xxhash64(item) AS item")
        .selectExpr(
            "*", f"explode(sequence(1, {num_bands}, {_BANDS_PER_ROW})) AS first_band"
        )
        .selectExpr(
            "owner",
            "size",
            "first_band",
            "shiftright(xxhash64(item, first_band), 1) AS hash",
        )
        .groupBy("owner", "size", "first_band")
        .agg(expr(f"array({', '.join(signatures)}) AS buckets"))
        .selectExpr("owner", "size", "explode(buckets) AS bucket")
    )
    bucket_sizes_df = (
        buckets_df.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    collisions_df = lookup_join(buckets_df, bucket_sizes_df, ["bucket"])
    other_owners_df = collisions_df.selectExpr(
        "bucket", "crowd", "owner AS other", "size AS other_size"
    )
    return (
        tiled_join(collisions_df, other_owners_df, "bucket", "crowd", "other")
        .filter(
            f"owner < other AND least(size, other_size) / greatest(size, other_size) >= {threshold}D"
        )
        .selectExpr("owner", "other", "size + other_size AS both_sizes")
        .distinct()
    )


def _expand_to_owner_pairs(pairs_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Expand each pair of representatives (``leader``, ``other``) to all pairs of owners of those two sets."""
    copy_counts_df = owners_df.filter("owner = leader").selectExpr(
        "leader AS other", "copies"
    )
    left_df = lookup_join(owners_df.select("leader", "owner"), pairs_df, ["leader"])
    right_df = owners_df.selectExpr("leader AS other", "copies", "owner AS other_owner")
    return (
        tiled_join(
            lookup_join(left_df, copy_counts_df, ["other"]),
            right_df,
            "other",
            "copies",
            "other_owner",
        )
        .filter("leader != other OR owner < other_owner")
        .selectExpr(
            "least(owner, other_owner) AS owner_a",
            "greatest(owner, other_owner) AS owner_b",
            "shared",
            "similarity",
        )
    )
