"""Mix corpus sources to target weights by upsampling and downsampling their documents.

Sources can have high cardinality (e.g. web domains), so they stay in a DataFrame and only scalar aggregates are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playstar.operators.ids import with_global_rank
from playstar.operators.skew import lookup_join
from playstar.storage.scratch import materialize, stored_step

_RANDOM_BITS = 53
_NUM_CANDIDATE_SEEDS = 16


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    ranked = with_global_rank(
        docs.select("source").distinct(), "rank", asc_nulls_last("source")
    )
    weights = array(*[lit(float(weight)) for weight in pattern])
    return ranked.select(
        "source",
        weights[((col("rank") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` size column computed from ``source_size`` and ``weight``.

    A total of ``budget`` times the combined source size is allocated in proportion to weight. Each target is capped
    at ``max_repeats`` times its source's size, and the excess is redistributed by weight until none exceeds its cap.
    """
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > cap
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * size_per_weight, cap))
        size_per_weight = max(
            size_per_weight,
            (budget * total_size - (capped_size or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


@stored_step
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row to include in the mix.

    ``weights`` provides the ``source`` and ``weight`` columns used for :func:`compute_source_targets`. A source's
    sampling ``rate`` is its target divided by its size. Each document gets ``floor(rate)`` copies, plus one more
    with probability equal to the fractional part. Sampling hashes ``doc_id`` and a seed, so it is deterministic
    across reruns and task retries. Sampling error can be large for sources with few documents, so each source tries
    several seeds derived from ``seed`` and uses the one that comes closest to its target. ``size`` is the per-row
    token count and defaults to :func:`word_count`.

    The result has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and
    ``copies``. Null is treated as a regular source. Sources with no weight or no words get zero copies. Duplicate
    rows count separately but share a random draw, as do rows with a null ``doc_id``. Other columns are ignored.
    """
    sized = materialize(docs.select("doc_id", _source_key(), _size_column(size)))
    rates = _source_rates(sized, weights, budget, max_repeats, seed)
    return lookup_join(sized, rates, ["key"]).select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        "rate",
        _sample_copy_count(col("seed")).alias("copies"),
    )


def replicate_rows(plan: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, adding a 1-based ``copy`` index."""
    return plan.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus with the same copy counts as :func:`plan_mix`, preserving all columns.

    Texts are only shuffled if there are too many sources to broadcast.
    """
    sized = materialize(docs.select("doc_id", _source_key(), _size_column(size)))
    rates = _source_rates(sized, weights, budget, max_repeats, seed)
    keyed_docs = docs.select("doc_id", _source_key(), struct("*").alias("row"))
    docs_with_rates = lookup_join(keyed_docs, rates, ["key"], spread_by=["doc_id"])
    return replicate_rows(
        docs_with_rates.withColumn("copies", _sample_copy_count(col("seed")))
    ).select("row.*")


def _source_key() -> Column:
    """Build a null-safe join key by wrapping ``source`` in a struct."""
    return struct("source").alias("key")


def _size_column(size: Column | None) -> Column:
    return (
        word_count(col("text")) if size is None else coalesce(size.cast("long"), lit(0))
    ).alias("size")


def _sample_copy_count(seed: Column) -> Column:
    uniform_draw = shiftrightunsigned(
        xxhash64("doc_id", seed), 64 - _RANDOM_BITS
    ) / float(1 << _RANDOM_BITS)
    return floor("rate") + (uniform_draw < col("rate") - floor("rate")).cast("long")


@stored_step
def _source_rates(
    sized: DataFrame, weights: DataFrame, budget: float, max_repeats: float, seed: int
) -> DataFrame:
    """Return each source's ``key``, ``source_size``, ``target``, ``rate`` and selected ``seed``."""
    sources = materialize(
        sized.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_key()).agg(
                F.max("weight").cast("double").alias("weight")
            ),
            "key",
            "left",
        )
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rates = compute_source_targets(sources, budget, max_repeats).withColumn(
        "rate", rate
    )

    def compute_seed_error(seed_index: int) -> Column:
        candidate_seed = lit(seed * _NUM_CANDIDATE_SEEDS + seed_index).cast("long")
        return struct(
            F.abs(
                F.sum(col("size") * _sample_copy_count(candidate_seed)) - col("target")
            ).alias("miss"),
            candidate_seed.alias("seed"),
        )

    return (
        lookup_join(sized, rates, ["key"])
        .groupBy("key", "source_size", "target", "rate")
        .agg(
            least(*map(compute_seed_error, range(_NUM_CANDIDATE_SEEDS)))["seed"].alias(
                "seed"
            )
        )
    )
