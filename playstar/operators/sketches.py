"""Mergeable, bounded-size sketches for distinct counts, heavy hitters, set membership and column profiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from playstar.functions.json_values import NUMBER_TYPES
from playstar.operators.frames import create_literal_df

_MERGE_GROUPS = 512
_PROFILE_PRECISION = 12
_BLOOM_BLOCKS = 128 * 1024
_BLOOM_BLOCK_WORDS = 16
# With four bits set per key, this many keys per word gives a false positive rate of about 1%.
_BLOOM_WORD_KEYS = 5


def sketch_merge_key() -> Column:
    """Return a grouping key for a two-level merge, so that no single task receives every partition's sketch."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Return a HyperLogLog cardinality estimate that depends only on the set of input values.

    An unmerged sketch uses a running estimator that is sensitive to insertion order. Unioning the
    sketch with itself forces a register-based estimate.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def find_heavy_hitters(
    rows: DataFrame, value: Column, min_share: float, tolerance: float
) -> DataFrame:
    """Return each frequent non-null ``value`` with its count ``estimate`` and the exact ``total`` count.

    Every value with at least ``min_share`` of the total is reported, and none with less than
    ``min_share - tolerance``. Only sketches are shuffled, regardless of cardinality.
    """
    # A frequent-items sketch with k counters has an error of at most 3.5 / k of the total; allow half the tolerance.
    num_counters = math.ceil(7 / tolerance)
    cutoff = min_share - tolerance / 2
    return (
        rows.select(value.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(sketch_merge_key())
        .agg(
            expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            expr("count(*) AS total"),
        )
        # Without a grouping key an empty partition would emit an empty sketch, which Spark cannot serialize.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            expr("sum(total) AS total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / (min_share - tolerance))}))",
            "total",
        )
        .filter(col("count") >= col("total") * cutoff)
        .selectExpr("item AS value", "count AS estimate", "total")
    )


def fits_bloom_filter(key_count: int) -> bool:
    """Return whether ``key_count`` is within the capacity of :func:`apply_bloom_filter`."""
    return key_count <= _BLOOM_BLOCKS * _BLOOM_BLOCK_WORDS * _BLOOM_WORD_KEYS


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus some false positives, without shuffling ``rows``.

    The keys populate a Bloom filter of at most 16 MB, which is broadcast as a table of its non-empty blocks. It is
    sized for about ten million keys; beyond that, the false positive rate increases.
    """
    return split_by_bloom_filter(rows, keys_df)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches (see :func:`apply_bloom_filter`) and definite non-matches."""
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in keys_df.columns]
    )
    block_index = pmod(shiftright(key_hash, 28), _BLOOM_BLOCKS)
    word_index = pmod(shiftright(key_hash, 24), _BLOOM_BLOCK_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    hash_cols = {
        "_hash": key_hash,
        "_block": block_index,
        "_word": word_index.cast("int"),
    }
    words_sql = ", ".join(
        f"bit_or(IF(_word = {i}, _bits, 0))" for i in range(_BLOOM_BLOCK_WORDS)
    )
    bloom_df = (
        keys_df.withColumns(hash_cols)
        .withColumn("_bits", expr(bitmask_sql))
        .groupBy(col("_block").alias("_filled"))
        .agg(expr(f"array({words_sql}) AS _words"))
    )
    might_contain = expr(f"_block = _filled AND (({bitmask_sql}) & ~_words[_word]) = 0")
    hashed_df, bloom_df = rows.withColumns(hash_cols), broadcast(bloom_df)
    return tuple(
        hashed_df.join(bloom_df, might_contain, how).drop(*hash_cols)
        for how in ("left_semi", "left_anti")
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute a mergeable profile row per column in one pass: counts, min/max and a distinct-count sketch."""

    def build_profile_sql(name: str, dtype: str) -> str:
        quoted_name = f"`{name}`"
        is_numeric = dtype in NUMBER_TYPES
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({quoted_name}) AS null_count,
            hll_sketch_agg(IF({quoted_name} IS NULL, NULL, xxhash64({quoted_name})), {_PROFILE_PRECISION}) AS sketch,
            double({f"min({quoted_name})" if is_numeric else "NULL"}) AS min_number,
            double({f"max({quoted_name})" if is_numeric else "NULL"}) AS max_number,
            bigint({f"max(octet_length({quoted_name}))" if dtype == "string" else "NULL"}) AS max_bytes)"""

    profiles = ", ".join(build_profile_sql(name, dtype) for name, dtype in rows.dtypes)
    partial_df = rows.groupBy(sketch_merge_key()).agg(
        expr(f"array({profiles}) AS profiles")
    )
    defaults_df = create_literal_df(
        rows.sparkSession,
        [(name, 0, 0) for name in rows.columns],
        "column_name string, row_count bigint, null_count bigint",
    )
    return merge_profiles(
        partial_df.selectExpr("inline(profiles)").unionByName(
            defaults_df, allowMissingColumns=True
        )
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge partial profiles into a single profile per column."""
    return profiles.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        hll_union_agg("sketch").alias("sketch"),
        F.min("min_number").alias("min_number"),
        F.max("max_number").alias("max_number"),
        F.max("max_bytes").alias("max_bytes"),
    )
