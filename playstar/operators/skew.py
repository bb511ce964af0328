"""Skew-resistant joins that keep partitions balanced when the data has hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playstar.operators.frames import create_literal_df
from playstar.operators.sizing import (
    estimate_shuffle_partitions_by_count,
    can_broadcast,
    estimate_shuffle_partitions,
)
from playstar.operators.sketches import apply_bloom_filter, find_heavy_hitters
from playstar.session import broadcast_limit, shuffle_partitions
from playstar.storage.scratch import as_file_scan, is_lineage_truncated

SALT_COLUMN = "_salt"

_MIN_SALT_BUCKETS = 64
_MAX_HOT_KEYS = 2048
_MEMBERS_PER_TILE = 512


def _detect_hot_keys(
    df: DataFrame, key_hashes: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Return the hash and salt bucket count of each key that is too large for one task, using a single pass.

    A key is hot if it exceeds a fixed share of the rows, so the result is small enough to broadcast regardless
    of input size. Milder skew is left to adaptive query execution (AQE).
    """
    num_buckets = max(
        2 * (num_partitions or shuffle_partitions(df.sparkSession)), _MIN_SALT_BUCKETS
    ) * len(key_hashes)
    min_share = 1 / min(num_buckets, _MAX_HOT_KEYS)
    heavy_hitters = find_heavy_hitters(
        df, explode(array(*key_hashes)), min_share, tolerance=min_share / 2
    ).collect()
    bucket_counts = [
        (key, math.ceil(num_buckets * estimate / total))
        for key, estimate, total in heavy_hitters
    ]
    return create_literal_df(
        df.sparkSession, bucket_counts, "_hot_key bigint, _pieces int"
    )


@dataclass(frozen=True)
class SaltedFrame:
    """A DataFrame whose hot keys are split across salt buckets.

    Salts must be deterministic across task retries. They are derived from the ``spread_by`` columns if given, and
    otherwise from row position in the files, which spreads even exact duplicates but may require a scratch copy.
    """

    source: DataFrame
    keys: Sequence[str]
    hot_keys: DataFrame
    spread_by: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str] = ()
    ) -> SaltedFrame:
        """Build a salted frame, detecting hot keys in one pass over the key columns."""
        df = df if spread_by else as_file_scan(df)
        return cls(df, keys, _detect_hot_keys(df, [xxhash64(*keys)]), spread_by)

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, SALT_COLUMN]

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        # Equal values of different types hash differently, so cast the keys on both sides to the source's types.
        keys = [
            col(name).try_cast(self.source.schema[name].dataType) for name in self.keys
        ]
        return (
            df.join(
                broadcast(self.hot_keys), xxhash64(*keys) == col("_hot_key"), "left"
            )
            .withColumn("_pieces", coalesce("_pieces", lit(1)))
            .withColumn(SALT_COLUMN, salt)
            .drop("_hot_key", "_pieces")
        )

    def rows(self) -> DataFrame:
        """Return the source rows, each assigned to one of its key's salt buckets."""
        salt_hash = F.hash(*self.spread_by or [monotonically_increasing_id()])
        return self._with_salt(self.source, pmod(salt_hash, col("_pieces")))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row across all of its key's salt buckets."""
        return self._with_salt(lookup_df, F.expr("explode(sequence(0, _pieces - 1))"))

    def join(self, lookup_df: DataFrame, how: str) -> DataFrame:
        return (
            self.rows()
            .join(self.replicate(lookup_df), self.join_keys, how)
            .drop(SALT_COLUMN)
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``.

    Skew is harmless if either side is within the broadcast threshold. Otherwise this uses a shuffle join and
    salts the hot keys of ``df``. If any columns distinguish rows with the same key, pass them as ``spread_by``:
    ``df`` is then computed twice instead of being copied to scratch storage.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot replicate its lookup side")
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if can_broadcast(df):
        return df.join(lookup_df, list(keys), how)
    return SaltedFrame.of(df, keys, spread_by).join(lookup_df, how)


def distinct_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Perform an inner :func:`lookup_join`, drop the join key and deduplicate, shuffling ``df`` only once.

    Duplicate rows get the same salt, so the join's shuffle also deduplicates them. Duplicates can then remain
    only where the lookup has the same values under multiple keys, and only those results are shuffled again.
    """
    if can_broadcast(lookup_df) or can_broadcast(df):
        return lookup_join(df, lookup_df.distinct(), [key]).drop(key).distinct()
    if is_lineage_truncated(df):
        num_partitions = estimate_shuffle_partitions_by_count(df)
    else:
        df = as_file_scan(df)
        num_partitions = estimate_shuffle_partitions(df)
    row_hash = F.hash(*df.columns)
    hot_keys_df = _detect_hot_keys(df, [xxhash64(key), row_hash], num_partitions)
    # Salting cannot separate identical rows, so deduplicate hot rows (identified by their 32-bit hashes) first.
    if hot_row_hashes := [
        hash_value
        for hash_value, _ in hot_keys_df.collect()
        if abs(hash_value) <= 2**31
    ]:
        df = df.filter(~row_hash.isin(hot_row_hashes)).union(
            df.filter(row_hash.isin(hot_row_hashes)).distinct()
        )
    salted = SaltedFrame(df, [key], hot_keys_df, spread_by=df.columns)
    shuffled_df = salted.rows().repartition(num_partitions, *salted.join_keys)

    def join_salted(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(salted.replicate(right_df), salted.join_keys).drop(
            *salted.join_keys
        )

    single_key_df, multi_key_df = _split_by_key_count(lookup_df, key)
    return join_salted(shuffled_df.distinct(), single_key_df).unionByName(
        join_salted(shuffled_df, multi_key_df).distinct()
    )


def _split_by_key_count(lookup_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split the distinct lookup rows by whether their values appear under a single key or multiple keys."""
    value_cols = [name for name in lookup_df.columns if name != key]
    keyed_df = lookup_df.filter(col(key).isNotNull())
    grouped_df = keyed_df.groupBy(*value_cols).agg(
        when(F.min(key) == F.max(key), F.min(key)).alias(key)
    )
    values_struct = struct(*value_cols).alias("_values")
    shared_values_df = grouped_df.filter(col(key).isNull()).select(values_struct)
    multi_key_df = (
        keyed_df.select("*", values_struct)
        .join(shared_values_df, "_values", "left_semi")
        .drop("_values")
    )
    return grouped_df.filter(col(key).isNotNull()), multi_key_df.distinct()


def join_hot_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join only the lookup rows for hot keys, exposing the join's skew without shuffling ``df``."""
    min_share = 1 / _MAX_HOT_KEYS
    hot_keys_df = find_heavy_hitters(
        df, xxhash64(key), min_share, tolerance=min_share / 2
    ).selectExpr("value AS _hot_key")
    hot_lookup_df = lookup_df.join(
        broadcast(hot_keys_df), xxhash64(key) == col("_hot_key"), "left_semi"
    )
    return df.join(broadcast(hot_lookup_df.distinct()), key, "left")


def join_lookups(
    df: DataFrame,
    lookups: Mapping[tuple[str, ...], DataFrame],
    spread_by: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join several lookups, each on its own join keys, detecting all hot keys in a single pass.

    If given, ``skewed_like`` is scanned instead so an expensive ``df`` is computed once. It only affects balancing.
    """
    shuffle_keys = [
        keys for keys, lookup_df in lookups.items() if not can_broadcast(lookup_df)
    ]
    skew_source_df = df if skewed_like is None else skewed_like
    hot_keys_df = (
        _detect_hot_keys(skew_source_df, [xxhash64(*keys) for keys in shuffle_keys])
        if shuffle_keys
        else None
    )
    for keys, lookup_df in lookups.items():
        if keys in shuffle_keys:
            df = SaltedFrame(df, keys, hot_keys_df, spread_by).join(lookup_df, "left")
        else:
            df = df.join(broadcast(lookup_df), list(keys), "left")
    return df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``keys_df``, using a broadcast semi-join or else a Bloom filter.

    Use before an exact join with a small batch to keep most of a large table out of the shuffle.
    """
    if can_broadcast(df) or broadcast_limit(df.sparkSession) < 0:
        return df
    if not can_broadcast(keys_df):
        return apply_bloom_filter(df, keys_df)
    return df.join(broadcast(keys_df), keys_df.columns, "left_semi")


class MultiLookupJoiner(AbstractContextManager):
    """Joins the same DataFrame to successive lookups, shuffling it at most once."""

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = df, list(keys)
        self._salted: SaltedFrame | None = None
        self._placed: DataFrame | None = None

    def join(
        self, lookup_df: DataFrame, as_large_as: DataFrame | None = None
    ) -> DataFrame:
        """Inner-join a lookup. If it is a join result, which Spark cannot size, pass ``as_large_as`` as a proxy."""
        if can_broadcast(lookup_df if as_large_as is None else as_large_as):
            return self._rows.join(broadcast(lookup_df), self._keys)
        if self._salted is None:
            self._salted = SaltedFrame.of(self._rows, self._keys)
            num_partitions = shuffle_partitions(lookup_df.sparkSession)
            keys = self._salted.join_keys
            self._placed = (
                self._salted.rows()
                .repartition(num_partitions, *keys)
                .sortWithinPartitions(*keys)
                .persist()
            )
        return self._placed.join(
            self._salted.replicate(lookup_df), self._salted.join_keys
        ).drop(SALT_COLUMN)

    def __exit__(self, *exc_info) -> None:
        if self._placed is not None:
            self._placed.unpersist()


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but without sending a whole group to one task.

    ``df`` is evaluated more than once, so pass a file scan or a materialized result.
    """
    aggregates_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup_join(df, aggregates_df, keys)


def tiled_join(
    probes_df: DataFrame,
    members_df: DataFrame,
    group_col: str,
    size_col: str,
    member_col: str,
) -> DataFrame:
    """Join each probe to all members of its group, for joins with high fan-out.

    Both sides carry the group's member count in ``size_col``. Members are hashed into tiles of a few hundred rows
    and probes are replicated to every tile, so a large group is spread across as many tasks as it needs.
    """
    num_tiles = ceil(col(size_col) / _MEMBERS_PER_TILE)
    num_partitions = shuffle_partitions(probes_df.sparkSession)
    tiled_df = members_df.withColumn(
        "_tile", pmod(xxhash64(member_col), num_tiles)
    ).drop(size_col)
    replicated_df = probes_df.withColumn(
        "_tile", explode(sequence(lit(0), num_tiles - 1))
    ).drop(size_col)
    return (
        replicated_df.repartition(num_partitions, group_col, "_tile")
        .join(
            tiled_df.repartition(num_partitions, group_col, "_tile").hint("merge"),
            [group_col, "_tile"],
        )
        .drop("_tile")
    )
