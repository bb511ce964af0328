"""Build word shingle sets for documents, and use corpus-wide shingle frequencies to prune similarity candidates."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    desc,
    explode,
    lit,
    row_number,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from playstar.llm.arrays import (
    flatten_binary_column,
    duplicate_mask,
    to_arrow_lists,
    run_start_mask,
    sorted_distinct,
    rolling_hashes,
)
from playstar.operators.skew import lookup_join
from playstar.storage.scratch import materialize, stored_step

_SHINGLE_BATCH_SIZE = 1_000_000
_PACKED_DDL = "bucket long, keys binary, values binary"


def hash_shingles(text: bytes, words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles of ``words`` words.

    A text with fewer words forms a single shingle. On bytes, ``lower`` only affects A to Z, and ``split`` only
    splits on ASCII whitespace.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    return sorted_distinct(
        rolling_hashes(word_hashes, min(words, len(word_hashes))).view(np.int64)
    )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield document IDs and shingle sets from rows of ``doc_id`` and ``bytes``, batched by shingle count."""
    doc_ids, sets, batch_size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["bytes"]):
            doc_ids.append(doc_id)
            sets.append(hash_shingles(text.as_py(), words))
            batch_size += max(len(sets[-1]), 16)
            if batch_size >= _SHINGLE_BATCH_SIZE:
                yield doc_ids, sets
                doc_ids, sets, batch_size = [], [], 0
    if doc_ids:
        yield doc_ids, sets


def compute_set_fingerprints(texts: DataFrame, words: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a ``fingerprint`` shared by documents with identical shingle sets."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_batches(batches, words):
            fingerprints = [xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_shingles": list(map(len, sets)),
                    "fingerprint": fingerprints,
                }
            )

    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, n_shingles long, fingerprint binary"
    )


def build_shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Replace the ``bytes`` column with ``shingles``, an array of shingle hashes."""

    def shingle_texts(column: pa.Array) -> pa.Array:
        return to_arrow_lists(
            [hash_shingles(text.as_py(), words) for text in column], np.int64
        )

    return texts.withColumn(
        "shingles", arrow_udf(shingle_texts, "array<long>")("bytes")
    ).drop("bytes")


def min_required_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size must share to reach the similarity threshold."""
    return (
        call_function(
            "div",
            size.cast("long") * threshold.numerator - 1,
            lit(threshold.denominator),
        )
        + 1
    )


@stored_step
def private_shingle_counts(
    texts: DataFrame, words: int, total_shingles: int
) -> DataFrame:
    """Compute ``n_private``, a lower bound on the number of shingles unique to each ``doc_id``.

    Only shingles with a positive hash are checked against the corpus. The rest are assumed to be shared, which
    halves the shuffle and keeps the bound valid. Tasks emit a shingle at most twice per batch, so one that appears
    in every document does not skew its bucket.
    """
    n_buckets = total_shingles // (2 * _SHINGLE_BATCH_SIZE) + 1

    def is_unique(shingles: np.ndarray) -> np.ndarray:
        order = np.argsort(shingles)
        unique = np.empty(len(shingles), bool)
        unique[order] = ~duplicate_mask(run_start_mask(shingles[order]))
        return unique

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_doc_ids, sets in _iter_shingle_batches(batches, words):
            shingles = np.concatenate(sets)
            doc_ids = np.repeat(batch_doc_ids, list(map(len, sets)))
            shingles, doc_ids = shingles[shingles > 0], doc_ids[shingles > 0]
            unique = is_unique(shingles)
            # Two copies are enough to mark a shingle as shared downstream.
            dups = np.repeat(sorted_distinct(shingles[~unique]), 2)
            yield _pack_pairs(
                np.append(shingles[unique], dups),
                np.append(doc_ids[unique], np.zeros_like(dups)),
                n_buckets,
            )

    def count_unique_shingles(bucket: pa.Table) -> pa.Table:
        shingles, doc_ids = _unpack_pairs(bucket)
        return pa.table(
            _pack_pairs(
                *np.unique(doc_ids[is_unique(shingles)], return_counts=True), n_buckets
            )
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        counts = pa.table(_unpack_pairs(bucket), ["doc_id", "n"]).group_by(
            "doc_id", use_threads=False
        )
        return counts.aggregate([("n", "sum")]).rename_columns({"n_sum": "n_private"})

    return (
        texts.mapInArrow(partition_shingles, _PACKED_DDL)
        .groupBy("bucket")
        .applyInArrow(count_unique_shingles, _PACKED_DDL)
        .groupBy("bucket")
        .applyInArrow(sum_counts, "doc_id long, n_private long")
    )


def _pack_pairs(keys: np.ndarray, values: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack 64-bit key-value pairs into one row per hash bucket, which shuffles much faster than one row per pair."""
    bucket_ids = (
        (rolling_hashes(keys, 1) >> np.uint64(32)) % np.uint64(n_buckets)
    ).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = pa.py_buffer(8 * np.append(starts, len(order)).astype(np.int32))
    columns = [
        pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(array[order])]
        )
        for array in (keys, values)
    ]
    return pa.record_batch(
        [bucket_ids[order[starts]].astype(np.int64), *columns],
        ["bucket", "keys", "values"],
    )


def _unpack_pairs(bucket: pa.Table) -> list[np.ndarray]:
    return [
        flatten_binary_column(bucket[name])[0].view(np.int64)
        for name in ("keys", "values")
    ]


@stored_step
def rare_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return prefix-filtered ``doc_id`` and ``shingle`` rows. Any two sets that meet the threshold share a shingle.

    If a set needs an overlap of n shingles, at least one of them lies outside its n - 1 most frequent. The rarest
    shared shingle satisfies this for both sets, so shingles from common passages can be pruned.
    """
    postings = sets.select(
        "doc_id",
        min_required_overlap(F.size("shingles"), threshold).cast("int").alias("needed"),
        explode("shingles").alias("shingle"),
    )
    shared_counts = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    return (
        lookup_join(postings, shared_counts, ["shingle"], spread_by=["doc_id"])
        .withColumn("rank", row_number().over(frequency_window))
        .filter("rank >= needed")
        .select("doc_id", "shingle")
    )
