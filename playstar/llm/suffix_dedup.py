"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using suffix arrays.

The suffix array of a full corpus does not fit on one machine, so it is built in shards:

1. Each suffix gets an *anchor* (a minimizer): the smallest q-gram hash in its first ``length`` bytes. Suffixes that
   share those bytes share the anchor. Adjacent suffixes usually do too, so they are shuffled as one *chunk*.
2. A chunk whose anchor occurs nowhere else cannot contain a duplicate and is skipped.
3. Identical chunks are counted and sorted only once. Anchors that are still skewed are split using longer q-grams.
4. Chunks are hash-partitioned into shards by anchor. Each shard's suffixes are sorted by bucket-pointer refinement,
   and adjacent entries with a common prefix of ``length`` bytes are duplicates.

Anchors only determine the shard, so their hash collisions cannot change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from playstar.llm.arrays import (
    flatten_binary_column,
    run_start_mask,
    rolling_hashes,
    rolling_min,
)
from playstar.llm.columns import (
    digest,
    join_documents,
    let,
    to_utf8_bytes,
    with_document_results,
)
from playstar.llm.suffix_array import mark_repeat_starts
from playstar.operators.frames import union_all
from playstar.operators.skew import lookup_join
from playstar.storage.scratch import materialize, stored_step

_SCAN_BYTES = 64 * 1024
_MAX_CHUNK_BYTES = 8 * 1024


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, shard_bytes: int = 512 * 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Text is compared as UTF-8 bytes. All occurrences are removed, including those that overlap or fall within one
    document, and matches never cross document boundaries. Every input row is returned with its ``text``
    deduplicated and these columns added, replacing any of the same name:

    - ``n_bytes``: the size before removal.
    - ``spans``: the maximal removed ranges, as byte offsets ``start`` and ``end`` (exclusive).
    - ``kept_bytes``: the exact remaining bytes. ``text`` also drops any character that a span partially covers.

    Null text has no bytes and stays null. Duplicate rows make their entire text a duplicate. Rows with a null
    ``doc_id`` are excluded from matching and keep their text. ``shard_bytes`` sets how much text a task sorts at once.
    """
    spans = repeated_spans(docs, length, shard_bytes)
    text_bytes = to_utf8_bytes()
    return (
        with_document_results(docs, spans)
        .withColumn("spans", coalesce("spans", array()))
        .withColumns(
            {
                "n_bytes": octet_length(text_bytes).cast("long"),
                "kept_bytes": let(
                    text_bytes, lambda data: _remove_spans(data, whole_characters=False)
                ).cast("binary"),
                "text": when(F.size("spans") == 0, col("text")).otherwise(
                    let(
                        text_bytes,
                        lambda data: _remove_spans(data, whole_characters=True),
                    )
                ),
            }
        )
    )


@stored_step
def repeated_spans(
    docs: DataFrame, length: int = 200, shard_bytes: int = 512 * 1024
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` that :func:`remove_duplicate_substrings` removes, for affected documents."""
    if length < 1:
        raise ValueError("length must be positive")
    texts = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes().alias("bytes")
    ).filter("doc_id IS NOT NULL")
    gram = math.ceil(length / 6)
    chunks = _cut_pieces(texts, _places_sharing_an_anchor(texts, length, gram), length)
    chunks = union_all(_split_skewed_anchors(chunks, length, gram, shard_bytes))
    duplicate_spans = _repeats_within_pieces(
        _distinct_pieces(chunks), length, shard_bytes
    )
    return (
        lookup_join(
            chunks.drop("anchor", "bytes"),
            duplicate_spans,
            ["piece"],
            spread_by=["doc_id", "start"],
        )
        .groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(start + first AS start, start + last + folded AS end))) AS spans"
            )
        )
        .withColumn("spans", let(col("spans"), _merge_spans))
    )


def _iter_anchored_chunks(
    column: pa.Array, length: int, gram: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split texts into chunks whose suffixes share an anchor.

    Yields arrays of each chunk's row index, start offset, size in bytes, anchor, and whether the anchor recurs
    nearby, as it does in a chunk with internal duplicates.
    """
    data, offsets = flatten_binary_column(column)
    for base in range(0, len(data) - length + 1, _SCAN_BYTES):
        qgram_hashes = rolling_hashes(
            data[base : base + _SCAN_BYTES + length - 1], gram
        )
        anchors = rolling_min(qgram_hashes, length - gram + 1)
        start_mask = run_start_mask(anchors)
        start_mask[::_MAX_CHUNK_BYTES] = True
        text_ends = (
            offsets[
                slice(*np.searchsorted(offsets, [base, base + len(anchors) + length]))
            ]
            - base
        )
        boundaries = np.concatenate([text_ends, text_ends - length + 1])
        start_mask[boundaries[(boundaries >= 0) & (boundaries < len(start_mask))]] = (
            True
        )

        starts = np.flatnonzero(start_mask)
        sizes = np.diff(starts, append=len(anchors)) + length - 1
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + starts + length <= offsets[rows + 1]
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]
        rows = rows[in_bounds]
        anchors = anchors[starts]
        relative_starts = (base + starts - offsets[rows]).astype(np.int32)
        lowest_hashes = np.sort(qgram_hashes[qgram_hashes <= anchors.max(initial=0)])
        recurs = (
            np.searchsorted(lowest_hashes, anchors, "right")
            - np.searchsorted(lowest_hashes, anchors)
            > 1
        )
        yield rows, relative_starts, sizes.astype(np.int32), anchors.view(
            np.int64
        ), recurs


@stored_step
def _places_sharing_an_anchor(texts: DataFrame, length: int, gram: int) -> DataFrame:
    def locate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, *columns in _iter_anchored_chunks(batch["bytes"], length, gram):
                names = ["doc_id", "start", "size", "anchor", "recurs"]
                yield pa.record_batch([batch["doc_id"].take(rows), *columns], names)

    chunks = materialize(
        texts.mapInArrow(
            locate_chunks,
            "doc_id long, start int, size int, anchor long, recurs boolean",
        )
    )
    anchors = chunks.groupBy("anchor").agg(expr("sum(IF(recurs, 2, 1)) > 1 AS shared"))
    shared_anchors = materialize(anchors.filter("shared").select("anchor"))
    return lookup_join(chunks.drop("recurs"), shared_anchors, ["anchor"], "left_semi")


@stored_step
def _cut_pieces(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    positions = (
        places.distinct()
        .groupBy("doc_id")
        .agg(expr("collect_list(struct(start, size, anchor)) AS places"))
    )
    # Slice before exploding to avoid copying the full text for every chunk.
    slices = "transform(sort_array(places), p -> struct(p.start, p.anchor, substr(bytes, p.start + 1, p.size) AS bytes))"
    return (
        join_documents(texts, positions)
        .selectExpr("doc_id", "0 AS folded", f"inline({slices})")
        .filter(octet_length("bytes") >= length)
        .withColumn("piece", digest(col("bytes")))
    )


def _split_skewed_anchors(
    pieces: DataFrame, length: int, gram: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield chunks covering the same suffixes, re-anchored until each anchor's distinct chunks fit in one shard.

    A line or passage that appears in many documents with different context skews its anchors. Longer q-grams
    include more of that context, and once they reach ``length``, all suffixes of an anchor have the same prefix.
    """
    while gram < length:
        skewed_anchors = materialize(
            pieces.selectExpr("anchor", "piece", "octet_length(bytes) AS size")
            .distinct()
            .groupBy("anchor")
            .agg(F.sum("size").alias("size"))
            .filter(col("size") > shard_bytes)
            .select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        yield lookup_join(pieces, skewed_anchors, ["anchor"], "left_anti")
        gram = length - (length - gram) // 4
        pieces = materialize(
            _reanchor_chunks(
                lookup_join(pieces, skewed_anchors, ["anchor"], "left_semi"),
                length,
                gram,
            )
        )
    yield pieces


def _compress_periodic_chunk(
    chunk: bytes, length: int, margin: int
) -> list[tuple[int, int, int]]:
    """Compress a chunk that is periodic between its margins into ``(offset, size, omitted bytes)`` replacements.

    The suffixes in the first two periods contain every ``length``-byte substring of the periodic region twice. They
    represent the whole region, and the spans found in them are later extended by the number of omitted bytes.
    """
    inner = chunk[margin : len(chunk) - margin]
    period = inner.find(inner[:length], 1)
    size = length + 2 * period - 1
    edge_size = margin + length - 1
    if period < 1 or size >= len(inner) or inner[period:] != inner[:-period]:
        return [(0, len(chunk), 0)]
    return [
        (margin, size, len(inner) - size),
        *(
            [(0, edge_size, 0), (len(chunk) - edge_size, edge_size, 0)]
            if margin
            else []
        ),
    ]


def _reanchor_chunks(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Split chunks using a longer q-gram. Periodic text is compressed, as no q-gram under ``length`` can split it."""
    margin = length - gram

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, sizes, anchors, _ in _iter_anchored_chunks(
                batch["bytes"], length, gram
            ):
                chunks, is_long = (
                    np.column_stack([rows, starts, sizes, 0 * sizes, anchors]),
                    sizes > length + 3 * margin + 2,
                )
                compressed = [
                    (row, start + offset, *rest, anchor)
                    for row, start, size, _, anchor in chunks[is_long].tolist()
                    for offset, *rest in _compress_periodic_chunk(
                        batch["bytes"][row].as_py()[start : start + size],
                        length,
                        margin,
                    )
                ]
                rows, *columns = np.vstack([chunks[~is_long], *compressed]).T
                names = [*batch.column_names, "shift", "size", "more", "finer"]
                yield pa.record_batch([*batch.take(rows).columns, *columns], names)

    input_schema = "doc_id long, start int, folded int, anchor long, bytes binary"
    return (
        pieces.select("doc_id", "start", "folded", "anchor", "bytes")
        .mapInArrow(
            split_chunks,
            f"{input_schema}, shift long, size long, more long, finer long",
        )
        .selectExpr(
            "doc_id",
            "int(start + shift) AS start",
            "int(folded + more) AS folded",
            "xxhash64(anchor, finer) AS anchor",
            "substr(bytes, shift + 1, size) AS bytes",
        )
        .withColumn("piece", digest(col("bytes")))
    )


@stored_step
def _distinct_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("anchor", "bytes").agg(count("*").alias("copies"))


@stored_step
def _repeats_within_pieces(
    pieces: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the byte ranges ``[first, last)`` covered by duplicate substrings, keyed by chunk digest (``piece``)."""

    def search_shard(shard: pa.Table) -> pa.Table:
        text, offsets = flatten_binary_column(shard["bytes"])
        row_ids = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(offsets))
        eligible = (
            np.arange(len(text), dtype=np.int32)
            <= (offsets[1:] - length).astype(np.int32)[row_ids]
        )
        is_duplicate = mark_repeat_starts(text, eligible, length) | (
            eligible & (shard["copies"].to_numpy() > 1)[row_ids]
        )

        starts = np.flatnonzero(is_duplicate)
        is_span_start = run_start_mask(
            starts - np.arange(len(starts))
        ) | run_start_mask(row_ids[starts])
        span_starts = starts[is_span_start]
        span_ends = starts[np.roll(is_span_start, -1)] + length
        rows = row_ids[span_starts]
        bounds = [
            (positions - offsets[rows]).astype(np.int32)
            for positions in (span_starts, span_ends)
        ]
        return pa.table(
            [shard["piece"].take(rows), *bounds], ["piece", "first", "last"]
        )

    n_shards = (
        pieces.agg(F.sum(octet_length("bytes"))).first()[0] or 0
    ) // shard_bytes + 1
    return (
        pieces.select(
            pmod(xxhash64("anchor"), lit(n_shards)).alias("shard"), "bytes", "copies"
        )
        .withColumn("piece", digest(col("bytes")))
        .groupBy("shard")
        .applyInArrow(search_shard, "piece binary, first int, last int")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted, with no span nested inside another."""
    first_spans = F.filter(
        spans, lambda span, i: coalesce(span.start > get(spans, i - 1).end, lit(True))
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(a.start.alias("start"), b.end.alias("end")),
    )


def _remove_spans(text_bytes: Column, whole_characters: bool) -> Column:
    """Remove the row's ``spans`` and return the remaining bytes as a string."""

    def align_to_char_boundary(offset: Column, direction: int) -> Column:
        """Return the nearest offset in ``direction`` that does not point at a UTF-8 continuation byte."""
        boundary = offset + 3 * direction
        for position in (offset + 2 * direction, offset + direction, offset):
            is_continuation = substring(text_bytes, position + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            boundary = when(is_continuation, boundary).otherwise(position)
        return boundary

    def extract_segment(start: Column, end: Column) -> Column:
        if whole_characters:
            start = align_to_char_boundary(start, 1)
            end = align_to_char_boundary(end, -1)
        return substring(text_bytes, start + 1, greatest(end - start, lit(0))).cast(
            "string"
        )

    starts = array_prepend(col("spans")["end"], 0)
    ends = array_append(col("spans")["start"], octet_length(text_bytes))
    return array_join(zip_with(starts, ends, extract_segment), "")
