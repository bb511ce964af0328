"""Numpy helpers for the work that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

_BLOCK_SIZE = 128 * 1024


def _doubling_steps(width: int) -> Iterator[int]:
    """The shifts by which windows of one value, joined in pairs, grow to ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _odd_multiplier(number: int) -> np.uint64:
    return np.uint64(xxh64_intdigest(b"", seed=number) | 1)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values. Its high bits are the best mixed."""
    hashes = values.astype(np.uint64)
    for number, step in enumerate(_doubling_steps(width)):
        joined = hashes[:-step] * _odd_multiplier(number)
        joined += hashes[step:]
        hashes = joined
    hashes *= _odd_multiplier(64 + width)
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value begins a run of equal values."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def duplicate_mask(heads: np.ndarray) -> np.ndarray:
    """Given :func:`run_heads`, whether each value has an equal neighbor."""
    accompanied = ~heads
    accompanied[:-1] |= ~heads[1:]
    return accompanied


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def count_hashed_ngrams(
    codes: np.ndarray, widths: Sequence[int], bits: int, also: Sequence[np.ndarray] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hash all n-grams of the given widths into ``2 ** bits`` slots: the slots in use, and the count of each.

    ``also`` holds further 64-bit hashes to count. A long text is hashed block by block, in bounded memory.
    """

    def slots_from(start: int, extra: Sequence[np.ndarray]) -> np.ndarray:
        hashes = [
            rolling_hashes(codes[start : start + _BLOCK_SIZE + width - 1], width)
            for width in widths
        ]
        return (np.concatenate([*hashes, *extra]) >> np.uint64(64 - bits)).astype(
            np.int32
        )

    slots = slots_from(0, also)
    if len(codes) <= _BLOCK_SIZE:
        slots.sort()
        starts = np.flatnonzero(run_start_mask(slots))
        return slots[starts], np.diff(starts, append=len(slots))
    counts = np.bincount(slots, minlength=1 << bits)
    for start in range(_BLOCK_SIZE, len(codes), _BLOCK_SIZE):
        counts += np.bincount(slots_from(start, ()), minlength=1 << bits)
    return np.flatnonzero(counts), counts[counts > 0]


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column end to end, and the offsets at which they begin and the last one ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_arrow_lists(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Arrays as an Arrow column of lists."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *rows], dtype=dtype)
    )


def from_arrow_lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """An Arrow column of lists as arrays that share its memory."""
    rows = []
    for chunk in column.chunks:
        values, offsets = chunk.values.to_numpy(), chunk.offsets.to_pylist()
        rows += [values[start:end] for start, end in zip(offsets, offsets[1:])]
    return rows
