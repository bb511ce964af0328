"""Suffix array construction within a single task, using bucket-pointer refinement.

Based on Schuermann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007), with the sort
depth limited to what deduplication requires.
"""

from __future__ import annotations

import numpy as np

from playstar.llm.arrays import duplicate_mask, run_start_mask

_QGRAM_BYTES = 8
_SUFFIX_BATCH_SIZE = 16_384


def _encode_qgrams(text: np.ndarray) -> np.ndarray:
    """Encode the eight bytes starting at each position as an integer, preserving lexicographic order."""
    padded = np.concatenate([text, np.zeros(_QGRAM_BYTES, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, sorted by at least their first ``depth`` bytes.

    Suffixes are first bucketed by their leading q-gram, and each has a pointer that identifies its bucket. A
    bucket whose suffixes share a prefix of ``offset`` bytes is refined by sorting on the pointers ``offset``
    positions ahead, and its sub-buckets are refined in turn. Pointers are updated immediately, so later sorts
    reuse the ordering established by earlier ones.
    """
    suffixes = np.argsort(_encode_qgrams(text)).astype(np.int32)
    initial_start_mask = run_start_mask(_encode_qgrams(text)[suffixes])
    pointers = np.full(len(text) + depth, -1, np.int32)

    def update_bucket_pointers(
        indices: np.ndarray, start_mask: np.ndarray
    ) -> np.ndarray:
        """Start a bucket wherever ``start_mask`` is set, and return the indices in non-singleton buckets."""
        pointers[suffixes[indices]] = np.maximum.accumulate(
            np.where(start_mask, indices, 0)
        )
        return indices[duplicate_mask(start_mask)]

    def refine_buckets(indices: np.ndarray) -> None:
        for offset in range(_QGRAM_BYTES, depth, _QGRAM_BYTES):
            if not len(indices):
                break
            positions = suffixes[indices]
            sort_keys = (
                pointers[positions] * np.int64(len(text) + 1)
                + pointers[positions + offset]
            )
            order = np.argsort(sort_keys, kind="stable")
            suffixes[indices] = positions[order]
            indices = update_bucket_pointers(indices, run_start_mask(sort_keys[order]))

    unsorted_indices = update_bucket_pointers(
        np.arange(len(text), dtype=np.int32), initial_start_mask
    )
    bucket_starts = pointers[suffixes[unsorted_indices[::_SUFFIX_BATCH_SIZE]]]
    for bucket_batch in np.split(
        unsorted_indices, np.searchsorted(unsorted_indices, bucket_starts)
    ):
        refine_buckets(bucket_batch)
    return suffixes


def mark_repeat_starts(
    text: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of ``eligible`` positions whose next ``length`` bytes also occur at another eligible position.

    Matching suffixes are adjacent in the suffix array. Eligible positions must have at least ``length`` bytes left.
    """
    suffixes = sort_suffixes(text, length)
    suffixes = suffixes[eligible[suffixes]]
    left, right = suffixes[:-1], suffixes[1:]
    qgrams = _encode_qgrams(text)
    qgrams >>= np.uint64(8 * max(_QGRAM_BYTES - length, 0))
    for offset in (
        max(length - _QGRAM_BYTES, 0),
        *range(0, length - _QGRAM_BYTES, _QGRAM_BYTES),
    ):
        is_match = qgrams[left + offset] == qgrams[right + offset]
        left, right = left[is_match], right[is_match]
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[left] = is_duplicate[right] = True
    return is_duplicate
