"""Task-local Voronoi partitioning for the Jaccard similarity join: distances, pivots, cells and their windows.

A region has an *inner* set of assigned members and an *outer* set of replicated members. It handles inner-inner
and inner-outer pairs. Splitting a region assigns each such pair that could match to exactly one of its cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from playstar.llm.arrays import duplicate_mask, run_start_mask, sorted_distinct

NUM_PIVOTS = 16
ROUNDING_TOLERANCE = 1e-9

_LEAF_PAIRS = 256
_MAX_MATRIX_ENTRIES = 4_000_000


class JaccardSpace:
    """A metric space of non-empty sets under the Jaccard distance. Sets are referenced by list index."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction) -> None:
        self.threshold = threshold
        self.radius = float(1 - threshold)
        self._sizes = np.array(list(map(len, sets)))
        # Only shingles shared by multiple sets contribute to an overlap, so keep just those and assign compact IDs.
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        run_starts = run_start_mask(shingles[order])
        shingle_ids = np.empty(len(shingles), np.int32)
        shingle_ids[order] = np.where(
            duplicate_mask(run_starts), np.cumsum(run_starts), 0
        )
        self._shared = [
            ids[ids > 0] for ids in np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        ]

    def _entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shared = [self._shared[member] for member in members]
        return np.repeat(
            np.arange(len(members)), list(map(len, shared))
        ), np.concatenate(shared)

    def _overlaps_and_unions(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        def build_incidence(
            num_rows: int,
            rows: np.ndarray,
            shingle_ids: np.ndarray,
            columns: np.ndarray,
        ) -> np.ndarray:
            column_indices = np.searchsorted(columns, shingle_ids).clip(
                max=len(columns) - 1
            )
            present = columns[column_indices] == shingle_ids
            matrix = np.zeros((num_rows, len(columns)), np.float32)
            matrix[rows[present], column_indices[present]] = 1
            return matrix

        left_entries = self._entries(left)
        right_entries = self._entries(right)
        common_ids = np.intersect1d(
            sorted_distinct(left_entries[1]),
            sorted_distinct(right_entries[1]),
            assume_unique=True,
        )
        overlaps = np.zeros((len(left), len(right)), np.int64)
        chunk_size = _MAX_MATRIX_ENTRIES // (len(left) + len(right)) + 1
        for start in range(0, len(common_ids), chunk_size):
            columns = common_ids[start : start + chunk_size]
            overlaps += (
                build_incidence(len(left), *left_entries, columns)
                @ build_incidence(len(right), *right_entries, columns).T
            ).astype(int)
        return overlaps, self._sizes[left, None] + self._sizes[right] - overlaps

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps, unions = self._overlaps_and_unions(left, right)
        return 1 - overlaps / unions

    def linked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that meet the similarity threshold, using exact integer arithmetic."""
        overlaps, unions = self._overlaps_and_unions(left, right)
        return (
            overlaps * self.threshold.denominator >= unions * self.threshold.numerator
        )

    def choose_pivots(self, candidates: np.ndarray) -> np.ndarray:
        """Greedily select pivots more than ``min(2 * radius, 0.5)`` apart.

        The windows of closer pivots would contain each other's cells.
        """
        is_separated = self.distances(candidates, candidates) > min(
            2 * self.radius, 0.5
        )
        selected: list[int] = []
        for index in range(len(candidates)):
            if is_separated[index, selected].all():
                selected.append(index)
        return candidates[selected]

    def cells(
        self, distances: np.ndarray, is_inner: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner and outer membership masks of each cell, given the member-to-pivot distances.

        An inner member stays inner in the cell of its nearest pivot. By the triangle inequality, a member can
        match an inner member of a cell only if that cell's pivot is at most two radii farther than its nearest. For
        a pair of inner members, only the one in the higher-indexed cell is replicated.
        """
        nearest = distances.argmin(axis=1)[:, None]
        cell_ids = np.arange(distances.shape[1])
        in_window = (
            distances
            <= distances.min(axis=1, keepdims=True)
            + 2 * self.radius
            + ROUNDING_TOLERANCE
        )
        return is_inner[:, None] & (cell_ids == nearest), in_window & (
            ~is_inner[:, None] | (cell_ids < nearest)
        )

    def links(
        self, inner: np.ndarray, outer: np.ndarray, include_inner_pairs: bool
    ) -> Iterator[np.ndarray]:
        """Yield each matching pair in a region once, in two-row arrays. Split recursively while it saves comparisons."""

        def count_pairs(region: tuple[np.ndarray, np.ndarray]) -> int:
            num_inner, num_outer = map(len, region)
            return (
                num_inner * num_outer
                + include_inner_pairs * num_inner * (num_inner - 1) // 2
            )

        num_pairs = count_pairs((inner, outer))
        members = np.concatenate([inner, outer])
        if num_pairs > _LEAF_PAIRS:
            pivots = self.choose_pivots(inner[:: len(inner) // NUM_PIVOTS + 1])
            is_inner = np.arange(len(members)) < len(inner)
            inner_masks, outer_masks = self.cells(
                self.distances(members, pivots), is_inner
            )
            outer_masks[is_inner] &= include_inner_pairs
            cells = [
                (members[inner_mask], members[outer_mask])
                for inner_mask, outer_mask in zip(inner_masks.T, outer_masks.T)
            ]
            if sum(map(count_pairs, cells)) <= 0.8 * num_pairs:
                for cell in cells:
                    yield from self.links(*cell, include_inner_pairs)
                return
        if num_pairs:
            candidates = members if include_inner_pairs else outer
            is_match = self.linked(inner, candidates)
            left_indices, right_indices = np.nonzero(
                np.triu(is_match, 1) if include_inner_pairs else is_match
            )
            yield np.stack([inner[left_indices], candidates[right_indices]])


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component."""
    roots = np.arange(num_nodes)
    while (endpoint_roots := roots[edges]).size and (
        endpoint_roots[0] != endpoint_roots[1]
    ).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
