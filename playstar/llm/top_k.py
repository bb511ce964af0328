"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

A score is the sum of partial scores over a few groups of dimensions, so each query has several score lists per
candidate block (Cao and Wang, "Efficient top-k query calculation in distributed networks", 2004).

1. Take the top entries of each list. The k-th highest of their full scores, across all blocks, is a safe cutoff.
2. Send the cutoff to all blocks. A candidate that reaches it must score at least ``cutoff / lists`` in some list,
   so only those entries are collected. They provide upper bounds and a tighter cutoff, which prune most of them.
3. Compute exact scores for the remaining candidates and merge the top results from all blocks.

All lists for a block are held in one task. Missing entries are therefore looked up locally, and at most k rows per
query and block are shuffled, even if a third of the corpus consists of near-duplicate vectors. Queries are also
partitioned into blocks, so the query set can be as large as the candidate set.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from playstar.llm.arrays import from_arrow_lists
from playstar.storage.scratch import materialize, stored_step

_QUERY_BATCH_SIZE = 128
_INT64_INFO = np.iinfo(np.int64)

Entries = tuple[np.ndarray, np.ndarray]


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, quantized as ``floor(scale * x)`` so that scores are exact.

    Rows with a null ID or ``embedding``, or with a null or non-finite component, are dropped.
    """
    return embeddings.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


@stored_step
def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    lists: int = 2,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of :func:`quantize`, and other columns are ignored. A query never matches its
    own ID, ties are broken by the smaller ``vec_id``, and duplicate rows are dropped. Shorter vectors are zero-padded,
    and scores are clamped to the int64 range. ``lists`` and ``block_rows`` do not affect the result.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be positive")
    # Identical vectors tie, so keep only their k smallest IDs, plus one in case the query is among them.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = materialize(
        candidates.select("vec_id", "vector")
        .distinct()
        .withColumn("n", duplicate_rank)
        .filter(col("n") <= k + 1)
    )
    queries = materialize(queries.select("vec_id", "vector").distinct())
    grid = _TileGrid(
        candidates,
        candidates.count() // block_rows + 1,
        queries.count() // block_rows + 1,
        lists,
        k,
    )

    initial_top_k = grid.search(queries, _PartialScoreLists.leaders)
    cutoffs = initial_top_k.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    return grid.search(
        materialize(queries.join(cutoffs, "vec_id", "left")),
        _PartialScoreLists.contenders,
    )


@dataclass(frozen=True)
class _PartialScoreLists:
    """Partial scores for a batch of queries against one candidate block, indexed by list, query and candidate."""

    partial: np.ndarray
    queries: pa.Table
    candidate_ids: np.ndarray
    k: int

    def _entries(self, mask: np.ndarray) -> Entries:
        return np.nonzero(
            mask & (self.queries["vec_id"].to_numpy()[:, None] != self.candidate_ids)
        )

    def leaders(self) -> Entries:
        """Select the top k entries of each list, plus one to allow for a self-match."""
        depth = min(self.k + 1, len(self.candidate_ids))
        mask = np.zeros(self.partial.shape[1:], bool)
        for scores in self.partial:
            np.put_along_axis(
                mask, np.argpartition(scores, -depth, axis=1)[:, -depth:], True, axis=1
            )
        return self._entries(mask)

    def contenders(self) -> Entries:
        """Select entries whose upper bound reaches the cutoff, scaling scores by the list count to avoid fractions."""
        n_lists = len(self.partial)
        cutoffs = self.queries["cutoff"].fill_null(_INT64_INFO.min).to_numpy()
        unbounded = cutoffs == _INT64_INFO.min
        cutoffs = cutoffs.astype(self.partial.dtype)
        meets_cutoff = (n_lists * self.partial >= cutoffs[:, None]) | unbounded[:, None]
        query, candidate = self._entries(meets_cutoff.any(axis=0))
        meets_cutoff = meets_cutoff[:, query, candidate]
        upper_bounds = np.where(
            meets_cutoff, n_lists * self.partial[:, query, candidate], cutoffs[query]
        ).sum(axis=0)

        fully_scored = meets_cutoff.all(axis=0)
        scored_queries, _, scores, ranks = self.resolve(
            (query[fully_scored], candidate[fully_scored])
        )
        cutoffs[scored_queries[ranks == self.k]] = scores[ranks == self.k].tolist()
        keep_mask = fully_scored | (upper_bounds >= n_lists * cutoffs[query])
        return query[keep_mask], candidate[keep_mask]

    def resolve(self, entries: Entries) -> tuple[np.ndarray, ...]:
        """Return each query's top k entries by full score, as arrays of query index, candidate ID, score and rank."""
        query, candidate = entries
        scores = (
            self.partial[:, query, candidate]
            .sum(axis=0)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        ids = self.candidate_ids[candidate]
        order = np.lexsort((ids, ~scores, query))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query[order], query[order]
        )
        top_indices = order[ranks <= self.k]
        return (
            query[top_indices],
            ids[top_indices],
            scores[top_indices],
            ranks[ranks <= self.k],
        )


@dataclass(frozen=True)
class _TileGrid:
    """The cross product of query blocks and candidate blocks, with one tile per pair."""

    candidates: DataFrame
    candidate_blocks: int
    query_blocks: int
    lists: int
    k: int

    def search(
        self,
        queries: DataFrame,
        select_entries: Callable[[_PartialScoreLists], Entries],
    ) -> DataFrame:
        """Return each query's top k among the entries chosen by ``select_entries`` across all tiles."""
        lists, k = self.lists, self.k

        def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64)]
            left, right = _to_exact_matrices(
                from_arrow_lists(query_block["vector"]),
                from_arrow_lists(candidate_block["vector"]),
                lists,
            )
            for start in range(
                0, len(query_block) if len(candidate_block) else 0, _QUERY_BATCH_SIZE
            ):
                rows = slice(start, start + _QUERY_BATCH_SIZE)
                partial = np.stack(
                    [left[rows, i::lists] @ right[:, i::lists].T for i in range(lists)]
                )
                score_lists = _PartialScoreLists(
                    partial, query_block[rows], candidate_block["vec_id"].to_numpy(), k
                )
                query, ids, scores, _ = score_lists.resolve(select_entries(score_lists))
                results.append(
                    np.stack(
                        [score_lists.queries["vec_id"].to_numpy()[query], ids, scores]
                    )
                )
            return pa.table(
                list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
            )

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            other_block_col: str,
            n_other_blocks: int,
        ):
            return df.selectExpr(
                "*",
                f"pmod(xxhash64(vec_id), {n_blocks}) AS {block_col}",
                f"explode(sequence(0L, {n_other_blocks - 1})) AS {other_block_col}",
            ).groupBy("query_block", "candidate_block")

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        query_side = ("query_block", self.query_blocks)
        candidate_side = ("candidate_block", self.candidate_blocks)
        return (
            group_by_tile(queries, *query_side, *candidate_side)
            .cogroup(group_by_tile(self.candidates, *candidate_side, *query_side))
            .applyInArrow(search_tile, "query_id long, vec_id long, score long")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def _to_exact_matrices(
    left: list[np.ndarray], right: list[np.ndarray], lists: int
) -> list[np.ndarray]:
    """Convert two lists of vectors to matrices, using float64 if all sums stay exact and Python integers otherwise."""
    matrix = np.zeros((len(left) + len(right), max(map(len, left + right))), np.int64)
    for row, vector in zip(matrix, left + right):
        row[: len(vector)] = vector
    float_matrix = matrix.astype(np.float64)
    is_exact = lists * lists * np.square(float_matrix).sum(axis=1).max() < 2**52
    return np.split(float_matrix if is_exact else matrix.astype(object), [len(left)])
