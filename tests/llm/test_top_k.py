from __future__ import annotations

import math
import random

import pytest

from playstar.llm.top_k import quantize, top_k
from playstar.operators.frames import create_literal_df
from tests.llm.support import with_dummy_columns
from tests.support import assert_rows_equal


def make_vectors(spark, rows):
    return quantize(
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(rows, k, every):
    valid_vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id, query in valid_vectors.items():
        inner_products = {
            vec_id: sum(map(int.__mul__, query, vector))
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id
        }
        scores = {
            vec_id: min(max(product, -(2**63)), 2**63 - 1)
            for vec_id, product in inner_products.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[
            : k if query_id % every == 0 else 0
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def assert_matches_brute_force(spark, rows, k=10, every=1, **options):
    vectors_df = with_dummy_columns(
        make_vectors(spark, rows), "n cutoff score query_block"
    )
    assert_rows_equal(
        top_k(vectors_df, vectors_df.filter(f"vec_id % {every} = 0"), k, **options),
        brute_force_top_k(rows, k, every),
    )


@pytest.mark.parametrize(("lists", "block_rows"), [(1, 8192), (2, 40), (5, 150)])
def test_handles_clustered_duplicate_and_noisy_vectors(spark, lists, block_rows):
    rng = random.Random(lists)
    centroid = [rng.gauss(0, 1) for _ in range(12)]
    stddevs = rng.choices([0, 0.002, 5], k=600)
    rows = [
        (i - 50, [x + rng.gauss(0, stddev) for x in centroid])
        for i, stddev in enumerate(stddevs)
    ]
    assert_matches_brute_force(spark, rows, every=3, lists=lists, block_rows=block_rows)


def test_handles_ties_and_negative_scores(spark):
    rng = random.Random(0)
    rows = [
        (
            vec_id,
            [(1 if vec_id % 50 else -1) * rng.randint(1, 3) / 1024 for _ in range(4)],
        )
        for vec_id in range(200)
    ]
    assert_matches_brute_force(spark, rows, every=10, lists=3, block_rows=30)


@pytest.mark.parametrize("k", [3, 20])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, k):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [1.0]),
    ]
    edge_case_rows = [
        (5, []),
        (6, [0.0, -0.0]),
        (7, [-0.0001]),
        (8, [1.0, 2.0, 3.0]),
        (8, [1.0, 2.0, 3.0]),
        (9, [0.5] * 5000),
    ]
    large_value_rows = [
        (10, [2e6 + 0.001, 0.001]),
        (11, [2e6 + 0.002, 0.001]),
        (12, [1e12]),
        (13, [-1e12]),
        (14, [2e12]),
    ]
    assert_matches_brute_force(
        spark, invalid_rows + edge_case_rows + large_value_rows, k
    )


def test_handles_empty_and_single_row_input(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(0, [1.0])])
