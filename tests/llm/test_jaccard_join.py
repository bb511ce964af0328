from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from playstar.llm.jaccard_join import drop_near_duplicates, near_duplicates
from playstar.llm.voronoi import JaccardSpace
from tests.llm.support import (
    make_docs,
    random_text,
    make_docs_with_ids,
    with_dummy_columns,
    words,
)
from tests.support import assert_rows_equal


def brute_force_jaccard_groups(
    texts: list[str | None], threshold_pct: int = 80, shingle_size: int = 5
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        - {()}
        for tokens in tokenized
    ]
    groups, degrees = list(range(len(texts))), [0] * len(texts)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted((groups[i], groups[j]))
            groups = (
                [low if group == high else group for group in groups]
                if low != high
                else groups
            )
    return [(i, len(shingle_sets[i]), groups[i], degrees[i]) for i in range(len(texts))]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = words(rng, 1)[0]
    return " ".join(tokens)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate tight and loose near-duplicate clusters, a transitive chain, and texts that only share a passage."""
    rng = random.Random(seed)
    tight_base = random_text(rng, 400)
    loose_base = random_text(rng, 120)
    passage = random_text(rng, 100)
    texts = [
        apply_random_edits(rng, tight_base, rng.choice([0, 1, 1, 2, 8]))
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, loose_base, rng.randrange(8)) for _ in range(60)]
    texts += [
        f"{passage} {random_text(rng, rng.choice([3, 11, 13, 25, 60]))}"
        for _ in range(40)
    ]
    chain_tokens = words(rng, 500)
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 400, 8)]
    texts += [random_text(rng, 50) for _ in range(20)]
    rng.shuffle(texts)
    return texts


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    rng = random.Random(0)
    tokens = [f"w{i}" for i in range(40)]
    long_text = random_text(rng, 40_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE ",
        "one two",
        "É b",
        "é b",
        "a b",
        "a b",
        "a\x0bb",
        "a\x1cb",
    ]
    texts += [
        "x " * 5,
        "x " * 50,
        "x " * 4,
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    texts += [
        " ".join(tokens[:14]),
        " ".join(tokens[:12]),
        " ".join(tokens[20:33]),
        " ".join(tokens[20:31]),
    ]
    assert_rows_equal(
        near_duplicates(make_docs(spark, texts)), brute_force_jaccard_groups(texts)
    )


def test_near_duplicate_clusters_match_brute_force(spark):
    texts = generate_near_duplicates(1)
    assert_rows_equal(
        near_duplicates(make_docs(spark, texts)), brute_force_jaccard_groups(texts)
    )


def test_oversized_regions_do_not_drop_or_duplicate_edges(spark, no_broadcasts):
    texts = generate_near_duplicates(2)
    assert_rows_equal(
        near_duplicates(make_docs(spark, texts), task_shingles=6000),
        brute_force_jaccard_groups(texts),
    )


def test_custom_threshold_and_shingle_size_on_small_vocabulary(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randrange(9))) for _ in range(200)
    ]
    result_df = near_duplicates(
        make_docs(spark, texts), threshold=0.75, shingle_words=1, task_shingles=8000
    )
    assert_rows_equal(result_df, brute_force_jaccard_groups(texts, 75, 1))


@pytest.mark.parametrize("among_natives", [True, False])
def test_recursive_partitioning_finds_each_edge_once_and_prunes_comparisons(
    among_natives,
):
    rng = np.random.default_rng(4)
    shingle_sets = [
        np.arange(start, start + 100) for start in rng.integers(0, 700, 600)
    ]
    space = JaccardSpace(shingle_sets, Fraction(4, 5))
    inner_ids = np.arange(400)
    outer_ids = np.arange(400, 600)
    adjacency = space.linked(inner_ids, np.arange(600))
    expected = [
        (i, j)
        for i, j in zip(*np.nonzero(adjacency))
        if j >= 400 or (among_natives and i < j)
    ]

    comparison_counts = []
    original_linked = space.linked
    space.linked = lambda left, right: comparison_counts.append(
        len(left) * len(right)
    ) or original_linked(left, right)
    edges = np.concatenate(
        list(space.links(inner_ids, outer_ids, among_natives)), axis=1
    )
    assert sorted(map(tuple, np.sort(edges, axis=0).T)) == expected
    assert sum(comparison_counts) < 0.5 * 400 * (600 if among_natives else 200)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(5, "a b"), (5, "a b"), (-7, "A B"), (2**40, "c"), (None, "a b")]
    docs = with_dummy_columns(
        make_docs_with_ids(spark, rows), "bytes component_id copies region shingles"
    )
    assert_rows_equal(
        near_duplicates(docs), [(5, 1, -7, 1), (-7, 1, -7, 1), (2**40, 1, 2**40, 0)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id"), [(-7,), (2**40,), (None,)])


def test_handles_empty_corpus(spark):
    assert near_duplicates(make_docs(spark, [])).collect() == []
