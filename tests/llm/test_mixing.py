from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from playstar.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
    word_count,
)
from playstar.operators.frames import create_literal_df
from tests.llm.support import make_docs, with_dummy_columns
from tests.support import assert_rows_equal


def make_docs_with_source(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, source string, text string")


def make_weights(spark, weights):
    return create_literal_df(spark, weights.items(), "source string, weight double")


def test_word_count_splits_on_ascii_whitespace_only(spark):
    docs = make_docs(spark, [None, "", " \t", "a\x0bb\rc", "a b\x1cc", "w " * 200_000])
    assert_rows_equal(
        docs.select("doc_id", word_count(col("text"))),
        enumerate([0, 0, 0, 3, 1, 200_000]),
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_docs_with_source(
        spark,
        [
            (doc_id, source, "")
            for doc_id, source in enumerate(["b", None, "🎵", "B", "～", "b"])
        ],
    )
    assert_rows_equal(
        assign_cyclic_weights(docs, (3, 1, 2)),
        [("B", 3.0), ("b", 1.0), ("～", 2.0), ("🎵", 3.0), (None, 1.0)],
    )


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0.05, [7.5, 5.0, 2.5, 0.0]),
        (1.5, [20.0, 280.0, 150.0, 0.0]),
        (9, [20.0, 280.0, 300.0, 0.0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    sources = [(0, 10, 3.0), (1, 140, 2.0), (2, 150, 1.0), (3, 0, 5.0)]
    result_df = compute_source_targets(
        create_literal_df(spark, sources, "id int, source_size long, weight double"),
        budget,
        2,
    )
    assert_rows_equal(result_df.select("id", "target"), enumerate(targets))


def test_mix_approximates_targets_and_is_independent_of_partitioning(
    spark, no_broadcasts
):
    rows = [
        (
            doc_id,
            ["hot", "hot", "hot", "small", None][doc_id % 5],
            "w " * (1 + doc_id % 7),
        )
        for doc_id in range(7000)
    ]
    docs = make_docs_with_source(spark, rows)
    weights_df = make_weights(spark, {"hot": 1.0, "small": 2.0, None: 1.0})
    mixed_rows = mix_sources(docs, weights_df).collect()
    words_per_source = Counter()
    copies_per_doc = Counter(row.doc_id for row in mixed_rows)
    for row in mixed_rows:
        words_per_source[row.source] += len(row.text.split())
    assert words_per_source == pytest.approx(
        {"hot": 7000, "small": 14_000, None: 7000}, rel=0.06
    )
    assert {(source, copies_per_doc[doc_id]) for doc_id, source, _ in rows} == {
        *[("hot", 0), ("hot", 1), ("small", 2), ("small", 3), (None, 1), (None, 2)]
    }
    assert_rows_equal(mix_sources(docs.repartition(5), weights_df), mixed_rows)
    assert (
        Counter(row.doc_id for row in mix_sources(docs, weights_df, seed=1).collect())
        != copies_per_doc
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (None, "a", "x"),
        (3, "blank", ""),
        (4, "other", "x"),
    ]
    docs = with_dummy_columns(
        make_docs_with_source(spark, rows), "copies copy row size key"
    )
    weights_df = make_weights(spark, {"a": 1.0, "blank": 1.0, "absent": 9.0})
    plan_df = plan_mix(docs, weights_df, budget=5, max_repeats=2).select(
        "doc_id", "size", "target", "copies"
    )
    capped_rows = [
        (1, 2, 10.0, 2),
        (1, 2, 10.0, 2),
        (2, 0, 10.0, 2),
        (None, 1, 10.0, 2),
    ]
    assert_rows_equal(plan_df, [*capped_rows, (3, 0, 0.0, 0), (4, 1, 0.0, 0)])
    mixed_df = mix_sources(docs, weights_df, budget=5, max_repeats=2)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, 2: 2, None: 2}


def test_handles_empty_corpus(spark):
    docs = make_docs_with_source(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).collect() == []
