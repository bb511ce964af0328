from __future__ import annotations

import random

import pytest

from playstar.llm.quality import fit_quality_model
from playstar.operators.frames import create_literal_df
from tests.llm.support import (
    collect_by_id,
    make_docs,
    random_text,
    make_docs_with_ids,
    with_dummy_columns,
    words,
)
from tests.support import assert_rows_equal

# Synthetic corruptions that turn prose into low-quality text.
TEXT_CORRUPTIONS = (
    lambda tokens: " | ".join(tokens),
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
    lambda tokens: " ".join(word for word in tokens[:4] for _ in range(12)),
)


def examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    token_lists = [words(rng, rng.randint(10, 120)) for _ in range(count)]
    return [
        (
            (rng.choice(TEXT_CORRUPTIONS)(tokens), 0)
            if rng.random() < 0.25
            else (" ".join(tokens), 1)
        )
        for tokens in token_lists
    ]


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*examples(0, 400), (None, 0), ("unlabelled", None))
    dirty_labels = [*enumerate(labels), (0, labels[0]), (None, 1), (10**9, 0), (1, 7)]
    return fit_quality_model(
        with_dummy_columns(make_docs(spark, texts), "label draw shard"),
        make_labels(spark, dirty_labels),
    )


def test_classifies_quality_of_unseen_texts(spark, model):
    texts, labels = zip(*examples(1, 300))
    predictions = collect_by_id(model.score(make_docs(spark, texts)))
    assert (
        sum(
            (predictions[doc_id].score >= 0.7) == label
            for doc_id, label in enumerate(labels)
        )
        >= 294
    )


def test_scores_long_text_without_truncation(spark, model):
    rng = random.Random(2)
    clean_prefix = random_text(rng, 25_000)
    predictions = collect_by_id(
        model.score(
            make_docs(
                spark,
                [
                    clean_prefix,
                    f"{clean_prefix} {TEXT_CORRUPTIONS[0](words(rng, 200_000))}",
                ],
            )
        )
    )
    assert predictions[0].score > 0.7 > predictions[1].score


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    docs = with_dummy_columns(
        make_docs_with_ids(spark, [(1, None), (2, ""), (2, ""), (None, " \n")]), "score"
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert len(scores) == 4 and len(set(scores)) == 1 and 0 <= scores[0] < 0.7
    assert model.score(make_docs(spark, [])).collect() == []


def test_returns_neutral_score_when_fitted_without_labels(spark):
    docs = make_docs(spark, ["some text"])
    assert_rows_equal(
        fit_quality_model(docs, make_labels(spark, [])).score(docs),
        [(0, "some text", 0.5)],
    )
