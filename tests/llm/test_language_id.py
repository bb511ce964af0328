from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from playstar.llm.language_id import FtrlOptimizer, fit_language_model
from playstar.llm.training import softmax
from playstar.operators.frames import create_literal_df
from tests.llm.support import (
    collect_by_id,
    make_docs,
    random_text,
    make_docs_with_ids,
    with_dummy_columns,
)
from tests.support import assert_rows_equal

# Synthetic languages, two of which share most of their syllables.
LANGUAGES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sho"),
    "bb": ("ka", "lo", "mi", "tu", "ne", "ré"),
    "cc": ("да", "но", "ми", "ст", "語"),
}


def make_labelled_docs(spark, rows):
    return create_literal_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )


def examples(seed: int, count: int, max_words: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    languages = rng.choices(list(LANGUAGES), k=count)
    return [
        (
            random_text(rng, rng.randint(max_words // 2, max_words), LANGUAGES[lang]),
            lang,
        )
        for lang in languages
    ]


@pytest.fixture(scope="module")
def training(spark):
    return make_labelled_docs(
        spark, [*examples(0, 600, 40), (None, "aa"), ("123", "digits"), ("kalo", None)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_predicts_language_of_unseen_texts(spark, model):
    test_set = examples(1, 300, 40)
    predictions = collect_by_id(
        model.predict(make_docs(spark, [text for text, _ in test_set]))
    )
    assert model.languages == tuple(LANGUAGES)
    assert (
        sum(
            predictions[doc_id].lang_pred == lang
            for doc_id, (_, lang) in enumerate(test_set)
        )
        >= 297
    )


def test_confidence_is_calibrated_on_ambiguous_texts(model):
    test_set = examples(2, 2000, 2)
    probabilities = np.array([softmax(model.logits(text)) for text, _ in test_set])
    accuracy = np.mean(
        probabilities.argmax(axis=1)
        == [model.languages.index(lang) for _, lang in test_set]
    )
    assert accuracy < 0.9 and probabilities.max(axis=1).mean() == pytest.approx(
        accuracy, abs=0.06
    )


def test_temperature_scaling_reduces_log_loss_on_unseen_texts(model):
    def log_loss(candidate):
        test_set = examples(3, 500, 40) + examples(4, 200, 6)
        return -sum(
            np.log(softmax(candidate.logits(text))[candidate.languages.index(lang)])
            for text, lang in test_set
        )

    assert log_loss(model) < min(
        log_loss(replace(model, temperature=model.temperature * factor))
        for factor in (0.25, 4)
    )


def test_stronger_l1_penalty_increases_sparsity(training, model):
    sparse_model = fit_language_model(training, optimiser=FtrlOptimizer(l1=2.0))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    long_text = f"{'1 ' * 200_000}да но ми"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ _ 🎵"),
        (4, long_text),
        (5, "данно"),
        (5, "данно"),
        (None, "данно"),
    ]
    docs = with_dummy_columns(make_docs_with_ids(spark, rows), "score lang_pred lang")
    predictions = model.predict(docs).collect()
    assert_rows_equal(
        [(row.doc_id, row.lang_pred) for row in predictions],
        zip([1, 2, 3, 4, 5, 5, None], ["und"] * 3 + ["cc"] * 4),
    )
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions
    )
    identified_df = model.keep_identified(docs)
    assert identified_df.columns == docs.columns
    assert_rows_equal(identified_df.select("doc_id"), [(4,), (5,), (5,), (None,)])
    assert model.predict(make_docs(spark, [])).collect() == []


def test_fits_on_empty_or_single_example_training_set(spark):
    docs = make_docs(spark, ["word", "1"])
    untrained_model = fit_language_model(make_labelled_docs(spark, []))
    assert_rows_equal(
        untrained_model.predict(docs), [(0, "word", "und", 0.0), (1, "1", "und", 0.0)]
    )
    assert_rows_equal(untrained_model.keep_identified(docs), [(0, "word")])
    single_example_model = fit_language_model(
        make_labelled_docs(spark, [("kalo", "aa")])
    )
    assert_rows_equal(
        single_example_model.predict(docs),
        [(0, "word", "aa", 1.0), (1, "1", "und", 0.0)],
    )
