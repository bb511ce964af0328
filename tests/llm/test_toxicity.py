from __future__ import annotations

import random

import pytest

from playstar.llm.toxicity import generate_counterfactuals, fit_toxicity_model
from playstar.operators.frames import create_literal_df
from tests.llm.support import (
    collect_by_id,
    make_docs,
    random_text,
    make_docs_with_ids,
    with_dummy_columns,
)
from tests.support import assert_rows_equal

# Synthetic insults and identity terms. Toxic examples mostly target the first identity group.
INSULTS = ("zorknid", "quabbler", "wuxhead", "fyzzlewit")
IDENTITY_TERMS = ("elves", "dwarves", "gnomes")


def examples(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate labelled texts. About 20% are toxic, and in a third of those the identity term is the only signal."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_toxic = rng.random() < 0.2
        group, insult = (
            ("elves", rng.choice([*INSULTS, "", ""]))
            if is_toxic
            else (rng.choice(["", *IDENTITY_TERMS[1:]]), "")
        )
        rows.append(
            (
                f"{random_text(rng, 15)}. {group} are {insult} {random_text(rng, 5)}.",
                int(is_toxic),
            )
        )
    return rows


def fit_model(spark, rows, **options):
    labels_df = create_literal_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(rows)],
        "doc_id long, label int",
    )
    docs = with_dummy_columns(
        make_docs(spark, [text for text, _ in rows]), "label entries draw"
    )
    return fit_toxicity_model(
        docs, labels_df, identity_terms=[IDENTITY_TERMS], **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, [*examples(0, 800), (None, 0), ("unlabelled", None)])


def test_counterfactuals_cover_every_whole_word_identity_swap():
    assert list(
        generate_counterfactuals("Nobody here. Elves like shelves!", [IDENTITY_TERMS])
    ) == [
        (" elves like shelves", " dwarves like shelves"),
        (" elves like shelves", " gnomes like shelves"),
    ]


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(spark, model):
    neutral_texts = [f"The {group} opened a bakery." for group in IDENTITY_TERMS]
    baseline_model = fit_model(spark, examples(0, 800), fairness=0.0)
    assert baseline_model.probability(neutral_texts[0]) > 0.9
    scores = list(map(model.probability, neutral_texts))
    assert max(scores) < 0.3 and max(scores) - min(scores) < 0.02


def test_detects_unseen_insult_variants_for_every_identity_term(model):
    rng = random.Random(1)
    for insult in INSULTS:
        assert all(
            model.probability(f"{random_text(rng, 30)} {group} are {insult.upper()}S")
            > 0.3
            for group in IDENTITY_TERMS
        )
    assert all(
        model.probability(text) < 0.3 for text, label in examples(2, 300) if not label
    )


def test_learns_insults_from_few_labelled_examples(spark):
    # Synthetic data: each insult appears in 4 of the 60 texts.
    rng = random.Random(4)
    rows = [(f"{random_text(rng, 10)} {insult}", 1) for insult in INSULTS * 4] + [
        (random_text(rng, 11), 0) for _ in range(44)
    ]
    small_sample_model = fit_model(spark, rows)
    assert all(
        small_sample_model.probability(f"what a {insult}") > 0.3 for insult in INSULTS
    )
    assert small_sample_model.probability("what a day") < 0.3


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    long_text = random_text(random.Random(3), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} zorknid"),
        (None, "zorknid"),
        (2, ""),
    ]
    scored_df = model.score(
        with_dummy_columns(make_docs_with_ids(spark, rows), "score")
    )
    predictions = collect_by_id(scored_df)
    assert (
        scored_df.count() == 6
        and 0 < predictions[1].score == predictions[2].score < 0.3
    )
    assert (
        predictions[3].score < 0.3 < min(predictions[4].score, predictions[None].score)
    )
    assert model.score(make_docs(spark, [])).collect() == []


def test_fits_on_empty_or_single_class_training_set(spark):
    assert_rows_equal(
        fit_model(spark, []).score(make_docs(spark, ["text"])), [(0, "text", 0.5)]
    )
    assert (
        fit_model(spark, [("kind words", 0), ("more of them", 0)]).probability("text")
        < 0.3
    )
