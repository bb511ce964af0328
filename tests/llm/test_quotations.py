"""Tests for reply linking and transcript rendering. All chat turns are synthetic."""

from __future__ import annotations

import random

from playstar.llm.quotations import link_replies, render_transcripts
from playstar.operators.frames import create_literal_df
from tests.llm.support import random_text, with_dummy_columns
from tests.support import assert_rows_equal


def make_messages(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_handles_nested_rewrapped_and_external_quotes(spark):
    texts = [
        "Which kettle should I buy? It must be quiet.",
        "Ann wrote:\n\n> which KETTLE should\n> I buy?\n\nTake the steel one, it lasts.",
        "> It must be quiet.\nNone of them is quiet.",
        "> > Which kettle should I buy?\n> Take the steel one, it lasts.\n"
        + "Steel gets hot.\n  >from some manual\nCareful.",
        "```\n>>> None of them is quiet.\n```\nShe wrote:",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    linked_df = link_replies(
        make_messages(spark, [*rows, (2, 0, "bot", "> Take the steel one, it lasts.")])
    )
    assert_rows_equal(
        [
            (*row[:2], row.text, [tuple(quote) for quote in row.quotes], *row[-2:])
            for row in linked_df.collect()
        ],
        [
            (1, 0, texts[0], [], 0, 0),
            (1, 1, "Take the steel one, it lasts.", [(1, 0)], 1, 1),
            (1, 3, "Steel gets hot.\nCareful.", [(1, 1), (2, 0)], 2, 2),
            (1, 4, texts[4], [], 3, 3),
            (1, 2, "None of them is quiet.", [(1, 0)], 4, 1),
            (2, 0, "", [], 0, 0),
        ],
    )
    transcripts = {
        row[:2]: row[2:]
        for row in render_transcripts(linked_df, "%s: %s|", part_messages=2).collect()
    }
    assert transcripts[1, 0] == (
        [0, 1],
        1,
        f"user: {texts[0]}|user: Take the steel one, it lasts.|",
    )
    assert sorted(transcripts) == [(1, 0), (1, 1), (1, 2), (2, 0)]


def collect_quoted_turns(spark, texts):
    linked_df = link_replies(
        make_messages(
            spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
        )
    )
    return [
        (row.turn, [quote.turn for quote in row.quotes])
        for row in linked_df.orderBy("position").collect()
    ]


def test_resolves_short_quote_only_when_source_is_unambiguous(spark, no_broadcasts):
    # Synthetic chat turns.
    texts = [
        "Tea?",
        "Lunch is at noon.\n...",
        "> tea\nTea!",
        "> Tea?\n> ...\nWho asks?",
    ]
    assert collect_quoted_turns(spark, texts) == [(0, []), (1, []), (2, [0]), (3, [])]


def test_resolves_ambiguous_short_lines_as_one_block(spark):
    # Synthetic chat turns.
    texts = [
        "Go left.",
        "Then up.",
        "Go left.\nThen up.\nRing twice.",
        "Is it far?",
        "> Go left.\n> Then up.\nFound.",
    ]
    assert collect_quoted_turns(spark, texts) == [
        (0, []),
        (1, []),
        (2, []),
        (3, []),
        (4, [2]),
    ]


def test_reconstructs_reply_tree_from_generated_quotes(spark, no_broadcasts):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, num_turns in enumerate([300, 1, 2, 8, 9, 33]):
        texts = [
            f"{random_text(rng, 8)}\n{random_text(rng, 8)}" for _ in range(num_turns)
        ]
        children: list[list[int]] = [[] for _ in texts]
        for turn, text in enumerate(texts):
            parent = (
                rng.choice([None, 0, max(turn - 2, 0), rng.randrange(turn)])
                if turn
                else None
            )
            quote = (
                ""
                if parent is None
                else "".join(f"> {line}\n" for line in texts[parent].split("\n"))
            )
            rows.append((conv_id, turn, "user", quote + text))
            if turn:
                children[turn - 1 if parent is None else parent].append(turn)
        stack, position = [(0, 0)], 0
        while stack:
            turn, depth = stack.pop()
            expected.append((conv_id, turn, texts[turn], position, depth))
            stack += [(child, depth + 1) for child in reversed(children[turn])]
            position += 1
    assert_rows_equal(
        link_replies(make_messages(spark, rows)).select(
            "conv_id", "turn", "text", "position", "depth"
        ),
        expected,
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = "\n".join(f"line number {i} of many" for i in range(20_000))
    rows = [
        (None, 0, None, long_text),
        (None, 1, "a", None),
        (None, None, "b", "> line number 19999 of many\nlast"),
    ]
    rows += [
        (1, 5, "b", "tie"),
        (1, 5, "a", "> said only later on\ntie"),
        (1, 6, "a", "said only later on"),
    ] * 2
    linked_df = link_replies(
        with_dummy_columns(make_messages(spark, rows), "node position quoted thread")
    )
    assert_rows_equal(
        linked_df.selectExpr(
            "conv_id", "role", "text", "size(quotes)", "position", "depth"
        ),
        [
            *[
                (None, None, long_text, 0, 0, 0),
                (None, "a", "", 0, 1, 1),
                (None, "b", "last", 1, 2, 1),
            ],
            *[
                (1, "a", "tie", 0, 0, 0),
                (1, "b", "tie", 0, 1, 1),
                (1, "a", "said only later on", 0, 2, 2),
            ],
        ],
    )
    assert (
        render_transcripts(linked_df)
        .filter("conv_id IS NULL")
        .first()
        .text.startswith("<|im_start|>unknown\nline number 0")
    )


def test_handles_empty_input(spark):
    assert render_transcripts(link_replies(make_messages(spark, []))).collect() == []
