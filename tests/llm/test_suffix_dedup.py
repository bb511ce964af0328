from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playstar.llm.suffix_array import mark_repeat_starts, sort_suffixes
from playstar.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    collect_by_id,
    make_docs,
    random_text,
    make_docs_with_ids,
    with_dummy_columns,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 0, 0, 1, 255]), max_size=200).map(
    bytes
)


def brute_force_dedup(texts: list[str | None], min_length: int) -> list[tuple]:
    """Return the duplicate spans, remaining bytes and remaining text for each input text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for text, data in zip(texts, encoded):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        spans, kept_chunks = [], []
        for is_duplicate, offsets in groupby(
            range(len(data)), duplicate_mask.__getitem__
        ):
            offsets = list(offsets)
            (
                spans.append((offsets[0], offsets[-1] + 1))
                if is_duplicate
                else kept_chunks.append(data[offsets[0] : offsets[-1] + 1])
            )
        results.append(
            (
                spans,
                b"".join(kept_chunks),
                text
                and "".join(chunk.decode(errors="ignore") for chunk in kept_chunks),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(make_docs(spark, texts), min_length, **options)
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, expected in enumerate(brute_force_dedup(texts, min_length)):
        row = rows_by_id[doc_id]
        assert (
            [tuple(span) for span in row.spans],
            bytes(row.kept_bytes),
            row.text,
        ) == expected, doc_id
        assert row.n_bytes == len((texts[doc_id] or "").encode())


@given(SMALL_ALPHABET_BYTES, st.integers(1, 40))
@settings(deadline=None, database=None)
def test_sorts_suffixes_up_to_given_depth(text, depth):
    suffix_array = sort_suffixes(np.frombuffer(text, np.uint8), depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)


@given(SMALL_ALPHABET_BYTES, st.integers(1, 20))
@settings(deadline=None, database=None)
def test_only_eligible_suffixes_count_as_repeats(text, length):
    eligible = [
        start % 3 > 0 and start + length <= len(text) for start in range(len(text))
    ]
    counts = Counter(text[start : start + length] for start in np.flatnonzero(eligible))
    expected = [
        is_eligible and counts[text[start : start + length]] > 1
        for start, is_eligible in enumerate(eligible)
    ]
    assert (
        mark_repeat_starts(
            np.frombuffer(text, np.uint8), np.array(eligible, bool), length
        ).tolist()
        == expected
    )


def test_suffix_sort_is_correct_when_reusing_refined_bucket_pointers():
    text = (random_text(random.Random(0), 4000) * 3).encode()
    prefixes = [
        text[start : start + 200]
        for start in sort_suffixes(np.frombuffer(text, np.uint8), 200)
    ]
    assert prefixes == sorted(prefixes)


def test_handles_shared_passages_duplicates_and_edge_case_texts(spark):
    rng = random.Random(1)
    passage = random_text(rng, 90)
    duplicate_text = random_text(rng, 300)
    letters = "".join(rng.choices("abcdefgh", k=599))
    texts = [
        *[f"{random_text(rng, 40)} {passage} {random_text(rng, 40)}" for _ in range(5)],
        *[
            duplicate_text,
            duplicate_text,
            duplicate_text.replace(" ", "_", 1),
            None,
            "",
            "short",
            "short",
        ],
        *[
            f"1{letters[:200]}1",
            f"2{letters[:200]}2",
            f"3{letters[200:399]}3",
            f"4{letters[200:399]}4",
        ],
        *[letters[399:499], letters[499:], letters[399:]],
        *[
            "z" * 200,
            "y" * 201,
            "é" * 50_000,
            f"é{passage[::-1]}é",
            f"ũ{passage[::-1]}è",
        ],
        f"{random_text(rng, 30_000)} {passage} {random_text(rng, 9)} {passage}",
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("length", [1, 7, 24])
def test_matches_brute_force_on_random_small_alphabet_texts(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé€🎵", k=rng.randrange(60))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, length)


def test_handles_skewed_passage_split_across_shards(spark, no_broadcasts):
    rng = random.Random(2)
    passage = random_text(rng, 50)
    line = random_text(rng, 16)
    texts = [
        f"{random_text(rng, 30)} {rng.choice([passage, line])} {random_text(rng, 30)}"
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, 200, shard_bytes=2000)


def test_collapsing_periodic_text_does_not_change_result(spark):
    rng = random.Random(5)
    patterns = ["a", "of the ", "é€", random_text(rng, 4)]
    periodic_runs = [
        (rng.choice(patterns) * 900)[rng.randrange(9) : rng.randrange(90, 900)]
        for _ in range(120)
    ]
    texts = [
        f"{random_text(rng, rng.randrange(9))}{run}{random_text(rng, rng.randrange(9))}"
        for run in periodic_runs
    ]
    assert_matches_brute_force(spark, texts, 200, shard_bytes=2000)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    duplicate_text, retained_text = (
        random_text(random.Random(seed), 60) for seed in (3, 4)
    )
    docs = with_dummy_columns(
        make_docs_with_ids(
            spark,
            [
                (1, duplicate_text),
                (1, duplicate_text),
                (2, retained_text),
                (None, retained_text),
            ],
        ),
        "spans bytes start n_bytes",
    )
    result_rows = (
        remove_duplicate_substrings(docs).select("doc_id", "text", "bytes").collect()
    )
    assert Counter(map(tuple, result_rows)) == {
        (1, "", "extra"): 2,
        (2, retained_text, "extra"): 1,
        (None, retained_text, "extra"): 1,
    }


def test_handles_empty_corpus(spark):
    assert remove_duplicate_substrings(make_docs(spark, [])).collect() == []
