from __future__ import annotations

import random
import re

import pytest

from playstar.llm import decontamination
from playstar.llm.decontamination import (
    build_inverted_index,
    contamination,
    drop_contaminated,
    find_passages,
)
from playstar.operators.frames import create_literal_df
from tests.llm.support import (
    make_docs,
    random_text,
    make_docs_with_ids,
    with_dummy_columns,
    words,
)
from tests.support import assert_rows_equal


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def split(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(texts, items, ngram_size=13):
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(
                tuple(tokens[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in enumerate(texts):
        tokens = split(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), 0, bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)


def test_contamination_handles_passages_short_items_and_edge_cases(spark):
    rng = random.Random(0)
    first, second = words(rng, 30), words(rng, 13)
    items = [
        (2, " ".join(first)),
        (10, " ".join(first[5:25])),
        (3, ", ".join(second)),
        (3, ", ".join(second)),
    ]
    items += [
        (4, "Tiny_item"),
        (5, None),
        (6, "?!"),
        (None, "no id"),
        (7, "Éa 9"),
        (8, "never seen anywhere"),
    ]
    texts = [
        f"{random_text(rng, 10)} {' '.join(first)} {random_text(rng, 10)}",
        "\n".join(first[:13]).encode().upper().decode(),
        " ".join(first[:12]),
        " ".join([*second, *words(rng, 247)]),
        " ".join([*words(rng, 248), *second]),
        f"{random_text(rng, 40_000)} {'-'.join(second)}",
        *[
            None,
            "",
            "...",
            "tiny ITEM tiny item",
            "item tiny",
            "no id",
            "éa 9",
            "ÉA\x7f9",
            "tiny item",
        ],
    ]
    assert_rows_equal(
        contamination(make_docs(spark, texts), make_benchmark(spark, items)),
        brute_force_contamination(texts, items),
    )


@pytest.mark.parametrize("probe_terms", [1, 3])
def test_handles_benchmark_too_large_to_broadcast(
    spark, no_broadcasts, monkeypatch, probe_terms
):
    monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aaabc", k=rng.randrange(60))) for _ in range(60)]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(2, 9))))
        for item_id in range(12)
    ]
    result_df = contamination(
        make_docs(spark, texts),
        make_benchmark(spark, items),
        window_words=5,
        probe_terms=probe_terms,
    )
    assert_rows_equal(result_df, brute_force_contamination(texts, items, 5))


def test_finds_proximity_matches_with_persisted_index(spark, tmp_path):
    docs = make_docs(
        spark, ["x a b c d e", "a b x c d e", "a c b d e", "a b x x c d e", "b c d e"]
    )
    build_inverted_index(docs).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    benchmark_df = make_benchmark(spark, [(1, "a b c d e")])
    passages_df = find_passages(docs, benchmark_df, index_df, slop=1)
    assert_rows_equal(
        passages_df, [(0, 1, 1, 5, True), (1, 1, 0, 5, False), (2, 1, 0, 5, False)]
    )
    contamination_df = contamination(docs, benchmark_df, index_df, slop=1).select(
        "doc_id", "n_near_items", "contaminated"
    )
    assert_rows_equal(
        contamination_df,
        [(0, 0, True), (1, 1, False), (2, 1, False), (3, 0, False), (4, 0, False)],
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "c"), (2, "c"), (None, "a b")]
    docs = with_dummy_columns(
        make_docs_with_ids(spark, rows), "term position places contaminated item_id"
    )
    clean_df = drop_contaminated(
        docs,
        with_dummy_columns(make_benchmark(spark, [(1, "a b")]), "words doc_id key"),
    )
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id"), [(2,), (2,), (None,)])


def test_handles_empty_tables(spark):
    assert (
        contamination(make_docs(spark, []), make_benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert_rows_equal(
        contamination(make_docs(spark, ["a"]), make_benchmark(spark, [])),
        [(0, 1, 0, [], 0, False)],
    )
