from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from playstar.llm.queries import URL_RULES
from playstar.llm.url_filter import classify_urls, mine_rules, tokenize_url
from playstar.operators.frames import create_literal_df
from tests.llm.support import with_dummy_columns
from tests.support import assert_rows_equal


def make_url_rules(spark, rules=URL_RULES):
    return create_literal_df(spark, rules, "host string, path string, verdict string")


def make_labelled_urls(spark, rows):
    return create_literal_df(spark, rows, "url string, blocked boolean")


def make_pages(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], "url string")


def generate_url_labels(count: int) -> list[tuple[str, bool]]:
    """Generate ``(url, blocked)`` pairs.

    ``free`` and ``bets`` predict blocking only in combination, while ``pills`` is almost always blocked.
    """
    rng, rows = random.Random(0), []
    for i in range(count):
        site = rng.choice(["free", "news", "shop", "pills"])
        page = rng.choice(["bets", "books", "maps"])
        blocked = (site, page) == ("free", "bets") or rng.random() < (
            0.97 if site == "pills" else 0.05
        )
        rows.append(
            (f"https://{site}.{rng.choice(['one', 'two'])}.test/{page}/{i}", blocked)
        )
    return rows


@pytest.fixture(scope="module")
def mined(spark):
    return mine_rules(
        make_labelled_urls(
            spark, [*generate_url_labels(600), (None, True), ("x://y", None)]
        )
    )


def test_mined_rules_match_brute_force_search(spark, mined):
    examples = (
        make_labelled_urls(spark, generate_url_labels(600))
        .select(tokenize_url(col("url")), "blocked")
        .collect()
    )
    itemset_labels: dict[frozenset, list[bool]] = {}
    for tokens, blocked in examples:
        for size in range(1, len(tokens) + 1):
            for combination in combinations(tokens, size):
                itemset_labels.setdefault(frozenset(combination), []).append(blocked)
    strong_rules = {
        itemset: sum(labels) / len(labels)
        for itemset, labels in itemset_labels.items()
        if sum(labels) >= max(10, 0.9 * len(labels))
    }
    expected = {
        itemset: (sum(itemset_labels[itemset]) / 600, confidence)
        for itemset, confidence in strong_rules.items()
        if not any(
            other < itemset and strong_rules[other] >= confidence
            for other in strong_rules
        )
    }
    assert {
        frozenset(row.tokens): (row.support, row.confidence) for row in mined.collect()
    } == expected
    assert frozenset(["host:free", "path:bets"]) in expected


def test_mines_token_pairs_from_urls_with_long_common_prefix(spark):
    base_url = "https://www.hot.test/shop/view/item?utm=mail&ref"
    rows = [(f"{base_url}={n}{'&free&bets' * (n < 250)}", n < 250) for n in range(1000)]
    rows += [
        (f"https://other.example/{n}?{word}", False)
        for word in ("free", "bets")
        for n in range(1000)
    ]
    base_tokens = (
        make_pages(spark, [f"{base_url}=0"]).select(tokenize_url(col("url"))).first()[0]
    )
    words = ("query:free", "query:bets")
    pairs = [words, *[(token, word) for token in base_tokens for word in words]]
    actual = {
        frozenset(row.tokens): row[1:]
        for row in mine_rules(make_labelled_urls(spark, rows)).collect()
    }
    assert len(base_tokens) == 10 and actual == dict.fromkeys(
        map(frozenset, pairs), (250 / 3000, 1.0)
    )


def test_mined_rules_for_long_urls_match_brute_force_search(spark, no_broadcasts):
    rng, rows = random.Random(1), []
    for i in range(150):
        words = [word for word in "abcdefghijkl" if rng.random() < 0.8]
        blocked = rng.random() < (0.9 if {*"abc"} <= {*words} else 0.2)
        rows.append((f"x://site/{'/'.join(words)}#{i}", blocked))
    labelled_df = make_labelled_urls(spark, rows)
    itemset_labels = {}
    for tokens, blocked in labelled_df.select(
        tokenize_url(col("url")), "blocked"
    ).collect():
        for size in range(1, len(tokens) + 1):
            for combination in combinations(tokens, size):
                itemset_labels.setdefault(frozenset(combination), []).append(blocked)
    strong_rules = {
        itemset: sum(labels) / len(labels)
        for itemset, labels in itemset_labels.items()
        if sum(labels) >= max(10, 0.9 * len(labels))
    }
    expected = {
        itemset: (sum(itemset_labels[itemset]) / 150, confidence)
        for itemset, confidence in strong_rules.items()
        if not any(
            other < itemset and strong_rules[other] >= confidence
            for other in strong_rules
        )
    }
    assert max(map(len, itemset_labels)) == 13 and len(expected) > 20
    assert {
        frozenset(row.tokens): row[1:] for row in mine_rules(labelled_df).collect()
    } == expected


def test_mines_rule_requiring_many_tokens(spark):
    words = "abcdefghijk"
    rows = [(f"x:///{'/'.join(words)}#{n}", True) for n in range(10)]
    rows += [
        (f"x:///{'/'.join(words.replace(word, ''))}#{n}", False)
        for word in words
        for n in range(2)
    ]
    assert [
        row.tokens for row in mine_rules(make_labelled_urls(spark, rows)).collect()
    ] == [[f"path:{w}" for w in words]]


def test_falls_back_to_mined_rules_when_no_explicit_rule_matches(
    spark, mined, no_broadcasts
):
    expected = [
        ("http://FREE.new.org/sport-bets", None, "block"),
        ("http://free.new.org/books", None, "allow"),
        ("http://news.new.org/bets", None, "allow"),
        ("http://cheap-pills.org", None, "block"),
        ("http://cheap-pills.com/", "com/", "allow"),
    ]
    classified_df = classify_urls(
        make_pages(spark, [url for url, *_ in expected]), make_url_rules(spark), mined
    )
    assert_rows_equal(classified_df.select("url", "rule", "verdict"), expected)


def test_explicit_rules_handle_edge_case_urls_and_column_name_collisions(spark, mined):
    long_host = "a." * 50_000 + "net"
    expected = [
        (
            "https://a.Example.COM/en/x?q=/fr/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x?to=y://net/es/\n://com/", "net", "/es/\n://com/", "net/es/", "block"),
        ("://É.net/fr", "É.net", "/fr", None, "allow"),
        (f"ftp://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")],
    ]
    expected.append(expected[0])
    pages_df = with_dummy_columns(
        make_pages(spark, [row[0] for row in expected]), "host verdict token domain"
    )
    classified_df = classify_urls(
        pages_df, make_url_rules(spark, [*URL_RULES, (None, "/", "block")]), mined
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_many_frequent_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [(f"x://spam.test/{path}/{n}", True) for n in range(20)] + [
        (f"x://fine.test/{n}", False) for n in range(20)
    ]
    assert {
        len(row.tokens) for row in mine_rules(make_labelled_urls(spark, rows)).collect()
    } == {1}


def test_empty_tables(spark):
    empty_rules_df = mine_rules(make_labelled_urls(spark, []))
    assert (
        classify_urls(
            make_pages(spark, []), make_url_rules(spark), empty_rules_df
        ).collect()
        == []
    )
    assert (
        classify_urls(
            make_pages(spark, ["x://y/"]), make_url_rules(spark, []), empty_rules_df
        )
        .first()
        .verdict
        == "allow"
    )
    assert (
        mine_rules(
            make_labelled_urls(spark, [(f"x://y/{n}", False) for n in range(30)])
        ).collect()
        == []
    )
