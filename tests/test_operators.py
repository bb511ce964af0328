"""Test operators against brute-force reference results, using skewed inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from playstar.analytics.matching import find_fuzzy_title_matches
from playstar.functions.epoch import DAY_MS
from playstar.operators.frames import create_literal_df
from playstar.operators.graphs import connected_components
from playstar.operators.ids import with_global_rank
from playstar.operators.ordered import runs, with_neighbors
from playstar.operators.periods import collect_distinct_days, filter_by_days
from playstar.operators.ranking import top_k_per_group
from playstar.operators.similarity import (
    find_frequent_pairs,
    find_similar_sets,
    edit_distance_join,
)
from playstar.operators.skew import (
    SALT_COLUMN,
    MultiLookupJoiner,
    SaltedFrame,
    lookup_join,
    tiled_join,
)
from playstar.queries import quality
from playstar.storage.scratch import materialize
from tests.support import (
    assert_rows_equal,
    make_catalog,
    connect_duckdb,
    make_events,
    get_executed_plan,
    make_play,
    settings,
    song,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, how):
    df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(200).selectExpr(
        "int(nullif(id % 100, 0)) AS key", "id AS value"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert SALT_COLUMN in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how))


def test_lookup_join_broadcasts_only_within_threshold(spark):
    df = spark.range(100_000).withColumnRenamed("id", "key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert SALT_COLUMN not in get_executed_plan(
            lookup_join(df, df.limit(10), ["key"])
        )
        assert SALT_COLUMN in get_executed_plan(lookup_join(df, df, ["key"]))


def test_salting_spreads_duplicate_rows_evenly_for_hot_keys_only(spark):
    salted = SaltedFrame.of(
        spark.range(0, 30_000, 1, 1).selectExpr("IF(id % 3 = 0, -1, id % 1000) AS key"),
        ["key"],
    )
    salt_counts = salted.rows().groupBy(*salted.join_keys).count().collect()
    assert max(row["count"] for row in salt_counts) < 1000
    assert {row[SALT_COLUMN] for row in salt_counts if row.key != -1} == {0}


def test_repeated_lookups_shuffle_only_the_lookup(spark, no_broadcasts):
    df = spark.range(300).selectExpr("id % 3 AS key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), MultiLookupJoiner(
        df, ["key"]
    ) as joiner:
        for size in (1, 2):
            joined_df = joiner.join(spark.range(size).toDF("key"))
            assert (
                joined_df.count() == 100 * size
                and get_executed_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
            )


def test_tiled_join_spreads_large_group_across_tasks(spark):
    members_df = materialize(
        spark.range(5000).selectExpr("1 AS crowd", "5000 AS size", "id AS member")
    )
    probes_df = members_df.filter("member < 3").withColumnRenamed("member", "probe")
    partition_counts = (
        tiled_join(probes_df, members_df, "crowd", "size", "member")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(count for _, count in partition_counts) == 15_000
    )


def test_top_k_per_group_limits_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS side", "id div 4 AS score")
    ranked_df = top_k_per_group(df, ["side"], 1, "score", ["id"])
    assert "Partial" in get_executed_plan(ranked_df)
    assert_rows_equal(ranked_df.select("id", "place"), [(96, 1), (97, 1)])


def test_with_neighbors_finds_values_across_empty_slices(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, 2, 3]), position, rng.choice([position, None, None]))
        for position in range(300)
    ]

    def build_expected_row(key, position, value):
        non_null_values = [
            v for row_key, _, v in rows if row_key == key and v is not None
        ]
        after = [v for v in non_null_values if v > position]
        before = [v for v in non_null_values if v < position]
        return key, position, value, min(after, default=None), max(before, default=None)

    df = create_literal_df(spark, rows, "key int, place int, value int")
    result_df = with_neighbors(
        df,
        ["key"],
        ["place"],
        expr("place div 5"),
        col("value"),
        following="after",
        preceding="before",
    )
    assert_rows_equal(result_df, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_runs_are_independent_of_slice_width(spark, width):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 2]), position, rng.choice("aaab")) for position in range(200)
    ]
    expected = []
    for key in (1, 2):
        key_runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[2]
            )
        ]
        starts = [run[0][1] for run in key_runs] + [None]
        expected += [
            (key, i + 1, run[0][2], starts[i], starts[i + 1], len(run))
            for i, run in enumerate(key_runs)
        ]
    df = create_literal_df(spark, rows, "key int, place int, value string")
    assert_rows_equal(
        runs(df, ["key"], "place", expr(f"place div {width}"), "value"), expected
    )


def test_global_rank_spans_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_global_rank(spark.range(500), "rank", desc("id"))
    assert_rows_equal(ranked_df, [(i, 500 - i) for i in range(500)])


def test_filter_by_days_keeps_requested_days_and_skips_long_gaps(spark):
    timestamps = [day * DAY_MS + 5 for day in [*range(-60, 60, 2), 400]] + [
        2**63 - 1,
        -(2**63),
    ]
    days = collect_distinct_days(
        create_literal_df(spark, [(ts,) for ts in [*timestamps, None]], "ts bigint"),
        "ts",
    )
    history_df = create_literal_df(
        spark,
        [(ts,) for ts in [*timestamps, 200 * DAY_MS, 400 * DAY_MS - 1]],
        "ts bigint",
    )
    assert_rows_equal(
        filter_by_days(history_df, "ts", days), [(ts,) for ts in timestamps]
    )
    assert (
        filter_by_days(history_df, "ts", days, margin_ms=1).count()
        == len(timestamps) + 1
    )


def test_connected_components_on_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(100), 100)
    star = [(300, leaf) for leaf in range(200, 260)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (401, 402),
        (402, 400),
        (400, 401),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 260), 300]
    ]
    result_df = connected_components(
        create_literal_df(spark, edges, "one int, other int")
    )
    assert_rows_equal(result_df, [*expected, (401, 400), (402, 400)])


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("aé🎵", k=rng.randrange(10))) for _ in range(250)}
    )
    df = create_literal_df(
        spark, [(1, word) for word in words], "key int, query string"
    )
    result_df = edit_distance_join(df, df.toDF("key", "text"), ["key"], limit)
    expected = [
        (a, b, distance)
        for a in words
        for b in words
        if (distance := edit_distance(a, b)) <= limit
    ]
    assert_rows_equal(
        result_df.select("query", "text", "distance").distinct(), expected
    )


def test_fuzzy_matches_select_closest_title_by_same_artist(spark, no_broadcasts):
    long_title = "la " * 300
    catalog = [
        song(title=title)
        for title in ("Alpha", "Alphb", "ÉTÉ", long_title + "end", None)
    ]
    catalog.append(song(title="Alphc", artist_name="Bo"))
    played_titles = [
        "Alpha",
        "Alphc",
        "alphx",
        "alphx",
        "été",
        "Omega",
        long_title + "bend",
        long_title + "xyz",
        None,
    ]
    assert_rows_equal(
        find_fuzzy_title_matches(
            make_events(spark, [make_play(song=title) for title in played_titles]),
            make_catalog(spark, catalog),
        ),
        [
            ("alphx", "Ann", "Alpha", 1, 2),
            ("été", "Ann", "ÉTÉ", 0, 1),
            (long_title + "bend", "Ann", long_title + "end", 1, 1),
        ],
    )


def test_fuzzy_matches_on_sample_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    unmatched_sql = """SELECT song, artist, count(*), (SELECT list(title) FROM staging_songs WHERE artist_name = artist)
                   FROM staging_events ANTI JOIN staging_songs ON song = title
                   WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song, artist"""
    expected = []
    for played_title, artist, count, titles in (
        connect_duckdb(data_dir).sql(unmatched_sql).fetchall()
    ):
        candidates = [
            (edit_distance(played_title.lower(), title.lower()), title)
            for title in set(titles or []) - {None}
        ]
        distance, title = min(candidates, default=(3, None))
        if distance <= 2:
            expected.append((played_title, artist, title, distance, count))
    assert_rows_equal(quality.fuzzy_title_matches(spark, data_dir), expected)


@pytest.mark.parametrize("min_count", [1, 2, 4])
def test_frequent_pairs_are_exact(spark, min_count):
    rng = random.Random(4)
    baskets = [set(range(30)), set(range(5, 30))] + [
        set(rng.sample(range(30), 5)) for _ in range(60)
    ]
    baskets += baskets[2:6] * 2 + [baskets[6]] * 5 + [{0}, {0, 99}]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows_equal(
        find_frequent_pairs(
            create_literal_df(spark, basket_items * 2, "basket int, item int"),
            min_count,
        ),
        [
            (a, b, n, n * len(baskets) / (support[a] * support[b]))
            for (a, b), n in pair_counts.items()
            if n >= min_count
        ],
    )


def test_frequent_pairs_counts_oversized_basket_without_enumerating_pairs(spark):
    """Enumerating all pairs in the 300,000-item basket would produce 45 billion rows."""
    items_df = spark.range(300_000)
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, id div 2, id div 2 + 1000000)) AS basket", "id AS item"
    )
    summary_df = find_frequent_pairs(basket_items_df, 3).selectExpr(
        "count(*)", "min(count)", "max(item_b - item_a)"
    )
    assert_rows_equal(summary_df, [(150_000, 3, 1)])


def test_frequent_pairs_expands_near_duplicate_baskets_once(spark):
    """Enumerating pairs separately for each of the 4,000 baskets would produce two billion rows."""
    item_expr = "IF(id % 1000 = 0, -1 - id, id % 1000) AS item"
    basket_items_df = spark.range(4_000_000).selectExpr(
        "id div 1000 AS basket", item_expr
    )
    summary_df = find_frequent_pairs(basket_items_df, 3).selectExpr(
        "count(*)", "min(count)", "max(count)", "max(lift)"
    )
    assert_rows_equal(summary_df, [(999 * 998 // 2, 4000, 4000, 1.0)])


def test_similar_sets_have_exact_scores_and_high_recall(spark, no_broadcasts):
    rng = random.Random(5)
    item_pools = [rng.sample(range(500), 20) for _ in range(12)]
    sets = [
        set(rng.sample(pool, rng.randrange(9, 17))) | {-1}
        for pool in item_pools
        for _ in range(8)
    ]
    sets += [sets[0]] * 3 + [sets[1]] * 2 + [set(range(500)), {1, 2}, {1, 2}]
    expected = {
        (a, b): (len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 10
        and 2 * len(set_a & set_b) >= len(set_a | set_b)
    }
    members_df = create_literal_df(
        spark,
        [(i, item) for i, items in enumerate(sets) for item in items],
        "owner int, item int",
    )
    rows = find_similar_sets(
        members_df, threshold=0.5, min_size=10, miss_rate=0.02
    ).collect()
    actual = {
        (a, b): (shared_count, similarity) for a, b, shared_count, similarity in rows
    }
    assert actual.items() <= expected.items() and len(actual) == len(rows)
    assert len(actual) >= 0.95 * len(expected) > 100
