"""Test the models on held-out data, synthetic data with known structure, and inputs too small to train on."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from playstar.functions.epoch import DAY_MS, HOUR_MS, WEEK_MS
from playstar.models import (
    communities,
    embeddings,
    forecast,
    lapse,
    recommendations,
    segments,
    song_year,
)
from playstar.queries import inputs, learning
from playstar.queries.learning import DEFAULT_CUTOFF_MS as CUTOFF
from tests.support import (
    assert_rows_equal,
    make_catalog,
    connect_duckdb,
    make_events,
    generate_edge_case_events,
    make_play,
    song,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def test_recommendations_outperform_popularity_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    train_titles = defaultdict(set)
    holdout_titles = defaultdict(set)
    listens_sql = """SELECT user_id, ts, song FROM staging_events WHERE page = 'NextSong' AND user_id != 0
                 AND ts IS NOT NULL AND song IN (SELECT title FROM staging_songs)"""
    for user, ts, title in connect_duckdb(data_dir).sql(listens_sql).fetchall():
        (train_titles if ts < CUTOFF else holdout_titles)[user].add(title)
    listener_counts = Counter(
        title for titles in train_titles.values() for title in titles
    )
    popular_titles = sorted(
        listener_counts, key=lambda title: (-listener_counts[title], title)
    )

    recs_by_user = defaultdict(list)
    for row in sorted(learning.recommend_songs(spark, data_dir).collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() == train_titles.keys()
    hits = baseline_hits = 0
    for user, rows in recs_by_user.items():
        titles, scores = {row.title for row in rows}, [row.score for row in rows]
        assert [row.place for row in rows] == list(range(1, 11)) and scores == sorted(
            scores, reverse=True
        )
        assert len(titles & (listener_counts.keys() - train_titles[user])) == 10
        hits += len(titles & holdout_titles[user])
        baseline_hits += len(
            holdout_titles[user].intersection(
                [title for title in popular_titles if title not in train_titles[user]][
                    :10
                ]
            )
        )
    assert hits > 1.5 * baseline_hits


def test_recommendations_include_fallback_titles_without_future_leakage(spark):
    played_titles = {1: "ab", 2: "abc", 3: "xy", 4: "abcxy", 0: "g", None: "g"}
    events = [
        make_play(user_id=user, song=title, ts=1)
        for user, titles in played_titles.items()
        for title in titles
    ]
    events += [
        make_play(song="f", ts=10),
        make_play(song="uncataloged", ts=1),
        make_play(user_id=5, song="a", ts=10),
    ]
    catalog_df = make_catalog(spark, [song(title=title) for title in "abcfgxy"])
    recs_df = recommendations.recommend_songs(
        make_events(spark, events), catalog_df, cutoff_ms=10
    )
    unplayed_titles = {1: "cxy", 2: "xy", 3: "abc"}
    assert_rows_equal(
        recs_df.select("user_id", "title"),
        [(user, title) for user in unplayed_titles for title in unplayed_titles[user]],
    )


def test_lapse_scores_meet_auc_and_calibration_thresholds(spark, data_dir):
    scores_pdf = learning.predict_lapsed_listeners(spark, data_dir).toPandas()
    lapsed_scores, retained_scores = (
        scores_pdf.lapse_score[scores_pdf.lapsed == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(lapsed_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.66
    assert scores_pdf.lapse_score.mean() == pytest.approx(
        scores_pdf.lapsed.mean(), abs=0.05
    )
    labels_sql = f"""SELECT user_id, max(ts) < {CUTOFF} FROM staging_events WHERE page = 'NextSong' AND user_id != 0
                   AND ts >= {CUTOFF - 28 * DAY_MS} AND ts < {CUTOFF + 14 * DAY_MS}
                   GROUP BY ALL HAVING min(ts) < {CUTOFF}"""
    assert_rows_equal(
        zip(scores_pdf.user_id.tolist(), scores_pdf.lapsed.tolist()),
        connect_duckdb(data_dir).sql(labels_sql).fetchall(),
    )


def test_lapse_model_trains_on_full_history_by_default(spark):
    one_time_plays = [
        make_play(user_id=user, ts=CUTOFF - (150 + user) * DAY_MS)
        for user in range(1, 120)
    ]
    recurring_plays = [
        make_play(user_id=-user, ts=CUTOFF - day * DAY_MS)
        for user in (1, 2, 3)
        for day in range(1, 320, user)
    ]
    events_df = make_events(
        spark,
        [
            *one_time_plays,
            *recurring_plays,
            make_play(user_id=999, ts=CUTOFF - 10 * DAY_MS),
        ],
    )

    def score_new_user(**options):
        return (
            lapse.lapse_scores(events_df, CUTOFF, **options)
            .where("user_id = 999")
            .first()
            .lapse_score
        )

    assert score_new_user(training_snapshots=3) < 0.2 and score_new_user() > 0.8


def test_lapse_windows_include_start_and_exclude_end(spark):
    day_offsets = {1: [-28], 2: [-28.001], 3: [-1, 0], 4: [-1, 14], 5: [0], 0: [-1]}
    events_df = make_events(
        spark,
        [
            make_play(user_id=user, ts=CUTOFF + int(d * DAY_MS))
            for user in day_offsets
            for d in day_offsets[user]
        ],
    )
    rows = lapse.with_lapse_labels(
        lapse.lapse_scores(events_df, CUTOFF), events_df, CUTOFF
    ).collect()
    assert {row.user_id: row.lapsed for row in rows} == {1: True, 3: False, 4: True}
    assert all(0 < row.lapse_score < 1 for row in rows)


@pytest.mark.parametrize(
    "audience", ["true", "user_id % 10 = 9"], ids=["everyone", "a hard start"]
)
def test_segments_explain_most_of_the_variance(spark, data_dir, audience):
    assignments_df = segments.segment_listeners(
        inputs.events(spark, data_dir).where(audience)
    )
    rows = assignments_df.collect()
    profiles = np.array([row.profile for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [
            row.profile
            for row in sorted(segments.segment_profiles(assignments_df).collect())
        ]
    )
    distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assert len(centroids) == 4 and np.allclose(profiles.sum(axis=1), 1)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        np.square(profiles - centroids[labels]).sum()
        <= 0.5 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_identical_profiles_share_segment_with_fewer_users_than_segments(spark):
    listen_counts = {0: 10, 1: 10, 2: 12, 3: 9}
    events = [
        make_play(user_id=user, ts=ts)
        for user in listen_counts
        for ts in range(listen_counts[user])
    ]
    rows = segments.segment_listeners(make_events(spark, events * 2)).collect()
    assert {row.user_id: row.listen_count for row in rows} == {1: 10, 2: 12}
    assert rows[0].segment == rows[1].segment


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    rows = sorted(learning.forecast_hourly_plays(spark, data_dir).collect())
    hourly_plays_sql = f"SELECT ts // {HOUR_MS} * {HOUR_MS}, count(*) FROM staging_events WHERE page = 'NextSong' GROUP BY 1"
    play_counts = Counter(
        dict(connect_duckdb(data_dir).sql(hourly_plays_sql).fetchall())
    )
    hours = range(CUTOFF, CUTOFF + 2 * WEEK_MS, HOUR_MS)
    assert [row[:2] for row in rows] == [(hour, play_counts[hour]) for hour in hours]
    baseline = [
        play_counts[hour] for hour in range(CUTOFF - WEEK_MS, CUTOFF, HOUR_MS)
    ] * 2
    actual, predicted = np.array([row[1:] for row in rows]).T
    assert np.linalg.norm(predicted - actual) < 0.8 * np.linalg.norm(baseline - actual)


def test_forecast_learns_weekly_seasonality_without_future_leakage(spark):
    history = [
        make_play(ts=CUTOFF - week * WEEK_MS + hour * HOUR_MS)
        for week in (1, 2, 3, 4)
        for hour in (3, 3, 50)
    ]
    events_df = make_events(
        spark, history + [make_play(ts=CUTOFF)] * 9 + [make_play(ts=None)]
    )
    predicted = [
        row.forecast_plays
        for row in forecast.forecast_plays(events_df, CUTOFF).collect()
    ]
    assert predicted == pytest.approx(
        [{3: 2, 50: 1}.get(hour % 168, 0) for hour in range(336)]
    )


def test_year_estimates_outperform_median_baseline(spark, data_dir):
    estimates_pdf = learning.estimate_song_year(spark, data_dir).toPandas()
    labelled_pdf = estimates_pdf.dropna(subset="known_year")
    assert estimates_pdf.estimated_year.between(
        labelled_pdf.known_year.min(), labelled_pdf.known_year.max()
    ).all()
    mae = (labelled_pdf.estimated_year - labelled_pdf.known_year).abs().mean()
    assert (
        mae
        <= 0.5
        * (labelled_pdf.known_year - labelled_pdf.known_year.median()).abs().mean()
    )


def test_year_estimate_has_no_target_leakage(spark, no_broadcasts):
    def estimate_year(known_year):
        other_songs = [
            song(song_id="SO2", year=1990),
            song(song_id="SO3", artist_id=None, year=2010),
            song(song_id=None),
        ]
        estimates_df = song_year.estimate_years(
            make_catalog(spark, [song(year=1950), song(year=known_year), *other_songs])
        )
        return estimates_df.where("song_id = 'SO1'").first().estimated_year

    assert (
        estimate_year(0)
        == estimate_year(1960)
        == estimate_year(2020)
        == pytest.approx(1991, abs=0.5)
    )


@pytest.fixture(scope="module")
def three_genres(spark):
    """Build events for listeners who each play one of three genres, plus a hit song common to all of them."""
    rng, records = random.Random(6), []
    for user in range(100, 190):
        names = [f"{'abc'[user % 3]}{rng.randrange(12)}" for _ in range(15)]
        names.insert(rng.randrange(15), "hit")
        records += [
            make_play(user_id=user, session_id=user, ts=ts, song=n, artist=n)
            for ts, n in enumerate(names)
        ]
    return make_events(
        spark,
        records
        + generate_edge_case_events(7, 60)
        + [make_play(session_id=999, song="loner", artist=None)],
    )


def test_community_detection_recovers_synthetic_genres(three_genres):
    rows_by_artist = {
        row.artist: row
        for row in communities.detect_artist_communities(three_genres).collect()
    }
    labels_per_genre = [
        {rows_by_artist[f"{genre}{i}"].community for i in range(12)} for genre in "abc"
    ]
    assert [len(labels) for labels in labels_per_genre] == [1, 1, 1] and len(
        set.union(*labels_per_genre)
    ) == 3
    community_sizes = Counter(row.community for row in rows_by_artist.values())
    assert all(
        row.community_size == community_sizes[row.community]
        for row in rows_by_artist.values()
    )
    assert rows_by_artist["hit"].listener_count == 90 and "" not in rows_by_artist


def test_embeddings_cluster_titles_by_genre(three_genres):
    embeddings_df = embeddings.train_song_embeddings(three_genres)
    norms = {title: np.linalg.norm(vector) for title, vector in embeddings_df.collect()}
    assert "loner" in norms and list(norms.values()) == pytest.approx(
        [1] * len(norms), abs=1e-5
    )
    for genre in "abc":
        neighbors = embeddings.find_similar_titles(
            embeddings_df, f"{genre}0", k=11
        ).collect()
        assert {row.title for row in neighbors} == {f"{genre}{i}" for i in range(1, 12)}
    assert embeddings.find_similar_titles(embeddings_df, "never played").isEmpty()
