"""Exact and approximate queries for listener and session behavior."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playstar.analytics import estimates, listeners, sessions
from playstar.plans.reach import refresh_reach
from playstar.queries import inputs
from playstar.queries.shared_sql import LISTENS_CTE
from playstar.star import IS_PLAY
from playstar.schemas import STAGING_EVENTS

USER_LEVEL_HISTORY_SQL = """
WITH counted AS (
    SELECT user_id, ts, arg_max(level, id) AS level FROM staging_events
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts) AS begins FROM counted),
numbered AS (SELECT *, (count_if(begins) OVER (PARTITION BY user_id ORDER BY ts))::INT AS version FROM marked)
SELECT user_id, version, level, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, count(*) AS play_count
FROM numbered GROUP BY user_id, version, level
"""


def user_level_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write each user's subscription level history with validity intervals (SCD Type 2)."""
    return inputs.stored(
        listeners.build_level_history(inputs.events(spark, data_dir)),
        "user_level_history",
        location,
    )


WEEKLY_LEVEL_CHANGES_SQL = f"""
SELECT date_trunc('week', epoch_ms(valid_from))::DATE AS week_start, from_level, level AS to_level,
       count(*) AS change_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY version) AS from_level FROM ({USER_LEVEL_HISTORY_SQL}))
WHERE user_id != 0 AND version > 1 GROUP BY ALL
"""


def weekly_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscription upgrades and downgrades per week."""
    return listeners.weekly_level_changes(user_level_history(spark, data_dir))


USER_LISTENING_PROFILE_SQL = f"""
WITH {LISTENS_CTE}
SELECT user_id, count(*) AS listen_count, count(DISTINCT song) AS title_count,
       count(DISTINCT epoch_ms(ts)::DATE) AS active_days, min(ts) AS first_ts, max(ts) AS last_ts,
       first(song ORDER BY times DESC, song) AS top_title, avg((isodow(epoch_ms(ts)) >= 6)::INT) AS weekend_share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, song) AS times FROM listens) GROUP BY user_id
"""


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listen count, distinct titles, active days and most played title."""
    return listeners.build_listening_profiles(inputs.events(spark, data_dir))


_ACTIVE_DAYS_CTE = """
active AS (
    SELECT DISTINCT user_id, epoch_ms(ts)::DATE AS day FROM staging_events
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL)"""

ROLLING_ACTIVE_LISTENERS_SQL = f"""
WITH {_ACTIVE_DAYS_CTE}
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > play_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS play_date FROM active) JOIN active ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
"""


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active listeners over rolling 1-, 7- and 28-day windows for each play date."""
    return listeners.rolling_active_listeners(inputs.events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH {_ACTIVE_DAYS_CTE},
cohorts AS (
    SELECT user_id, date_trunc('week', min(day))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM active GROUP BY user_id)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) GROUP BY cohort_week, week_offset, cohort_size
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention, with cohorts defined by the week of first play."""
    return listeners.weekly_retention(inputs.events(spark, data_dir))


SESSION_SUMMARY_SQL = """
WITH records AS (
    SELECT * EXCLUDE (id), min(id) AS first_id FROM staging_events
    WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT session_id, any_value(user_id ORDER BY position) AS user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS event_count, count(*) FILTER (page = 'NextSong') AS play_count,
       count(*) FILTER (status >= 400) AS error_count,
       first(page ORDER BY position) AS first_page, last(page ORDER BY position) AS last_page
FROM (SELECT *, row_number() OVER (ORDER BY ts, item_in_session NULLS LAST, first_id) AS position FROM records)
GROUP BY session_id
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's user, time range, play and error counts, and first and last page."""
    return sessions.session_summary(inputs.events(spark, data_dir))


_SEQUENCES_CTE = """
sequences AS (
    SELECT song, ts, max(length) FILTER (length > 0 AND length <= 86400) AS seconds,
           lead(song) OVER in_order AS next_song, lead(ts) OVER in_order AS next_ts
    FROM staging_events
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND ts IS NOT NULL AND song IS NOT NULL
    GROUP BY session_id, ts, song
    WINDOW in_order AS (PARTITION BY session_id ORDER BY ts, song))"""

SONG_TRANSITIONS_SQL = f"""
WITH {_SEQUENCES_CTE}
SELECT song AS from_title, next_song AS to_title, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY song) AS probability
FROM sequences WHERE next_song IS NOT NULL GROUP BY song, next_song
"""


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive titles within sessions."""
    return sessions.song_transitions(inputs.events(spark, data_dir))


SONG_SKIP_RATES_SQL = f"""
WITH {_SEQUENCES_CTE}
SELECT song AS title, count(*) AS judged_count, count(*) FILTER (next_ts - ts < 500 * seconds) AS skip_count,
       skip_count / judged_count AS skip_rate
FROM sequences WHERE next_ts IS NOT NULL AND seconds IS NOT NULL GROUP BY song
"""


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate per title, where a skip means the next play starts before the song's midpoint."""
    return sessions.song_skip_rates(inputs.events(spark, data_dir))


_PAGERANK_ITERATIONS = ",".join(
    f"""
passed_{iteration} AS MATERIALIZED (
    SELECT next_song AS title, sum(score * share) AS received
    FROM scores_{iteration} JOIN links ON song = title GROUP BY next_song),
scores_{iteration + 1} AS MATERIALIZED (
    SELECT title,
           0.15 * even + 0.85 * (coalesce(received, 0) + (1 - coalesce(sum(received) OVER (), 0)) * even) AS score
    FROM titles LEFT JOIN passed_{iteration} USING (title))"""
    for iteration in range(10)
)
SONG_PAGERANK_SQL = f"""
WITH {_SEQUENCES_CTE},
titles AS MATERIALIZED (SELECT song AS title, 1 / count(*) OVER () AS even FROM sequences GROUP BY song),
links AS MATERIALIZED (
    SELECT song, next_song, count(*) / sum(count(*)) OVER (PARTITION BY song) AS share
    FROM sequences WHERE song != next_song GROUP BY song, next_song),
scores_0 AS (SELECT title, even AS score FROM titles), {_PAGERANK_ITERATIONS}
FROM scores_10
"""


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's PageRank in the song transition graph."""
    return sessions.song_pagerank(inputs.events(spark, data_dir))


SONGS_PLAYED_TOGETHER_SQL = """
WITH members AS (
    SELECT session_id, song, count(*) OVER (PARTITION BY song) AS baskets FROM staging_events
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND song IS NOT NULL GROUP BY session_id, song)
SELECT a.song AS title_a, b.song AS title_b, count(*) AS session_count,
       count(*) * (SELECT count(DISTINCT session_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.session_id = b.session_id AND a.song < b.song
GROUP BY a.song, b.song, a.baskets, b.baskets HAVING session_count >= 3
"""


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs that co-occur in sessions and compute their lift."""
    return sessions.find_cooccurring_songs(inputs.events(spark, data_dir))


PEAK_CONCURRENT_PLAYS_SQL = """
WITH spans AS (
    SELECT DISTINCT session_id, ts, length, ts + floor(length)::BIGINT * 1000 AS stop FROM staging_events
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND ts IS NOT NULL AND length BETWEEN 1 AND 86400),
changes (instant, change) AS (
    SELECT ts, 1 FROM spans UNION ALL SELECT stop, -1 FROM spans
    UNION ALL SELECT epoch_ms(epoch_ms(stop)::DATE), 0 FROM spans),
levels AS (SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS playing FROM changes GROUP BY instant)
SELECT epoch_ms(instant)::DATE AS play_date, max(playing)::BIGINT AS peak_plays,
       first(instant ORDER BY playing DESC, instant) AS peak_ts
FROM levels WHERE playing > 0 GROUP BY play_date
"""


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day."""
    return sessions.peak_concurrent_plays(inputs.events(spark, data_dir))


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners per artist."""
    return estimates.estimate_listeners_per_artist(inputs.events(spark, data_dir))


def approx_listeners_by_period(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write daily listener sketches and merge them to estimate weekly, monthly and overall distinct listeners."""
    return refresh_reach(
        inputs.create_staged_warehouse(spark, data_dir, location, STAGING_EVENTS)
    )


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of played song length for each subscription level."""
    return estimates.estimate_play_length_quantiles(inputs.events(spark, data_dir))


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that account for at least 0.5% of all plays (heavy hitters)."""
    return estimates.find_frequent_titles(inputs.events(spark, data_dir))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with similar sets of played titles."""
    return listeners.find_similar_listeners(inputs.events(spark, data_dir))


UPGRADE_STEPS = (
    f"{IS_PLAY} AND level = 'free'",
    "page = 'Plans'",
    "page = 'Upgrade'",
    f"{IS_PLAY} AND level = 'paid'",
)
UPGRADE_FUNNEL_SQL = (
    "WITH step_0 AS (SELECT DISTINCT user_id, NULL::BIGINT AS since FROM staging_events WHERE user_id != 0)"
    + "".join(
        f""", step_{step} AS (
        SELECT user_id, min(ts) AS since, min(ts - s.since) AS wait
        FROM staging_events JOIN step_{step - 1} s USING (user_id)
        WHERE {condition} AND ts IS NOT NULL AND coalesce(ts > s.since, true) GROUP BY ALL)"""
        for step, condition in enumerate(UPGRADE_STEPS, start=1)
    )
    + """ SELECT step, user_count, user_count / nullif(lag(user_count) OVER (ORDER BY step), 0) AS conversion,
                 median_wait_ms FROM ("""
    + " UNION ALL ".join(
        f"SELECT {step} AS step, count(*) AS user_count, quantile_disc(wait, 0.5) AS median_wait_ms FROM step_{step}"
        for step in range(1, len(UPGRADE_STEPS) + 1)
    )
    + ")"
)


def upgrade_funnel(
    spark: SparkSession, data_dir: str, steps: Sequence[str] = UPGRADE_STEPS
) -> DataFrame:
    """Compute the free-to-paid funnel: users per step, conversion rates and median time between steps."""
    return listeners.compute_funnel(inputs.events(spark, data_dir), steps)
