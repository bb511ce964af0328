"""End-to-end jobs that run across the whole warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from playstar.analytics.reports import row_counts
from playstar.operators.frames import create_literal_df, union_all
from playstar.plans import comparison, daily_plays, erasure, merges, nightly, refresh
from playstar.queries import inputs
from playstar.queries.shared_sql import DELIVERY_CTES, STAR_CTES, star_ctes
from playstar.queries.upkeep import latest_users_sql
from playstar.schemas import ALL_TABLES, ARTISTS, STAGING_TABLES, STAR_TABLES
from playstar.sources.deliveries import Delivery
from playstar.star import NOT_GUEST
from playstar.storage.warehouse import (
    ConstraintViolation,
    InsertResult,
    TableError,
    Warehouse,
    all_or_nothing,
)

DORMANT_BEFORE_MS = int(datetime(2021, 1, 1, tzinfo=UTC).timestamp()) * 1000

_REBUILT_STAR_CTES = f"{DELIVERY_CTES}, {star_ctes('new_events', 'new_songs')}"

_STAR_STEPS = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{spec.name}' AS table_name, count(*) AS row_count,
               count({"*" if spec.has_identity else f"DISTINCT {spec.primary_key}"}) AS key_count,
               (SELECT count(*) FROM {spec.name}_candidates) - count(*) AS rejected_count
        FROM "{spec.name}" """ for step, spec in enumerate(STAR_TABLES, start=1)
)
_ALL_STEPS = f"""
SELECT * REPLACE (step + 2 AS step) FROM ({_STAR_STEPS})
UNION ALL SELECT 1, 'staging_events', count(*), count(*),
                 (SELECT count(*) FROM log_records WHERE reason != 'blank') FROM new_events
UNION ALL SELECT 2, 'staging_songs', count(*), count(*),
                 (SELECT count(*) FROM catalog_records WHERE reason != 'blank') FROM new_songs
"""


def _get_row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the current row count of each staging and star table that exists."""
    tables = {
        spec.name: warehouse.read(spec.name)
        for spec in ALL_TABLES
        if warehouse.table(spec.name).exists()
    }
    return dict(row_counts(tables).collect())


def _count_rows_before_and_after(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], job: Callable[[], object]
) -> DataFrame:
    """Run ``job`` and return ``rows_before`` and ``rows_after`` for ``tables``, which must be freshly read.

    If the job only appends to a table, the second count scans just the new files.
    """
    start_versions = {name: warehouse.table(name).version().number for name in tables}
    before_df = row_counts(tables).toDF("table_name", "rows_before")
    job()
    appended_dfs = {}
    for name, start_version in start_versions.items():
        table = warehouse.table(name)
        current_version = table.version()
        # Upserted rows can replace existing ones, so they cannot be counted as appends.
        if (
            not current_version.layout.newest_by
            and (df := table.appended_between(start_version, current_version.number))
            is not None
        ):
            appended_dfs[name] = df
    counts_df = row_counts(
        {
            name: appended_dfs[name] if name in appended_dfs else warehouse.read(name)
            for name in tables
        }
    )
    base_count = when(
        col("table_name").isin(*appended_dfs), col("rows_before")
    ).otherwise(0)
    return before_df.join(counts_df, "table_name").select(
        *before_df.columns, (base_count + col("row_count")).alias("rows_after")
    )


FULL_REFRESH_SQL = (
    f"WITH {_REBUILT_STAR_CTES} SELECT * EXCLUDE (step) FROM ({_ALL_STEPS})"
)


def full_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild all seven tables from the raw delivery and return loaded and rejected row counts per table."""
    warehouse = inputs.create_warehouse(spark, location)
    refresh.full_refresh(warehouse, inputs.delivery(spark, data_dir))
    return refresh.summarize_load(warehouse)


REFRESH_AND_REPORT_SQL = f"""
WITH {_REBUILT_STAR_CTES},
counts AS (
    SELECT 'songs' AS report, title, count(*) AS play_count FROM songplays JOIN songs USING (song_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'artists' AS report, artist_id AS artist_name, count(*) AS play_count FROM songplays GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'songs_with_artist' AS report, title, name AS artist_name, count(*) AS play_count
    FROM songplays JOIN (songs JOIN artists USING (artist_id)) USING (song_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'weekdays' AS report, week_day, count(*) AS play_count
    FROM songplays JOIN "time" USING (start_time) GROUP BY ALL)
SELECT report,
       (row_number() OVER (PARTITION BY report ORDER BY week_day, play_count DESC, title, artist_name))::INT AS place,
       title, artist_name, week_day, play_count
FROM counts QUALIFY place <= 10
"""


def refresh_and_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the raw delivery and run the four standard reports."""
    return refresh.refresh_and_report(
        inputs.create_warehouse(spark, location), inputs.delivery(spark, data_dir)
    )


def reset_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Reset a warehouse seeded with copies of the staging tables and summarize each table before and after."""
    warehouse = inputs.create_warehouse_with_staging_copy(spark, data_dir, location)
    counts_before = _get_row_counts(warehouse)
    warehouse.reset()
    counts_after = _get_row_counts(warehouse)
    return create_literal_df(
        spark,
        [
            (name, counts_before.get(name), counts_after[name], ",".join(df.columns))
            for name, df in warehouse.read_all().items()
        ],
        "table_name string, rows_before bigint, rows_after bigint, column_names string",
    )


POPULATE_STAR_SQL = f"WITH {STAR_CTES} SELECT * EXCLUDE (step) FROM ({_STAR_STEPS})"


def populate_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the five star tables from staging and return loaded and rejected row counts per table."""
    warehouse = inputs.create_warehouse(spark, location)
    refresh.populate_star(warehouse, inputs.staged(spark, data_dir))
    return refresh.summarize_load(warehouse, STAR_TABLES)


STRICT_STAR_LOAD_SQL = f"""
WITH {STAR_CTES}
SELECT step, table_name,
       CASE WHEN bad_before > 0 THEN 'not_run' WHEN rejected_count > 0 THEN 'failed' ELSE 'loaded' END AS status,
       if(status = 'not_run', NULL, rejected_count) AS bad_count,
       if(status = 'loaded', row_count, 0) AS row_count
FROM (SELECT *, sum(rejected_count) OVER (ORDER BY step) - rejected_count AS bad_before FROM ({_STAR_STEPS}))
"""


def strict_star_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the star tables, stopping at the first constraint violation, and report each step's status."""
    warehouse = inputs.create_warehouse(spark, location, all_or_nothing)
    violation = None
    warehouse.create_tables()
    try:
        refresh.populate_star(warehouse, inputs.staged(spark, data_dir))
    except ConstraintViolation as error:
        violation = error
    return refresh.summarize_strict_load(warehouse, STAR_TABLES, violation).drop(
        "first_bad_file"
    )


def _measure_table_growth(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    job: Callable[[Warehouse, Delivery], object],
) -> DataFrame:
    """Return row counts before and after ``job`` loads the delivery into a warehouse built from the staged history."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir, location)
    refresh.populate_star(warehouse, refresh.read_staging(warehouse))
    return _count_rows_before_and_after(
        warehouse,
        warehouse.read_all(),
        lambda: job(warehouse, inputs.delivery(spark, data_dir)),
    )


def _table_growth_sql(rows_after_expr: str) -> str:
    return f"""
WITH {DELIVERY_CTES},
all_events AS (FROM staging_events UNION ALL BY NAME FROM new_events),
all_songs AS (FROM staging_songs UNION ALL BY NAME FROM new_songs),
earlier AS (WITH {STAR_CTES} {_STAR_STEPS}),
rebuilt AS (WITH {star_ctes("all_events", "all_songs")} {_STAR_STEPS})
SELECT table_name, earlier.row_count AS rows_before, {rows_after_expr} AS rows_after
FROM earlier JOIN rebuilt USING (table_name)
UNION ALL SELECT 'staging_events', (SELECT count(*) FROM staging_events), count(*) FROM all_events
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM staging_songs), count(*) FROM all_songs
"""


APPEND_ELT_SQL = _table_growth_sql("earlier.row_count + rebuilt.row_count")


def append_elt(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the delivery and rerun the star inserts on a populated warehouse; return row counts before and after."""
    return _measure_table_growth(spark, data_dir, location, refresh.append_delivery)


MERGE_STAR_SQL = _table_growth_sql("rebuilt.row_count")


def merge_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the delivery into a populated warehouse without duplicating star rows; return counts before and after."""
    return _measure_table_growth(spark, data_dir, location, merges.merge_star)


RESUME_AFTER_STOP_SQL = f"""
WITH {_REBUILT_STAR_CTES}
SELECT step, table_name, if(step < 5, row_count, 0) AS rows_at_stop, if(step < 5, 1, 2) AS finished_in_run, row_count
FROM ({_ALL_STEPS})
"""


class _InjectedFailure(TableError):
    """Simulated failure used to test recovery."""


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_at: str = ARTISTS.name,
    location: str | None = None,
) -> DataFrame:
    """Test recovery by failing a full refresh between one table's write and commit, then resuming it."""

    def inject_failure(result: InsertResult) -> None:
        if result.table_name == stop_at:
            raise _InjectedFailure(stop_at, "stopped for a recovery drill")

    interrupted_warehouse = inputs.create_warehouse(spark, location, inject_failure)
    with suppress(_InjectedFailure):
        refresh.full_refresh(interrupted_warehouse, inputs.delivery(spark, data_dir))

    restarted_warehouse = Warehouse(spark, interrupted_warehouse.location)
    counts_at_failure = _get_row_counts(restarted_warehouse)
    resumed_tables = {
        result.table_name
        for result in nightly.resume(
            restarted_warehouse, inputs.delivery(spark, data_dir)
        )
    }
    final_counts = _get_row_counts(restarted_warehouse)
    return create_literal_df(
        spark,
        [
            (
                step,
                spec.name,
                counts_at_failure[spec.name],
                2 if spec.name in resumed_tables else 1,
                final_counts[spec.name],
            )
            for step, spec in enumerate(ALL_TABLES, start=1)
        ],
        "step int, table_name string, rows_at_stop bigint, finished_in_run int, row_count bigint",
    )


def _derived_counts_sql(events_table: str, songs_table: str) -> str:
    return f"""
    SELECT 'current_users' AS table_name, count(*) AS row_count FROM ({latest_users_sql(events_table, "id")})
    UNION ALL SELECT 'current_songs', count(DISTINCT song_id) FROM {songs_table}
              WHERE title IS NOT NULL AND artist_id IS NOT NULL
    UNION ALL SELECT 'daily_plays', count(DISTINCT epoch_ms(ts)::DATE) FROM {events_table}
              WHERE page = 'NextSong' AND user_id IS NOT NULL AND song IS NOT NULL"""


NIGHTLY_RUN_SQL = f"""
SELECT *, if(table_name LIKE 'staging%', rows_after, NULL) AS statistics_rows FROM (
    {MERGE_STAR_SQL}
    UNION ALL FROM ({_derived_counts_sql("staging_events", "staging_songs")})
              JOIN ({_derived_counts_sql("all_events", "all_songs")}) USING (table_name)
    UNION ALL SELECT 'quarantine', 0, count(*)
              FROM (SELECT reason FROM log_records UNION ALL SELECT reason FROM catalog_records)
              WHERE reason != 'blank')
"""


def nightly_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the nightly load across all tables of a populated warehouse; return row counts before and after."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir, location)
    refresh.populate_star(warehouse, refresh.read_staging(warehouse))
    nightly.create_derived_tables(warehouse)
    reader = Warehouse(spark, warehouse.location)

    def run_nightly_load() -> None:
        nightly.nightly_run(
            Warehouse(spark, warehouse.location), inputs.delivery(spark, data_dir)
        )

    tables = {
        name: reader.read(name)
        for name in reader.names()
        if name != daily_plays.LISTENS
    }
    counts_df = _count_rows_before_and_after(reader, tables, run_nightly_load)
    stats_df = union_all(
        reader.statistics(spec.name) for spec in STAGING_TABLES
    ).filter("column_name = 'id'")
    stats_counts_df = stats_df.selectExpr("table_name", "row_count AS statistics_rows")
    return counts_df.join(stats_counts_df, "table_name", "left")


ERASE_USERS_SQL = f"""
WITH remaining AS (
    FROM staging_events ANTI JOIN (
        SELECT user_id FROM staging_events WHERE user_id != 0 GROUP BY ALL HAVING max(ts) < {DORMANT_BEFORE_MS}
    ) USING (user_id)),
earlier AS (WITH {STAR_CTES} {_STAR_STEPS}),
rebuilt AS (WITH {star_ctes("remaining", "staging_songs")} {_STAR_STEPS}),
counts (table_name, rows_before, rows_after) AS (
    SELECT table_name, earlier.row_count, rebuilt.row_count FROM earlier JOIN rebuilt USING (table_name)
    UNION ALL SELECT 'staging_events', (SELECT count(*) FROM staging_events), count(*) FROM remaining
    UNION ALL SELECT 'staging_songs', count(*), count(*) FROM staging_songs)
SELECT table_name, rows_before, rows_before - rows_after AS erased_rows, rows_after FROM counts
"""


def erase_users(
    spark: SparkSession,
    data_dir: str,
    users_df: DataFrame | None = None,
    location: str | None = None,
) -> DataFrame:
    """Erase users (by default, those inactive after 2020) from a populated warehouse; count deletions per table."""
    warehouse = inputs.create_warehouse_with_staging_copy(spark, data_dir, location)
    refresh.populate_star(warehouse, refresh.read_staging(warehouse))
    if users_df is None:
        last_seen_df = (
            inputs.events(spark, data_dir)
            .filter(NOT_GUEST)
            .groupBy("user_id")
            .agg(F.max("ts").alias("ts"))
        )
        users_df = last_seen_df.filter(col("ts") < DORMANT_BEFORE_MS)
    counts_before = _get_row_counts(warehouse)
    erasure.erase_users(Warehouse(spark, warehouse.location), users_df)
    return create_literal_df(
        spark,
        [
            (name, counts_before[name], counts_before[name] - count_after, count_after)
            for name, count_after in _get_row_counts(warehouse).items()
        ],
        "table_name string, rows_before bigint, erased_rows bigint, rows_after bigint",
    )


COMPARE_WAREHOUSES_SQL = f"WITH {DELIVERY_CTES} " + " UNION ALL ".join(
    f"""(
    WITH a AS (WITH {STAR_CTES} FROM "{spec.name}"), b AS (WITH {star_ctes("new_events", "new_songs")} FROM "{spec.name}"),
    gone AS (FROM a EXCEPT ALL FROM b), come AS (FROM b EXCEPT ALL FROM a),
    a_keys AS (SELECT {key} FROM a), b_keys AS (SELECT {key} FROM b)
    SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM (FROM a INTERSECT ALL FROM b)) AS shared_rows,
           (SELECT count(*) FROM gone) AS old_only_rows, (SELECT count(*) FROM come) AS new_only_rows,
           (SELECT count(*) FROM (FROM a_keys EXCEPT FROM b_keys)) AS removed_keys,
           (SELECT count(*) FROM (FROM b_keys EXCEPT FROM a_keys)) AS added_keys,
           (SELECT count(*) FROM (SELECT {key} FROM (FROM gone UNION ALL FROM come)
                                  INTERSECT FROM a_keys INTERSECT FROM b_keys)) AS changed_keys)"""
    for spec in STAR_TABLES
    for key in ["*" if spec.has_identity else spec.primary_key]
)


def compare_warehouses(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compare the star schemas built from the staged history and from the delivery, and write the differing rows."""
    old_warehouse = inputs.create_warehouse(spark)
    new_warehouse = inputs.create_warehouse(spark)
    refresh.populate_star(old_warehouse, inputs.staged(spark, data_dir))
    refresh.full_refresh(new_warehouse, inputs.delivery(spark, data_dir))
    return comparison.compare_warehouses(
        old_warehouse,
        new_warehouse,
        inputs.create_warehouse(spark, location).table("differences"),
    )
