"""Test read, shuffle and write volumes when tables are too large to broadcast. All plays are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from playstar.analytics import reports
from playstar.functions.epoch import DAY_MS
from playstar.operators import sizing, sketches
from playstar.operators.frames import union_all
from playstar.operators.graphs import propagate_vectors
from playstar.plans import daily_plays, erasure, layout, merges, refresh
from playstar.plans.comparison import compare_warehouses
from playstar.queries import inputs, runs, star_tables
from playstar.schemas import ARTISTS, SONGPLAYS, SONGS, USERS
from playstar.session import shuffle_partitions
from playstar.star import FACT_SOURCE_COLUMNS, StagingTables
from playstar.storage import scratch
from playstar.storage.scratch import materialize
from playstar.streaming import loads
from playstar.streaming.runner import replay
from tests.support import (
    NO_BROADCASTS,
    assert_rows_equal,
    make_catalog,
    connect_duckdb,
    make_events,
    generate_edge_case_events,
    generate_edge_case_songs,
    make_play,
    settings,
    song,
    write_data_folder,
)

PLAYS, TITLES = 60_000, 3_000


@pytest.fixture
def staged(spark):
    """Yield staging tables with two days of distinct plays and their catalog, both above the broadcast threshold."""
    events = spark.range(PLAYS, numPartitions=2).selectExpr(
        "id",
        "'NextSong' AS page",
        "id * 2000 AS ts",
        "id div 600 AS user_id",
        "id div 20 AS session_id",
        f"md5(string(pmod(hash(id), {TITLES}))) AS song",
        *[
            f"'x' AS {name}"
            for name in "level artist location user_agent first_name last_name gender".split()
        ],
    )
    catalog = spark.range(TITLES, numPartitions=1).selectExpr(
        "id",
        "md5(string(id)) AS title",
        "sha1(string(id)) AS song_id",
        "'AR1' AS artist_id",
        "'Ann' AS artist_name",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        yield StagingTables(
            materialize(union_all([make_events(spark, []), events])),
            materialize(union_all([make_catalog(spark, []), catalog])),
        )


@pytest.fixture
def odd_folder(spark, tmp_path):
    """Write historical data and a smaller incremental batch, both with many nulls and duplicates."""
    return write_data_folder(
        spark,
        tmp_path,
        generate_edge_case_events(1, 300),
        generate_edge_case_songs(1, 40),
        generate_edge_case_events(2, 60),
        generate_edge_case_songs(2, 10),
    )


def measure_shuffle_bytes(spark, job):
    """Run a job and return its shuffle write size in bytes."""

    def get_total_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def measure_single_shuffle_bytes(df):
    return measure_shuffle_bytes(
        df.sparkSession, df.repartition(4).write.format("noop").mode("overwrite").save
    )


def measure_rows_read(spark, job):
    """Run a job and return the number of rows it reads from files."""

    def get_status_store_and_next_stage_id():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore(), context.dagScheduler().nextStageId()

    _, start_stage_id = get_status_store_and_next_stage_id()
    job()
    status_store, end_stage_id = get_status_store_and_next_stage_id()
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in range(start_stage_id, end_stage_id)
    )


def test_merging_filtered_batch_scans_source_log_once(
    spark, warehouse, staged, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_scratch_root", lambda _: str(tmp_path / "scratch"))
    batch = staged.events.where("id % 50 = 0")
    songs = staged.catalog
    assert (
        measure_rows_read(
            spark, lambda: merges.insert_new_plays(warehouse, batch, songs)
        )
        < 1.5 * PLAYS
    )
    assert warehouse.read(SONGPLAYS.name).count() == PLAYS / 50
    assert not list((tmp_path / "scratch").rglob("*.parquet"))


def test_merge_scans_affected_day_partitions_once(spark, warehouse, staged):
    merges.insert_new_plays(
        warehouse, staged.events.where("id % 100 != 0"), staged.catalog
    )
    batch = materialize(staged.events.where("id % 50 = 0"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert (
            measure_rows_read(
                spark, lambda: merges.insert_new_plays(warehouse, batch, staged.catalog)
            )
            < 1.5 * PLAYS
        )
    fact = warehouse.read(SONGPLAYS.name)
    assert fact.count() == fact.select("start_time").distinct().count() == PLAYS


@pytest.mark.parametrize(
    "broadcast_limit", ["1", "-1"], ids=["filtered", "no broadcasts"]
)
def test_merge_deduplicates_overlapping_batches_with_nulls(
    spark, warehouse, broadcast_limit
):
    events = make_events(spark, generate_edge_case_events(1, 300))
    staging = StagingTables(
        materialize(events.union(events)),
        make_catalog(spark, generate_edge_case_songs(1, 40)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for predicate in ("id % 3 != 0", "id < 0", "ts IS NULL", "id % 3 != 1"):
            merges.insert_new_plays(
                warehouse, staging.events.where(predicate), staging.catalog
            )
    assert_rows_equal(
        warehouse.read(SONGPLAYS.name).drop("id"), staging.rows(SONGPLAYS)
    )


def test_initial_daily_summary_scans_log_once(spark, warehouse, staged):
    # The second pass aggregates the newly written listens.
    assert (
        measure_rows_read(
            spark, lambda: daily_plays.merge_listens(warehouse, staged.events)
        )
        == 2 * PLAYS
    )
    assert_rows_equal(
        warehouse.read(daily_plays.DAILY_PLAYS).select("listens"),
        [(43_200,), (PLAYS - 43_200,)],
    )


def test_initial_daily_summary_drops_nulls_and_duplicates_and_keeps_undated_listens(
    spark, warehouse
):
    incomplete_plays = [
        make_play(ts=None),
        make_play(user_id=None),
        make_play(song=None),
    ]
    for events in ([], incomplete_plays):
        assert daily_plays.merge_listens(warehouse, make_events(spark, events)) == set()
        assert not warehouse.table(daily_plays.LISTENS).folders()
    events = make_events(
        spark,
        [*incomplete_plays, make_play(ts=-1), make_play(ts=-1), make_play(ts=2**62)],
    )
    assert daily_plays.merge_listens(warehouse, events) == {"1969-12-31", "undated"}
    assert daily_plays.merge_listens(warehouse, events) == set()
    assert_rows_equal(
        warehouse.sql("SELECT string(play_date), listens FROM daily_plays"),
        [("1969-12-31", 1), (None, 1)],
    )


def test_nightly_report_scans_unchanged_rows_once(spark, odd_folder):
    report = runs.nightly_run(spark, odd_folder)
    rows = []
    rows_read = measure_rows_read(spark, lambda: rows.extend(report.collect()))
    assert_rows_equal(
        rows, connect_duckdb(odd_folder).sql(runs.NIGHTLY_RUN_SQL).fetchall()
    )
    assert rows_read < sum(row.rows_after + row.rows_before / 2 for row in rows)


def test_append_report_scans_each_stored_row_once(spark, odd_folder):
    report = runs.append_elt(spark, odd_folder)
    rows = []
    rows_read = measure_rows_read(spark, lambda: rows.extend(report.collect()))
    assert_rows_equal(
        rows, connect_duckdb(odd_folder).sql(runs.APPEND_ELT_SQL).fetchall()
    )
    assert rows_read == sum(row.rows_after for row in rows)


def test_merge_does_not_shuffle_existing_plays(spark, warehouse, staged):
    merges.insert_new_plays(
        warehouse, staged.events.where("id % 100 != 0"), staged.catalog
    )
    batch = staged.events.where("id % 50 = 0")
    songs = staged.catalog
    baseline_bytes = measure_shuffle_bytes(
        spark,
        lambda: merges.insert_new_plays(inputs.create_warehouse(spark), batch, songs),
    )
    merge_bytes = measure_shuffle_bytes(
        spark, lambda: merges.insert_new_plays(warehouse, batch, songs)
    )
    fact = warehouse.read(SONGPLAYS.name)
    assert fact.count() == fact.select("start_time").distinct().count() == PLAYS
    assert merge_bytes - baseline_bytes < measure_single_shuffle_bytes(fact) / 10


def test_large_table_compaction_does_not_shuffle_rows(spark, warehouse, staged):
    for remainder in range(2):
        merges.insert_new_plays(
            warehouse, staged.events.where(f"id % 2 = {remainder}"), staged.catalog
        )
    fact = warehouse.table(SONGPLAYS.name)
    snapshot_df = fact.read()
    assert (
        measure_shuffle_bytes(spark, lambda: layout.compact(fact))
        < measure_single_shuffle_bytes(snapshot_df) / 10
    )
    assert len(fact.read().inputFiles()) == 2 and layout.compact(fact) == []
    assert fact.read().count() == PLAYS and snapshot_df.exceptAll(fact.read()).isEmpty()


def test_propagation_shuffles_vectors_once_per_block_and_fully_aggregates_hub_nodes(
    spark,
):
    num_nodes, dimensions = 2000, 32
    raw_edges = spark.range(num_nodes * 20).selectExpr(
        f"id % {num_nodes} AS source",
        f"CASE id div {num_nodes} WHEN 0 THEN id WHEN 1 THEN 0 ELSE pmod(hash(id), {num_nodes}) END AS target",
        "1 + sqrt(id) AS weight",
    )
    edges, actual = materialize(raw_edges), {}
    with settings(spark, NO_BROADCASTS):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: actual.update(propagate_vectors(edges, dimensions, 3).collect()),
        )
    assert shuffle_bytes < 3 * shuffle_partitions(spark) * num_nodes * dimensions * 5

    initial_vector_expr = f"transform(sequence(1, {dimensions}), axis -> IF(xxhash64(id, axis) < 0, -1D, 1D))"
    expected = np.array(
        [
            vector
            for (vector,) in spark.range(num_nodes)
            .selectExpr(initial_vector_expr)
            .collect()
        ]
    )
    edges_pdf = edges.toPandas()
    for _ in range(3):
        sums = np.zeros_like(expected)
        np.add.at(
            sums,
            edges_pdf.target,
            edges_pdf.weight.to_numpy()[:, None] * expected[edges_pdf.source],
        )
        expected = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    assert np.allclose([actual[node] for node in range(num_nodes)], expected, atol=1e-5)


def test_catalog_join_and_deduplication_share_one_shuffle(spark, staged):
    counts = []
    plays_df = staged.events.select(*FACT_SOURCE_COLUMNS)
    assert measure_shuffle_bytes(
        spark, lambda: counts.append(staged.rows(SONGPLAYS).count())
    ) < 1.4 * measure_single_shuffle_bytes(plays_df)
    assert counts == [PLAYS]


def test_duplicate_plays_and_songs_with_multiple_titles_produce_unique_fact_rows(
    spark, no_broadcasts
):
    events = [
        *[make_play()] * 50,
        make_play(song="Beta"),
        *[make_play(ts=ts, level=None) for ts in range(300)] * 2,
    ]
    songs = [
        song(song_id=song_id, title=title)
        for song_id in ("SO1", None)
        for title in ("Alpha", "Beta", None)
    ]
    staging = StagingTables(
        make_events(spark, events),
        make_catalog(spark, [*songs, *[song(song_id="SO2")] * 2]),
    )
    expected = [
        (ts, song_id)
        for ts in [make_play()["ts"], *range(300)]
        for song_id in ("SO1", "SO2", None)
    ]
    assert_rows_equal(
        staging.candidates(SONGPLAYS).select("start_time", "song_id"), expected
    )


def get_compression_codecs(paths):
    footers = [pq.read_metadata(path.removeprefix("file:")) for path in paths]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_appends_use_zstd_compression(warehouse, staged):
    refresh.populate_table(warehouse, SONGS, staged)
    warehouse.table("copy").append(staged.catalog)
    assert get_compression_codecs(
        warehouse.read(SONGS.name).inputFiles() + warehouse.read("copy").inputFiles()
    ) == {"ZSTD"}


def test_replay_input_files_use_zstd_compression(staged):
    input_paths = set()

    def record_paths(batch_df, batch_id):
        input_paths.update(path for (path,) in batch_df.distinct().collect())

    def start_query(stream_df):
        return (
            stream_df.select("_metadata.file_path")
            .writeStream.foreachBatch(record_paths)
            .trigger(availableNow=True)
            .start()
        )

    replay(staged.events, "id", start_query)
    assert get_compression_codecs(input_paths) == {"ZSTD"}


def test_wide_table_shuffles_plays_once_per_pass(spark, staged):
    fact = staged.rows(SONGPLAYS)
    dimensions = [staged.rows(spec) for spec in (USERS, SONGS, ARTISTS)]
    materialized_fact = materialize(fact)
    lookup_bytes = measure_shuffle_bytes(
        spark, lambda: reports.songplays_wide(materialized_fact, *dimensions).count()
    )
    total_bytes = measure_shuffle_bytes(
        spark, lambda: reports.songplays_wide(fact, *dimensions).count()
    )
    assert total_bytes - lookup_bytes < 3 * measure_single_shuffle_bytes(
        staged.events.select(*FACT_SOURCE_COLUMNS)
    )


def test_wide_table_computes_fact_table_once(spark, staged, monkeypatch):
    monkeypatch.setattr(inputs, "staged", lambda *_: staged)
    materialized = []
    counts = []
    dimensions = [staged.rows(spec) for spec in (USERS, SONGS, ARTISTS)]
    fact_bytes = measure_shuffle_bytes(
        spark, lambda: materialized.append(materialize(staged.rows(SONGPLAYS)))
    )
    lookup_bytes = measure_shuffle_bytes(
        spark, lambda: reports.songplays_wide(*materialized, *dimensions).count()
    )
    total_bytes = measure_shuffle_bytes(
        spark, lambda: counts.append(star_tables.songplays_wide(spark, "").count())
    )
    assert counts == [PLAYS] and total_bytes - lookup_bytes < 1.3 * fact_bytes


def test_wide_table_distributes_skewed_song_key_across_partitions(
    spark, staged, monkeypatch
):
    events = staged.events.withColumn("song", expr("IF(id % 10 = 0, song, md5('0'))"))
    monkeypatch.setattr(
        inputs, "staged", lambda *_: StagingTables(events, staged.catalog)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            star_tables.songplays_wide(spark, "")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == PLAYS and max(sizes) < PLAYS / 2


def test_backfill_shuffles_only_plays_of_late_arriving_songs(spark, warehouse, staged):
    merges.insert_new_plays(
        warehouse, staged.events, staged.catalog.where("id % 100 != 0")
    )
    late_songs = staged.catalog.where("id % 50 = 0")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: merges.insert_plays_for_new_songs(warehouse, staged.events, late_songs),
    )
    fact = warehouse.read(SONGPLAYS.name)
    assert fact.count() == fact.select("start_time").distinct().count() == PLAYS
    assert shuffle_bytes < measure_single_shuffle_bytes(fact) / 3


def test_comparison_shuffles_each_fact_table_once(spark, warehouse, staged):
    old = inputs.create_warehouse(spark)
    new = inputs.create_warehouse(spark)
    fact = materialize(staged.table(SONGPLAYS.name))
    duplicates_df = fact.where("start_time < 6000")
    for target_warehouse, df in (
        (old, fact),
        (new, union_all([fact.where("user_id != 7"), duplicates_df, duplicates_df])),
    ):
        target_warehouse.create_tables()
        target_warehouse.table(SONGPLAYS.name).append(df)
    summary = []
    differences = warehouse.table("differences")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: summary.extend(compare_warehouses(old, new, differences).collect()),
    )
    assert (SONGPLAYS.name, PLAYS - 600, 600, 6, 600, 0, 3) in summary
    assert differences.read().columns[-1] == "side" and {
        "old",
        "new",
        "copy",
    }.isdisjoint(differences.read().columns)
    assert shuffle_bytes < 3 * measure_single_shuffle_bytes(fact)


def test_streaming_weekday_report_shuffles_each_play_twice(spark, warehouse, staged):
    def start_query(stream_df):
        return loads.start_songplays(
            warehouse, stream_df, staged.catalog, weekday_report=True
        )

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: replay(staged.events, "id", start_query, deliveries=1)
    )
    assert_rows_equal(
        warehouse.read(loads.WEEKDAY_REPORT), [(4, 43_200), (5, PLAYS - 43_200)]
    )
    assert shuffle_bytes < 2 * measure_single_shuffle_bytes(
        warehouse.read(SONGPLAYS.name)
    )


def test_streaming_weekday_report_does_not_materialize_batches(
    warehouse, staged, monkeypatch
):
    def start_query(stream_df):
        return loads.start_songplays(
            warehouse, stream_df, staged.catalog, weekday_report=True
        )

    materialized_counts = []
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, folder: materialized_counts.append(df.count())
        or original_store(df, folder),
    )
    replay(staged.events, "id", start_query, deliveries=1)
    assert_rows_equal(
        warehouse.read(loads.WEEKDAY_REPORT), [(4, 43_200), (5, PLAYS - 43_200)]
    )
    assert sum(materialized_counts) == 0


def test_merge_with_saturated_bloom_filter_shuffles_only_hashes_of_existing_plays(
    spark, warehouse, staged, monkeypatch
):
    monkeypatch.setattr(sketches, "_BLOOM_BLOCKS", 1)
    merges.insert_new_plays(
        warehouse, staged.events.where("id % 100 != 0"), staged.catalog
    )
    batch = staged.events.where("id % 50 = 0")
    songs = staged.catalog
    baseline_bytes = measure_shuffle_bytes(
        spark,
        lambda: merges.insert_new_plays(inputs.create_warehouse(spark), batch, songs),
    )
    merge_bytes = measure_shuffle_bytes(
        spark, lambda: merges.insert_new_plays(warehouse, batch, songs)
    )
    fact = warehouse.read(SONGPLAYS.name)
    assert fact.count() == fact.select("start_time").distinct().count() == PLAYS
    assert merge_bytes - baseline_bytes < measure_single_shuffle_bytes(fact) / 3


def test_catalog_join_partition_count_scales_with_log_size(staged, monkeypatch):
    monkeypatch.setattr(sizing, "_SHUFFLE_TASK_BYTES", 16 * 1024, raising=False)
    partition_counts = (
        staged.rows(SONGPLAYS)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == PLAYS and max(sizes) < PLAYS / 10


def test_erasure_rewrites_retained_rows_with_zstd_compression(warehouse, staged):
    warehouse.table("log").append(staged.events)
    erasure.erase_users(warehouse, staged.events.where("id = 0"))
    retained_df = warehouse.read("log")
    assert retained_df.count() == PLAYS - 600 and get_compression_codecs(
        retained_df.inputFiles()
    ) == {"ZSTD"}


@pytest.mark.parametrize(
    "unknown_ids", [0, 20_000], ids=["short list", "list too long to broadcast"]
)
def test_erasure_preserves_layout_without_shuffling_retained_rows(
    spark, warehouse, staged, monkeypatch, unknown_ids
):
    monkeypatch.setattr(sketches, "_BLOOM_BLOCKS", 128)
    refresh.populate_table(warehouse, SONGPLAYS, staged)
    fact = warehouse.table(SONGPLAYS.name)
    retained_df = fact.read().where("user_id != 0")
    users = spark.range(-unknown_ids, 1).toDF("user_id")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: erasure.erase_users(warehouse, users)
    )
    assert (
        fact.read().count() == PLAYS - 600
        and retained_df.exceptAll(fact.read()).isEmpty()
    )
    start_times_per_file = [
        pq.read_table(path.removeprefix("file:"))["start_time"].to_pylist()
        for path in fact.read().inputFiles()
    ]
    assert all(
        times == sorted(times) and times[0] // DAY_MS == times[-1] // DAY_MS
        for times in start_times_per_file
    )
    assert (
        fact.parts() == {"0_0", "1_0"}
        and shuffle_bytes < measure_single_shuffle_bytes(retained_df) / 3
    )


def test_erasure_skips_sort_for_table_without_sort_order(spark, warehouse, staged):
    warehouse.table("log").append(staged.events)
    erasure.erase_users(warehouse, staged.events.where("id = 0"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert warehouse.read("log").count() == PLAYS - 600
