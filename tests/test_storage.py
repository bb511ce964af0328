from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playstar.operators.constraints import REJECTED, validate_rows
from playstar.operators.frames import create_literal_df
from playstar.plans.staging import load_log
from playstar.schemas import ALL_TABLES, STAGING_EVENTS, USERS
from playstar.storage import files
from playstar.storage.scratch import (
    CHECKPOINT_SETTING,
    as_file_scan,
    materialize,
    scratch_folder,
    scratch_scope,
    stored_step,
)
from playstar.storage.table import Batch, Table, refresh_summary
from playstar.storage.warehouse import (
    ConstraintViolation,
    TableError,
    Warehouse,
    all_or_nothing,
    run_sql,
)
from tests.support import assert_rows_equal, make_events, make_log_lines, make_play


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_written_rows_are_visible_only_after_commit(spark, table):
    table.append(spark.range(2))
    reader = Table(spark, table.location)
    pending_write = table.write(spark.range(2, 4))
    assert collect_sorted_ids(reader.read()) == [0, 1]
    table.commit([pending_write])
    assert collect_sorted_ids(reader.read()) == [0, 1, 2, 3]


def test_replace_can_read_from_same_table_and_preserves_old_snapshot(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted_ids(snapshot_df), collect_sorted_ids(table.read())) == (
        [0, 1],
        [10, 11],
    )


def test_commit_fails_on_concurrent_write_conflict(spark, table):
    table.append(spark.range(1))
    compacted = table.write(table.read())
    Table(spark, table.location).append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.commit([compacted], replace_all=True)
    assert collect_sorted_ids(table.read()) == [0, 1]


def test_batch_append_is_idempotent(spark, table):
    for batch in (Batch("one", 0), Batch("one", 0), Batch("other", 0)):
        table.append(spark.range(1), batch)
    assert table.read().count() == 2


def test_partition_overwrite_leaves_other_partitions_untouched(spark, table):
    partition_expr = col("id") % 3
    table.replace_parts(spark.range(6), partition_expr, [])
    untouched_files = table.read(["0"]).inputFiles()
    table.replace_parts(spark.range(7, 8), partition_expr, ["1", "2"])
    assert (collect_sorted_ids(table.read()), table.parts()) == ([0, 3, 7], {"0", "1"})
    assert table.read(["0"]).inputFiles() == untouched_files
    assert [folder[-7:] for folder in table.retired_folders()] == ["_part=1", "_part=2"]


def test_drop_deletes_own_files_and_only_retires_files_of_other_writers(
    spark, table, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "outside"))
    table.attach(str(tmp_path / "outside"), {"id": "bigint"})
    Table(spark, table.location).append(spark.range(1, 2))
    table.append(spark.range(2, 3))
    assert collect_sorted_ids(table.read()) == [0, 1, 2]

    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert collect_sorted_ids(spark.read.parquet(*table.retired_folders())) == [1]
    assert collect_sorted_ids(spark.read.parquet(str(tmp_path / "outside"))) == [0]


def test_summary_refresh_is_incremental_until_source_is_replaced(
    spark, table, tmp_path
):
    summary = Table(spark, str(tmp_path / "summary"))
    processed_ids = []

    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    def refresh_and_collect():
        refresh_summary(
            summary,
            table,
            lambda df: processed_ids.append(collect_sorted_ids(df)) or sum_ids(df),
            sum_ids,
        )
        return collect_sorted_ids(summary.read())

    table.append(spark.range(1, 3))
    assert refresh_and_collect() == [3]
    table.append(spark.range(5, 6))
    assert refresh_and_collect() == refresh_and_collect() == [8]
    table.replace(spark.range(7, 8))
    assert refresh_and_collect() == [7]
    assert processed_ids == [[1, 2], [5], [7]]


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        paths = [
            Path(urlparse(path).path) for path in materialize(outer_df).inputFiles()
        ]
    assert paths and not any(path.exists() for path in paths)
    assert collect_sorted_ids(outer_df) == [0, 1, 2]


def test_as_file_scan_materializes_only_when_row_order_is_nondeterministic(spark):
    scan_df = materialize(spark.range(3)).filter("id > 0").selectExpr("id + 1 AS id")
    assert as_file_scan(scan_df) is scan_df
    assert not set(as_file_scan(scan_df.distinct()).inputFiles()) & set(
        scan_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "rows")


def users(spark):
    rows = [
        (1, "A", "B", None, ""),
        (None, None, "B", "F", "free"),
        (3, "A", "B", "ööö", "free"),
    ]
    return validate_rows(create_literal_df(spark, rows, USERS.ddl), USERS)


def test_insert_quarantines_rejected_rows_with_first_violation(spark, warehouse):
    result = warehouse.insert(USERS, users(spark))
    assert (result.accepted_count, result.rejected_count) == (1, 2)
    assert_rows_equal(warehouse.read("users"), [(1, "A", "B", None, "")])
    assert_rows_equal(
        warehouse.table("users", REJECTED)
        .read()
        .select("user_id", "reason", "column_name"),
        [(None, "missing_value", "user_id"), (3, "too_wide", "gender")],
    )
    assert not list(Path(warehouse.location, "tables").rglob("*rejected*"))


def test_strict_insert_commits_nothing_on_constraint_violation(spark, tmp_path):
    strict_warehouse = Warehouse(spark, str(tmp_path), all_or_nothing)
    with pytest.raises(ConstraintViolation, match="users: 2 rows") as exc_info:
        strict_warehouse.insert(USERS, users(spark))
    assert (
        strict_warehouse.read("users").count(),
        exc_info.value.insert.rejected.count(),
    ) == (0, 2)


def test_failed_write_reports_table_name_and_leaves_table_unchanged(spark, warehouse):
    warehouse.insert(USERS, users(spark))
    failing_df = (
        users(spark)
        .repartition(2)
        .withColumn("level", expr("IF(user_id = 3, raise_error('lost'), level)"))
    )
    with pytest.raises(TableError) as exc_info:
        warehouse.insert(USERS, failing_df)
    assert (exc_info.value.table_name, warehouse.read("users").count()) == ("users", 1)


def test_reset_recreates_empty_tables_with_expected_schemas(spark, warehouse):
    warehouse.insert(USERS, users(spark))
    for _ in range(2):
        warehouse.reset()
        for spec in ALL_TABLES:
            assert (
                dict(warehouse.read(spec.name).dtypes),
                warehouse.read(spec.name).count(),
            ) == (spec.types, 0)
    assert not list(Path(warehouse.location).rglob("*.parquet"))


def test_reset_from_later_run_reports_undeleted_folders(spark, warehouse):
    warehouse.insert(USERS, users(spark))
    retired_folders = Warehouse(spark, warehouse.location).reset()
    paths = list(Path(warehouse.location).rglob("*.parquet"))
    assert paths and all(
        any(f"file:{path}".startswith(folder) for folder in retired_folders)
        for path in paths
    )
    assert warehouse.read("users").isEmpty()


def test_filesystem_without_atomic_rename_requires_single_writer_setting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_ATOMIC_RENAME", ())
    with pytest.raises(ValueError, match=files.SINGLE_WRITER_SETTING):
        Table(spark, str(tmp_path)).create({"id": "bigint"})
    single_writer_session = spark.newSession()
    single_writer_session.conf.set(files.SINGLE_WRITER_SETTING, "true")
    Table(single_writer_session, str(tmp_path)).create({"id": "bigint"})


def test_sql_supports_double_quoted_identifiers_and_loads_only_referenced_tables(
    spark, warehouse
):
    warehouse.insert(USERS, users(spark))
    query = """SELECT "user_id" AS "a ""b"" c", '"it\\'s"' AS `"` -- don't\n FROM "users" """
    assert warehouse.sql(query).first().asDict() == {'a "b" c': 1, '"': '"it\'s"'}
    assert (
        run_sql(
            spark,
            ["songs", "songplays"],
            {"songs": spark.range(2)}.__getitem__,
            "FROM songs",
        ).count()
        == 2
    )


def test_stored_step_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_paths = []

    @stored_step
    def deduplicate(df):
        materialized_df = materialize(df)
        intermediate_paths.extend(
            Path(urlparse(path).path) for path in materialized_df.inputFiles()
        )
        return materialized_df.distinct()

    assert collect_sorted_ids(deduplicate(spark.range(3))) == [0, 1, 2]
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)


def test_dense_ids_start_at_zero_and_skip_rejected_lines(spark, warehouse):
    # The unparseable lines are synthetic test data.
    lines = make_log_lines(spark, [make_play(), b"{", b""] * 10).repartition(3)
    assert collect_sorted_ids(
        load_log(warehouse, lines, dense_ids=True).accepted
    ) == list(range(10))
    assert collect_sorted_ids(
        load_log(warehouse, lines, dense_ids=True).accepted
    ) == list(range(10, 20))


def test_new_ids_start_above_max_existing_id(spark, warehouse):
    warehouse.table(STAGING_EVENTS.name).replace(
        make_events(spark, [make_play(id=7), make_play(id=500)])
    )
    lines = make_log_lines(spark, [make_play()] * 6).repartition(3)
    assert collect_sorted_ids(
        load_log(warehouse, lines, dense_ids=True).accepted
    ) == list(range(501, 507))
    for _ in range(2):
        load_log(Warehouse(spark, warehouse.location), lines)
    stored_ids = collect_sorted_ids(warehouse.read(STAGING_EVENTS.name))
    assert len(set(stored_ids)) == 20 and stored_ids[:2] == [7, 500]


def test_refreshed_statistics_include_appended_rows(spark, warehouse):
    def refresh_and_collect():
        warehouse.refresh_statistics(STAGING_EVENTS.name)
        return {
            row.column_name: row[2:]
            for row in warehouse.statistics(STAGING_EVENTS.name).collect()
        }

    warehouse.create_tables()
    assert refresh_and_collect() == dict.fromkeys(
        STAGING_EVENTS.types, (0, 0, 0, None, None, None)
    )
    load_log(
        warehouse,
        make_log_lines(
            spark, [make_play(user_id=5, song="ö"), make_play(user_id=None, song="")]
        ),
    )
    refresh_and_collect()
    load_log(warehouse, make_log_lines(spark, [make_play(user_id=-2, song="ö")]))
    column_stats = refresh_and_collect()
    assert column_stats["user_id"] == (3, 1, 2, -2.0, 5.0, None)
    assert column_stats["song"] == (3, 0, 2, None, None, 2)
    assert column_stats["length"] == (3, 3, 0, None, None, None)
