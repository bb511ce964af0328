"""Command-line interface: ``python -m playstar COMMAND``, or ``playstar/__main__.py`` under ``spark-submit``."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playstar.analytics import audits, reports
from playstar.plans import (
    comparison,
    daily_plays,
    erasure,
    layout,
    merges,
    new_files,
    nightly,
    refresh,
    staging,
)
from playstar.queries import all_queries
from playstar.schemas import (
    SONGPLAYS,
    SPECS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
)
from playstar.session import build_session
from playstar.sources.deliveries import Delivery
from playstar.sources.records import EVENT_FORMAT, read_path_list
from playstar.storage.scratch import scratch_scope
from playstar.storage.table import Table
from playstar.storage.warehouse import (
    InsertResult,
    TableError,
    Warehouse,
    all_or_nothing,
)
from playstar.streaming import activity, loads
from playstar.streaming.runner import read_log_stream, read_parquet_stream

_LOAD_COMMANDS = {
    "refresh": (
        refresh.full_refresh,
        "empty the warehouse and rebuild it from a delivery",
    ),
    "append": (
        refresh.append_delivery,
        "stage a delivery and repeat the star inserts on top of the stored rows",
    ),
    "resume": (
        nightly.resume,
        "finish the latest refresh, append, merge or nightly run after a stop",
    ),
    "stage": (staging.load_staging, "load a delivery into the staging tables only"),
    "merge": (
        merges.merge_star,
        "stage a delivery and add to the star tables only what they lack",
    ),
    "nightly": (
        nightly.nightly_run,
        "take a delivery through staging, the star and every derived table",
    ),
}
_UPDATE_JOBS = {
    "quarantine": lambda warehouse, delivery: staging.quarantine(
        warehouse, delivery
    ).drop("content"),
    "current-users": lambda warehouse, delivery: merges.upsert_users(
        warehouse, delivery.log_lines
    ),
    "current-songs": lambda warehouse, delivery: merges.upsert_songs(
        warehouse, delivery.catalog_files
    ),
    "daily-plays": lambda warehouse, delivery: daily_plays.refresh_daily_plays(
        warehouse, delivery.log_lines
    ),
}
_REPORTS = {
    "standard": reports.standard_reports,
    "row-counts": reports.row_counts,
    "repeated-keys": lambda tables: audits.find_duplicate_primary_keys(
        {s.name: tables[s.name] for s in STAR_TABLES}
    ),
    "orphans": audits.orphaned_plays,
    "title-matches": lambda tables: reports.count_title_matches(
        *[tables[spec.name] for spec in STAGING_TABLES]
    ),
    "top-staged-artists": lambda tables: reports.top_staged_artists(
        tables[STAGING_EVENTS.name]
    ),
    "events-per-user": lambda tables: reports.events_per_user(
        tables[STAGING_EVENTS.name]
    ),
}
_EVENT_STREAMS = {
    "current-users": loads.start_current_users,
    "artist-windows": activity.start_artist_windows,
    "listening-sessions": activity.start_listening_sessions,
    "errors-after-play": activity.start_error_links,
}


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        all_or_nothing if getattr(args, "strict", False) else None,
    )


def _build_delivery(spark: SparkSession, args: Namespace) -> Delivery:
    delivery = (Delivery.from_tables if args.from_tables else Delivery.from_folders)(
        spark, args.log, args.catalog
    )
    return (
        delivery.with_log_paths(read_path_list(spark, args.log_paths))
        if args.log_paths
        else delivery
    )


def _print_insert_results(results: Sequence[InsertResult]) -> None:
    for result in results:
        print(
            f"{result.table_name}: {result.accepted_count} rows stored, {result.rejected_count} rejected"
        )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _print_pending_deletions(folders: Sequence[str]) -> None:
    for folder in folders:
        print(f"left for deletion: {folder}")


def _load(spark: SparkSession, args: Namespace) -> None:
    (job, _), warehouse = _LOAD_COMMANDS[args.command], _build_warehouse(spark, args)
    _print_insert_results(job(warehouse, _build_delivery(spark, args)))
    if job is refresh.full_refresh:
        _print_pending_deletions(warehouse.retired_folders())


def _run_stage_new(spark: SparkSession, args: Namespace) -> None:
    log_format = (
        replace(EVENT_FORMAT, paths=read_path_list(spark, args.log_paths))
        if args.log_paths
        else EVENT_FORMAT
    )
    _print_insert_results(
        new_files.load_new_files(
            _build_warehouse(spark, args), args.log, args.catalog, log_format
        )
    )


def _run_update(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(
        _UPDATE_JOBS[args.table](
            _build_warehouse(spark, args), _build_delivery(spark, args)
        ),
        args,
    )


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    _print_pending_deletions(
        erasure.erase_users(
            _build_warehouse(spark, args), spark.read.parquet(args.users)
        )
    )


def _run_compare(spark: SparkSession, args: Namespace) -> None:
    old_warehouse = Warehouse(spark, args.old)
    diff_table = Table(spark, args.differences)
    _write_or_show(
        comparison.compare_warehouses(
            old_warehouse, _build_warehouse(spark, args), diff_table
        ),
        args,
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    _print_pending_deletions(
        layout.compact(
            _build_warehouse(spark, args).table(args.table), args.rows_per_file
        )
    )


def _run_populate(spark: SparkSession, args: Namespace) -> None:
    warehouse = _build_warehouse(spark, args)
    _print_insert_results(
        refresh.populate_star(warehouse, refresh.read_staging(warehouse))
    )


def _run_reset(spark: SparkSession, args: Namespace) -> None:
    _print_pending_deletions(_build_warehouse(spark, args).reset())


def _run_layout(spark: SparkSession, args: Namespace) -> None:
    table = _build_warehouse(spark, args).table(args.table)
    sort_order = SPECS[args.table].layout.order
    if args.by_key:
        layout.bucket_by_key(table, args.by_key, sort_order, args.buckets)
    else:
        layout.sort_across_files(table, sort_order)


def _run_list_retired(spark: SparkSession, args: Namespace) -> None:
    for folder in _build_warehouse(spark, args).retired_folders():
        print(folder)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(_build_warehouse(spark, args).sql(args.text), args)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(_REPORTS[args.name](_build_warehouse(spark, args).read_all()), args)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    job = all_queries()[args.name]
    options = {"location": args.warehouse} if args.warehouse else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise ValueError(f"{args.name} stores nothing, so it takes no warehouse")
    _write_or_show(job(spark, args.data_dir, **options), args)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    warehouse = _build_warehouse(spark, args)
    if args.job == "log":
        lines = read_log_stream(spark, args.source, args.files_per_batch)
        query = loads.start_log_load(warehouse, lines, args.interval)
    else:
        events = read_parquet_stream(
            spark, args.source, STAGING_EVENTS.ddl, args.files_per_batch
        )
        if args.job == SONGPLAYS.name:
            catalog = warehouse.read(STAGING_SONGS.name)
            query = loads.start_songplays(
                warehouse, events, catalog, args.interval, weekday_report=True
            )
        else:
            query = _EVENT_STREAMS[args.job](warehouse, events, args.interval)
    query.awaitTermination()


def build_parser() -> ArgumentParser:
    warehouse_opts = ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the warehouse's location"
    )
    strict_opts = ArgumentParser(add_help=False)
    strict_opts.add_argument(
        "--strict",
        action="store_true",
        help="fail a table on any rejected row and stop",
    )
    source_opts = ArgumentParser(add_help=False)
    source_opts.add_argument(
        "--log", required=True, help="a folder tree of JSON-lines activity logs"
    )
    source_opts.add_argument(
        "--catalog",
        required=True,
        help="a folder tree of JSON files with one song each",
    )
    format_opts = ArgumentParser(add_help=False)
    format_opts.add_argument(
        "--from-tables",
        action="store_true",
        help="both sources are Parquet tables of raw records",
    )
    log_path_opts = ArgumentParser(add_help=False)
    log_path_opts.add_argument(
        "--log-paths", help="a JSON file that lists the path of each log column"
    )
    output_opts = ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing some",
    )
    output_opts.add_argument(
        "--show", type=int, default=50, help="how many rows to show"
    )

    parser = ArgumentParser(
        prog="playstar", description="A listening warehouse on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, (_, help_text) in _LOAD_COMMANDS.items():
        add_command(
            name,
            _load,
            help_text,
            warehouse_opts,
            source_opts,
            format_opts,
            log_path_opts,
            strict_opts,
        )
    add_command(
        "stage-new",
        _run_stage_new,
        "stage the files that no earlier run has taken",
        warehouse_opts,
        source_opts,
        log_path_opts,
        strict_opts,
    )
    add_command(
        "populate",
        _run_populate,
        "fill the star tables from the stored staging tables",
        warehouse_opts,
        strict_opts,
    )
    add_command(
        "reset", _run_reset, "drop and recreate the seven tables", warehouse_opts
    )
    add_command(
        "retired",
        _run_list_retired,
        "list the folders that no table uses any more",
        warehouse_opts,
    )
    add_command(
        "sql", _run_sql, "run SQL over the stored tables", warehouse_opts, output_opts
    ).add_argument("text")
    add_command(
        "report",
        _run_report,
        "report on the stored tables",
        warehouse_opts,
        output_opts,
    ).add_argument("name", choices=_REPORTS)

    layout_parser = add_command(
        "layout",
        _run_layout,
        "rewrite a table in its sort order, or bucketed by a key",
        warehouse_opts,
    )
    layout_parser.add_argument(
        "table", choices=[name for name, spec in SPECS.items() if spec.layout.order]
    )
    layout_parser.add_argument("--by-key", metavar="COLUMN")
    layout_parser.add_argument("--buckets", type=int, default=16)

    compact_parser = add_command(
        "compact",
        _run_compact,
        "merge the small files that many inserts have left",
        warehouse_opts,
    )
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=layout.ROWS_PER_FILE
    )

    update_parser = add_command(
        "update",
        _run_update,
        "take a delivery into one derived table",
        warehouse_opts,
        source_opts,
        format_opts,
        output_opts,
    )
    update_parser.add_argument("table", choices=_UPDATE_JOBS)
    update_parser.set_defaults(log_paths=None)

    erase_parser = add_command(
        "erase", _run_erase, "remove users from every stored table", warehouse_opts
    )
    erase_parser.add_argument(
        "--users", required=True, help="a Parquet table with a user_id column"
    )

    compare_parser = add_command(
        "compare",
        _run_compare,
        "compare the star with that of another warehouse",
        warehouse_opts,
        output_opts,
    )
    compare_parser.add_argument(
        "--old", required=True, help="the other warehouse's location"
    )
    compare_parser.add_argument(
        "--differences", required=True, help="where to store the rows that differ"
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "keep a table current from files as they land",
        warehouse_opts,
    )
    stream_parser.add_argument("job", choices=["log", SONGPLAYS.name, *_EVENT_STREAMS])
    stream_parser.add_argument(
        "--source",
        required=True,
        help="raw log files for 'log', else Parquet files of log records",
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running, such as '1 minute'; by default end once caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    query_parser = add_command(
        "query",
        _run_query,
        "run a named job over a folder of Parquet tables",
        output_opts,
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--warehouse", help="keep what the job stores at this location"
    )
    return parser


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command and return its exit code: 1 for a failed table update, 2 for an invalid request."""
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except TableError as error:
        print(f"playstar: stopped at {error}", file=sys.stderr)
        return 1
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"playstar: {error}", file=sys.stderr)
        return 2
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session(args.local)
    try:
        return run(spark, args)
    finally:
        spark.stop()
