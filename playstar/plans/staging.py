"""Load raw deliveries into the two staging tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_extract, translate

from playstar.functions.epoch import utc_date
from playstar.operators.changes import deduplicate_with_counts, not_stored
from playstar.operators.constraints import ACCEPTED, BLANK, REJECTED
from playstar.operators.frames import union_all, union_labeled
from playstar.schemas import IDENTITY_COLUMN, STAGING_EVENTS, STAGING_SONGS, TableSpec
from playstar.session import run_concurrently
from playstar.sources.deliveries import Delivery
from playstar.sources.records import (
    EVENT_FORMAT,
    SONG_FORMAT,
    RecordFormat,
    count_json_keys,
    parse_records,
)
from playstar.storage.table import Batch
from playstar.storage.warehouse import InsertResult, Warehouse, changing

QUARANTINE = "quarantine"
LOG_SOURCE = "log_lines"
CATALOG_SOURCE = "catalog_files"

_QUARANTINE_TYPES = dict.fromkeys(
    ["source", "record_id", "reason", "column_name"], "string"
) | {
    "byte_count": "bigint",
    "file_path": "string",
    "content": "binary",
}


def load_log(
    warehouse: Warehouse,
    log_lines: DataFrame,
    log_format: RecordFormat = EVENT_FORMAT,
    *,
    batch: Batch | None = None,
    dense_ids: bool = False,
) -> InsertResult:
    """Append log lines to ``staging_events``, including duplicates, and refresh its statistics.

    By default, each column maps to the JSON key with the same name in camelCase.
    """
    parsed_df = parse_records(log_lines, log_format)
    result = warehouse.insert(
        STAGING_EVENTS, parsed_df, batch=batch, dense_ids=dense_ids
    )
    warehouse.refresh_statistics(STAGING_EVENTS.name)
    return result


def load_catalog(
    warehouse: Warehouse, catalog_files: DataFrame, *, batch: Batch | None = None
) -> InsertResult:
    """Append catalog files to ``staging_songs``, mapping JSON keys to columns by name, and refresh its statistics.

    Each invalid UTF-8 byte is replaced with ``^``.
    """
    result = warehouse.insert(
        STAGING_SONGS, parse_records(catalog_files, SONG_FORMAT), batch=batch
    )
    warehouse.refresh_statistics(STAGING_SONGS.name)
    return result


def load_records(
    warehouse: Warehouse,
    table_name: str,
    raw_df: DataFrame,
    record_format: RecordFormat,
) -> InsertResult:
    """Append raw records to a custom table, using the schema and JSON paths of ``record_format``."""
    return warehouse.insert(
        TableSpec(table_name, record_format.types), parse_records(raw_df, record_format)
    )


def load_staging(
    warehouse: Warehouse, delivery: Delivery, batch: Batch | None = None
) -> list[InsertResult]:
    """Load the log and then the catalog in separate commits, and refresh their statistics.

    Tables that have already committed ``batch`` are not reloaded.
    """
    loads = [
        (
            STAGING_EVENTS,
            partial(parse_records, delivery.log_lines, delivery.log_format),
        ),
        (STAGING_SONGS, partial(parse_records, delivery.catalog_files, SONG_FORMAT)),
    ]
    steps = [
        (spec, parse)
        for spec, parse in loads
        if not warehouse.table(spec.name).has_committed(batch)
    ]
    try:
        return warehouse.insert_all(steps, batch=batch)
    finally:
        # The log stays committed even if the catalog load fails.
        table_names = [
            spec.name for spec, _ in loads if warehouse.table(spec.name).exists()
        ]
        list(
            run_concurrently(
                warehouse.spark,
                [partial(warehouse.refresh_statistics, name) for name in table_names],
            )
        )


def count_outcomes_by_file(results: Iterable[InsertResult]) -> DataFrame:
    """Return loaded, rejected and blank record counts and total bytes per source file, based on the written rows."""
    outcome_dfs = [
        result.rows(outcome).selectExpr(
            f"'{result.table_name}' AS table_name", "file_path", "outcome", "byte_count"
        )
        for result in results
        for outcome in (ACCEPTED, REJECTED, BLANK)
    ]
    return (
        union_all(outcome_dfs)
        .groupBy("table_name", "file_path")
        .agg(
            expr(f"count_if(outcome = '{ACCEPTED}') AS loaded_count"),
            expr(f"count_if(outcome = '{REJECTED}') AS rejected_count"),
            expr(f"count_if(outcome = '{BLANK}') AS blank_count"),
            F.sum("byte_count").alias("byte_count"),
        )
    )


def _to_quarantine_rows(rejected_df: DataFrame, source: str) -> DataFrame:
    """Map rejected records to the quarantine schema. Log records retain ``user_id`` to support user data erasure."""
    record_id_column, user_id_expr = (
        ("line_id", "user_id")
        if source == LOG_SOURCE
        else ("file_path", "bigint(NULL)")
    )
    select_exprs = [
        f"'{source}' AS source",
        f"string({record_id_column}) AS record_id",
        *list(_QUARANTINE_TYPES)[2:],
    ]
    return rejected_df.selectExpr(*select_exprs, f"{user_id_expr} AS user_id")


def quarantine(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Validate a delivery without loading it, and append its invalid records to the quarantine table."""
    parsed_by_source = {
        LOG_SOURCE: parse_records(delivery.log_lines, delivery.log_format),
        CATALOG_SOURCE: parse_records(delivery.catalog_files, SONG_FORMAT),
    }
    rejected_dfs = [
        _to_quarantine_rows(df.filter(col("outcome") == REJECTED), source)
        for source, df in parsed_by_source.items()
    ]
    with changing(QUARANTINE):
        warehouse.table(QUARANTINE).create(_QUARANTINE_TYPES)
        return (
            warehouse.table(QUARANTINE)
            .append(union_all(rejected_dfs))
            .select(*_QUARANTINE_TYPES)
        )


def quarantine_staging_rejects(warehouse: Warehouse) -> None:
    """Copy records rejected by staging loads since the last call to the quarantine table."""
    table = warehouse.table(QUARANTINE)
    with changing(QUARANTINE):
        table.create(_QUARANTINE_TYPES)
        for source, spec in (
            (LOG_SOURCE, STAGING_EVENTS),
            (CATALOG_SOURCE, STAGING_SONGS),
        ):
            rejects_table = warehouse.table(spec.name, REJECTED)
            processed_version, current_version = (
                table.version().batches.get(source, 0),
                rejects_table.version().number,
            )
            if rejects_table.exists() and processed_version < current_version:
                appended_df = rejects_table.appended_between(
                    processed_version, current_version
                )
                new_rejects_df = _to_quarantine_rows(
                    rejects_table.read() if appended_df is None else appended_df, source
                )
                if appended_df is None:
                    new_rejects_df = not_stored(
                        new_rejects_df, table.read(extra={"user_id": "bigint"})
                    )
                table.append(new_rejects_df, Batch(source, current_version))


def detect_schema_drift(delivery: Delivery) -> DataFrame:
    """Report the JSON keys and types observed in each source, and whether the loads use them."""
    log_keys_df = count_json_keys(delivery.log_lines, delivery.log_format)
    catalog_keys_df = count_json_keys(delivery.catalog_files, SONG_FORMAT)
    return union_labeled(
        "source", {LOG_SOURCE: log_keys_df, CATALOG_SOURCE: catalog_keys_df}
    )


def measure_lateness(delivery: Delivery) -> DataFrame:
    """Measure log record lateness per delivery date, which determines the lookback window for incremental jobs.

    The delivery date is the ``YYYY/MM/DD`` in the file path, or null if absent. Only accepted records are counted.
    """
    path_date = regexp_extract("file_path", r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return (
        parse_records(delivery.log_lines, delivery.log_format)
        .filter(col("outcome") == ACCEPTED)
        .withColumn("delivery_date", translate(path_date, "/", "-").try_cast("date"))
        .groupBy("delivery_date", utc_date("ts").alias("event_date"))
        .agg(count("*").alias("records"))
        .groupBy("delivery_date")
        .agg(
            expr("sum(records) AS record_count"),
            expr("sum(IF(event_date < delivery_date, records, 0)) AS late_count"),
            expr("count(event_date) AS days_touched"),
            expr("max(datediff(delivery_date, event_date)) AS most_days_late"),
        )
    )


def dedupe_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Overwrite ``staging_events`` with deduplicated ``events``, keeping the first occurrence of each record.

    Returns each retained ``id`` with its ``copy_count`` and the ``last_id`` among its duplicates.
    """
    table = warehouse.create(STAGING_EVENTS)
    deduplicated_df = table.replace(
        deduplicate_with_counts(events, IDENTITY_COLUMN),
        properties=table.version().properties,
    )
    warehouse.refresh_statistics(STAGING_EVENTS.name)
    return deduplicated_df.select(IDENTITY_COLUMN, "copy_count", "last_id")
