"""End-to-end loads from raw JSON to the star schema: full refresh and append.

A run has seven steps, one per table. Each commits independently and records the run number on its table,
so the first failure stops the run with earlier tables intact, and a restart can skip the completed steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playstar.analytics.reports import row_counts, standard_reports
from playstar.operators.constraints import REJECTED, validate_rows
from playstar.operators.frames import create_literal_df, union_all
from playstar.plans.journal import Run
from playstar.plans.staging import load_staging
from playstar.schemas import (
    ALL_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TableSpec,
)
from playstar.sources.deliveries import Delivery
from playstar.star import StagingTables
from playstar.storage.table import Batch
from playstar.storage.warehouse import (
    ConstraintViolation,
    InsertResult,
    Warehouse,
    changing,
)

_REBUILD = "rebuild"
_APPEND = "append"
_TRUNCATED = "emptied"


def read_staging(warehouse: Warehouse) -> StagingTables:
    """Read the current snapshot of both staging tables."""
    return StagingTables(
        warehouse.read(STAGING_EVENTS.name), warehouse.read(STAGING_SONGS.name)
    )


def populate_table(
    warehouse: Warehouse,
    spec: TableSpec,
    staged: StagingTables,
    batch: Batch | None = None,
) -> InsertResult:
    """Append a star table's valid candidate rows without deduplicating against existing rows."""
    with changing(spec.name):
        return warehouse.insert(
            spec, validate_rows(staged.candidates(spec), spec), batch=batch
        )


def populate_star(
    warehouse: Warehouse, staged: StagingTables, batch: Batch | None = None
) -> list[InsertResult]:
    """Load the four dimensions and then the fact table, skipping tables that have already committed ``batch``."""
    steps = [
        (spec, lambda spec=spec: validate_rows(staged.candidates(spec), spec))
        for spec in STAR_TABLES
        if not warehouse.table(spec.name).has_committed(batch)
    ]
    return warehouse.insert_all(steps, batch=batch)


def finish_load(run: Run, delivery: Delivery) -> list[InsertResult]:
    """Run the uncommitted steps of a full refresh or append."""
    warehouse = run.warehouse
    if run.kind == _REBUILD and not run.has_noted(_TRUNCATED):
        warehouse.drop_tables()
        run.note(_TRUNCATED)
    warehouse.create_tables()
    results = load_staging(warehouse, delivery, run.batch())
    results += populate_star(warehouse, read_staging(warehouse), run.batch())
    run.finish()
    return results


def full_refresh(warehouse: Warehouse, delivery: Delivery) -> list[InsertResult]:
    """Clear the warehouse and rebuild all seven tables from the delivery. This is idempotent."""
    return finish_load(Run.begin(warehouse, _REBUILD, delivery.sources), delivery)


def append_delivery(warehouse: Warehouse, delivery: Delivery) -> list[InsertResult]:
    """Stage a delivery, then append star table rows built from *all* staged data.

    There is no deduplication against the star tables, so every existing row is appended again. For incremental
    loads, use :mod:`playstar.plans.merges`.
    """
    return finish_load(Run.begin(warehouse, _APPEND, delivery.sources), delivery)


def refresh_and_report(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Rebuild the warehouse and compute the four standard reports from its stored tables."""
    full_refresh(warehouse, delivery)
    return standard_reports(warehouse.read_all())


def summarize_load(
    warehouse: Warehouse, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Count each table's stored rows, distinct primary keys, and rows rejected since it was created."""
    dfs = [
        create_literal_df(
            warehouse.spark, [(spec.name,) for spec in specs], "table_name string"
        )
    ]
    for spec in specs:
        name_expr = f"'{spec.name}' AS table_name"
        rejects_table = warehouse.table(spec.name, REJECTED)
        key_expr = f"{spec.primary_key} AS {spec.types[spec.primary_key]}_key"
        dfs.append(
            warehouse.read(spec.name).selectExpr(name_expr, key_expr, "true AS kept")
        )
        if rejects_table.exists():
            dfs.append(rejects_table.read().selectExpr(name_expr, "false AS kept"))
    key_columns = sorted({f"{spec.types[spec.primary_key]}_key" for spec in specs})
    return (
        union_all(dfs)
        .groupBy("table_name", "kept", *key_columns)
        .count()
        .groupBy("table_name")
        .agg(
            expr("sum(IF(kept, count, 0)) AS row_count"),
            expr("count_if(kept) AS key_count"),
            expr("sum(IF(NOT kept, count, 0)) AS rejected_count"),
        )
    )


def summarize_strict_load(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    violation: ConstraintViolation | None,
) -> DataFrame:
    """Return the status of each step of a strict run, given the constraint violation that aborted it, if any.

    For steps that read files, ``first_bad_file`` is the first path, in sort order, with rejected records.
    """
    steps, has_failed = [], False
    for step, spec in enumerate(specs, start=1):
        if has_failed:
            steps.append((step, spec.name, "not_run", None, None))
        elif violation and violation.table_name == spec.name:
            rejected_df = violation.insert.rejected
            has_failed = True
            first_bad_file = (
                rejected_df.agg(F.min("file_path")).first()[0]
                if "file_path" in rejected_df.columns
                else None
            )
            steps.append(
                (
                    step,
                    spec.name,
                    "failed",
                    violation.insert.rejected_count,
                    first_bad_file,
                )
            )
        else:
            steps.append((step, spec.name, "loaded", 0, None))
    status_df = create_literal_df(
        warehouse.spark,
        steps,
        "step int, table_name string, status string, bad_count bigint, first_bad_file string",
    )
    counts_df = row_counts({spec.name: warehouse.read(spec.name) for spec in specs})
    return status_df.join(counts_df, "table_name").select(
        *status_df.columns, "row_count"
    )
