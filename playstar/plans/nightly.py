"""The nightly pipeline, which applies one delivery to every table, and recovery of interrupted runs."""

from __future__ import annotations

from playstar.plans import daily_plays, merges, refresh, staging
from playstar.plans.journal import Run
from playstar.schemas import STAGING_EVENTS, STAGING_SONGS
from playstar.sources.deliveries import Delivery
from playstar.storage.warehouse import InsertResult, Warehouse

NIGHTLY = "nightly"


def create_derived_tables(warehouse: Warehouse) -> None:
    """Build any missing derived tables for the nightly run from the staged history."""
    merges.create_current_users(warehouse)
    merges.create_current_songs(warehouse)
    if not warehouse.table(daily_plays.LISTENS).parts():
        daily_plays.merge_listens(warehouse, warehouse.read(STAGING_EVENTS.name))
    staging.quarantine_staging_rejects(warehouse)


def nightly_run(warehouse: Warehouse, delivery: Delivery) -> list[InsertResult]:
    """Stage a delivery once, then update the star schema, quarantine, current users and songs, and daily plays.

    Each table commits independently. The delivery is identified by a content fingerprint, so repeating the latest
    run resumes it if it was interrupted and is otherwise a no-op.
    """
    sources = [*delivery.sources, delivery.fingerprint()]
    run = Run.latest(warehouse)
    if not (run and run.kind == NIGHTLY and run.sources == sources):
        warehouse.create_tables()
        create_derived_tables(warehouse)
        run = Run.begin(warehouse, NIGHTLY, sources)
    return [] if run.is_finished() else _finish_nightly(run, delivery)


def _finish_nightly(run: Run, delivery: Delivery) -> list[InsertResult]:
    warehouse = run.warehouse
    results = merges.stage_and_merge(run, delivery)
    events = run.new_rows(STAGING_EVENTS, {"line_id": "bigint"})
    catalog = run.new_rows(
        STAGING_SONGS, {"modified_at": "timestamp_ntz", "file_path": "string"}
    )
    staging.quarantine_staging_rejects(warehouse)
    if not warehouse.table(merges.CURRENT_USERS).has_committed(run.batch()):
        merges.merge_current_users(warehouse, events, run.batch())
    if not warehouse.table(merges.CURRENT_SONGS).has_committed(run.batch()):
        merges.merge_current_songs(warehouse, catalog, run.batch())
    daily_plays.merge_listens(warehouse, events)
    run.finish()
    return results


def resume(warehouse: Warehouse, delivery: Delivery) -> list[InsertResult]:
    """Run the uncommitted steps of the latest refresh, append, merge or nightly run.

    Raises ``ValueError`` if the warehouse has no runs or the delivery's sources differ from the run's. Does
    nothing if the run has already finished.
    """
    run = Run.latest(warehouse)
    if run is None:
        raise ValueError(
            f"no run was begun in {warehouse.location}, so there is none to resume"
        )
    if list(delivery.sources) != run.sources[: len(delivery.sources)]:
        raise ValueError(
            f"run {run.number} loads from {run.sources}, not from {list(delivery.sources)}"
        )
    finish_run = {NIGHTLY: _finish_nightly, merges.MERGE: merges.finish_merge}.get(
        run.kind, refresh.finish_load
    )
    return [] if run.is_finished() else finish_run(run, delivery)
