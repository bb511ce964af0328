"""A durable journal of warehouse runs, recording each run's sources, base versions and completion status.

A run is journaled before it makes any changes. Each step records the run number in the same commit that
modifies a table, so completed steps can be determined from the tables themselves.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playstar.schemas import STAGING_TABLES, TableSpec
from playstar.storage.files import Folder
from playstar.storage.table import Batch
from playstar.storage.warehouse import Warehouse

_RECORD_SUFFIX = "json"
_FINISHED_MARKER = "finished"


def _get_journal_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.location}/runs")


@dataclass(frozen=True)
class Run:
    """A journaled run. ``bases`` maps each staging table to the version after which its rows count as new."""

    warehouse: Warehouse
    number: int
    kind: str
    sources: Sequence[str]
    bases: Mapping[str, int]

    @classmethod
    def latest(cls, warehouse: Warehouse) -> Run | None:
        journal = _get_journal_folder(warehouse)
        record_files = [
            name for name in journal.names() if name.endswith(f".{_RECORD_SUFFIX}")
        ]
        return (
            cls(warehouse, **json.loads(journal.read_text(record_files[-1])))
            if record_files
            else None
        )

    @classmethod
    def begin(cls, warehouse: Warehouse, kind: str, sources: Sequence[str]) -> Run:
        """Record a new run in the journal. Rows staged by an unfinished previous run also count as new for it."""
        previous_run = cls.latest(warehouse)
        base_versions = {
            spec.name: warehouse.table(spec.name).version().number
            for spec in STAGING_TABLES
        }
        record = {
            "number": previous_run.number + 1 if previous_run else 1,
            "kind": kind,
            "sources": list(sources),
            "bases": (
                previous_run.bases
                if previous_run and not previous_run.is_finished()
                else base_versions
            ),
        }
        run = cls(warehouse, **record)
        run.note(_RECORD_SUFFIX, json.dumps(record))
        return run

    def batch(self, step: str = "run") -> Batch:
        """Return the batch ID for this run's commit to a table. Each commit to one table needs a distinct ``step``."""
        return Batch(step, self.number)

    def note(self, event: str, text: str = "") -> None:
        _get_journal_folder(self.warehouse).publish_text(
            f"{self.number:010d}.{event}", text
        )

    def has_noted(self, event: str) -> bool:
        return _get_journal_folder(self.warehouse).has(f"{self.number:010d}.{event}")

    def finish(self) -> None:
        self.note(_FINISHED_MARKER)

    def is_finished(self) -> bool:
        return self.has_noted(_FINISHED_MARKER)

    def new_rows(
        self, spec: TableSpec, extra_columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return the rows staged since this run's base version, or all rows if the table has since been rewritten."""
        table = self.warehouse.table(spec.name)
        appended_df = table.appended_between(
            self.bases[spec.name], table.version().number, extra_columns
        )
        return table.read(extra=extra_columns) if appended_df is None else appended_df
