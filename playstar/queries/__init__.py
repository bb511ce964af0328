"""Job entry points. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains four read-only Parquet tables: ``staging_events`` and ``staging_songs`` from earlier
loads, and ``log_lines`` and ``catalog_files`` for the next raw delivery. Jobs that write data accept the
``location`` of a persistent warehouse and default to the session's checkpoint directory.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function holds the DuckDB equivalent.
The library never runs it: it is an independent reference implementation that tests compare the Spark job against.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "runs",
    "loading",
    "star_tables",
    "reporting",
    "quality",
    "upkeep",
    "listening",
    "streams",
    "learning",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
