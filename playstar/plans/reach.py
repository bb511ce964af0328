"""Approximate distinct listener counts for any period, computed from one small stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playstar.analytics.estimates import (
    daily_listener_sketches,
    estimate_listeners_by_period,
    merge_daily_sketches,
)
from playstar.schemas import STAGING_EVENTS
from playstar.storage.table import refresh_summary
from playstar.storage.warehouse import Warehouse, changing

DAILY_LISTENERS = "daily_listeners"


def refresh_reach(warehouse: Warehouse) -> DataFrame:
    """Merge newly staged records into the daily sketches, then estimate listeners per period from the sketches."""
    sketch_table = warehouse.table(DAILY_LISTENERS)
    with changing(DAILY_LISTENERS):
        refresh_summary(
            sketch_table,
            warehouse.table(STAGING_EVENTS.name),
            daily_listener_sketches,
            merge_daily_sketches,
        )
    return estimate_listeners_by_period(sketch_table.read())
