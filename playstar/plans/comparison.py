"""Row-level diff of the star schema tables in two warehouses, to see what a rebuild or migration changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from playstar.operators.frames import union_labeled
from playstar.schemas import STAR_TABLES, TableSpec
from playstar.storage.table import Table
from playstar.storage.warehouse import Warehouse


def compare_warehouses(old: Warehouse, new: Warehouse, diff_table: Table) -> DataFrame:
    """Match equal rows one-to-one, ignoring surrogate keys, and return matched and unmatched counts per star table.

    Comparison is null-safe, and NaNs are equal. A dimension is keyed by its first column, and the fact table by all
    compared columns. A key is removed or added if it exists on one side only, and changed if it exists on both and
    has an unmatched row.

    Overwrites ``diff_table`` with the unmatched rows, labeled with ``table_name`` and ``side``. Neither
    warehouse is modified.
    """
    row_counts = {
        spec.name: _count_row_occurrences(old, new, spec) for spec in STAR_TABLES
    }
    unmatched_df = union_labeled("table_name", row_counts).filter("old != new")
    explode_sql = "posexplode(array_repeat(IF(old > new, 'old', 'new'), int(abs(old - new)))) AS (copy, side)"
    diff_df = diff_table.replace(
        unmatched_df.selectExpr("*", explode_sql), extra=("old", "new", "copy")
    )

    def count_by_key(spec: TableSpec) -> DataFrame:
        if spec.has_identity:
            return _derive_full_row_counts(
                diff_df.filter(f"table_name = '{spec.name}' AND copy = 0"),
                old.read(spec.name),
            )
        aggregates = (
            F.sum("old").alias("old"),
            F.sum("new").alias("new"),
            F.sum(least("old", "new")).alias("shared"),
        )
        return row_counts[spec.name].groupBy(spec.primary_key).agg(*aggregates)

    return union_labeled(
        "table_name",
        {spec.name: _summarize_diff(count_by_key(spec)) for spec in STAR_TABLES},
    )


def _count_row_occurrences(
    old: Warehouse, new: Warehouse, spec: TableSpec
) -> DataFrame:
    """Count the occurrences of each distinct row in the ``old`` and ``new`` tables."""
    union_df = union_labeled(
        "side", {"old": old.read(spec.name), "new": new.read(spec.name)}
    )
    return union_df.groupBy(*spec.value_types).agg(
        *[expr(f"count_if(side = '{s}') AS {s}") for s in ("old", "new")]
    )


def _derive_full_row_counts(diff_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Derive per-key counts for a table keyed by the full row, without repeating the comparison.

    Old rows not counted in ``diff_df`` are all matched, and are reported as a single unchanged key.
    """
    unchanged_df = (
        old_df.selectExpr("1L AS old")
        .union(diff_df.selectExpr("-old"))
        .selectExpr("sum(old) AS old")
    )
    counts_df = diff_df.select("old", "new").union(
        unchanged_df.filter("old > 0").selectExpr("old", "old AS new")
    )
    return counts_df.withColumn("shared", least("old", "new"))


def _summarize_diff(key_counts_df: DataFrame) -> DataFrame:
    return key_counts_df.selectExpr(
        "nvl(sum(shared), 0) AS shared_rows",
        "nvl(sum(old - shared), 0) AS old_only_rows",
        "nvl(sum(new - shared), 0) AS new_only_rows",
        "count_if(new = 0) AS removed_keys",
        "count_if(old = 0) AS added_keys",
        "count_if(old > 0 AND new > 0 AND old + new > 2 * shared) AS changed_keys",
    )
