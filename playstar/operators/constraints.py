"""NOT NULL and byte-length constraints, which Parquet cannot enforce by itself."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from playstar.schemas import TableSpec

ACCEPTED = "accepted"
REJECTED = "rejected"
BLANK = "blank"


class ConstraintCheck(NamedTuple):
    """A row-level validation rule whose SQL ``condition`` is true when the rule is violated."""

    reason: str
    column: str | None
    condition: str


def build_length_checks(max_bytes: Mapping[str, int]) -> list[ConstraintCheck]:
    return [
        ConstraintCheck("too_wide", name, f"octet_length(`{name}`) > {limit}")
        for name, limit in max_bytes.items()
    ]


def build_table_checks(spec: TableSpec) -> list[ConstraintCheck]:
    null_checks = [
        ConstraintCheck("missing_value", name, f"`{name}` IS NULL")
        for name in spec.required
    ]
    return null_checks + build_length_checks(spec.max_bytes)


def with_validation_outcome(
    df: DataFrame, checks: Sequence[ConstraintCheck]
) -> DataFrame:
    """Add ``outcome`` (accepted or rejected) and the ``reason`` and ``column_name`` of the first failed check."""
    when_clauses = " ".join(
        f"WHEN {check.condition} THEN array('{check.reason}', {repr(check.column) if check.column else 'NULL'})"
        for check in checks
    )
    return (
        df.selectExpr("*", f"CASE {when_clauses} END AS _fault")
        .selectExpr(
            "*",
            f"IF(_fault IS NULL, '{ACCEPTED}', '{REJECTED}') AS outcome",
            "_fault[0] AS reason",
            "_fault[1] AS column_name",
        )
        .drop("_fault")
    )


def validate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate each candidate row against the table's constraints."""
    return with_validation_outcome(df, build_table_checks(spec))


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that :func:`validate_rows` accepts, using a plain filter to allow predicate pushdown."""
    not_null_conditions = [f"`{name}` IS NOT NULL" for name in spec.required]
    length_conditions = [
        f"({check.condition}) IS NOT TRUE"
        for check in build_length_checks(spec.max_bytes)
    ]
    return df.filter(" AND ".join(not_null_conditions + length_conditions) or "true")


def count_nulls(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the candidate row count and null count for each required column, in a single pass."""
    stats_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS candidate_count, count_if(`{name}` IS NULL) AS null_count)"
        for name in spec.required
    )
    stats_df = df.selectExpr(f"array({stats_sql}) AS columns")
    return stats_df.selectExpr(f"'{spec.name}' AS table_name", "inline(columns)")


def count_oversized_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the oversized value count and maximum byte length for each length-limited column, in a single pass."""
    stats_sql = ", ".join(
        f"""struct('{name}' AS column_name, {limit} AS limit_bytes,
                   count_if(octet_length(`{name}`) > {limit}) AS too_wide_count,
                   max(octet_length(`{name}`)) AS max_bytes)"""
        for name, limit in spec.max_bytes.items()
    )
    stats_df = df.selectExpr(f"array({stats_sql}) AS columns")
    return stats_df.selectExpr(f"'{spec.name}' AS table_name", "inline(columns)")
