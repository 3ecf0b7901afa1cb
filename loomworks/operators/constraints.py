"""Declared constraints that Parquet does not enforce: NOT NULL, unique keys, foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_rows(columns: list[str]) -> Column:
    """Count of rows with a NULL in any of ``columns`` (an aggregate expression)."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return F.count_if(cond)


def duplicate_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """One-row frame: rows beyond the first per value of ``columns`` (NULLs equal)."""
    per_key = df.groupBy(*columns).count()
    return per_key.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("v"))


def unknown_references(df: DataFrame, column: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One-row frame: non-NULL ``column`` values with no row in ``parent`` (an anti-join count)."""
    refs = df.select(column).where(F.col(column).isNotNull())
    keys = parent.select(F.col(parent_col).alias(column))
    return refs.join(keys, column, "left_anti").agg(F.count(F.lit(1)).cast("long").alias("v"))


def _labelled(table: str, check: str, one_row: DataFrame) -> DataFrame:
    return one_row.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col("v").alias("violations")
    )


def check_constraints(
    df: DataFrame,
    table: str,
    not_null: dict[str, list[str]] | None = None,
    unique: dict[str, list[str]] | None = None,
    references: dict[str, tuple[str, DataFrame, str]] | None = None,
) -> DataFrame:
    """Violation counts as rows ``(table_name, check_name, violations)``, one per named check.

    ``not_null``: check name -> columns (a row counts once if any is NULL); ``unique``: check name ->
    key columns; ``references``: check name -> (column, parent table, parent column).
    """
    parts: list[DataFrame] = []
    if not_null:
        counts = df.agg(
            *[null_rows(cols).cast("long").alias(name) for name, cols in not_null.items()]
        )
        # One row turned into one per check, so the table is read once for all of them.
        named = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations")) for n in not_null])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(named)))
    for name, cols in (unique or {}).items():
        parts.append(_labelled(table, name, duplicate_rows(df, cols)))
    for name, (col, parent, parent_col) in (references or {}).items():
        parts.append(_labelled(table, name, unknown_references(df, col, parent, parent_col)))
    return reduce(DataFrame.unionByName, parts)


def violated_checks(checks: DataFrame) -> list[tuple[str, str, int]]:
    """The failing checks as a short list (one row per check, never per data row)."""
    return [
        (r.table_name, r.check_name, r.violations)
        for r in checks.where(F.col("violations") != 0).collect()
    ]


def violation_names(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds, in the given order (for quarantined rows)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
