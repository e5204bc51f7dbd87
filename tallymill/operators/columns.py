"""Small helpers for adding and renaming columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_sql_columns(rows: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def alias_exprs(**exprs: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks headers may have."""
    return F.col(f"`{name.replace('`', '``')}`")


def with_column_no_pushdown(
    rows: DataFrame, name: str, expr: Column | str
) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters, joins or explodes.

    Predicate pushdown inlines a projected expression into the filter once per reference, and
    codegen defers evaluation into the loop of a later ``explode``. Neither applies to generator
    output, so the expression is wrapped in a single-element ``explode`` as an optimization barrier.
    """
    return rows.withColumn(
        name, F.explode(F.array(F.expr(expr) if isinstance(expr, str) else expr))
    )
