"""Deduplication, top-N selection and row numbering with an explicit sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.columns import alias_exprs
from tallymill.operators.groups import SplitGroups


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    agg_exprs = {
        name: f"{agg_func}(`{name}`, {sort_key})"
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*keys).agg(*alias_exprs(**agg_exprs)).select(*df.columns)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Tied rows must be identical.

    Using an aggregation reduces each group before the shuffle and also supports streaming.
    """
    return _deduplicate(df, keys, order_by, "min_by")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`keep_first`, but keep the last row by ``order_by``."""
    return _deduplicate(df, keys, order_by, "max_by")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies a filter on ``row_number`` in every task before the shuffle, so a large group
    shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {int(n)}")


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number, ``place``, within a few large groups, or globally without keys."""
    if keys:
        return SplitGroups(keys, order_by).position(df, "place", start=1)
    return number_rows(df.withColumn("_table", F.lit(0)), ["_table"], order_by).drop(
        "_table"
    )
