"""Zero-fill missing categories in count tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import alias_exprs


def fill_zeros(
    counts: DataFrame, keys: Sequence[str], category_col: str, categories: Column
) -> DataFrame:
    """Return one row per key and element of ``categories``, filling missing counts with 0.

    ``counts`` must have at most one row per key and category. A row with a null or unlisted
    category contributes its key to the output, but not its counts.
    """
    metric_cols = [name for name in counts.columns if name not in (*keys, category_col)]
    map_entry = f"if({category_col} IS NULL, NULL, ({category_col}, struct({', '.join(metric_cols)})))"
    grouped = counts.groupBy(*keys).agg(
        *alias_exprs(_found=f"map_from_entries(collect_list({map_entry}))")
    )
    fill_exprs = (
        f"coalesce(_found[{category_col}].{name}, 0) AS {name}" for name in metric_cols
    )
    return grouped.withColumn(category_col, F.explode(categories)).selectExpr(
        *keys, category_col, *fill_exprs
    )
