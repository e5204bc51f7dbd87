"""Row numbering, statistics and smoothing for numeric series in long format.

The ``with_*`` functions are analysis steps. Each takes points and their :class:`Groups` and adds
columns. A step is a no-op if its columns already exist, so steps can be composed freely.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import finite_or_null
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.groups import Analysis, Groups, per_group
from tallymill.operators.joins import HotGroups, get_max_task_rows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("value_count", "mean", "std", "q1", "median", "q3", "iqr")

_POINTS_PER_TASK = 200_000
_MAX_WHOLE_POINTS = _POINTS_PER_TASK // 2


def num_window_partitions(spark: SparkSession, points: int) -> int | None:
    """Return the partition count for this many points, or None if they fit in one partition.

    Spark sizes partitions by shuffle bytes. A point takes a few bytes in the shuffle but hundreds
    across the sorts of an analysis, so partitions sized that way need gigabytes of memory.
    """
    num_partitions = math.ceil(points / _POINTS_PER_TASK)
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def find_long_series(rows: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Find the skewed series in ``rows`` that are too long to analyse in a single task.

    An unsplit series adds to its task's share of the other series, and several can hash to the
    same partition, so each must stay well below the target partition size.
    """
    max_rows = min(_MAX_WHOLE_POINTS, get_max_task_rows(rows.sparkSession))
    return HotGroups.find(rows, keys, max_rows=max_rows)


@dataclass(frozen=True)
class SeriesSet:
    """Points with a finite or null ``value``, grouped into series by ``keys``."""

    points: DataFrame
    keys: Sequence[str]
    order: str
    long: HotGroups
    # Partition count for the series that are not long; None lets Spark decide.
    tasks: int | None = None
    # Partition count for the blocks of the long series; None lets Spark decide.
    long_tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        value: str = "value",
        keep: Sequence[str] = (),
        long: HotGroups | None = None,
    ) -> SeriesSet:
        """Build series from a long-format table. ``keep`` lists extra columns to pass through.

        ``long`` identifies the series that are too long for one task. By default they are found by
        counting ``rows``; pass ``HotGroups()`` if the length is bounded, e.g. one point per day.
        """
        value_col = finite_or_null(F.col(value).cast("double")).alias("value")
        points = rows.select(*keys, order, *keep, value_col)
        if long is not None:
            return cls(points, keys, order, long)
        spark = rows.sparkSession
        long = find_long_series(rows, keys)
        long_tasks = (
            num_window_partitions(spark, long.inside(rows).count()) if long else None
        )
        return cls(
            points,
            keys,
            order,
            long,
            num_window_partitions(spark, rows.count()),
            long_tasks,
        )

    def analyse(self, analysis: Analysis) -> DataFrame:
        return per_group(
            self.points,
            self.keys,
            [self.order],
            analysis,
            self.long,
            self.tasks,
            self.long_tasks,
        )

    def with_points(self, points: DataFrame) -> SeriesSet:
        """Return a copy using ``points``: the same series with rows filtered or columns added."""
        return replace(self, points=points)


def with_point_no(points: DataFrame, groups: Groups) -> DataFrame:
    """Add ``point_no``, the zero-based row number within each series. Date gaps are ignored."""
    return (
        points if "point_no" in points.columns else groups.position(points, "point_no")
    )


def sample_stddev(stddev: str, low: str, high: str) -> str:
    """Return SQL that zeroes a constant series' stddev; merging partial aggregates can add error."""
    return f"if({low} = {high}, 0D * {stddev}, {stddev})"


def with_mean_and_std(
    points: DataFrame, groups: Groups, **extra_aggs: str
) -> DataFrame:
    """Add each series' ``value_count``, ``mean`` and sample standard deviation ``std``.

    ``extra_aggs`` are computed in the same pass.
    """
    if "std" in points.columns:
        return groups.totals(points, **extra_aggs) if extra_aggs else points
    points = groups.totals(
        points,
        value_count="count(value)",
        mean="avg(value)",
        std="stddev_samp(value)",
        _low="min(value)",
        _high="max(value)",
        **extra_aggs,
    )
    return with_sql_columns(points, std=sample_stddev("std", "_low", "_high")).drop(
        "_low", "_high"
    )


def with_quartiles(points: DataFrame, groups: Groups) -> DataFrame:
    """Add each series' exact ``q1``, ``median``, ``q3`` and ``iqr``."""
    if "iqr" in points.columns:
        return points
    return with_sql_columns(groups.quantiles(points, "value", QUARTILES), iqr="q3 - q1")


def with_moving_averages(points: DataFrame, groups: Groups, window: int) -> DataFrame:
    """Add trailing moving averages over ``window`` points, including the current one.

    ``partial_average`` uses the available values; ``full_average`` is null if any are missing.
    """
    agg_exprs = {"partial_average": "avg(value)", "_present": "count(value)"}
    windowed_df = groups.trailing(
        with_point_no(points, groups), "point_no", window, **agg_exprs
    )
    return with_sql_columns(
        windowed_df, full_average=f"if(_present = {window}, partial_average, NULL)"
    ).drop("_present")


def statistics(series: SeriesSet) -> DataFrame:
    """Return one row of ``STATISTICS`` per series."""

    def compute_statistics(points: DataFrame, groups: Groups) -> DataFrame:
        agg_exprs = alias_exprs(
            **exact_moments(),
            **{name: f"first({name})" for name in (*QUARTILES, "iqr")},
        )
        return with_quartiles(points, groups).groupBy(*groups.keys).agg(*agg_exprs)

    return series.with_points(series.points.select(*series.keys, "value")).analyse(
        compute_statistics
    )


def exact_moments() -> dict[str, str]:
    """Return the SQL aggregate expressions for ``value_count``, ``mean`` and ``std``."""
    stddev_expr = sample_stddev("stddev_samp(value)", "min(value)", "max(value)")
    return {"value_count": "count(value)", "mean": "avg(value)", "std": stddev_expr}


def estimate_statistics(
    points: DataFrame, keys: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute ``STATISTICS`` with approximate quartiles in one batch or streaming aggregation."""
    if not 0 < rank_error < 1:
        raise ValueError("rank_error must be between 0 and 1")
    probabilities = ", ".join(map(str, QUARTILES.values()))
    # Use a higher accuracy than requested to allow for the error added by merging sketches.
    quartiles_expr = (
        f"percentile_approx(value, array({probabilities}), {round(5 / rank_error)})"
    )
    summary_df = points.groupBy(*keys).agg(
        *alias_exprs(**exact_moments(), _quartiles=quartiles_expr)
    )
    quartile_cols = {
        name: f"_quartiles[{index}]" for index, name in enumerate(QUARTILES)
    }
    return with_sql_columns(
        with_sql_columns(summary_df, **quartile_cols), iqr="q3 - q1"
    ).drop("_quartiles")
