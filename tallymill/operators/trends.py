"""Least-squares polynomial trends for many series, computed with sum aggregations.

The x axis is the point number, 0 to n-1. The discrete Chebyshev (Gram) polynomials are orthogonal
on it, so each coefficient is one sum divided by a known norm. No system of equations is solved,
all degrees come from the same sums, and the fit stays accurate for series of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.detectors import TOLERANCE, exceeds
from tallymill.operators.groups import Groups
from tallymill.operators.series import SeriesSet, with_point_no

MAX_DEGREE = 4


def _norm_ratio(k: int) -> str:
    """Return SQL for the squared-norm ratio of polynomial ``k`` to ``k - 1`` on ``_fitted`` points."""
    return f"({k * k / (16 * k * k - 4)}D * (1 - {k * k}D / _fitted / _fitted))"


def with_trends(
    points: DataFrame,
    groups: Groups,
    degree: int = MAX_DEGREE,
    fitted: str = "point_count",
) -> DataFrame:
    """Add ``point_count`` and ``trend_1`` up to ``degree``; trends are null if a series has nulls.

    ``fitted`` is a SQL expression for the number of leading points used to fit each series.
    """
    points = groups.totals(
        with_point_no(points, groups), point_count="count(*)", _valued="count(value)"
    )
    output_cols = [name for name in points.columns if name != "_valued"]
    points = with_sql_columns(points, _fitted=fitted)
    points = with_sql_columns(
        points, _p0="1D", _p1="(point_no - (_fitted - 1) / 2) / _fitted"
    )
    for k in range(1, degree):
        points = with_sql_columns(
            points, **{f"_p{k + 1}": f"_p1 * _p{k} - {_norm_ratio(k)} * _p{k - 1}"}
        )
    sum_exprs = {
        f"_sum{k}": f"sum(if(point_no < _fitted, value * _p{k}, 0D))"
        for k in range(degree + 1)
    }
    trend_exprs = []
    fit_expr = "_sum0 / _fitted"
    norm_expr = "_fitted"
    for k in range(1, degree + 1):
        norm_expr = f"{norm_expr} * {_norm_ratio(k)}"
        fit_expr = (
            f"{fit_expr} + if(_fitted > {k}, _p{k} * _sum{k} / ({norm_expr}), 0D)"
        )
        trend_exprs.append(
            f"""CASE WHEN _valued < point_count THEN NULL WHEN point_count <= {k + 1} THEN value
                ELSE {fit_expr} END AS trend_{k}"""
        )
    return groups.totals(points, **sum_exprs).selectExpr(*output_cols, *trend_exprs)


def with_trend(points: DataFrame, groups: Groups, degree: int | None) -> DataFrame:
    """Add the ``trend`` of the given degree. Degree 0 or None means no trend line."""
    if not degree:
        return with_sql_columns(points, trend="double(NULL)")
    if degree not in range(1, MAX_DEGREE + 1):
        raise ValueError(f"the trend degree must be from 0 to {MAX_DEGREE}")
    trend_df = with_trends(points, groups, degree).withColumnRenamed(
        f"trend_{degree}", "trend"
    )
    return trend_df.drop(*(f"trend_{k}" for k in range(1, degree)))


def choose_degrees(series: SeriesSet, min_points: int = 10) -> DataFrame:
    """Compute holdout RMSE per series and degree, fitting on the first 80% of the points.

    The lowest degree whose RMSE is within tolerance of the minimum is marked ``chosen``.
    """
    degrees = range(1, MAX_DEGREE + 1)
    train_size = "point_count - point_count DIV 5"
    holdout_filter = f"FILTER (WHERE point_no >= {train_size})"

    def compute_holdout_errors(points: DataFrame, groups: Groups) -> DataFrame:
        is_eligible = f"point_count >= {min_points} AND trend_1 IS NOT NULL"
        rmse_exprs = ", ".join(
            f"sqrt(avg(pow(value - trend_{k}, 2)) {holdout_filter})" for k in degrees
        )
        agg_exprs = alias_exprs(
            holdout_points=f"count(*) {holdout_filter}",
            negligible="1e-6 * max(abs(value))",
            errors=f"array({rmse_exprs})",
        )
        trends_df = with_trends(points, groups, fitted=train_size).filter(is_eligible)
        return trends_df.groupBy(*groups.keys).agg(*agg_exprs)

    best_degree = "array_position(transform(errors, e -> e <= array_min(errors) + negligible), true)"
    scored_df = with_sql_columns(
        series.analyse(compute_holdout_errors), best=best_degree
    )
    return scored_df.selectExpr("*", "posexplode(errors) AS (index, rmse)").selectExpr(
        *series.keys,
        "index + 1 AS degree",
        "holdout_points",
        "rmse",
        "index + 1 = best AS chosen",
    )


def find_detrended_outliers(
    series: SeriesSet, degree: int = 2, threshold: float = 2.0
) -> DataFrame:
    """Return points whose absolute residual z-score exceeds ``threshold``, with ``trend`` and ``z``."""

    def find_outliers(points: DataFrame, groups: Groups) -> DataFrame:
        trend_df = groups.totals(
            with_trend(points, groups, degree),
            _spread="stddev_samp(value - trend)",
            _scale="max(abs(value))",
        )
        # The residuals of a perfect fit are only rounding noise and must not be flagged.
        z_score = f"if(_spread > {TOLERANCE} * _scale, (value - trend) / _spread, NULL)"
        return with_sql_columns(trend_df, z=z_score).filter(
            exceeds("abs(z)", threshold)
        )

    return series.analyse(find_outliers).select(*series.points.columns, "trend", "z")
