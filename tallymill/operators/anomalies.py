"""Build anomaly report tables: counts, detail pages, episodes and chart data.

``marked`` holds data points with a flag column for each detector. The last key column of a series
is its name, and the preceding key columns identify its sheet.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.formatting import format_date, format_number
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.counts import fill_zeros
from tallymill.operators.detectors import (
    IQR_SCORE,
    METHODS,
    TOLERANCE,
    Iqr,
    Z,
    distance_score,
    mark_all,
)
from tallymill.operators.groups import Groups, SplitGroups
from tallymill.operators.joins import skew_join
from tallymill.operators.series import (
    SeriesSet,
    with_mean_and_std,
    with_moving_averages,
    with_point_no,
    with_quartiles,
)
from tallymill.operators.settings import THRESHOLDS, ReportSettings
from tallymill.operators.sheets import TOTAL
from tallymill.operators.trends import with_trend

# Classify anomalies as spikes or drops against the series median. Charts use a local baseline.
ANOMALY_KIND = "if(value >= median, 'Spike', 'Drop')"
ANY_FLAG = " OR ".join(f"by_{method}" for method in METHODS)
CHART_WINDOW = 7
CHART_COLUMNS = (
    "is_outlier",
    "average",
    "is_spike",
    "is_drop",
    "baseline",
    "spike",
    "trend",
)
REPORT_STATISTICS = ("mean", "std", "median", "iqr")

_FLAGGING_METHODS = (
    "array_compact(array("
    + ", ".join(f"if(by_{m}, '{m}', NULL)" for m in METHODS)
    + "))"
)


def _stack_expr(aliases: str, rows: Sequence[str]) -> str:
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({aliases})"


def explode_by_method(marked: DataFrame) -> DataFrame:
    """Return one row per point and ``method`` that flags it; ``votes`` counts those methods."""
    anomalies = with_sql_columns(marked.filter(ANY_FLAG), _voters=_FLAGGING_METHODS)
    return with_sql_columns(
        anomalies, votes="size(_voters)", method="explode_outer(_voters)"
    ).drop("_voters")


def count_anomalies_by_series(
    marked: DataFrame, keys: Sequence[str], page_lines: int
) -> DataFrame:
    """Count anomalies, spikes, drops and pages per series and method.

    Includes zero counts and the summary statistics of each series.
    """
    agg_exprs = {name: f"first({name})" for name in REPORT_STATISTICS}
    for method in METHODS:
        agg_exprs[f"all_{method}"] = f"count_if(by_{method})"
        agg_exprs[f"high_{method}"] = (
            f"count_if(by_{method} AND {ANOMALY_KIND} = 'Spike')"
        )
    unpivot_expr = _stack_expr(
        "method, anomalies, spikes", [f"'{m}', all_{m}, high_{m}" for m in METHODS]
    )
    counts = (
        marked.groupBy(*keys)
        .agg(*alias_exprs(**agg_exprs))
        .selectExpr("*", unpivot_expr)
    )
    return counts.selectExpr(
        *keys,
        "method",
        "anomalies",
        "spikes",
        "anomalies - spikes AS drops",
        f"greatest(1L, (anomalies + {page_lines - 1}) DIV {page_lines}) AS pages",
        *REPORT_STATISTICS,
    )


def count_anomalies_by_method(
    marked: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Count anomalies and affected series and rows per sheet and method, including zero counts."""
    *sheet_keys, series_col = keys
    anomaly_expr = f"if({ANY_FLAG}, struct({series_col}, {order_col}), NULL) AS hit"
    exploded = marked.selectExpr(
        *sheet_keys,
        anomaly_expr,
        f"explode_outer(if({ANY_FLAG}, {_FLAGGING_METHODS}, NULL)) AS method",
    )
    agg_exprs = alias_exprs(
        anomalies="count(hit)",
        series_hit=f"count(DISTINCT hit.{series_col})",
        rows_hit=f"count(DISTINCT hit.{order_col})",
    )
    counts = exploded.groupBy(*sheet_keys, "method").agg(*agg_exprs)
    return fill_zeros(counts, sheet_keys, "method", F.lit(list(METHODS)))


def compute_method_agreement(marked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each sheet and pair of methods, count the points flagged by both and by only one."""
    *sheet_keys, _ = keys
    method_pairs = list(itertools.combinations(sorted(METHODS), 2))
    agg_exprs = {f"n_{m}": f"count_if(by_{m})" for m in METHODS}
    agg_exprs |= {f"n_{a}_{b}": f"count_if(by_{a} AND by_{b})" for a, b in method_pairs}
    unpivot_expr = _stack_expr(
        "method_a, method_b, in_both, only_a, only_b",
        [
            f"'{a}', '{b}', n_{a}_{b}, n_{a} - n_{a}_{b}, n_{b} - n_{a}_{b}"
            for a, b in method_pairs
        ],
    )
    counts = (
        marked.groupBy(*sheet_keys)
        .agg(*alias_exprs(**agg_exprs))
        .selectExpr(*sheet_keys, unpivot_expr)
    )
    return with_sql_columns(
        counts, overlap="try_divide(in_both, in_both + only_a + only_b)"
    )


def detail_pages(marked: DataFrame, groups: Groups, page_lines: int) -> DataFrame:
    """Format anomalies as report lines and paginate them per series and method."""
    id_cols = ("method", *groups.keys, *groups.order)
    lines = explode_by_method(marked).select(
        *id_cols,
        format_date(F.col("measured_at")).alias("date_label"),
        format_number(F.col("value")).alias("shown_value"),
        F.expr(ANOMALY_KIND).alias("kind"),
    )
    method_groups = groups.within("method")
    return method_groups.totals(
        method_groups.position(lines, "_line"), _lines="count(*)"
    ).selectExpr(
        *id_cols,
        f"_line DIV {page_lines} + 1 AS page_no",
        f"int(_line % {page_lines}) + 1 AS line_no",
        f"(_lines + {page_lines - 1}) DIV {page_lines} AS page_count",
        "date_label",
        "shown_value",
        "kind",
    )


def episodes(marked: DataFrame, groups: Groups) -> DataFrame:
    """Return the start, end, length and extreme value of each run of consecutive spikes or drops."""
    (order_col,) = groups.order
    anomalies = with_point_no(marked, groups).filter(ANY_FLAG)
    anomalies = anomalies.selectExpr(
        *groups.keys, order_col, "point_no", "value", f"{ANOMALY_KIND} AS kind"
    )
    # Gaps and islands: point_no minus the row number within each kind is constant across a run.
    runs = with_sql_columns(
        groups.within("kind").position(anomalies, "_run"), _run="point_no - _run"
    )
    boundary_exprs = {
        f"first_{order_col}": f"min({order_col})",
        f"last_{order_col}": f"max({order_col})",
    }
    agg_exprs = alias_exprs(
        **boundary_exprs,
        points="count(*)",
        extreme="if(kind = 'Spike', max(value), min(value))",
    )
    run_stats = runs.groupBy(*groups.keys, "kind", "_run").agg(*agg_exprs)
    return run_stats.select(*groups.keys, *boundary_exprs, "kind", "points", "extreme")


def with_local_mean(points: DataFrame, groups: Groups) -> DataFrame:
    """Add ``local_mean``, the trailing moving average used as the chart baseline."""
    if "local_mean" in points.columns:
        return points
    numbered_points = with_point_no(points, groups)
    return groups.trailing(
        numbered_points, "point_no", CHART_WINDOW, local_mean="avg(value)"
    )


def with_chart_inputs(
    marked: DataFrame, groups: Groups, methods: Sequence[str], trend_degree: int | None
) -> DataFrame:
    """Add the trend, local mean and per-date flags required by :func:`chart_points`.

    Charts have one x-axis position per date, so a point is flagged if any point on its date is.
    """
    smoothed = with_trend(with_local_mean(marked, groups), groups, trend_degree)
    date_flag_exprs = {f"date_by_{method}": f"max(by_{method})" for method in methods}
    date_groups = groups.within("measured_at")
    if not isinstance(groups, SplitGroups):
        return date_groups.totals(smoothed, **date_flag_exprs)
    # Aggregate only flagged dates; an aggregate over all dates would be as large as the input.
    anomalies = marked.filter(" OR ".join(f"by_{method}" for method in methods))
    return date_groups.totals(smoothed, anomalies, **date_flag_exprs).fillna(
        False, list(date_flag_exprs)
    )


def chart_points(chart_inputs: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Return one row per point and ``method``, with the ``CHART_COLUMNS``.

    An outlier above its local mean is split into that mean (``baseline``) and the excess (``spike``).
    """
    unpivot_expr = _stack_expr(
        "method, is_outlier", [f"'{method}', date_by_{method}" for method in methods]
    )
    classified_points = with_sql_columns(
        chart_inputs.selectExpr("*", unpivot_expr),
        average="local_mean",
        is_spike=f"is_outlier AND coalesce(value - local_mean > {TOLERANCE}, false)",
        is_drop=f"is_outlier AND coalesce(local_mean - value > {TOLERANCE}, false)",
    )
    return with_sql_columns(
        classified_points,
        baseline="if(is_spike, average, value)",
        spike="if(is_spike, value - average, 0D)",
    )


def build_report_points(series: SeriesSet, settings: ReportSettings) -> DataFrame:
    """Return every point with the flags, statistics and chart inputs needed for the report."""

    def with_report_columns(points: DataFrame, groups: Groups) -> DataFrame:
        # The sort into row order comes first for unsplit series and last for split series.
        points = (
            points
            if isinstance(groups, SplitGroups)
            else with_local_mean(points, groups)
        )
        marked = with_local_mean(mark_all(points, groups, settings.detectors()), groups)
        report_cols = (
            "point_no",
            "local_mean",
            *REPORT_STATISTICS,
            *(f"by_{m}" for m in METHODS),
        )
        marked = marked.select(*series.points.columns, *report_cols)
        return with_chart_inputs(marked, groups, METHODS, settings.trend_degree)

    return series.analyse(with_report_columns)


def threshold_sweep(series: SeriesSet, window: int) -> DataFrame:
    """Count the points that would be flagged at each threshold step, per sheet and method.

    Each point is scored once and bucketed by the highest step that still flags it. A descending
    cumulative sum over the buckets gives the count for every step.
    """
    *sheet_keys, _ = series.keys
    score_exprs = {
        "iqr": IQR_SCORE,
        "zscore": f"abs({Z})",
        "moving_average": distance_score("full_average"),
    }

    def score_points(points: DataFrame, groups: Groups) -> DataFrame:
        points = with_moving_averages(points, groups, window)
        points = with_mean_and_std(with_quartiles(points, groups), groups)
        rows = []
        for method, score_expr in score_exprs.items():
            low, high, _, steps_per_unit = THRESHOLDS[method]
            step_args = f"{round(low * steps_per_unit)}, {round(high * steps_per_unit)}, {steps_per_unit}"
            rows.append(f"'{method}', {step_args}, {score_expr}")
        unpivot_expr = _stack_expr(
            "method, first_step, last_step, per_unit, score", rows
        )
        return points.selectExpr(*sheet_keys, unpivot_expr)

    scaled_score = f"(coalesce(score, -1) - {TOLERANCE}) * per_unit"
    bucketed_scores = with_sql_columns(
        series.analyse(score_points),
        step=f"int(ceil(least(greatest({scaled_score}, 0), last_step + 1))) - 1",
    )
    group_cols = [*sheet_keys, "method", "first_step", "last_step", "per_unit"]
    counts = bucketed_scores.groupBy(*group_cols, "step").agg(
        *alias_exprs(points="count(*)")
    )
    return fill_zeros(
        counts, group_cols, "step", F.sequence("first_step", "last_step")
    ).selectExpr(
        *sheet_keys,
        "method",
        "step",
        "step / per_unit AS threshold",
        f"sum(points) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY step DESC) AS flagged",
    )


def find_total_outlier_drivers(series: SeriesSet, detector: Iqr) -> DataFrame:
    """For each sheet total outlier, find the mine furthest from its median in that direction."""
    *sheet_keys, series_col = series.keys
    is_relevant = f"median IS NOT NULL AND (by_iqr OR {series_col} != '{TOTAL}')"
    marked = series.analyse(detector.mark).filter(is_relevant)
    agg_exprs = alias_exprs(
        outlier=f"first(struct(value, {ANOMALY_KIND} AS kind)) FILTER (WHERE {series_col} = '{TOTAL}')",
        mines=f"""collect_list(struct({series_col} AS driver, coalesce(value, 0D) - median AS deviation))
            FILTER (WHERE {series_col} != '{TOTAL}')""",
    )
    outliers = (
        marked.groupBy(*sheet_keys, series.order)
        .agg(*agg_exprs)
        .filter("outlier IS NOT NULL")
    )
    extreme_expr = "if(outlier.kind = 'Spike', array_max(mines.deviation), array_min(mines.deviation))"
    driver_expr = f"array_min(filter(mines, mine -> abs(mine.deviation - extreme) <= {TOLERANCE}))"
    return with_sql_columns(
        with_sql_columns(outliers, extreme=extreme_expr), chosen=driver_expr
    ).selectExpr(
        *sheet_keys,
        series.order,
        "outlier.value AS total",
        "outlier.kind",
        "chosen.driver",
        "chosen.deviation",
    )


def filter_outside_fences(series: SeriesSet, fences: DataFrame) -> DataFrame:
    """Return the points outside the given ``lower_bound`` and ``upper_bound`` of their series."""
    bounds = fences.select(*series.keys, "iqr", "lower_bound", "upper_bound")
    points_with_bounds = skew_join(
        series.points, bounds, series.keys, "inner", series.long, nulls_match=True
    )
    is_out_of_bounds = (
        f"greatest(lower_bound - value, value - upper_bound) > {TOLERANCE} * iqr"
    )
    return points_with_bounds.filter(is_out_of_bounds).drop("iqr")
