"""Batch evaluation of saved dashboard selections in one pass over the series.

Each point is scored once per detector requested for its series, regardless of the number of
requests. Each request then only compares those scores with its own threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.operators.columns import (
    with_column_no_pushdown,
    with_sql_columns,
    alias_exprs,
)
from tallymill.operators.detectors import (
    IQR_SCORE,
    SIDES,
    Z,
    distance_score,
    exceeds,
    order_by_side,
    with_grubbs_p,
)
from tallymill.operators.groups import Groups
from tallymill.operators.joins import null_safe_join, skew_join, union_all
from tallymill.operators.series import (
    SeriesSet,
    with_mean_and_std,
    with_point_no,
    with_quartiles,
)
from tallymill.operators.settings import THRESHOLDS, WINDOW
from tallymill.scratch import materialize

# Detector configuration: requests that match on these columns share the same score.
_SCORE_KIND = ("detector", "window_rows", "side")
_ADDRESSES = "explode(array(series, NULL))"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill in defaults, null out unused parameters and record any validation error in ``problem``."""

    def build_detector_case(field: str) -> str:
        cases = (
            f"WHEN '{name}' THEN {getattr(setting, field)}D"
            for name, setting in THRESHOLDS.items()
        )
        return f"CASE detector {' '.join(cases)} END"

    normalized_df = with_sql_columns(
        requests,
        threshold=f"coalesce(threshold, {build_detector_case('default')})",
        window_rows=f"if(detector = 'moving_average', nvl(window_rows, {WINDOW.default}), NULL)",
        side="if(detector = 'grubbs', coalesce(side, 'both'), NULL)",
    )
    error_expr = f"""CASE WHEN {build_detector_case("default")} IS NULL THEN 'unknown detector'
        WHEN threshold NOT BETWEEN {build_detector_case("low")} AND {build_detector_case("high")}
            THEN 'threshold out of range'
        WHEN window_rows NOT BETWEEN {WINDOW.low} AND {WINDOW.high} THEN 'window out of range'
        WHEN side NOT IN {SIDES} THEN 'unknown side' END"""
    return with_sql_columns(normalized_df, problem=error_expr)


def build_series_lookup(series_names: DataFrame) -> DataFrame:
    """Map each series to the two ``mine`` values that select it: its name and the null wildcard."""
    return materialize(with_sql_columns(series_names, mine=_ADDRESSES))


def rejected_requests(
    validated_requests: DataFrame, series_lookup: DataFrame
) -> DataFrame:
    """Return requests that failed validation or reference an unknown sheet or mine."""
    valid_df = validated_requests.filter("problem IS NULL")
    invalid_df = validated_requests.filter("problem IS NOT NULL")
    unmatched_df = skew_join(
        valid_df, series_lookup, ["sheet_id", "mine"], "left_anti", nulls_match=True
    )
    return union_all(
        invalid_df, with_sql_columns(unmatched_df, problem="'unknown series'")
    )


def _spread_scores(points: DataFrame, groups: Groups) -> DataFrame:
    points_with_stats = with_mean_and_std(with_quartiles(points, groups), groups)
    score_expr = f"if(detector = 'iqr', {IQR_SCORE}, abs({Z}))"
    return with_sql_columns(
        points_with_stats.selectExpr("*", "inline(wanted)"), score=score_expr
    )


def _distance_scores(points: DataFrame, groups: Groups) -> DataFrame:
    window_values_expr = "collect_list(coalesce(value, double('NaN')))"
    points = groups.trailing(
        with_point_no(points, groups),
        "point_no",
        WINDOW.high,
        recent=window_values_expr,
    )
    sum_expr = (
        "aggregate(slice(recent, -window_rows, window_rows), 0D, (sum, x) -> sum + x)"
    )
    moving_avg_expr = (
        f"if(size(recent) >= window_rows, nanvl({sum_expr} / window_rows, NULL), NULL)"
    )
    exploded_df = with_column_no_pushdown(
        points.selectExpr("*", "inline(wanted)"), "average", moving_avg_expr
    )
    return with_sql_columns(exploded_df, score=distance_score("average"))


def _grubbs_scores(points: DataFrame, groups: Groups) -> DataFrame:
    # The iterative Grubbs test removes a point if it and all more extreme points are significant.
    for side, opposite_side in (("max", "min"), ("min", "max")):
        points = with_grubbs_p(points, groups, side, THRESHOLDS["grubbs"].high)
        points = order_by_side(groups, opposite_side).running(
            points, f"p_{side}", "max", f"p_{side}"
        )
    score_expr = (
        "1 - least(if(side = 'min', NULL, p_max), if(side = 'max', NULL, p_min))"
    )
    return with_sql_columns(points.selectExpr("*", "inline(wanted)"), score=score_expr)


# Each series is processed only by the scorers that its requests need.
_SCORERS = {
    "spread": _spread_scores,
    "moving_average": _distance_scores,
    "grubbs": _grubbs_scores,
}
_SCORER_KEY = "if(detector IN ('iqr', 'zscore'), 'spread', detector)"


def _score_candidates(series: SeriesSet, requested_configs: DataFrame) -> DataFrame:
    """Score each point per detector config, keeping rows that exceed its lowest requested cutoff."""

    def apply_scorer(scorer_name: str) -> DataFrame:
        configs = requested_configs.filter(f"route = '{scorer_name}'").drop("route")
        requested_points = skew_join(
            series.points, configs, series.keys, "inner", series.long
        )
        scored_df = series.with_points(requested_points).analyse(_SCORERS[scorer_name])
        candidates = scored_df.filter(exceeds("score", "lowest_bar"))
        return candidates.select(*series.points.columns, *_SCORE_KIND, "score")

    return union_all(*map(apply_scorer, _SCORERS))


def evaluate_requests(
    validated_requests: DataFrame, series_lookup: DataFrame, series: SeriesSet
) -> DataFrame:
    """Return one row per valid request and point that it flags as an outlier."""
    valid_df = validated_requests.filter("problem IS NULL")
    valid_df = with_sql_columns(
        valid_df, bar="if(detector = 'grubbs', 1 - threshold, threshold)"
    )
    configs = valid_df.groupBy("sheet_id", "mine", *_SCORE_KIND).agg(
        *alias_exprs(bar="min(bar)")
    )
    configs = null_safe_join(series_lookup, configs, ["sheet_id", "mine"], "inner")
    configs = configs.groupBy(*series.keys, *_SCORE_KIND).agg(
        *alias_exprs(lowest_bar="min(bar)")
    )
    # The dashboard controls allow 34 detector configurations, which bounds the size of this list.
    config_list_expr = f"collect_list(struct({', '.join(_SCORE_KIND)}, lowest_bar))"
    by_scorer = configs.groupBy(*series.keys, *alias_exprs(route=_SCORER_KEY))
    requested_configs = materialize(
        by_scorer.agg(*alias_exprs(wanted=config_list_expr))
    )
    requested_points = skew_join(
        series.points, requested_configs, series.keys, "left_semi", series.long
    )
    candidates = _score_candidates(
        series.with_points(materialize(requested_points)), requested_configs
    )
    candidates = materialize(candidates) if series.long else candidates
    keyed_candidates = with_sql_columns(candidates, mine=_ADDRESSES)
    join_keys = ["sheet_id", "mine", *_SCORE_KIND]
    joined_df = skew_join(
        keyed_candidates, valid_df, join_keys, "inner", series.long, nulls_match=True
    )
    return joined_df.filter(exceeds("score", "bar")).select(
        "request_id", *series.points.columns
    )
