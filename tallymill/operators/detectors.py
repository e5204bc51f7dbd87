"""Four outlier detectors. Each adds a non-null ``by_<name>`` flag to the points of a series.

Null values are never flagged. A score must exceed its threshold by more than ``TOLERANCE``,
so that floating-point error cannot flag a value that lies exactly on the threshold.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from tallymill.functions.grubbs import grubbs_p_value, is_provably_insignificant
from tallymill.functions.moments import merge_moments, compute_moments, z_score
from tallymill.operators.columns import with_sql_columns
from tallymill.operators.groups import Groups, SplitGroups
from tallymill.operators.series import (
    SeriesSet,
    with_mean_and_std,
    with_moving_averages,
    with_quartiles,
)

TOLERANCE = 1e-9
SIDES = ("both", "max", "min")

_INFINITY = "double('Infinity')"
_COMPARISON_BY_SIDE = {"max": ">", "min": "<"}

# How many interquartile ranges a value lies outside the quartiles.
IQR_SCORE = f"""CASE WHEN iqr > 0 THEN greatest(q1 - value, value - q3) / iqr
    WHEN value != q1 THEN {_INFINITY} END"""
Z = "nanvl(try_divide(value - mean, std), NULL)"


def exceeds(score: str, threshold: float | str) -> str:
    threshold_expr = threshold if isinstance(threshold, str) else f"{float(threshold)}D"
    return f"coalesce({score} > {threshold_expr} + {TOLERANCE}, false)"


def distance_score(average: str) -> str:
    """Return SQL for the relative distance of a value from ``average``.

    The score is negative if the average is negative, and infinite if only the average is zero.
    """
    return f"""CASE WHEN abs({average}) > {TOLERANCE}
        THEN nanvl(abs(value - {average}) / {average}, NULL)
        WHEN {average} IS NOT NULL AND value != 0 THEN {_INFINITY} END"""


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


class Detector(ABC):
    name: ClassVar[str]
    # Diagnostic columns that explain why a point was flagged.
    evidence: ClassVar[tuple[str, ...]]

    @property
    def flag(self) -> str:
        return f"by_{self.name}"

    @abstractmethod
    def mark(self, points: DataFrame, groups: Groups) -> DataFrame:
        """Add the outlier flag column to every point."""

    def flagged(self, points: DataFrame, groups: Groups) -> DataFrame:
        """Return only the flagged points, with the ``evidence`` columns."""
        return self.mark(points, groups).filter(self.flag)


@dataclass(frozen=True)
class Iqr(Detector):
    """Flag values more than ``factor`` interquartile ranges outside the quartiles."""

    factor: float = 1.5
    name = "iqr"
    evidence = ("lower_bound", "upper_bound")

    def __post_init__(self):
        _require(0 <= self.factor < math.inf, "the IQR factor must be a number from 0")

    def fences(self) -> dict[str, str]:
        margin = f"{float(self.factor)}D * iqr"
        return {"lower_bound": f"q1 - {margin}", "upper_bound": f"q3 + {margin}"}

    def mark(self, points, groups):
        flag_expr = exceeds(IQR_SCORE, self.factor)
        return with_sql_columns(
            with_quartiles(points, groups), **self.fences(), by_iqr=flag_expr
        )


@dataclass(frozen=True)
class ZScore(Detector):
    """Flag values more than ``limit`` sample standard deviations from the mean."""

    limit: float = 2.0
    name = "zscore"
    evidence = ("z",)

    def __post_init__(self):
        _require(
            0 <= self.limit < math.inf, "the z-score limit must be a number from 0"
        )

    def mark(self, points, groups):
        return with_sql_columns(
            with_mean_and_std(points, groups),
            z=Z,
            by_zscore=exceeds(f"abs({Z})", self.limit),
        )


@dataclass(frozen=True)
class MovingAverage(Detector):
    """Flag values whose relative distance from the moving average exceeds ``distance``.

    The average covers the last ``window`` points.
    """

    window: int = 7
    distance: float = 0.15
    name = "moving_average"
    evidence = ("average", "distance")

    def __post_init__(self):
        _require(
            isinstance(self.window, int) and self.window >= 1,
            "the window must be a count from 1",
        )
        _require(0 <= self.distance < math.inf, "the distance must be a number from 0")

    def mark(self, points, groups):
        score = distance_score("full_average")
        return with_sql_columns(
            with_moving_averages(points, groups, self.window),
            average=f"if(abs(full_average) <= {TOLERANCE}, 0D, full_average)",
            distance=f"if(abs(full_average) > {TOLERANCE}, {score}, NULL)",
            by_moving_average=exceeds(score, self.distance),
        ).drop("full_average", "partial_average")


def order_by_side(groups: Groups, side: str) -> Groups:
    """Order each group by value, with the most extreme value on ``side`` last."""
    return groups.by(
        *(
            name if side == "max" else f"{name} DESC"
            for name in ("value", *groups.order)
        )
    )


def with_grubbs_p(
    points: DataFrame,
    groups: Groups,
    side: str,
    max_p_value: float,
    ddof: int = 1,
    bulk_col: str | None = None,
) -> DataFrame:
    """Add ``p_<side>``: each point's p-value in the Grubbs iteration that would test it.

    The iterative one-sided test always removes the current extreme, so a point's sample is itself
    plus all less extreme points. Cumulative moments in value order give all iterations at once.
    ``bulk_col`` holds the moments of additional, less extreme points that are not in ``points``.
    """
    stats_df = order_by_side(groups, side).moments(points, "_rest", "value")
    if bulk_col:
        stats_df = with_sql_columns(stats_df, _rest=merge_moments(bulk_col, "_rest"))
    stats_df = with_sql_columns(
        stats_df, _g=z_score("value", "_rest", ddof), _size="_rest.n"
    )
    p_value = f"if(value IS NULL, NULL, {grubbs_p_value('_g', '_size', max_p_value)})"
    return with_sql_columns(stats_df, **{f"p_{side}": p_value}).drop(
        "_rest", "_g", "_size"
    )


@dataclass(frozen=True)
class Grubbs(Detector):
    """Flag the extremes removed by repeating the one-sided Grubbs test while it is significant.

    ``both`` runs two independent one-sided tests at the full ``alpha``, not the two-sided test.
    With ``ddof=0``, the population standard deviation replaces the sample standard deviation.
    """

    alpha: float = 0.05
    side: str = "both"
    ddof: int = 1
    name = "grubbs"
    evidence = ("max_round", "min_round")

    def __post_init__(self):
        _require(0 < self.alpha < 1, "alpha must be between 0 and 1")
        _require(self.side in SIDES, f"the side must be one of {', '.join(SIDES)}")
        _require(self.ddof in (0, 1), "ddof must be 0 or 1")

    def mark(self, points, groups):
        # Removing one of several tied extremes only makes the next more significant, so iteration
        # never stops within a tie, and the first non-significant value is the outlier fence.
        sides = [side for side in _COMPARISON_BY_SIDE if self.side in (side, "both")]
        if isinstance(groups, SplitGroups):
            points = self._with_tail_fences(points, groups, sides)
        else:
            points = self._with_fences(points, groups, sides)
        flag_exprs = {f"_beyond_{side}": "false" for side in _COMPARISON_BY_SIDE}
        for side in sides:
            flag_exprs[f"_beyond_{side}"] = (
                f"coalesce(value {_COMPARISON_BY_SIDE[side]} _fence_{side}, false)"
            )
        return with_sql_columns(
            with_sql_columns(points, **flag_exprs),
            by_grubbs="_beyond_max OR _beyond_min",
        )

    def flagged(self, points, groups):
        outliers_df = super().flagged(points, groups)
        for side, sort_key in (("max", "value DESC"), ("min", "value")):
            outliers_df = groups.by(sort_key, *groups.order).position(
                outliers_df, "_turn", start=1
            )
            outliers_df = with_sql_columns(
                outliers_df, **{f"{side}_round": f"if(_beyond_{side}, _turn, NULL)"}
            )
        return outliers_df

    def _fences(self, *sides: str) -> dict[str, str]:
        return {
            f"_fence_{s}": f"{s}(if(p_{s} >= {self.alpha}D, value, NULL))"
            for s in sides
        }

    def _with_fences(
        self, points: DataFrame, groups: Groups, sides: list[str]
    ) -> DataFrame:
        p_values_df = points
        for side in sides:
            p_values_df = with_grubbs_p(
                p_values_df, groups, side, self.alpha, self.ddof
            )
        return groups.totals(points, p_values_df, **self._fences(*sides))

    def _with_tail_fences(
        self, points: DataFrame, groups: Groups, sides: list[str]
    ) -> DataFrame:
        """Add outlier fences to long series with a single sort of the tails beyond the quartiles.

        The remaining points (the bulk) are aggregated into moments. If the bulk's extreme is not
        significant, iteration stops there at the latest. In the rare series where it may be
        significant, fall back to sorting all points.
        The lower tail is tested as the upper tail of the negated values.
        """
        sign = {"max": "", "min": "-"}
        in_tail = {"max": "value > q3", "min": "value < q1"}
        bulk_exprs = {
            f"_bulk_{s}": compute_moments(f"if({in_tail[s]}, NULL, {sign[s]}value)")
            for s in sides
        }
        points = with_mean_and_std(with_quartiles(points, groups), groups, **bulk_exprs)
        for bulk_col in bulk_exprs:
            max_z_score = z_score(f"{bulk_col}.high", bulk_col, self.ddof)
            is_insignificant = is_provably_insignificant(
                max_z_score, f"{bulk_col}.n", self.alpha
            )
            points = with_sql_columns(
                points, **{bulk_col: f"if({is_insignificant}, {bulk_col}, NULL)"}
            )
        stack_expr = ", ".join(
            f"'{s}', {sign[s]}value, {in_tail[s]}, _bulk_{s}" for s in sides
        )
        stack_expr = (
            f"stack({len(sides)}, {stack_expr}) AS (_side, value, _in_tail, _bulk)"
        )
        tails_df = points.selectExpr(*groups.keys, *groups.order, stack_expr)
        tails_df = tails_df.filter("_in_tail OR _bulk IS NULL")
        p_values_df = with_grubbs_p(
            tails_df, groups.within("_side"), "max", self.alpha, self.ddof, "_bulk"
        )
        fence_exprs = {
            f"_fence_{s}": f"max(value) FILTER (WHERE _side = '{s}')" for s in sides
        }
        with_fences_df = groups.totals(
            points, p_values_df.filter(f"p_max >= {self.alpha}D"), **fence_exprs
        )
        signed_fence_exprs = {
            f"_fence_{s}": f"{sign[s]}nvl(_fence_{s}, _bulk_{s}.high)" for s in sides
        }
        return with_sql_columns(with_fences_df, **signed_fence_exprs).drop(*bulk_exprs)


METHODS = tuple(
    detector_cls.name for detector_cls in (Iqr, ZScore, MovingAverage, Grubbs)
)


def mark_all(
    points: DataFrame, groups: Groups, detectors: Iterable[Detector]
) -> DataFrame:
    """Apply several detectors in one pass, each to the full series."""
    # Order the detectors by the sort they need, so their whole-series aggregates share one window.
    # For split groups, compute all of those aggregates before sorting into row order.
    run_order = (MovingAverage, Grubbs, ZScore, Iqr)
    run_order = (
        (*run_order[1:], run_order[0]) if isinstance(groups, SplitGroups) else run_order
    )
    for detector in sorted(detectors, key=lambda d: run_order.index(type(d))):
        points = detector.mark(points, groups)
    return points


def outliers(series: SeriesSet, detector: Detector) -> DataFrame:
    """Return the points flagged by ``detector``, with its ``evidence`` columns."""
    return series.analyse(detector.flagged).select(
        *series.points.columns, *detector.evidence
    )
