"""Detector settings exposed by the dashboard and the report."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from tallymill.operators.detectors import (
    METHODS,
    Detector,
    Grubbs,
    Iqr,
    MovingAverage,
    ZScore,
)
from tallymill.operators.trends import MAX_DEGREE


class NumericParameter(NamedTuple):
    low: float
    high: float
    default: float
    steps_per_unit: int = 1

    def checked(self, value: float | None, label: str) -> float:
        """Return ``value``, or the default if it is None. Raise ValueError if out of range."""
        if value is None:
            return self.default
        if not self.low <= value <= self.high:
            raise ValueError(
                f"{label} must be from {self.low} to {self.high}, not {value}"
            )
        return value


# Range, default and step of each control. The moving average is less strict than MovingAverage().
THRESHOLDS = {
    "iqr": NumericParameter(0.1, 10.0, 1.5, steps_per_unit=10),
    "zscore": NumericParameter(0.0, 10.0, 2.0, steps_per_unit=10),
    "moving_average": NumericParameter(0.01, 1.0, 0.25, steps_per_unit=100),
    "grubbs": NumericParameter(0.01, 0.5, 0.05, steps_per_unit=100),
}
WINDOW = NumericParameter(2, 30, 14)
TREND_DEGREE = NumericParameter(0, MAX_DEGREE, 2)
CHART_TYPES = ("line", "bar", "stacked")


def choose_detector(
    method: str,
    threshold: float | None = None,
    window: int | None = None,
    side: str | None = None,
) -> Detector:
    """Create a detector by name. None selects the default; unused parameters are ignored."""
    if method not in METHODS:
        raise ValueError(
            f"the detector must be one of {', '.join(METHODS)}, not {method!r}"
        )
    threshold = THRESHOLDS[method].checked(threshold, f"the {method} threshold")
    if method == "moving_average":
        return MovingAverage(WINDOW.checked(window, "the window"), threshold)
    if method == "grubbs":
        return Grubbs(threshold, "both" if side is None else side)
    return Iqr(threshold) if method == "iqr" else ZScore(threshold)


@dataclass(frozen=True)
class ReportSettings:
    """Anomaly report configuration, validated on construction."""

    iqr_factor: float = THRESHOLDS["iqr"].default
    z_limit: float = THRESHOLDS["zscore"].default
    window: int = WINDOW.default
    distance: float = THRESHOLDS["moving_average"].default
    alpha: float = THRESHOLDS["grubbs"].default
    side: str = "both"
    trend_degree: int = TREND_DEGREE.default
    chart_type: str = "bar"
    page_lines: int = 25

    def __post_init__(self):
        self.detectors()
        TREND_DEGREE.checked(self.trend_degree, "the trend degree")
        if self.chart_type not in CHART_TYPES:
            raise ValueError(f"the chart type must be one of {', '.join(CHART_TYPES)}")
        if self.page_lines < 1:
            raise ValueError("a page must have at least one line")

    def detectors(self) -> list[Detector]:
        return [
            choose_detector("iqr", self.iqr_factor),
            choose_detector("zscore", self.z_limit),
            choose_detector("moving_average", self.distance, window=self.window),
            choose_detector("grubbs", self.alpha, side=self.side),
        ]
