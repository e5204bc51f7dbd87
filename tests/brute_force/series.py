"""Reference implementation of time series parsing, outlier detection and trend fitting."""

import csv
import io
import math
import re
import statistics
from collections import defaultdict
from datetime import datetime
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.support import table_rows

METHODS = ("iqr", "zscore", "moving_average", "grubbs")

_DATE_FORMS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
}


class Point(NamedTuple):
    row_id: int
    measured_at: datetime | None
    value: float | None


def _parse_number(text):
    text = (text or "").strip(" ").replace(",", ".")
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
    return float(text) if is_number and math.isfinite(float(text)) else None


def _parse_timestamp(text):
    for pattern, date_format in _DATE_FORMS.items():
        if re.fullmatch(pattern, text or ""):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                return None
    return None


def _add_row(series, sheet, row_id, date_text, cells):
    values, total = {}, 0.0
    for mine, reading in cells:
        if mine is not None and mine not in values:
            values[mine] = _parse_number(reading)
            total += values[mine] or 0.0
    for mine, value in (values | {"total": total}).items():
        series[sheet, mine].append(Point(row_id, _parse_timestamp(date_text), value))


@cache
def mine_series(folder):
    """Return the points for each (sheet, series) key, in row order."""
    series = defaultdict(list)
    for row_id, sheet, date_text, cells, _ in sorted(table_rows(folder, "mine_rows")):
        _add_row(
            series, sheet, row_id, date_text, [cell.values() for cell in cells if cell]
        )
    return dict(series)


def load_readable_exports(folder):
    """Return each tab's readable exports as ``(export_id, series)`` pairs, oldest first."""
    exports_by_tab = defaultdict(list)
    for export_id, tab, body, _ in sorted(
        table_rows(folder, "sheet_exports"), key=lambda r: (r[3], r[0])
    ):
        try:
            header, *records = filter(
                None, csv.reader(io.StringIO(body, newline=""), strict=True)
            )
            date_index = header.index("Date")
        except (csv.Error, ValueError):
            continue
        series = defaultdict(list)
        for row_id, record in enumerate(records):
            record += [None] * len(header)
            _add_row(
                series,
                tab,
                row_id,
                record[date_index],
                [c for c in zip(header, record) if c[0] != "Date"],
            )
        exports_by_tab[tab].append((export_id, series))
    return exports_by_tab


def get_values(points):
    return [point.value for point in points]


def drop_nulls(values):
    return [value for value in values if value is not None]


def describe(values):
    """Return the mean, sample standard deviation, median and interquartile range."""
    if not (non_null := drop_nulls(values)):
        return None, None, None, None
    q1, q3 = np.quantile(non_null, [0.25, 0.75]).tolist()
    stddev = statistics.stdev(non_null) if len(non_null) > 1 else None
    return statistics.fmean(non_null), stddev, statistics.median(non_null), q3 - q1


def iqr(values, factor=1.5):
    if not drop_nulls(values):
        return set()
    q1, q3 = np.quantile(drop_nulls(values), [0.25, 0.75])
    margin = (factor + 1e-9) * (q3 - q1)
    return {
        i
        for i, v in enumerate(values)
        if v is not None and not q1 - margin <= v <= q3 + margin
    }


def zscore(values, limit=2.0):
    mean, stddev, _, _ = describe(values)
    return {
        i
        for i, v in enumerate(values)
        if stddev and v is not None and abs(v - mean) / stddev > limit + 1e-9
    }


def moving_average(values, distance=0.25, window=14):
    outliers = set()
    for i in range(window - 1, len(values)):
        if None not in (frame := values[i - window + 1 : i + 1]):
            mean = statistics.fmean(frame)
            near_zero = abs(mean) <= 1e-9
            if (
                values[i] != 0
                if near_zero
                else abs(values[i] - mean) / mean > distance + 1e-9
            ):
                outliers.add(i)
    return outliers


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(400)


@cache
def grubbs_critical(n, alpha):
    """Compute the Grubbs critical value by bisection.

    Substituting t = sqrt(n - 2) tan(angle) turns Student's t density into a power of the cosine.
    """

    def integrate_tail(angle):
        half_width = (math.pi / 2 - angle) / 2
        return (
            half_width * _WEIGHTS @ np.cos(angle + half_width * (_NODES + 1)) ** (n - 3)
        )

    low = 0.0
    high = math.pi / 2
    target_mass = 2 * integrate_tail(0.0) * alpha / n
    for _ in range(45):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if integrate_tail(middle) > target_mass else (low, middle)
        )
    return (n - 1) / math.sqrt(n) * math.sin(low)


def run_grubbs_test(values, sign, alpha=0.05, ddof=1):
    """Run an iterative one-sided Grubbs test and return the outlier indexes in removal order.

    ``sign`` is 1 to test the maximum and -1 to test the minimum.
    """
    remaining = {i: sign * v for i, v in enumerate(values) if v is not None}
    outliers = []
    while len(remaining) >= 3 and len(set(remaining.values())) > 1:
        sample = np.array(list(remaining.values()))
        max_index = max(remaining, key=remaining.get)
        if (remaining[max_index] - sample.mean()) / sample.std(
            ddof=ddof
        ) <= grubbs_critical(len(remaining), alpha):
            break
        outliers.append(max_index)
        del remaining[max_index]
    return outliers


def grubbs(values, alpha=0.05, side="both"):
    signs = {"both": (1, -1), "max": (1,), "min": (-1,)}[side]
    return {index for sign in signs for index in run_grubbs_test(values, sign, alpha)}


@cache
def report_flags(folder):
    """Return the outlier indexes by series and method, using the report's settings."""
    detectors = dict(zip(METHODS, (iqr, zscore, moving_average, grubbs)))
    return {
        key: {
            method: detect(get_values(points)) for method, detect in detectors.items()
        }
        for key, points in mine_series(folder).items()
    }


def trend(values, degree, fitted=None):
    if None in values:
        return [None] * len(values)
    if len(values) <= degree + 1:
        return list(values)
    x = np.arange(len(values))
    return np.polynomial.Legendre.fit(x[:fitted], values[:fitted], degree)(x).tolist()


def compute_chart_rows(points, outliers, degree=2):
    """Yield per point: outlier flag, rolling mean, spike and drop flags, baseline, spike, trend."""
    values = get_values(points)
    dates = {points[i].measured_at for i in outliers}
    for i, ((_, day, value), fit) in enumerate(zip(points, trend(values, degree))):
        frame = drop_nulls(values[max(0, i - 6) : i + 1])
        mean = statistics.fmean(frame) if frame else None
        diff = value - mean if day in dates and value is not None else 0.0
        is_spike = diff > 1e-9
        yield day in dates, mean, is_spike, diff < -1e-9, mean if is_spike else value, (
            diff if is_spike else 0.0
        ), fit
