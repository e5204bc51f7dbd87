"""Render time series and their outliers as SVG charts using Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.html import render_each, number, template
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.detectors import TOLERANCE

# Longer series are split across multiple charts so that every point is plotted and stays visible.
POINTS_PER_CHART = 250

WIDTH, HEIGHT = 7600, 3400
_LEFT = 900
_RIGHT = 7500
_TOP = 150
_BOTTOM = 3050

STYLE = """
svg { width: 100%; font-size: 120px; fill: #52514e }
path { fill: none; stroke-linejoin: round }
.grid { stroke: #e1e0d9; stroke-width: 10 }
.output { stroke: #2a78d6; color: #2a78d6 }
.outlier { stroke: #eb6834; color: #eb6834 }
.drop { stroke: #1baf7a; color: #1baf7a }
circle.outlier { fill: #eb6834; stroke: white; stroke-width: 15 }
.trend { stroke: #0b0b0b; stroke-width: 15; stroke-dasharray: 60 40 }
"""

_LEGENDS = {
    "line": {"output": ("━", "Output"), "outlier": ("●", "Outlier")},
    "bar": {"output": ("■", "Output"), "outlier": ("■", "Outlier")},
    "stacked": {
        "output": ("■", "Baseline"),
        "outlier": ("■", "Spike above the local mean"),
        "drop": ("■", "Drop below it"),
    },
}


def render_legend(chart_type: str, trend_degree: int | None) -> str:
    legend = _LEGENDS[chart_type] | (
        {"trend": ("╍", f"Trend of degree {trend_degree}")} if trend_degree else {}
    )
    entries = (
        f'<b class="{kind}">{symbol}</b> {label}'
        for kind, (symbol, label) in legend.items()
    )
    return f"<p>{' '.join(entries)}</p>"


_X = f"int({_LEFT} + (p.point_no % {POINTS_PER_CHART} + 0.5D) * slot)"


def _y(value: str) -> str:
    is_flat = f"high - low <= {TOLERANCE} * abs(high)"
    scaled = f"if({is_flat}, 0.5D + 0 * {value}, ({value} - low) / (high - low))"
    return f"try_cast({_BOTTOM} - {scaled} * {_BOTTOM - _TOP} AS int)"


def _line(field: str) -> str:
    """Build an expression for SVG path data, leaving gaps at null values."""
    coords = template("{x} {y}", x=_X, y=_y(f"p.{field}"))
    command = f"if(get(points, i - 1).{field} IS NULL, concat('M', {coords}, 'h0'), concat('L', {coords}))"
    return render_each("points", "(p, i)", command)


def _render_output(chart_type: str) -> str:
    if chart_type == "line":
        return template(
            '<path class="output" stroke-width="20" stroke-linecap="round" d="{d}"/>',
            d=_line("value"),
        )
    bars = render_each(
        "points", "p", template("M{x} {floor}V{y}", x=_X, y=_y("p.value"))
    )
    return template('<path class="output" stroke-width="{bar}" d="{d}"/>', d=bars)


def _render_markers(chart_type: str, method: str) -> str:
    tooltip = template(
        "<title>{day}: {value}</title>", day="p.day", value=number("p.value")
    )
    marker_args = {"x": _X, "y": _y("p.value"), "tip": tooltip}
    bar_template = (
        '<path class="{kind}" stroke-width="{bar}" d="M{x} {start}V{y}">{tip}</path>'
    )
    is_outlier = f"p.by_{method}"
    if chart_type == "line":
        marker = template(
            '<circle class="outlier" cx="{x}" cy="{y}" r="45">{tip}</circle>',
            **marker_args,
        )
    elif chart_type == "bar":
        marker = template(bar_template, kind="'outlier'", start="floor", **marker_args)
    else:
        is_outlier = f"p.date_by_{method} AND abs(p.value - p.local_mean) > {TOLERANCE}"
        is_spike = "p.value > p.local_mean"
        start = f"if({is_spike}, {_y('p.local_mean')}, floor)"
        marker = template(
            bar_template,
            kind=f"if({is_spike}, 'outlier', 'drop')",
            start=start,
            **marker_args,
        )
    return render_each(f"filter(points, p -> {is_outlier})", "p", marker)


def _render_axes() -> str:
    y_ticks = {"high": _TOP, "middle": (_TOP + _BOTTOM) // 2, "low": _BOTTOM}
    grid = "".join(
        f'<path class="grid" d="M{_LEFT} {y}H{_RIGHT}"/>'
        f'<text x="{_LEFT - 60}" y="{y + 40}" text-anchor="end">{{{name}}}</text>'
        for name, y in y_ticks.items()
    )
    date_labels = (
        f'<text x="{_LEFT}" y="{_BOTTOM + 220}">{{first}}</text>'
        f'<text x="{_RIGHT}" y="{_BOTTOM + 220}" text-anchor="end">{{last}}</text>'
    )
    return template(
        grid + date_labels,
        high=number("high"),
        middle=number("high / 2 + low / 2"),
        low=number("low"),
        first="points[0].day",
        last="element_at(points, -1).day",
    )


def _group_points_by_chart(
    points: DataFrame, keys: Sequence[str], fields: str, drawn: str
) -> DataFrame:
    """Return one row per chart with its points and the min and max of the ``drawn`` expressions."""
    day_expr = "coalesce(string(date(measured_at)), 'no date') AS day"
    agg_exprs = alias_exprs(
        points=f"sort_array(collect_list(struct(point_no, {day_expr}, {fields})))",
        low=f"min(array_min(array({drawn})))",
        high=f"max(array_max(array({drawn})))",
        slot=f"{_RIGHT - _LEFT} / count(*)",
    )
    numbered = with_sql_columns(points, chart_no=f"point_no DIV {POINTS_PER_CHART} + 1")
    return numbered.groupBy(*keys, "chart_no").agg(*agg_exprs)


def _render_svg(*layers: str) -> str:
    svg_template = f'<svg viewBox="0 0 {WIDTH} {HEIGHT}" role="img">{{layers}}</svg>'
    return template(svg_template, layers=f"concat({', '.join(layers)})") + " AS svg"


def render_line_charts(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Render one ``svg`` per series and ``chart_no`` from numbered, timestamped points."""
    charts = _group_points_by_chart(points, keys, fields="value", drawn="value")
    return charts.selectExpr(
        *keys, "chart_no", _render_svg(_render_axes(), _render_output("line"))
    )


def render_outlier_charts(
    points: DataFrame, keys: Sequence[str], methods: Sequence[str], chart_type: str
) -> DataFrame:
    """Render one ``svg`` per series, ``method`` and ``chart_no``.

    ``points`` must include the trend, local mean and outlier flag columns. The axes, output and
    trend are rendered once per chart and shared across methods; only the markers differ.
    """
    flags = ", ".join(f"by_{method}, date_by_{method}" for method in methods)
    range_exprs = (
        "value, trend" if chart_type == "line" else "value, trend, local_mean, 0D"
    )
    charts = _group_points_by_chart(
        points, keys, f"value, trend, local_mean, {flags}", range_exprs
    )
    layers = with_sql_columns(
        with_sql_columns(charts, floor=_y("0D"), bar="int(least(0.7D * slot, 240))"),
        below=f"concat({_render_axes()}, {_render_output(chart_type)})",
        above=template('<path class="trend" d="{d}"/>', d=_line("trend")),
    )
    markers = ", ".join(
        f"'{method}', {_render_markers(chart_type, method)}" for method in methods
    )
    per_method = layers.selectExpr(
        "*", f"stack({len(methods)}, {markers}) AS (method, marks)"
    )
    return per_method.selectExpr(
        *keys, "method", "chart_no", _render_svg("below", "marks", "above")
    )
