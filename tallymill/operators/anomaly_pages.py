"""Render the pages of each sheet's printable anomaly report."""

from __future__ import annotations

import html

from pyspark.sql import DataFrame

from tallymill.functions.html import escape_html, number, table, template
from tallymill.operators import charts
from tallymill.operators.anomalies import REPORT_STATISTICS
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.detectors import METHODS
from tallymill.operators.groups import per_group
from tallymill.operators.joins import HotGroups, union_all
from tallymill.operators.settings import ReportSettings
from tallymill.operators.sheets import TOTAL

METHOD_TITLES = {
    "iqr": "Interquartile range",
    "zscore": "Z-score",
    "moving_average": "Moving average",
    "grubbs": "Grubbs test",
}

_SERIES = ("sheet_id", "series")
_SHEET_NAME = escape_html("string(sheet_id)")
_METHOD_NO = (
    "array_position(array("
    + ", ".join(f"'{method}'" for method in METHODS)
    + "), method)"
)
_METHOD_TITLE = (
    f"element_at(array{tuple(METHOD_TITLES[m] for m in METHODS)}, int({_METHOD_NO}))"
)
_HEADING = template(
    "{series}: {method}", series=escape_html("series"), method=_METHOD_TITLE
)

_STATISTICS = f"struct(series, {', '.join(REPORT_STATISTICS)})"
_STATISTICS_COLUMNS = {"Mine": escape_html("r.series")} | {
    heading: number(f"r.{name}")
    for heading, name in zip(
        ("Mean", "Standard deviation", "Median", "IQR"), REPORT_STATISTICS
    )
}
_COUNTS = f"sort_array(collect_list(struct({_METHOD_NO}, {_METHOD_TITLE} AS title, anomalies)))"
_COUNT_COLUMNS = {
    "Method": "r.title",
    "Anomalies": "string(r.anomalies)",
    "": template(
        '<svg class="share"><path class="output" stroke-width="12" d="M0 6H{length}"/></svg>',
        length="240 * r.anomalies DIV greatest(1, array_max(counts.anomalies))",
    ),
}

# Sort order within a sheet: front matter, mines, then the total. Within a series: the overview,
# then each method's charts and detail pages.
PAGE_ORDER = ("chapter", "series", "method_no", "part", "part_page")


def _build_pages(
    df: DataFrame, part: int, part_page: str, heading: str, body: str
) -> DataFrame:
    has_series = "series" in df.columns
    has_method = "method" in df.columns
    return df.select(
        "sheet_id",
        *alias_exprs(
            chapter=f"if(series = '{TOTAL}', 2, 1)" if has_series else "0",
            series="series" if has_series else "''",
            method_no=_METHOD_NO if has_method else "0L",
            part=str(part),
            part_page=part_page,
            markup=template("<h2>{heading}</h2>{body}", heading=heading, body=body),
        ),
    )


def _render_settings(settings: ReportSettings) -> str:
    rules = {
        "iqr": f"more than {settings.iqr_factor:g} interquartile ranges outside the quartiles",
        "zscore": f"more than {settings.z_limit:g} standard deviations from the mean",
        "moving_average": f"over {100 * settings.distance:g}% off the {settings.window}-row mean",
        "grubbs": f"that the repeated test removes at alpha {settings.alpha:g} ({settings.side})",
    }
    rows = "".join(
        f"<tr><td>{METHOD_TITLES[m]}</td><td>{html.escape(r)}</td></tr>"
        for m, r in rules.items()
    )
    return (
        f"<table><tr><th>Method</th><th>Flags values</th></tr>{rows}</table>"
        f"<p>Chart type: {settings.chart_type}. Trend degree: {settings.trend_degree or 'none'}. "
        "An anomaly at or above the median of its series is a spike, any other a drop.</p>"
    )


def _build_front_matter(
    counts: DataFrame, settings: ReportSettings, hot_sheets: HotGroups
) -> list[DataFrame]:
    method_counts = counts.groupBy("sheet_id", "method").agg(
        *alias_exprs(anomalies="sum(anomalies)")
    )
    sheet_counts = method_counts.groupBy("sheet_id").agg(*alias_exprs(counts=_COUNTS))
    cover_body = template(
        _render_settings(settings) + "<h3>Anomalies</h3>{found}",
        found=table("counts", _COUNT_COLUMNS),
    )
    series_stats = counts.filter(f"{_METHOD_NO} = 1")
    summary_lines = per_group(
        series_stats,
        ["sheet_id"],
        ["series"],
        lambda df, groups: groups.position(df, "line"),
        hot_sheets,
    )
    summary_lines = with_sql_columns(
        summary_lines, page=f"line DIV {settings.page_lines}"
    ).groupBy("sheet_id", "page")
    summary_pages = summary_lines.agg(
        *alias_exprs(lines=f"sort_array(collect_list({_STATISTICS}))")
    )
    return [
        _build_pages(
            sheet_counts,
            0,
            "0L",
            template("Anomaly report for sheet {name}", name=_SHEET_NAME),
            cover_body,
        ),
        _build_pages(
            summary_pages,
            1,
            "page",
            "'Summary of all mines'",
            table("lines", _STATISTICS_COLUMNS),
        ),
    ]


def _build_overview_pages(counts: DataFrame) -> DataFrame:
    series_summaries = counts.groupBy(*_SERIES).agg(
        *alias_exprs(lines=f"array(first({_STATISTICS}))", counts=_COUNTS)
    )
    body = f"concat({table('lines', _STATISTICS_COLUMNS)}, {table('counts', _COUNT_COLUMNS)})"
    return _build_pages(series_summaries, 0, "0L", escape_html("series"), body)


def _build_detail_pages(counts: DataFrame, details: DataFrame) -> list[DataFrame]:
    lines_expr = (
        "sort_array(collect_list(struct(line_no, date_label, shown_value, kind)))"
    )
    pages = details.groupBy(*_SERIES, "method", "page_no", "page_count").agg(
        *alias_exprs(lines=lines_expr)
    )
    columns = {
        "Date": "coalesce(r.date_label, 'no date')",
        "Value": number("r.shown_value"),
        "Kind": "r.kind",
    }
    heading = template("{title}, anomalies {page_no} of {page_count}", title=_HEADING)
    return [
        _build_pages(pages, 1, "page_no", heading, table("lines", columns)),
        _build_pages(
            counts.filter("anomalies = 0"),
            1,
            "1L",
            _HEADING,
            "'<p>Nothing was flagged.</p>'",
        ),
    ]


def build_report_pages(
    points: DataFrame,
    counts: DataFrame,
    details: DataFrame,
    settings: ReportSettings,
    hot_sheets: HotGroups,
) -> DataFrame:
    """Return one row per page, with ``sheet_id``, ``markup`` and the ``PAGE_ORDER`` columns."""
    rendered_charts = charts.render_outlier_charts(
        points, _SERIES, METHODS, settings.chart_type
    )
    chart_body = template(
        "{svg}" + charts.render_legend(settings.chart_type, settings.trend_degree)
    )
    return union_all(
        *_build_front_matter(counts, settings, hot_sheets),
        _build_overview_pages(counts),
        _build_pages(
            rendered_charts,
            0,
            "chart_no",
            template("{title}, chart {chart_no}", title=_HEADING),
            chart_body,
        ),
        *_build_detail_pages(counts, details),
    )
