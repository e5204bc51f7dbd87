"""HTML pages for each shop's printable sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.html import escape_html, number, table, template
from tallymill.operators import charts
from tallymill.operators.columns import alias_exprs
from tallymill.operators.groups import WholeGroups
from tallymill.operators.joins import union_all
from tallymill.operators.series import with_point_no

PAGE_ORDER = ("chart_no",)

_KEY_METRICS = {
    "Revenue in dollars": "format_number(total_revenue, 2)",
    "Customers": number("unique_users"),
    "Distinct author lists": number("unique_author_sets"),
    "Authors of the best-selling book": escape_html(
        "array_join(popular_authors, ', ')"
    ),
    "Top customer": escape_html("top_customer_name"),
    "Accounts of the top customer": "array_join(top_customer_ids::array<string>, ', ')",
}


def build_report_pages(key_metrics: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Render each shop's cover page of key metrics and top days, plus its daily revenue charts."""
    metric_structs = ", ".join(
        f"('{label}' AS label, {expr} AS text)" for label, expr in _KEY_METRICS.items()
    )
    top_day_cols = {
        "Date": "string(r.top_days)",
        "Revenue": "format_number(r.top_revenues, 2)",
    }
    cover_markup = template(
        "<h2>Sales of {shop}</h2>{figures}<h3>Best days</h3>{days}",
        shop=escape_html("dataset"),
        figures=table(
            f"array({metric_structs})",
            {"Figure": "r.label", "Value": "nvl(r.text, 'unknown')"},
        ),
        days=table("arrays_zip(top_days, top_revenues)", top_day_cols),
    )
    # A series with one point per calendar day always fits in a single task.
    points = daily_revenue.selectExpr(
        "dataset", "order_date measured_at", "double(revenue) value"
    )
    points = with_point_no(points, WholeGroups(["dataset"], ["measured_at"]))
    chart_markup = template(
        "<h2>Revenue per day with orders, chart {chart_no}</h2>{svg}"
    )
    return union_all(
        key_metrics.select("dataset", *alias_exprs(chart_no="0L", markup=cover_markup)),
        charts.render_line_charts(points, ["dataset"]).select(
            "dataset", "chart_no", *alias_exprs(markup=chart_markup)
        ),
    )
