"""Batch jobs for CSV exports of spreadsheet tabs.

The jobs read the ``sheet_exports`` table in ``data_dir`` or raw CSV files in ``folder``, and use
each tab's latest readable export. Large files are read in parallel in chunks of ``piece_bytes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import anomalies
from tallymill.operators.columns import alias_exprs
from tallymill.operators.groups import Groups
from tallymill.operators.series import SeriesSet, with_mean_and_std, with_quartiles
from tallymill.operators.settings import TREND_DEGREE, choose_detector
from tallymill.plans.inputs import read_tabs
from tallymill.scratch import materialize
from tallymill.sources import exports
from tallymill.sources.csv_pieces import PIECE_BYTES
from tallymill.sources.outputs import Output

TAB_SERIES = ("tab_id", "series")


def sheet_export_ingest(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    date_layouts: str | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Each tab as typed series with a total. Writes ``points`` and ``unreadable_exports``.

    ``date_layouts`` are separated by ``|``; ``infer`` finds each tab's own, and writes ``layouts``.
    """
    output = Output(spark, target, "sheet_export_ingest")
    tabs = read_tabs(output, data_dir, folder, date_layouts, piece_bytes)
    points_df = exports.extract_tab_points(tabs.rows)
    return output.write_all(points=points_df, unreadable_exports=tabs.unreadable)[
        "points"
    ]


def mine_dashboard(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    series: str | None = None,
    detector: str = "iqr",
    threshold: float | None = None,
    window: int | None = None,
    side: str | None = None,
    trend_degree: int = 0,
    date_layouts: str | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Compute dashboard statistics and outliers for one or all series in each tab.

    Writes ``statistics``, ``chart_points`` and ``unreadable_exports``. Rerun the job to refresh
    them: it rereads the source and overwrites the outputs.

    ``date_layouts`` is ``|``-separated; ``infer`` detects formats per tab and writes ``layouts``.
    """
    outlier_detector = choose_detector(detector, threshold, window, side)
    TREND_DEGREE.checked(trend_degree, "the trend degree")
    output = Output(spark, target, "mine_dashboard")
    tabs = read_tabs(output, data_dir, folder, date_layouts, piece_bytes)
    points_df = exports.extract_tab_points(tabs.rows)
    if series is not None:
        points_df = points_df.filter(F.col("series") == series)
    chart_cols = (
        "method",
        *TAB_SERIES,
        "point_no",
        "measured_at",
        "value",
        *anomalies.CHART_COLUMNS,
    )

    def build_view(df: DataFrame, groups: Groups) -> DataFrame:
        flagged_df = with_mean_and_std(
            with_quartiles(outlier_detector.mark(df, groups), groups), groups
        )
        chart_inputs_df = anomalies.with_chart_inputs(
            flagged_df, groups, [detector], trend_degree
        )
        chart_df = anomalies.chart_points(chart_inputs_df, [detector])
        return chart_df.select(
            *chart_cols, outlier_detector.flag, *anomalies.REPORT_STATISTICS
        )

    agg_exprs = alias_exprs(
        points="count(*)",
        **{name: f"first({name})" for name in anomalies.REPORT_STATISTICS},
        outlier_points=f"sort_array(collect_list(point_no) FILTER (WHERE {outlier_detector.flag}))",
    )
    series_set = SeriesSet.of(
        materialize(points_df), TAB_SERIES, "point_no", keep=["measured_at"]
    )
    dashboard_df = materialize(series_set.analyse(build_view))
    return output.write_all(
        statistics=dashboard_df.groupBy(*TAB_SERIES).agg(*agg_exprs),
        chart_points=dashboard_df.select(*chart_cols),
        unreadable_exports=tabs.unreadable,
    )["statistics"]
