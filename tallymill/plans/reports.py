"""Jobs that run all four anomaly detectors on every mine series and report the results."""

from __future__ import annotations

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import anomalies, anomaly_pages, documents
from tallymill.operators.detectors import METHODS, Iqr, mark_all
from tallymill.operators.groups import Analysis, Groups
from tallymill.operators.joins import HotGroups
from tallymill.operators.series import SeriesSet, find_long_series
from tallymill.operators.settings import ReportSettings
from tallymill.plans.inputs import (
    POINT,
    SERIES,
    read_dated_rows,
    read_series,
    read_tabs,
    build_sheet_series,
)
from tallymill.scratch import materialize
from tallymill.sources.files import write_files
from tallymill.sources.outputs import Output
from tallymill.sources.tables import require_one_source

DEFAULTS = ReportSettings()


def _flag_points(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings,
    then: Analysis | None = None,
) -> DataFrame:
    """Add anomaly flags to all points and apply ``then``, if given, without another shuffle."""

    def run_detectors(points: DataFrame, groups: Groups) -> DataFrame:
        points_with_flags = mark_all(points, groups, settings.detectors())
        return then(points_with_flags, groups) if then else points_with_flags

    return read_series(spark, data_dir).analyse(run_detectors)


def outliers_all_methods(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return one row per flagged point and method, with the number of methods that flagged it.

    Writes ``flagged_points``, partitioned by method.
    """
    flagged = anomalies.explode_by_method(_flag_points(spark, data_dir, settings))
    flagged = flagged.select("method", *POINT, "measured_at", "value", "votes")
    output = Output(spark, target, "outliers_all_methods")
    return output.write_partitioned("flagged_points", flagged, "method")


def anomalies_per_method(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count anomalies, affected series and affected rows per sheet and method."""
    return anomalies.count_anomalies_by_method(
        _flag_points(spark, data_dir, settings), SERIES, "row_id"
    )


def detector_agreement(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute pairwise agreement between detectors for each sheet."""
    return anomalies.compute_method_agreement(
        _flag_points(spark, data_dir, settings), SERIES
    )


def anomaly_detail_pages(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Classify anomalies as spikes or drops, then format and paginate them for the report."""
    paginate = partial(anomalies.detail_pages, page_lines=settings.page_lines)
    return _flag_points(spark, data_dir, settings, paginate)


def anomaly_episodes(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Group consecutive flagged points into episodes, so a long disruption counts as one event."""
    return _flag_points(spark, data_dir, settings, anomalies.episodes)


def annotated_series(
    spark: SparkSession, data_dir: str, factor: float = 1.5, trend_degree: int = 2
) -> DataFrame:
    """Return chart data for each point: IQR outlier flag, trend, and stacked baseline and spike."""

    def add_chart_inputs(points: DataFrame, groups: Groups) -> DataFrame:
        points_with_flags = Iqr(factor).mark(points, groups)
        return anomalies.with_chart_inputs(
            points_with_flags, groups, [Iqr.name], trend_degree
        )

    chart_points = anomalies.chart_points(
        read_series(spark, data_dir).analyse(add_chart_inputs), [Iqr.name]
    )
    return chart_points.select(*POINT, "measured_at", "value", *anomalies.CHART_COLUMNS)


def anomalies_per_series(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count anomalies, spikes and drops per series and method without publishing a report."""
    counts = anomalies.count_anomalies_by_series(
        _flag_points(spark, data_dir, settings), SERIES, settings.page_lines
    )
    return counts.select(*SERIES, "method", "anomalies", "spikes", "drops")


def _analyse_and_store(
    output: Output,
    data_dir: str | None,
    folder: str | None,
    settings: ReportSettings,
    date_layouts: str | None,
) -> SeriesSet:
    """Run the detectors once and materialize the points to keep all report sections consistent."""
    require_one_source(data_dir, folder)
    if folder:
        rows, unreadable_exports = read_tabs(output, None, folder, date_layouts)
        output.write("unreadable_exports", unreadable_exports)
        rows = materialize(
            rows.withColumnsRenamed({"tab_id": "sheet_id", "point_no": "row_id"})
        )
    else:
        rows = read_dated_rows(output, data_dir, date_layouts)
    series = build_sheet_series(rows)
    return series.with_points(
        materialize(anomalies.build_report_points(series, settings))
    )


def _build_details(analysed_series: SeriesSet, settings: ReportSettings) -> DataFrame:
    flagged = analysed_series.with_points(
        analysed_series.points.filter(anomalies.ANY_FLAG)
    )
    if flagged.long:
        # Few points are flagged, so most long series are no longer long after filtering.
        flagged = replace(flagged, long=find_long_series(flagged.points, SERIES))
    return flagged.analyse(
        partial(anomalies.detail_pages, page_lines=settings.page_lines)
    )


def anomaly_report(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    settings: ReportSettings = DEFAULTS,
    folder: str | None = None,
    date_layouts: str | None = None,
) -> DataFrame:
    """Write the anomaly report tables and return counts and statistics per series and method.

    Writes ``settings``, ``statistics``, ``anomalies_per_method``, ``anomalies_per_series``,
    ``chart_points`` and ``details``. If ``folder`` is set, sheets are read from its CSV exports.
    ``date_layouts`` is a ``|``-separated list of date formats, or ``infer`` to infer the format
    per sheet and write it to ``layouts``.
    """
    output = Output(spark, target, "anomaly_report")
    analysed_series = _analyse_and_store(
        output, data_dir, folder, settings, date_layouts
    )
    points = analysed_series.points
    settings_columns = (
        F.lit(value).alias(name) for name, value in asdict(settings).items()
    )
    return output.write_all(
        settings=spark.range(1, numPartitions=1).select(*settings_columns),
        statistics=points.filter("point_no = 0").select(
            *SERIES, *anomalies.REPORT_STATISTICS
        ),
        anomalies_per_method=anomalies.count_anomalies_by_method(
            points, SERIES, "row_id"
        ),
        anomalies_per_series=anomalies.count_anomalies_by_series(
            points, SERIES, settings.page_lines
        ),
        chart_points=anomalies.chart_points(points, METHODS).select(
            "method",
            *POINT,
            "point_no",
            "measured_at",
            "value",
            *anomalies.CHART_COLUMNS,
        ),
        details=_build_details(analysed_series, settings),
    )["anomalies_per_series"]


def anomaly_report_documents(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    settings: ReportSettings = DEFAULTS,
    folder: str | None = None,
    pages_per_volume: int = documents.PAGES_PER_VOLUME,
    date_layouts: str | None = None,
) -> DataFrame:
    """Render a printable HTML report per sheet: settings, summary, charts and paginated details.

    Writes the files to ``documents`` and returns their manifest, which is saved as ``index``.
    If ``folder`` is set, sheets are read from its CSV exports.
    ``date_layouts`` is a ``|``-separated list of date formats, or ``infer`` to infer the format
    per sheet and write it to ``layouts``.
    """
    output = Output(spark, target, "anomaly_report_documents")
    analysed_series = _analyse_and_store(
        output, data_dir, folder, settings, date_layouts
    )
    points = analysed_series.points
    details = _build_details(analysed_series, settings)
    counts = materialize(
        anomalies.count_anomalies_by_series(points, SERIES, settings.page_lines)
    )
    pages = anomaly_pages.build_report_pages(
        points, counts, details, settings, analysed_series.long
    )
    # A sheet's pages plot the points of all its mines, so it can be a hot key even if none of
    # its series is long.
    hot_sheets = HotGroups.find(points, ["sheet_id"])
    files = documents.assemble_documents(
        pages,
        "sheet",
        "sheet_id",
        anomaly_pages.PAGE_ORDER,
        hot_sheets,
        pages_per_volume,
    )
    return output.write("index", write_files(files, output.path("documents")))
