"""Jobs that build, summarize, smooth and fit trends to time series from mine output sheets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import series, sheets, trends
from tallymill.plans.inputs import (
    POINT,
    SERIES,
    read_dated_rows,
    read_series,
    read_sheet_rows,
    build_sheet_series,
)
from tallymill.sources.outputs import Output, fail_if_strict
from tallymill.sources.tables import spread


def mine_series(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    strict: bool = False,
    date_layouts: str | None = None,
) -> DataFrame:
    """Parse sheets into typed, numbered points for each mine and for the total.

    Writes ``points`` and ``unreadable_cells``. If ``strict`` is set, an unparseable cell raises
    an error. ``date_layouts`` is a ``|``-separated list of date formats, or ``infer`` to infer
    the format per sheet and write it to ``layouts``.
    """
    output = Output(spark, target, "mine_series")
    rows = read_dated_rows(output, data_dir, date_layouts)
    invalid_cells = fail_if_strict(strict, sheets.unreadable_cells(spread(rows)))
    numbered_points = build_sheet_series(rows).analyse(series.with_point_no)
    return output.write_all(
        points=numbered_points.select(*POINT, "point_no", "measured_at", "value"),
        unreadable_cells=invalid_cells,
    )["points"]


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's date, total output and count of mines with a numeric reading."""
    return sheets.parse_sheet_rows(spread(read_sheet_rows(spark, data_dir))).selectExpr(
        "sheet_id",
        "row_id",
        "measured_at",
        "total",
        "size(array_compact(readings.value)) AS mines",
    )


def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quartiles of each series."""
    return series.statistics(read_series(spark, data_dir))


def approx_series_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Estimate series quartiles within ``rank_error``, shuffling sketches instead of points."""
    points = sheets.points(spread(read_sheet_rows(spark, data_dir)))
    return series.estimate_statistics(points, SERIES, rank_error).drop("mean", "std")


def moving_averages(spark: SparkSession, data_dir: str, window: int = 7) -> DataFrame:
    """Compute each point's trailing moving average, with and without requiring a full window."""
    add_moving_averages = partial(series.with_moving_averages, window=window)
    smoothed = read_series(spark, data_dir).analyse(add_moving_averages)
    return smoothed.select(*POINT, "value", "full_average", "partial_average")


def polynomial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit polynomial trends of degree 1 to 4 per series and return each point's fitted values."""
    trend_columns = (f"trend_{degree}" for degree in range(1, trends.MAX_DEGREE + 1))
    fitted = read_series(spark, data_dir).analyse(trends.with_trends)
    return fitted.select(*POINT, "point_no", "value", *trend_columns)


def trend_degree_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trend degree for each complete series, using the last 20% as a holdout set."""
    return trends.choose_degrees(read_series(spark, data_dir))
