"""Jobs that detect outliers in mine output, sales and events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import anomalies, sales, selections, sheets, trends
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.detectors import (
    Grubbs,
    Iqr,
    MovingAverage,
    ZScore,
    mark_all,
    outliers,
)
from tallymill.operators.groups import Groups
from tallymill.operators.joins import HotGroups
from tallymill.operators.series import SeriesSet, estimate_statistics, with_quartiles
from tallymill.operators.settings import WINDOW, choose_detector
from tallymill.plans.inputs import (
    POINT,
    SERIES,
    read_clean_orders,
    read_series,
    read_sheet_rows,
    build_sheet_series,
)
from tallymill.plans.sales import daily_revenue
from tallymill.sources.outputs import Output
from tallymill.sources.tables import read_table

# No skew handling needed: a series with one point per calendar day always fits in one task.
_DAILY = HotGroups()


def outliers_iqr(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Return mine readings outside the IQR fences of their series."""
    return outliers(read_series(spark, data_dir), Iqr(factor))


def outliers_zscore(
    spark: SparkSession, data_dir: str, limit: float = 2.0
) -> DataFrame:
    """Return mine readings more than ``limit`` standard deviations from their series' mean."""
    return outliers(read_series(spark, data_dir), ZScore(limit))


def outliers_moving_average(
    spark: SparkSession, data_dir: str, window: int = 7, distance: float = 0.15
) -> DataFrame:
    """Return mine readings whose relative deviation from the moving average is over ``distance``."""
    return outliers(read_series(spark, data_dir), MovingAverage(window, distance))


def outliers_grubbs(
    spark: SparkSession,
    data_dir: str,
    alpha: float = 0.05,
    side: str = "both",
    ddof: int = 1,
) -> DataFrame:
    """Return mine readings removed by the iterative one-sided Grubbs test, with their iteration."""
    return outliers(read_series(spark, data_dir), Grubbs(alpha, side, ddof))


def detect_outliers(
    spark: SparkSession,
    data_dir: str,
    detector: str = "moving_average",
    mine: str | None = None,
    threshold: float | None = None,
    window: int | None = None,
    side: str | None = None,
) -> DataFrame:
    """Run one dashboard selection: a named detector on all series or on one mine of every sheet."""
    selected_detector = choose_detector(detector, threshold, window, side)
    series = read_series(spark, data_dir)
    if mine is not None:
        series = series.with_points(series.points.filter(F.col("series") == mine))
    return outliers(series, selected_detector)


def detrended_outliers(
    spark: SparkSession, data_dir: str, degree: int = 2, limit: float = 2.0
) -> DataFrame:
    """Detect outliers in detrended mine readings, so that steady growth is not flagged."""
    return trends.find_detrended_outliers(read_series(spark, data_dir), degree, limit)


def outliers_on_request(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the points flagged by each saved dashboard selection. Writes ``rejected_requests``."""
    rows_df = read_sheet_rows(spark, data_dir)
    requests_df = selections.validate_requests(
        read_table(spark, data_dir, "detector_requests")
    )
    output = Output(spark, target, "outliers_on_request")
    lookup_df = selections.build_series_lookup(
        sheets.get_series_names(rows_df, ["sheet_id"])
    )
    output.write(
        "rejected_requests", selections.rejected_requests(requests_df, lookup_df)
    )
    return selections.evaluate_requests(
        requests_df, lookup_df, build_sheet_series(rows_df)
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, window: int = WINDOW.default
) -> DataFrame:
    """Count the points per sheet that each threshold setting would flag."""
    return anomalies.threshold_sweep(
        read_series(spark, data_dir), WINDOW.checked(window, "the window")
    )


def outlier_context_rows(
    spark: SparkSession, data_dir: str, factor: float = 1.5
) -> DataFrame:
    """Return each IQR outlier with the readings of all mines in the same sheet row."""
    rows_df = read_sheet_rows(spark, data_dir)
    outliers_df = outliers(build_sheet_series(rows_df), Iqr(factor)).select(
        "row_id", "series", "value"
    )
    parsed_df = with_sql_columns(
        sheets.parse_sheet_rows(rows_df.join(outliers_df, "row_id")),
        readings="sort_array(readings)",
    )
    return parsed_df.selectExpr(
        *POINT,
        "measured_at",
        "value",
        "readings.series AS mines",
        "readings.value AS readings",
        "total",
    )


def total_outlier_drivers(
    spark: SparkSession, data_dir: str, factor: float = 1.5
) -> DataFrame:
    """Find the mine that contributed most to each IQR outlier in a sheet's total."""
    return anomalies.find_total_outlier_drivers(
        read_series(spark, data_dir), Iqr(factor)
    )


def approx_outliers_iqr(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    factor: float = 1.5,
    rank_error: float = 0.005,
) -> DataFrame:
    """Count outliers per series using IQR fences from approximate quartiles.

    Writes ``fences`` and ``flagged_points``.
    """
    output = Output(spark, target, "approx_outliers_iqr")
    series = read_series(spark, data_dir)
    stats_df = estimate_statistics(series.points, SERIES, rank_error).filter(
        "value_count > 0"
    )
    fences_df = with_sql_columns(stats_df, **Iqr(factor).fences()).drop(
        "mean", "std", "median"
    )
    fences_df = output.write("fences", fences_df)
    outliers_df = output.write(
        "flagged_points", anomalies.filter_outside_fences(series, fences_df)
    )
    count_exprs = alias_exprs(
        low_outliers="count_if(value < lower_bound)",
        high_outliers="count_if(value > upper_bound)",
    )
    counts_df = fences_df.drop("iqr").join(
        outliers_df.groupBy(*SERIES).agg(*count_exprs), list(SERIES), "left"
    )
    return counts_df.fillna(0, ["low_outliers", "high_outliers"])


def revenue_anomalies(
    spark: SparkSession, data_dir: str, trend_degree: int = 2
) -> DataFrame:
    """Return each shop's daily revenue with its trend and the flags from all four detectors."""
    detectors = (Iqr(), ZScore(), MovingAverage(), Grubbs())

    def add_flags_and_trend(df: DataFrame, groups: Groups) -> DataFrame:
        return trends.with_trend(mark_all(df, groups, detectors), groups, trend_degree)

    revenue_series = SeriesSet.of(
        daily_revenue(spark, data_dir),
        ["dataset"],
        "order_date",
        "revenue",
        long=_DAILY,
    )
    return revenue_series.analyse(add_flags_and_trend).selectExpr(
        "dataset",
        "order_date",
        "value AS revenue",
        "trend",
        *(detector.flag for detector in detectors),
    )


def book_demand_spikes(
    spark: SparkSession, data_dir: str, limit: float = 2.0
) -> DataFrame:
    """Detect spikes and drops in each book's daily units sold by z-score."""
    book_keys = ["dataset", "book_id"]

    def find_outliers(df: DataFrame, groups: Groups) -> DataFrame:
        return ZScore(limit).flagged(with_quartiles(df, groups), groups)

    orders_df = read_clean_orders(spark, data_dir).filter(
        "book_id IS NOT NULL AND order_date IS NOT NULL"
    )
    daily_df = orders_df.groupBy(*book_keys, "order_date").agg(
        *alias_exprs(units=sales.UNITS)
    )
    demand_series = SeriesSet.of(
        daily_df, book_keys, "order_date", "units", keep=["units"], long=_DAILY
    )
    return demand_series.analyse(find_outliers).selectExpr(
        *book_keys, "order_date", "units", "z", f"{anomalies.ANOMALY_KIND} AS kind"
    )


def event_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose value is an IQR or z-score outlier for their user."""
    events_df = read_table(spark, data_dir, "events").filter("user_id IS NOT NULL")
    user_series = SeriesSet.of(events_df, ["user_id"], "event_id")
    flags_df = user_series.analyse(partial(mark_all, detectors=(Iqr(), ZScore())))
    return flags_df.filter("by_iqr OR by_zscore").select(
        "event_id", "user_id", "value", "by_iqr", "by_zscore"
    )
