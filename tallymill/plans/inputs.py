"""Readers for the cleaned inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tallymill.functions.network import Tensors
from tallymill.operators import digits, orders, sheets
from tallymill.operators.columns import with_sql_columns
from tallymill.operators.model_kinds import resolve_loader
from tallymill.operators.scoring import model_scores
from tallymill.operators.series import (
    SeriesSet,
    find_long_series,
    num_window_partitions,
)
from tallymill.plans.sheet_dates import dated_rows
from tallymill.scratch import materialize
from tallymill.sources import exports
from tallymill.sources.csv_pieces import PIECE_BYTES
from tallymill.sources.images import read_image_files
from tallymill.sources.models import load_network
from tallymill.sources.outputs import Output
from tallymill.sources.tables import (
    SCHEMAS,
    read_table,
    require_columns,
    require_one_source,
    spread,
    table_path,
    get_small_scan_task_count,
)

SERIES = ("sheet_id", "series")
POINT = (*SERIES, "row_id")


def read_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.clean_orders(spread(read_table(spark, data_dir, "shop_orders")))


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sheet rows, preferring timestamps parsed at import time over the raw date text."""
    rows_df = spark.read.parquet(table_path(data_dir, "mine_rows"))
    if "measured_at" in rows_df.columns:
        rows_df = with_sql_columns(
            rows_df, date_text="coalesce(string(measured_at), date_text)"
        )
    return require_columns(rows_df, SCHEMAS["mine_rows"], "mine_rows").drop(
        "received_at"
    )


def read_dated_rows(
    output: Output, data_dir: str, date_layouts: str | None
) -> DataFrame:
    """Return materialized sheet rows, reparsing their dates if ``date_layouts`` is set."""
    if date_layouts is None:
        return read_sheet_rows(output.spark, data_dir)
    rows_df = read_table(output.spark, data_dir, "mine_rows").drop("received_at")
    return materialize(dated_rows(output, rows_df, "sheet_id", date_layouts))


def read_tabs(
    output: Output,
    data_dir: str | None,
    folder: str | None,
    date_layouts: str | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> exports.Tabs:
    """Read the latest exports from the ``sheet_exports`` table or the CSV files in ``folder``."""
    require_one_source(data_dir, folder)
    if folder:
        tabs = exports.read_export_files(output.spark, folder, piece_bytes)
    else:
        tabs = exports.parse_stored_tabs(
            read_table(output.spark, data_dir, "sheet_exports")
        )
    return tabs._replace(rows=dated_rows(output, tabs.rows, "tab_id", date_layouts))


def build_sheet_series(rows_df: DataFrame) -> SeriesSet:
    """Build one series per sheet and mine, plus one for each sheet's total, in row order.

    A series has at most one point per sheet row, so long series are detected by ``sheet_id`` alone.
    Each task buffers the points it generates until they are shuffled, so partitions are sized by
    point count rather than by compressed input size.
    """
    spark = rows_df.sparkSession
    long_series = find_long_series(rows_df, ["sheet_id"])
    num_partitions = num_window_partitions(spark, sheets.max_points(rows_df))
    points_df = sheets.points(spread(rows_df, num_partitions)).select(
        *POINT, "measured_at", "value"
    )
    if num_partitions:
        num_long_partitions = (
            num_window_partitions(spark, sheets.max_points(long_series.inside(rows_df)))
            if long_series
            else None
        )
        return SeriesSet(
            points_df,
            SERIES,
            "row_id",
            long_series,
            num_partitions,
            num_long_partitions,
        )
    if (num_partitions := get_small_scan_task_count(rows_df)) and not long_series:
        # The window functions reuse this shuffle. Without an explicit partition count, Spark would
        # coalesce such a small input into a single partition.
        points_df = points_df.repartition(num_partitions, *SERIES)
    return SeriesSet(points_df, SERIES, "row_id", long_series)


def read_series(spark: SparkSession, data_dir: str) -> SeriesSet:
    return build_sheet_series(read_sheet_rows(spark, data_dir))


def read_scans(
    spark: SparkSession, data_dir: str | None, folder: str | None
) -> DataFrame:
    """Read the ``digit_scans`` table, or decode the image files under ``folder``."""
    require_one_source(data_dir, folder)
    if folder:
        return read_image_files(spark, folder)
    return spread(read_table(spark, data_dir, "digit_scans"))


def load_saved_network(
    spark: SparkSession, data_dir: str | None, model_path: str | None
) -> Tensors:
    if not (model_path or data_dir):
        raise ValueError("give model, the path of a saved network")
    return load_network(spark, model_path or table_path(data_dir, "digit_model"))


def saved_model_scores(
    spark: SparkSession,
    data_dir: str | None,
    model_path: str | None,
    loader: str | None,
) -> Column:
    """Return a column of class probabilities for validated scans.

    Uses the saved network or, if ``loader`` is set, any model that the loader can read.
    """
    if not loader:
        return digits.network_scores(load_saved_network(spark, data_dir, model_path))
    if not model_path:
        raise ValueError(
            "give model, the folder of the saved model that the loader reads"
        )
    return model_scores(spark, model_path, resolve_loader(loader))
