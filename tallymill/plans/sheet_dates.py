"""Jobs that infer each sheet's date layout and use it to parse the sheet's dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import parse_sheet_timestamp
from tallymill.operators import date_layouts
from tallymill.sources.outputs import Output
from tallymill.sources.tables import read_table

INFERRED = "infer"


def dated_rows(
    output: Output,
    rows: DataFrame,
    sheet_col: str,
    layouts: str | None,
    layouts_table: str = "layouts",
) -> DataFrame:
    """Add ``measured_at`` to sheet rows according to a job's ``date_layouts`` option.

    ``layouts`` is a ``|``-separated list, such as ``D/M/YYYY|YYYY-MM-DD hh:mm``, or ``infer``.
    Inference parses each sheet with its best-matching layout and writes that layout and an
    ambiguity flag to ``layouts_table``; this costs an extra pass over the Date cells. If
    ``layouts`` is None, the rows are returned unchanged and the default layouts apply downstream.
    """
    if layouts is None:
        return rows
    if layouts != INFERRED:
        measured_at = parse_sheet_timestamp(F.col("date_text"), layouts.split("|"))
        return rows.withColumn("measured_at", measured_at)
    inferred_layouts = output.write(
        layouts_table, date_layouts.infer_layouts(rows, [sheet_col], free_form=True)
    )
    return date_layouts.parse_dates(
        rows, inferred_layouts, [sheet_col], free_form=True
    ).drop("layout", "ambiguous")


def publish_sheet_dates(
    output: Output, rows: DataFrame, sheet_cols: Sequence[str], free_form: bool = False
) -> DataFrame:
    """Parse and publish ``date_text`` for each ``row_id``; ``sheet_cols`` identify the sheet."""
    rows = rows.select("row_id", *sheet_cols, "date_text")
    layouts = output.write(
        "layouts", date_layouts.infer_layouts(rows, sheet_cols, free_form)
    )
    parsed = output.write(
        "dates", date_layouts.parse_dates(rows, layouts, sheet_cols, free_form)
    )
    output.write_all(
        ambiguous_sheets=layouts.filter("ambiguous").drop("ambiguous"),
        misfit_dates=date_layouts.find_layout_mismatches(parsed),
    )
    return parsed.drop("date_text")


def infer_sheet_dates(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    free_form: bool = False,
) -> DataFrame:
    """Parse each row's date with its sheet's inferred layout (year, month or day first).

    Writes ``dates`` and the per-sheet ``layouts``. For manual review, it also writes
    ``ambiguous_sheets`` and ``misfit_dates`` (non-empty dates that do not match the layout).
    With ``free_form``, month names, two-digit years and 12-hour times are also parsed.
    """
    output = Output(spark, target, "infer_sheet_dates")
    rows = read_table(spark, data_dir, "mine_rows")
    return publish_sheet_dates(output, rows, ["sheet_id"], free_form)
