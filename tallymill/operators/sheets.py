"""Parse raw spreadsheet rows into numeric series in long format.

A sheet row has ``date_text`` and ``cells``, an array of ``(mine, reading)`` strings, so sheets with
different columns share one schema. Rows whose dates are already parsed also have ``measured_at``.
Any other columns identify the row and are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import parse_sheet_timestamp
from tallymill.functions.text import decimal_comma, finite_or_null
from tallymill.operators.columns import column_named, with_sql_columns

DATE_HEADER = "Date"
TOTAL = "total"

# Most rows list each mine once, so only rows with duplicates incur the cost of deduplication.
_DEDUPLICATED_CELLS = """CASE WHEN size(array_except(cells.mine, array(NULL))) = size(cells) THEN cells
    ELSE filter(cells, (cell, i) -> array_position(cells.mine, cell.mine) = i + 1) END"""


def from_wide(
    wide_df: DataFrame, id_cols: Sequence[str], date_column: str = DATE_HEADER
) -> DataFrame:
    """Convert a wide DataFrame to sheet rows. All columns but ``id_cols`` and the date are mines."""

    def cast_to_string(name: str) -> Column:
        return column_named(name).cast("string")

    mine_cols = [
        name for name in wide_df.columns if name not in (*id_cols, date_column)
    ]
    cells = [
        F.struct(F.lit(name).alias("mine"), cast_to_string(name).alias("reading"))
        for name in mine_cols
    ]
    cells_col = F.array(*cells).cast("array<struct<mine: string, reading: string>>")
    return wide_df.select(
        *id_cols,
        cast_to_string(date_column).alias("date_text"),
        cells_col.alias("cells"),
    )


def _parse_cells(df: DataFrame) -> DataFrame:
    """Deduplicate cells and add ``measured_at`` and ``numbers``, which may contain infinities."""
    parsed_cols = {"numbers": F.transform(F.col("cells.reading"), decimal_comma)}
    if "measured_at" not in df.columns:
        parsed_cols = {
            "measured_at": parse_sheet_timestamp(F.col("date_text")),
            **parsed_cols,
        }
    return with_sql_columns(df, cells=_DEDUPLICATED_CELLS).withColumns(parsed_cols)


def _with_total(df: DataFrame) -> DataFrame:
    total = F.aggregate(
        "numbers", F.lit(0.0), lambda acc, x: acc + F.nvl(finite_or_null(x), F.lit(0.0))
    )
    totals_df = _parse_cells(df).withColumns(
        {"mines": F.col("cells.mine"), "total": total}
    )
    return totals_df.drop("date_text", "cells")


def parse_sheet_rows(df: DataFrame) -> DataFrame:
    """Parse each row into ``measured_at``, ``(series, value)`` readings and their ``total``.

    Unparseable cells become null and count as 0. The computed total replaces a mine of that name.
    """
    pairs = F.zip_with(
        "mines",
        "numbers",
        lambda m, x: F.struct(m.alias("series"), finite_or_null(x).alias("value")),
    )
    readings = F.filter(pairs, lambda pair: pair["series"] != TOTAL)
    parsed_df = _with_total(df).withColumns(
        {"readings": readings, "total": finite_or_null(F.col("total"))}
    )
    return parsed_df.drop("mines", "numbers")


def points(df: DataFrame) -> DataFrame:
    """Unpivot to one row of ``measured_at``, ``series`` and ``value`` per cell and per row total."""
    exploded_df = _with_total(df).selectExpr(
        "*", "posexplode(array_append(numbers, total)) AS (cell, value)"
    )
    series = F.expr(
        f"if(cell = size(mines), '{TOTAL}', nullif(mines[cell], '{TOTAL}'))"
    )
    points_df = exploded_df.withColumns(
        {"series": series, "value": finite_or_null(F.col("value"))}
    )
    return points_df.filter("series IS NOT NULL").drop(
        "mines", "numbers", "total", "cell"
    )


def max_points(df: DataFrame) -> int:
    """Return an upper bound on the row count of :func:`points`, without reading cell values."""
    return df.selectExpr("count(*) + coalesce(sum(array_size(cells.mine)), 0)").first()[
        0
    ]


def get_series_names(df: DataFrame, sheet_keys: Sequence[str]) -> DataFrame:
    """Return the distinct series names in each sheet, without reading cell values."""
    names_df = df.selectExpr(
        *sheet_keys, f"explode(array_append(cells.mine, '{TOTAL}')) AS series"
    )
    return names_df.filter("series IS NOT NULL").distinct()


def unreadable_cells(df: DataFrame) -> DataFrame:
    """Return the ``header`` and ``text`` of every non-empty reading or date that fails to parse."""
    id_cols = [
        name for name in df.columns if name not in ("date_text", "measured_at", "cells")
    ]
    cells_with_date = (
        f"array_append(cells, struct('{DATE_HEADER}' AS mine, date_text AS reading))"
    )
    exploded_df = _parse_cells(df).selectExpr(
        "*", f"posexplode({cells_with_date}) AS (place, cell)"
    )
    cell_index = F.col("place")
    is_invalid = F.when(
        cell_index == F.size("numbers"), F.isnull("measured_at")
    ).otherwise(finite_or_null(F.get("numbers", cell_index)).isNull())
    invalid_df = exploded_df.filter(is_invalid).filter("cell.reading != ''")
    return invalid_df.selectExpr(
        *id_cols, "cell.mine AS header", "cell.reading AS text"
    )
