"""CSV exports of spreadsheet tabs: one row per download, with the whole tab in ``body``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import csv_text
from tallymill.operators import sheets
from tallymill.operators.columns import (
    with_column_no_pushdown,
    with_sql_columns,
    alias_exprs,
)
from tallymill.operators.ranking import top_n_per_group
from tallymill.scratch import materialize
from tallymill.sources.csv_pieces import PIECE_BYTES, compute_csv_ranges, read_ranges
from tallymill.sources.files import list_files, filter_hidden_files

_RECORDS_PER_PIECE = 1024
_ID_COLUMNS = ("tab_id", "export_id")


class Tabs(NamedTuple):
    # Rows of each tab's latest readable export: tab_id, export_id, point_no, date_text and cells.
    rows: DataFrame
    # All exports with a non-null ``problem``, including older ones.
    unreadable: DataFrame


def validate_exports(exports: DataFrame) -> DataFrame:
    """Add each export's ``problem``; a sign-in page or an empty download has no Date column."""
    body = F.col("body")
    validation_error = (
        F.when(body.isNull(), "not UTF-8")
        .when(
            ~F.array_contains(csv_text.header(body), sheets.DATE_HEADER),
            "no Date column",
        )
        .when(~csv_text.is_well_formed(body), "malformed quoting")
    )
    return exports.withColumn("problem", validation_error)


def unreadable_exports(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("problem IS NOT NULL").drop("body")


def get_latest_exports(validated_df: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` readable exports per tab, ranked in ``place`` (1 is newest)."""
    newest_first = [F.desc("exported_at"), F.desc("export_id")]
    return top_n_per_group(
        validated_df.filter("problem IS NULL").drop("problem"),
        ["tab_id"],
        newest_first,
        count,
    )


def record_count() -> Column:
    """Return the number of rows :func:`parse_export_rows` produces for a readable export."""
    return F.size(csv_text.records(F.col("body")))


def _explode_records(valid_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    return with_column_no_pushdown(
        valid_df, "header", csv_text.header(F.col("body"))
    ).select(
        *id_columns,
        "header",
        F.posexplode(csv_text.records(F.col("body"))).alias("place", "record"),
    )


def _parse_sheet_rows(records: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    def build_cell(column_name: Column, index: Column) -> Column:
        mine = F.when(column_name != sheets.DATE_HEADER, column_name)
        return F.struct(
            mine.alias("mine"),
            csv_text.unquote(F.get("fields", index)).alias("reading"),
        )

    date_field = F.expr(
        f"get(fields, int(array_position(header, '{sheets.DATE_HEADER}')) - 1)"
    )
    return records.withColumn(
        "fields", csv_text.split_raw_fields(F.col("record"))
    ).select(
        *id_columns,
        F.col("place").cast("bigint").alias("point_no"),
        csv_text.unquote(date_field).alias("date_text"),
        F.transform("header", build_cell).alias("cells"),
    )


def parse_export_rows(
    valid_df: DataFrame, id_columns: Sequence[str] = _ID_COLUMNS
) -> DataFrame:
    """Parse readable exports into sheet rows, keeping ``id_columns``.

    ``point_no`` is the record's position within its export.
    """
    # Repartition so that a large export is parsed by multiple tasks.
    piece_index = F.expr(f"place DIV {_RECORDS_PER_PIECE}")
    return _parse_sheet_rows(
        _explode_records(valid_df, id_columns).repartition(*id_columns, piece_index),
        id_columns,
    )


def extract_tab_points(sheet_rows: DataFrame) -> DataFrame:
    points = sheets.points(sheet_rows)
    return points.select(
        "tab_id", "series", "point_no", "export_id", "measured_at", "value"
    )


def parse_stored_tabs(exports: DataFrame) -> Tabs:
    """Parse tabs from a table that stores each export as a single ``body`` value."""
    validated_df = validate_exports(exports)
    return Tabs(
        parse_export_rows(get_latest_exports(validated_df)),
        unreadable_exports(validated_df),
    )


def _decode_body(pieces: DataFrame, content_expr: str = "content") -> DataFrame:
    return with_column_no_pushdown(
        pieces, "body", csv_text.decode_utf8(F.expr(content_expr))
    ).drop("content")


def _summarise_pieces(listing: DataFrame, folder: str, piece_bytes: int) -> DataFrame:
    """Return each piece's byte range, ``digest``, ``problem`` and number of ``records``."""
    pieces = read_ranges(compute_csv_ranges(listing, folder, piece_bytes), folder)
    validated_df = validate_exports(
        _decode_body(with_sql_columns(pieces, digest="xxhash64(content)"))
    )
    return materialize(validated_df.withColumn("records", record_count()).drop("body"))


def read_export_files(
    spark: SparkSession, folder: str, piece_bytes: int = PIECE_BYTES
) -> Tabs:
    """Read exports stored as ``<tab>.csv`` or, with history, as ``<tab>/<any name>.csv``.

    Tabs are identified by name and exports by path. The export time is the file modification time.

    Files of any size are validated in pieces of ``piece_bytes``, under the same rules as whole
    files. The latest readable exports are selected from per-piece metadata and only those are
    reread, so no text is shuffled or stored. The job fails if a piece changes between the reads.
    """
    listing = filter_hidden_files(list_files(spark, folder)).filter(
        "endswith(file_path, '.csv')"
    )
    listing = listing.withColumnRenamed("modified_at", "exported_at")
    tab_id = F.regexp_replace("file_path", r"(/[^/]*)?\.csv\z", "")
    listing = listing.withColumns({"export_id": F.col("file_path"), "tab_id": tab_id})
    piece_metadata = _summarise_pieces(listing, folder, piece_bytes)
    files = piece_metadata.groupBy("export_id", "tab_id", "exported_at")
    files = files.agg(*alias_exprs(problem="max(problem)"))

    latest_ranges = piece_metadata.join(
        get_latest_exports(files), "export_id", "left_semi"
    )
    offset_expr = "sum(records) OVER (PARTITION BY export_id ORDER BY piece) - records"
    pieces = read_ranges(
        materialize(with_sql_columns(latest_ranges, first_no=offset_expr)), folder
    )
    mismatch_error = "raise_error(export_id || ' changed while it was read')"
    decoded_df = _decode_body(
        pieces, f"if(xxhash64(content) = digest, content, {mismatch_error})"
    )
    records = with_sql_columns(
        _explode_records(decoded_df, [*_ID_COLUMNS, "first_no"]),
        place="first_no + place",
    )
    return Tabs(_parse_sheet_rows(records, _ID_COLUMNS), unreadable_exports(files))
