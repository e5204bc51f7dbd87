"""Import sheet CSV files into an append-only table of sheet rows.

The table is ``mine_rows.parquet`` in ``target``, so that folder can be the ``data_dir`` of every
mine analysis. Each import adds one partition with a single rename and never modifies earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.csv_text import decode_utf8
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.joins import Lookup
from tallymill.operators.ranking import number_rows
from tallymill.plans.sheet_dates import dated_rows
from tallymill.scratch import cached
from tallymill.sources import exports, filesystem
from tallymill.sources.csv_pieces import PIECE_BYTES, read_csv_pieces
from tallymill.sources.files import list_files, filter_hidden_files
from tallymill.sources.outputs import Output
from tallymill.sources.tables import SCHEMAS, read_table, require_one_source

TABLE = "mine_rows.parquet"
DATE_LAYOUTS = "|".join(
    date_format + time_format
    for time_format in ("", " hh:mm:ss", " hh:mm", "Thh:mm:ss", "Thh:mm")
    for date_format in ("YYYY-MM-DD", "M/D/YYYY")
)

_SCHEMA = f"{SCHEMAS['mine_rows']}, record_no bigint, measured_at timestamp_ntz, source string"
# A row id holds its file piece's serial number (high bits) and its position in the piece (low bits).
_PLACE_BITS = 32


def _list_exports(
    spark: SparkSession, data_dir: str | None, folder: str | None
) -> DataFrame:
    """Return one row per export. Files are identified by path, size and modification time."""
    if not folder:
        return read_table(spark, data_dir, "sheet_exports").selectExpr(
            "export_id AS sheet_id",
            "'tab ' || tab_id AS source",
            "exported_at AS received_at",
            "body",
        )
    listing = filter_hidden_files(list_files(spark, folder)).filter(
        "endswith(lower(file_path), '.csv')"
    )
    source = F.concat(F.lit(f"{filesystem.qualify_path(spark, folder)}/"), "file_path")
    sheet_id = F.shiftrightunsigned(F.xxhash64(source, "size_bytes", "modified_at"), 1)
    listing = listing.withColumns({"source": source, "sheet_id": sheet_id})
    return listing.withColumnRenamed("modified_at", "received_at")


def _parse_sheet_rows(pieces: DataFrame, first_serial: int) -> DataFrame:
    counts = pieces.select("sheet_id", "piece", exports.record_count().alias("records"))
    piece_offsets = number_rows(counts, [], ["sheet_id", "piece"]).selectExpr(
        "sheet_id",
        "piece",
        f"shiftleft(place - 1 + {first_serial}L, {_PLACE_BITS}) AS first_id",
        "sum(records) OVER (PARTITION BY sheet_id ORDER BY piece) - records AS first_no",
    )
    passthrough_cols = ("sheet_id", "source", "received_at", "first_id", "first_no")
    rows = exports.parse_export_rows(
        Lookup.of(piece_offsets).join(pieces, ["sheet_id", "piece"]), passthrough_cols
    )
    rows = with_sql_columns(
        rows,
        row_id="first_id + point_no",
        record_no="first_no + point_no",
        date_text="nullif(date_text, '')",
        cells="""transform(filter(cells, cell -> cell.mine IS NOT NULL),
            cell -> struct(cell.mine, nullif(cell.reading, '') AS reading))""",
    )
    return rows.drop("first_id", "first_no", "point_no")


def import_sheets(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    date_layouts: str = DATE_LAYOUTS,
    before: str | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Append each export not yet imported as a separate sheet, and return all stored rows.

    Exports come from the ``sheet_exports`` table or the CSV files under ``folder``. If ``before``
    is set, only earlier exports are imported. Files are read in pieces of ``piece_bytes``, which
    does not affect the parsing rules. Also writes ``unreadable_exports``.

    ``date_layouts`` is a ``|``-separated list, or ``infer`` to parse each sheet with its
    best-matching layout. The ``layouts`` table records that layout and whether it is ambiguous.
    """
    require_one_source(data_dir, folder)
    output = Output(spark, target, "import_sheets")
    filesystem.make_folder(spark, output.path(TABLE))
    reader = spark.read.schema(_SCHEMA)
    rows_by_sheet = reader.parquet(output.path(TABLE)).groupBy("sheet_id")
    existing_sheets = Lookup.of(
        rows_by_sheet.agg(
            *alias_exprs(serial=f"shiftright(max(row_id), {_PLACE_BITS})")
        )
    )
    next_serial = existing_sheets.rows.selectExpr(
        "coalesce(max(serial) + 1, 0)"
    ).first()[0]

    new_exports = existing_sheets.join(
        _list_exports(spark, data_dir, folder), ["sheet_id"], "left_anti"
    )
    if before:
        new_exports = new_exports.filter(
            F.col("received_at") < F.lit(before).cast("timestamp_ntz")
        )
    if folder:
        pieces = read_csv_pieces(new_exports, folder, piece_bytes)
        pieces = pieces.withColumn("body", decode_utf8(F.col("content"))).drop(
            "content"
        )
    else:
        pieces = with_sql_columns(new_exports, piece="0L")

    with cached(exports.validate_exports(pieces)) as validated:
        errors_by_sheet = exports.unreadable_exports(validated).groupBy(
            "sheet_id", "source"
        )
        unreadable = output.write(
            "unreadable_exports",
            errors_by_sheet.agg(*alias_exprs(problem="max(problem)")),
        )
        readable = Lookup.measured(unreadable).join(
            validated, ["sheet_id"], "left_anti"
        )
        import_no = len(filesystem.glob(spark, output.path(f"{TABLE}/import_no=*")))
        with output.create_together(f"{TABLE}/import_no={import_no}") as staging:
            rows = _parse_sheet_rows(readable, next_serial)
            rows = dated_rows(
                output, rows, "sheet_id", date_layouts, f"layouts/import_no={import_no}"
            )
            rows.write.parquet(staging.folder)
    stored = reader.parquet(output.path(TABLE))
    return stored.select(
        "sheet_id", "record_no", "row_id", "date_text", "measured_at", "cells"
    )


def sheet_archive_import(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Archive the exports made before ``cutoff`` in one import, and the rest in a second."""
    output = Output(spark, target, "sheet_archive_import")
    import_sheets(spark, data_dir, output.folder, before=cutoff)
    return import_sheets(spark, data_dir, output.folder)
