"""Import CSV files with schema inference, either individually or as a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import typed_csv
from tallymill.sources.csv_pieces import PIECE_BYTES
from tallymill.sources.outputs import Output
from tallymill.sources.tables import read_table, require_one_source, spread


def _split_names(names: str) -> list[str]:
    return names.split("|") if names else []


def _read_stored_sources(
    spark: SparkSession, data_dir: str, decimal_mark: str | None
) -> DataFrame:
    files_df = spread(
        read_table(spark, data_dir, "shop_files").filter("endswith(file_path, '.csv')")
    )
    exports_df = spread(read_table(spark, data_dir, "sheet_exports"))
    return typed_csv.sources_from_table(
        files_df, "file_path", "content", decimal_mark or "."
    ).union(
        typed_csv.sources_from_table(
            exports_df, "'export/' || export_id", "body", decimal_mark or ","
        )
    )


def csv_typed_import(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    decimal_mark: str | None = None,
    text_columns: str = "phone",
    piece_bytes: int = PIECE_BYTES,
    delimiter: str = ",",
) -> DataFrame:
    """Import CSV files of any layout, inferring each column's type from all of its values.

    The sources are the shops' CSV files and the sheet exports in ``data_dir``, or the CSV files
    under ``folder``, which are read in chunks of ``piece_bytes``. By default only the exports may
    use a decimal comma. ``text_columns`` is a ``|``-separated list of columns to read as strings,
    preserving leading zeros. Files may be compressed with gzip, bzip2 or xz.

    Writes ``schemas``, ``records`` and ``unreadable_sources``, and returns one row per value.
    """
    require_one_source(data_dir, folder)
    if folder:
        chunks_df = typed_csv.sources_from_files(
            spark, folder, decimal_mark or ".", piece_bytes, delimiter
        )
    else:
        chunks_df = _read_stored_sources(spark, data_dir, decimal_mark)
    result = typed_csv.import_csv(chunks_df, _split_names(text_columns), delimiter)
    written = Output(spark, target, "csv_typed_import").write_all(
        schemas=result.schemas,
        records=result.records,
        unreadable_sources=result.unreadable,
    )
    return typed_csv.to_long_table(written["records"], written["schemas"])


def imported_csv(spark: SparkSession, target: str, source: str) -> DataFrame:
    """Read one imported ``source`` from ``target`` with its own schema and record order."""
    output = Output(spark, target)
    records_df, schemas_df = (
        spark.read.parquet(output.path(name)) for name in ("records", "schemas")
    )
    return typed_csv.to_wide_table(records_df, schemas_df, source).orderBy("record_no")


def csv_table_import(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    decimal_mark: str = ".",
    text_columns: str = "phone",
    piece_bytes: int = PIECE_BYTES,
    delimiter: str = ",",
) -> DataFrame:
    """Import the CSV files under ``folder`` as one typed table, merging their schemas.

    Use this for a feed whose schema evolves over time. Columns are matched by name and are null
    for files that lack them. Unlike ``csv_typed_import``, which has the same options, this job fails
    on an unreadable file, so the ``records`` table is always complete.
    """
    options = decimal_mark, _split_names(text_columns), piece_bytes, delimiter
    records_df = typed_csv.read_csv_table(spark, folder, *options, merge_headers=True)
    return Output(spark, target, "csv_table_import").write("records", records_df)
