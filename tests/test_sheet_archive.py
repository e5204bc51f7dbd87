import csv
import io
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallymill.functions.dates import parse_sheet_timestamp
from tallymill.plans import series, sheet_archive
from tests.support import assert_rows, collect_rows, table_rows, write_tree


def parse_timestamp(text):
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]\d\d:\d\d(:\d\d)?)?", text or ""
    )
    if not match:
        return None
    first, second, third, *time = map(int, re.findall(r"\d+", text))
    try:
        return datetime(
            *((third, first, second) if "/" in text else (first, second, third)), *time
        )
    except ValueError:
        return None


def parse_records(body):
    """Parse a CSV export into ``(record_no, date_text, measured_at, cells)`` tuples.

    Return None if the export is unreadable.
    """
    try:
        header, *records = filter(
            None, csv.reader(io.StringIO(body, newline=""), strict=True)
        )
        date_idx = header.index("Date")
    except (csv.Error, ValueError):
        return None
    padded = (
        [field or None for field in record] + [None] * len(header) for record in records
    )
    return [
        (
            n,
            row[date_idx],
            parse_timestamp(row[date_idx]),
            [c for c in zip(header, row) if c[0] != "Date"],
        )
        for n, row in enumerate(padded)
    ]


def assert_row_ids_are_valid(archive_df):
    rows = collect_rows(archive_df.select("sheet_id", "record_no", "row_id"))
    assert len({row[2] for row in rows}) == len(rows)
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], row[2]))


def test_two_imports_store_every_readable_export(spark, data_dir, tmp_path):
    sheets = {
        row[0]: parse_records(row[2]) for row in table_rows(data_dir, "sheet_exports")
    }
    archive_df = sheet_archive.sheet_archive_import(spark, data_dir, str(tmp_path))
    expected = [
        (sheet, *record)
        for sheet, records in sheets.items()
        for record in records or []
    ]
    assert_rows(archive_df.drop("row_id"), expected)
    assert_row_ids_are_valid(archive_df)
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_exports").select(
        "sheet_id"
    )
    assert_rows(
        unreadable_df,
        [(sheet,) for sheet, records in sheets.items() if records is None],
    )


def test_chunked_file_import_is_idempotent_and_readable_as_series(spark, tmp_path):
    def run_import(*files):
        folder = write_tree(tmp_path / "in", files)
        return sheet_archive.import_sheets(
            spark, None, target, folder, "D.M.YYYY", piece_bytes=9
        )

    target = f"{tmp_path}/tables"
    content = b'"Pit,\nNo. 4",Date\n"1,5",4.3.2024\n"#N/A\n",\n"2,5",6.3.2024\n'
    first_rows = collect_rows(
        run_import(("a.csv", content), ("cut.csv", content + b'"3,5'))
    )
    all_rows = collect_rows(run_import(("b.csv", content)))
    assert (
        len(first_rows) == 3
        and len(all_rows) == 6
        and all(row in all_rows for row in first_rows)
    )
    rerun_df = run_import()
    assert_rows(rerun_df, all_rows)
    assert_row_ids_are_valid(rerun_df)

    points_df = series.mine_series(spark, target).filter("series != 'total'")
    readings = [
        (0, datetime(2024, 3, 4), 1.5),
        (1, None, None),
        (2, datetime(2024, 3, 6), 2.5),
    ]
    expected = [("Pit,\nNo. 4", *reading) for reading in readings] * 2
    assert_rows(points_df.drop("sheet_id", "row_id"), expected)


def test_date_layouts(spark):
    texts = [
        "3/4/2024 10:15:00",
        "2024-03-04T10:15",
        "3/4/2024T24:00",
        "2024-03-04 10:15:60",
    ]
    texts += ["2024-03-04  10:15", "2/30/2024", "0000-01-01", "2024-03-04\n", None]
    parsed_col = parse_sheet_timestamp(
        F.col("text"), sheet_archive.DATE_LAYOUTS.split("|")
    )
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(parsed_col)
    assert (
        collect_rows(parsed_df) == [(datetime(2024, 3, 4, 10, 15),)] * 2 + [(None,)] * 7
    )
    with pytest.raises(ValueError, match="needs year, month and day"):
        parse_sheet_timestamp(F.col("text"), ["MM/YYYY"])
