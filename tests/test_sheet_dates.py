from datetime import datetime, timedelta

from tallymill.operators.joins import BROADCAST_BYTES_CONF
from tallymill.plans import merges, series
from tallymill.plans.sheet_archive import import_sheets
from tallymill.plans.sheet_dates import infer_sheet_dates
from tallymill.plans.sheet_dates_sql import INFERRED_SHEET_DATES
from tallymill.streaming.series import stream_sheet_dates
from tests.conftest import settings
from tests.support import assert_matches_sql, assert_rows, write_table, write_tree

MARCH_4 = datetime(2024, 3, 4)
APRIL_3 = datetime(2024, 4, 3)
INVALID_DATES = [
    " 2024-03-04",
    "2024-03-04\n",
    "2024-03/04",
    "2024-02-30",
    "1677-12-31",
    "2262-01-01",
    "3/4/24",
    "2024-03-004",
    "003/4/2024",
    "2024-03-04 24:00:00",
    "2024-03-04 10:15:60",
    "2024-03-04 10:15",
    "2024-03-04T10:15:00",
    "２０２４-03-04",
    "13/13/2024",
    "",
    None,
]

# Maps (sheet_id, layout, ambiguous) to (Date cell text, expected timestamp) pairs.
SHEETS = {
    (1, "DMY", False): [
        *[("3/4/2024", APRIL_3)] * 99,
        ("25.04.2024", datetime(2024, 4, 25)),
    ],
    (2, "MDY", False): [
        ("3/4/2024", MARCH_4),
        ("2-29-2024", datetime(2024, 2, 29)),
        ("", None),
    ],
    (3, "MDY", True): [
        ("3/4/2024", MARCH_4),
        ("03.04.2024", MARCH_4),
        ("2024-03-04", None),
    ],
    (4, "YMD", True): [
        ("1678/1/1 23:00:59", datetime(1678, 1, 1, 23, 0, 59)),
        ("13/1/2024", None),
    ],
    (5, "DMY", False): [
        *[("31/12/2261", datetime(2261, 12, 31))] * 2,
        ("12/31/2024", None),
    ],
    (6, None, False): [(text, None) for text in INVALID_DATES],
}


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        infer_sheet_dates(spark, data_dir), data_dir, INFERRED_SHEET_DATES
    )


def test_parses_sheets_with_different_layouts_in_one_run(spark, tmp_path, tiny_tasks):
    cells = list(
        enumerate((*sheet, *cell) for sheet, cases in SHEETS.items() for cell in cases)
    )
    rows = [
        (row_id, sheet, text, [], MARCH_4) for row_id, (sheet, _, _, text, _) in cells
    ]
    tables_dir = write_table(tmp_path, "mine_rows", rows)
    target = f"{tmp_path}/out"
    with settings(spark, {BROADCAST_BYTES_CONF: "0"}):
        dates_df = infer_sheet_dates(spark, tables_dir, target)
    assert_rows(dates_df, [(row_id, *cell[:3], cell[4]) for row_id, cell in cells])
    assert_matches_sql(dates_df, tables_dir, INFERRED_SHEET_DATES)
    ambiguous_df = spark.read.parquet(f"{target}/ambiguous_sheets")
    assert_rows(ambiguous_df, [(3, "MDY", 3, 2), (4, "YMD", 2, 1)])
    unparsed = [
        (n, sheet, text, layout)
        for n, (sheet, layout, _, text, ts) in cells
        if text and not ts
    ]
    assert_rows(spark.read.parquet(f"{target}/misfit_dates"), unparsed)


def test_import_infers_layouts_for_downstream_jobs(spark, tmp_path):
    lines = b"Date,North\n" + b"3/4/2024,1\n" * 20
    files = [("eu.csv", lines + b"25/4/2024,2\n"), ("us.csv", lines + b"3/25/2024,2\n")]
    folder = write_tree(tmp_path / "in", files)
    target = f"{tmp_path}/out"
    import_sheets(spark, None, target, folder, date_layouts="infer", piece_bytes=40)
    expected_dates = [APRIL_3, MARCH_4] * 20 + [
        datetime(2024, 4, 25),
        datetime(2024, 3, 25),
    ]
    assert_rows(
        series.row_total(spark, target).select("measured_at"), zip(expected_dates)
    )
    layouts_df = spark.read.parquet(f"{target}/layouts").select("layout", "ambiguous")
    assert_rows(layouts_df, [("DMY", False), ("MDY", False)])


FREE_FORM_FORMATS = {
    "YMD": ["%Y%m%d", "%Y-%m-%dT%H:%M:%S.%f", "%Y/%b/%d %H:%M", " %Y. %m. %d\xa0"],
    "MDY": ["%m/%d/%y %I:%M %p", "%A, %B %d, %Y", "%b. %d %Y, %I:%M:%S%p"],
    "DMY": [
        "%d.%m.%y %H:%M",
        "%d-%b-%y",
        "%d%b%Y",
        "%a %dth of %B %Y",
        "%d/%m/%Y %H:%M:%S",
    ],
}
INVALID_FREE_FORM_DATES = [
    "3/4/2024 13:00 pm",
    "3/4/2024 0:15 am",
    "3/4/2024 24:00",
    "30 Feb 2024",
    "4 Marsh 2024",
    "March 2024",
    "Mar Apr 2024",
    "4 2024 Mar",
    "3/4/202",
    "003/4/2024",
    "20241304",
    "202403041",
    "2024-03-04T10:15+24:00",
    "2024-03-04 Z",
    "4 Mar 1677",
    "about 3/4/2024",
    "1," * 100_000,
    "",
    None,
]


def test_free_form_dates_match_strptime(spark, tmp_path):
    timestamps = [
        datetime(1999, 12, 31) + n * timedelta(days=97, hours=6.00001)
        for n in range(40)
    ]
    sheets = enumerate(
        (layout, fmt)
        for layout, formats in FREE_FORM_FORMATS.items()
        for fmt in formats
    )
    cells = [
        (sheet, layout, convert_case(text), datetime.strptime(text, fmt))
        for sheet, (layout, fmt) in sheets
        for text in (ts.strftime(fmt) for ts in timestamps)
        for convert_case in (str, str.swapcase)
    ]
    cells += [(-1, None, text, None) for text in INVALID_FREE_FORM_DATES]
    rows = [
        (n, sheet, text, [], MARCH_4) for n, (sheet, _, text, _) in enumerate(cells)
    ]
    dates_df = infer_sheet_dates(
        spark, write_table(tmp_path, "mine_rows", rows), free_form=True
    )
    assert_rows(
        dates_df, [(n, *cell[:2], False, cell[3]) for n, cell in enumerate(cells)]
    )


def test_series_use_inferred_layout_and_report_unparsed_dates(spark, tmp_path):
    texts = ["3/4/2024", "25 Apr 2024", "26/4/24", "4/27/2024"]
    rows = [(n, 1, text, [], MARCH_4) for n, text in enumerate(texts)]
    tables_dir = write_table(tmp_path, "mine_rows", rows)
    target = f"{tmp_path}/out"
    points_df = series.mine_series(spark, tables_dir, target, date_layouts="infer")
    expected_dates = [APRIL_3, datetime(2024, 4, 25), datetime(2024, 4, 26), None]
    assert_rows(points_df.select("row_id", "measured_at"), enumerate(expected_dates))
    assert_rows(
        spark.read.parquet(f"{target}/unreadable_cells"), [(3, 1, "Date", "4/27/2024")]
    )


def test_timestamp_with_time_zone_preserves_local_time(spark, tmp_path):
    zones = ["Z", "+02:00", "-0530", " +14", " UTC", " GMT-3", "", " gmt+05:45"]
    texts = [
        ts + zone for ts in ("2024-03-04T00:15", "2024/3/4 12:15 AM") for zone in zones
    ]
    rows = [(n, 1, text, [], MARCH_4) for n, text in enumerate(texts)]
    rows += [(-1, 2, "Mon, 04 Mar 2024 00:15:00 +0100", [], MARCH_4)]
    dates_df = infer_sheet_dates(
        spark, write_table(tmp_path, "mine_rows", rows), free_form=True
    )
    assert_rows(
        dates_df.select("measured_at"), [(datetime(2024, 3, 4, 0, 15),)] * len(rows)
    )


def test_stream_rewrites_only_changed_dates_after_layout_change(spark, tmp_path):
    def ingest_batch(batch, cells):
        rows = [
            (n, sheet, text, [], MARCH_4)
            for n, (sheet, text) in enumerate(cells, 10 * batch)
        ]
        folder = write_table(tmp_path / "in", "mine_rows", rows, f"batch-{batch}")
        dates_df = stream_sheet_dates(spark, target=f"{tmp_path}/out", folder=folder)
        return {row.row_id: row[2:] for row in dates_df.collect()}

    first = ingest_batch(
        0, [(None, "3/4/2024"), (None, "4/4/2024"), (1, "3/4/2024"), (2, "soon")]
    )
    assert (first[0], first[2], first[3]) == (
        *[("MDY", True, MARCH_4)] * 2,
        (None, False, None),
    )
    second = ingest_batch(1, [(None, "25/4/2024"), (1, "3/25/2024"), (2, "2024-03-04")])
    assert (second[0], second[2]) == (("DMY", False, APRIL_3), ("MDY", False, MARCH_4))
    (batch_dir,) = tmp_path.glob("out/dates/*/batch=1")
    assert_rows(
        spark.read.parquet(str(batch_dir)).select("row_id"), zip([0, 10, 11, 12])
    )


def test_refresh_matches_rows_across_layout_change(spark, tmp_path):
    old = "Date,Pit\n3/4/2024,1\n3/25/2024,2\n"
    new = "Date,Pit\n04.03.24,1\n25.03.24,2\n03.04.24,3\n"
    tables_dir = write_table(
        tmp_path, "sheet_exports", [(1, 7, old, MARCH_4), (2, 7, new, APRIL_3)]
    )
    changes_df = merges.sheet_refresh(spark, tables_dir, date_layouts="infer")
    assert_rows(changes_df, [(7, "Pit", 2, "added", None, 3.0, None, APRIL_3)])
