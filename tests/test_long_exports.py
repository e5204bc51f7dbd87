import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from tallymill.plans import dashboard, reports
from tallymill.sources.exports import read_export_files
from tests.support import assert_rows, write_tree
from tests.test_plans import get_query_plan

DAYS = [datetime(2024, 3, 1) + timedelta(days=n) for n in range(13)]


def make_synthetic_exports(folder):
    """Write CSV export histories, oldest first.

    A sheet's date format or corruption can only be detected from its last row.
    """

    def make_csv(date_format):
        lines = (
            f'"{n},5","a\r\nnote",{day:{date_format}}\r\n' for n, day in enumerate(DAYS)
        )
        return ('﻿"North, deep",Remark,Date\r\n' + "".join(lines)).encode()

    files = [
        ("eu/old.csv", b"Date,North\n1/1/2024,9\n"),
        ("eu/good.csv", make_csv("%d/%m/%Y")),
        ("eu/cut.csv", make_csv("%d/%m/%Y") + b'"1,'),
        ("eu/latin.csv", make_csv("%d/%m/%Y") + b"\xe9"),
        ("us.csv", make_csv("%m/%d/%Y")),
        ("page.csv", b"<html>\n" * 30),
        ("empty.csv", b""),
        ("new.csv", b"Date,North"),
    ]
    write_tree(folder, files)
    for mtime, (path, _) in enumerate(files):
        os.utime(folder / path, (mtime, mtime))
    return str(folder)


@pytest.mark.parametrize("piece_bytes", [9, 10**9])
def test_chunk_size_does_not_affect_export_selection_or_points(
    spark, tmp_path, piece_bytes
):
    folder = make_synthetic_exports(tmp_path / "in")
    target = f"{tmp_path}/out"
    points_df = dashboard.sheet_export_ingest(
        spark, None, target, folder, "infer", piece_bytes
    )
    expected = [
        (tab, series, n, export, day, value)
        for tab, export in [("eu", "eu/good.csv"), ("us", "us.csv")]
        for n, day in enumerate(DAYS)
        for series, value in [
            ("North, deep", n + 0.5),
            ("Remark", None),
            ("total", n + 0.5),
        ]
    ]
    assert_rows(points_df, expected)
    layouts = [("eu", "DMY", False, 13, 13), ("us", "MDY", False, 13, 13)]
    assert_rows(spark.read.parquet(f"{target}/layouts"), layouts)
    expected_errors = {"eu/cut.csv": "malformed quoting", "eu/latin.csv": "not UTF-8"}
    expected_errors |= dict.fromkeys(["page.csv", "empty.csv"], "no Date column")
    unreadable_df = spark.read.parquet(f"{target}/unreadable_exports")
    assert_rows(unreadable_df.select("export_id", "problem"), expected_errors.items())


def test_read_avoids_shuffling_text_and_detects_modified_file(spark, tmp_path):
    df = read_export_files(
        spark, make_synthetic_exports(tmp_path), piece_bytes=100
    ).rows
    downstream_plan = get_query_plan(df).partition("MapInArrow")[0]
    assert "Generate" in downstream_plan and "Exchange" not in downstream_plan
    partition_ids = (
        df.filter("tab_id = 'us'").selectExpr("spark_partition_id()").collect()
    )
    assert len(partition_ids) == len(DAYS) and len(set(partition_ids)) > 1

    csv_path = tmp_path / "us.csv"
    csv_path.write_bytes(csv_path.read_bytes().replace(b"7,5", b"8,5"))
    with pytest.raises(SparkRuntimeException, match="us.csv changed while it was read"):
        df.collect()


def test_report_parses_dates_with_declared_format(spark, tmp_path):
    folder = make_synthetic_exports(tmp_path / "in")
    target = f"{tmp_path}/out"
    reports.anomaly_report(spark, target=target, folder=folder, date_layouts="D/M/YYYY")
    charts_df = spark.read.parquet(f"{target}/chart_points")
    points_df = charts_df.filter(
        "sheet_id = 'eu' AND series = 'total' AND method = 'iqr'"
    )
    assert_rows(points_df.select("point_no", "measured_at"), enumerate(DAYS))
