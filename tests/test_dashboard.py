import pytest

from tallymill.plans import dashboard
from tests.brute_force import series as slow
from tests.support import assert_rows, collect_rows, table_rows, write_tree


def iter_latest_series(folder):
    for history in slow.load_readable_exports(folder).values():
        export_id, series = history[-1]
        for key, points in series.items():
            yield key, export_id, points


def test_ingest_reads_latest_readable_export(spark, data_dir, tmp_path):
    expected = [
        (*key, n, export_id, day, value)
        for key, export_id, points in iter_latest_series(data_dir)
        for n, day, value in points
    ]
    assert_rows(dashboard.sheet_export_ingest(spark, data_dir, str(tmp_path)), expected)

    readable_ids = {
        export_id
        for history in slow.load_readable_exports(data_dir).values()
        for export_id, _ in history
    }
    unreadable_ids = [
        row[:1]
        for row in table_rows(data_dir, "sheet_exports")
        if row[0] not in readable_ids
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/unreadable_exports").select("export_id"),
        unreadable_ids,
    )


def test_default_view(spark, data_dir):
    expected = [
        (
            *key,
            len(points),
            *slow.describe(values := slow.get_values(points)),
            sorted(slow.iqr(values)),
        )
        for key, _, points in iter_latest_series(data_dir)
    ]
    assert_rows(dashboard.mine_dashboard(spark, data_dir), expected)


def test_chart_uses_selected_options(spark, awkward_dir, tmp_path):
    options = {
        "series": "total",
        "detector": "grubbs",
        "threshold": 0.2,
        "side": "max",
        "trend_degree": 3,
    }
    dashboard.mine_dashboard(spark, awkward_dir, str(tmp_path), **options)
    expected = [
        ("grubbs", *key, *point, *chart_row)
        for key, _, points in iter_latest_series(awkward_dir)
        if key[1] == "total"
        for point, chart_row in zip(
            points,
            slow.compute_chart_rows(
                points, slow.grubbs(slow.get_values(points), 0.2, "max"), 3
            ),
        )
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/chart_points"), expected)


def test_refresh_rereads_source_files(spark, tmp_path):
    def refresh(files):
        folder = write_tree(tmp_path / "in", files)
        dashboard_df = dashboard.mine_dashboard(
            spark, folder=folder, target=f"{tmp_path}/out", series="total"
        )
        return sorted(collect_rows(dashboard_df.select("tab_id", "points", "mean")))

    initial_files = [
        ("pit.csv", b'\xef\xbb\xbfDate,A\n1/1/2024,"1,5"\n'),
        ("not text.csv", b"\xff"),
    ]
    assert refresh(initial_files) == [("pit", 1, 1.5)]
    updated_files = [
        ("pit.csv", b"Date,A\n1/1/2024,2\n1/2/2024,4\n"),
        ("shaft/monday.csv", b"B,Date\n7,\n"),
    ]
    assert refresh(updated_files) == [("pit", 2, 3.0), ("shaft", 1, 7.0)]


def test_missing_source_raises(spark):
    with pytest.raises(ValueError, match="no source is set"):
        dashboard.mine_dashboard(spark)
