import math

import pytest

from tallymill.operators import sheets
from tallymill.plans import series, series_sql
from tests.brute_force import series as slow
from tests.support import assert_matches_sql, assert_rows, collect_rows


@pytest.mark.parametrize(
    "job", ["mine_series", "row_total", "series_statistics", "moving_averages"]
)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        getattr(series, job)(spark, data_dir),
        data_dir,
        getattr(series_sql, job.upper()),
    )


def test_split_series_statistics_match_sql(spark, awkward_dir, tiny_tasks):
    assert_matches_sql(
        series.series_statistics(spark, awkward_dir),
        awkward_dir,
        series_sql.SERIES_STATISTICS,
    )


def test_unreadable_cells_are_reported(spark, awkward_dir, tmp_path):
    series.mine_series(spark, awkward_dir, str(tmp_path))
    cells_df = (
        spark.read.parquet(f"{tmp_path}/unreadable_cells")
        .select("header", "text")
        .distinct()
    )
    readings = ["#N/A", "NaN", "1.234,5", "1e999", "1d", "\t1", "x"]
    dates = ["2024-3-4", "2/30/2024", "2024-03-04 24:00:00", " 2024-03-04"]
    assert_rows(
        cells_df,
        [("Odd", text) for text in readings] + [("Date", text) for text in dates],
    )


def test_strict_mode_rejects_unreadable_cells(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="unreadable input"):
        series.mine_series(spark, awkward_dir, str(tmp_path), strict=True)
    assert not any(tmp_path.iterdir())


def test_unpivots_wide_dataframe_and_adds_total(spark):
    wide_df = spark.sql(
        "SELECT 1 AS n, '3/4/2024' AS Date, '1,5' AS `No. 4`, 2.25D AS `a``b`, NULL AS idle"
    )
    points_df = sheets.points(sheets.from_wide(wide_df, ["n"])).select(
        "series", "value"
    )
    assert_rows(
        points_df, [("No. 4", 1.5), ("a`b", 2.25), ("idle", None), ("total", 3.75)]
    )


def expected_trends(folder):
    for key, points in slow.mine_series(folder).items():
        fits = [slow.trend(slow.get_values(points), degree) for degree in (1, 2, 3, 4)]
        for point_no, (point, *trends) in enumerate(zip(points, *fits)):
            yield *key, point.row_id, point_no, point.value, *trends


def test_polynomial_trend(spark, data_dir):
    assert_rows(series.polynomial_trend(spark, data_dir), expected_trends(data_dir))


def test_trend_degree_selection(spark, data_dir):
    expected = []
    for key, points in slow.mine_series(data_dir).items():
        values, holdout = slow.get_values(points), len(points) // 5
        if len(values) >= 10 and None not in values:
            fits = {
                degree: slow.trend(values, degree, -holdout) for degree in (1, 2, 3, 4)
            }
            errors = {
                d: math.dist(values[-holdout:], fit[-holdout:]) / math.sqrt(holdout)
                for d, fit in fits.items()
            }
            threshold = min(errors.values()) + 1e-6 * max(map(abs, values))
            best = min(degree for degree, rmse in errors.items() if rmse <= threshold)
            expected += [
                (*key, degree, holdout, rmse, degree == best)
                for degree, rmse in errors.items()
            ]
    assert_rows(series.trend_degree_selection(spark, data_dir), expected)


def assert_quartiles(estimates, values, rank_error, levels=(0.25, 0.5, 0.75)):
    sorted_values = sorted(slow.drop_nulls(values))
    for estimate, level in zip(estimates, levels, strict=True):
        if sorted_values:
            last_index = len(sorted_values) - 1
            assert (
                sorted_values[math.floor((level - rank_error) * last_index)] <= estimate
            )
            assert (
                estimate <= sorted_values[math.ceil((level + rank_error) * last_index)]
            )
        else:
            assert estimate is None


def test_approximate_quartiles(spark, data_dir):
    points_by_series = slow.mine_series(data_dir)
    quartile_rows = collect_rows(series.approx_series_quartiles(spark, data_dir))
    assert len(quartile_rows) == len(points_by_series)
    for sheet, name, count, q1, median, q3, iqr in quartile_rows:
        values = slow.get_values(points_by_series[sheet, name])
        assert count == len(slow.drop_nulls(values))
        assert iqr == (q3 - q1 if count else None)
        assert_quartiles((q1, median, q3), values, 0.005)
