"""Tests for partitioning series across Spark tasks. All readings are synthetic."""

import re
from random import Random

import pytest

from tallymill.operators import documents, series, sheets
from tallymill.operators.detectors import METHODS
from tallymill.operators.groups import SplitGroups, per_group
from tallymill.operators.joins import TASK_ROWS_CONF
from tallymill.plans import inputs, outliers, reports
from tallymill.scratch import materialize
from tallymill.sources.tables import spread
from tests.conftest import settings
from tests.support import assert_rows, collect_rows, write_table
from tests.test_plans import get_query_plan

SHEET_ROWS = {1: 100, 2: 30, 3: 30}
MINES = ("North", "South")
POINTS = sum(SHEET_ROWS.values()) * (len(MINES) + 1)


@pytest.fixture(scope="module")
def sheets_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("sheets")
    rng = Random(1)

    def make_cells():
        return [(mine, str(int(100 * rng.paretovariate(3)))) for mine in MINES]

    sheet_ids = [
        sheet for sheet, row_count in SHEET_ROWS.items() for _ in range(row_count)
    ]
    rows = [
        (n, s, f"2024-03-{n % 28 + 1:02}", make_cells(), None)
        for n, s in enumerate(sheet_ids)
    ]
    write_table(folder, "mine_rows", rows)
    requests = [
        (sheet, None, method, None, None, None)
        for sheet in SHEET_ROWS
        for method in METHODS
    ]
    return write_table(
        folder, "detector_requests", [(n, *row) for n, row in enumerate(requests)]
    )


def limit_points_per_task(spark, monkeypatch):
    """Set the limit to 20 points per task and return the expected task count."""
    monkeypatch.setattr(series, "_POINTS_PER_TASK", 20)
    return max(POINTS // 20, spark.sparkContext.defaultParallelism)


def get_series_task_counts(df):
    """Return the partition count of each shuffle by series key that AQE cannot coalesce."""
    pattern = r"hashpartitioning\(sheet_id#\w+, series#\w+, (\d+)\), REPARTITION_BY_NUM"
    return [int(num_tasks) for num_tasks in re.findall(pattern, get_query_plan(df))]


def test_request_scoring_task_count_scales_with_points(spark, sheets_dir, monkeypatch):
    expected = collect_rows(outliers.outliers_on_request(spark, sheets_dir))
    num_tasks = limit_points_per_task(spark, monkeypatch)
    outliers_df = outliers.outliers_on_request(spark, sheets_dir)
    assert expected and get_series_task_counts(outliers_df) == [num_tasks] * 3
    assert_rows(outliers_df, expected)


def test_task_count_scales_with_points_when_sheets_are_skewed(
    spark, sheets_dir, monkeypatch
):
    expected = collect_rows(outliers.outliers_zscore(spark, sheets_dir))
    num_tasks = limit_points_per_task(spark, monkeypatch)
    with settings(spark, {TASK_ROWS_CONF: "60"}):
        outliers_df = outliers.outliers_zscore(spark, sheets_dir)
    assert expected and get_series_task_counts(outliers_df) == [num_tasks]
    assert_rows(outliers_df, expected)


def test_report_task_count_scales_with_points(spark, sheets_dir, monkeypatch):
    expected = collect_rows(reports.anomaly_report(spark, sheets_dir))
    num_tasks = limit_points_per_task(spark, monkeypatch)
    task_counts = []

    def materialize_spy(points):
        task_counts.extend(get_series_task_counts(points))
        return materialize(points)

    monkeypatch.setattr(reports, "materialize", materialize_spy)
    assert_rows(reports.anomaly_report(spark, sheets_dir), expected)
    assert task_counts == [num_tasks]


def test_large_sheet_documents_are_assembled_across_tasks(
    spark, sheets_dir, tmp_path, monkeypatch
):
    hot_keys_per_call = []

    def per_group_spy(pages, keys, order, analysis, hot):
        sheet_ids_df = spark.range(10).toDF("sheet_id")
        hot_keys_per_call.append(collect_rows(hot.inside(sheet_ids_df)) if hot else [])
        return per_group(pages, keys, order, analysis, hot)

    def render_documents(target):
        reports.anomaly_report_documents(
            spark, sheets_dir, str(target), pages_per_volume=10
        )
        return {
            file.name: file.read_bytes() for file in target.glob("documents/*.html")
        }

    monkeypatch.setattr(documents, "per_group", per_group_spy)
    expected = render_documents(tmp_path / "whole")
    with settings(spark, {TASK_ROWS_CONF: "200"}):
        assert expected and render_documents(tmp_path / "split") == expected
    assert hot_keys_per_call == [[], [(1,)]]


def max_rows_per_task(df):
    """Return the largest count of non-null ``out`` values in any partition."""
    tagged_df = df.selectExpr("out", "spark_partition_id() AS task")
    return max(
        count for _, count in tagged_df.groupBy("task").agg({"out": "count"}).collect()
    )


def running_sum(points, groups):
    return groups.running(points, "out", "sum", "value")


def trailing_sum(points, groups):
    return groups.trailing(
        series.with_point_no(points, groups), "point_no", 2, out="sum(value)"
    )


@pytest.mark.parametrize("analysis", [running_sum, trailing_sum])
def test_series_exceeding_task_limit_is_split(spark, analysis):
    df = spark.range(250_000).selectExpr(
        "int(id < 0) AS sensor", "id", "id % 7 AS value"
    )
    result_df = series.SeriesSet.of(df, ["sensor"], "id").analyse(analysis)
    assert max_rows_per_task(result_df) <= series._POINTS_PER_TASK


@pytest.mark.parametrize("from_sheets", [True, False])
def test_long_series_block_count_scales_with_points(
    spark, sheets_dir, monkeypatch, from_sheets
):
    monkeypatch.setattr(series, "_POINTS_PER_TASK", 10)
    df = inputs.read_sheet_rows(spark, sheets_dir)
    with settings(spark, {TASK_ROWS_CONF: "60"}):
        if from_sheets:
            series_set = inputs.build_sheet_series(df)
        else:
            series_set = series.SeriesSet.of(sheets.points(df), inputs.SERIES, "row_id")
        assert (
            max_rows_per_task(series_set.analyse(running_sum).filter("sheet_id = 1"))
            <= 20
        )


def test_moving_windows_partition_long_series_evenly(spark):
    df = spark.range(80_000).selectExpr(
        "int(id < 0) AS sensor", "id AS point_no", "id AS value"
    )
    sums_df = trailing_sum(df, SplitGroups(["sensor"], ["point_no"], tasks=8))
    assert max_rows_per_task(sums_df) <= 15_000
    assert sums_df.filter("out != greatest(2 * point_no - 1, 0)").isEmpty()


def test_report_is_unchanged_when_sheet_is_split(
    spark, sheets_dir, tmp_path, monkeypatch
):
    def run_report(target):
        reports.anomaly_report(spark, sheets_dir, str(target))
        return {
            table.name: spark.read.parquet(str(table)) for table in target.iterdir()
        }

    baseline_tables = run_report(tmp_path / "whole")
    limit_points_per_task(spark, monkeypatch)
    monkeypatch.setattr(series, "_MAX_WHOLE_POINTS", 50)
    assert inputs.read_series(spark, sheets_dir).long
    split_tables = run_report(tmp_path / "split")
    assert len(baseline_tables) == 6 and split_tables.keys() == baseline_tables.keys()
    for name, baseline_df in baseline_tables.items():
        assert_rows(split_tables[name], collect_rows(baseline_df))


@pytest.mark.parametrize("length", [2_000, 12_000])
def test_points_per_task_stay_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, length
):
    # Identical readings compress very well, so file size does not predict the point count.
    cells = [(f"Pit {n}", "1,5") for n in range(9)]
    rows = [(n, n // 100, "2024-03-01", cells, None) for n in range(length)]
    monkeypatch.setattr(series, "_POINTS_PER_TASK", 2_000)
    series_set = inputs.read_series(spark, write_table(tmp_path, "mine_rows", rows))
    assert max_rows_per_task(series_set.points.selectExpr("series AS out")) <= 3_000
    assert (
        series_set.points.distinct().count() == series_set.points.count() == 10 * length
    )


def test_spread_repartitions_only_to_increase_parallelism(spark, sheets_dir):
    def get_repartition_counts(min_tasks):
        plan = get_query_plan(
            spread(inputs.read_sheet_rows(spark, sheets_dir), min_tasks)
        )
        return [
            int(num_tasks)
            for num_tasks in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
        ]

    assert [get_repartition_counts(n) for n in (None, 1, 5, 10_000)] == [
        [],
        [],
        [5],
        [200],
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        assert get_repartition_counts(5) == []
