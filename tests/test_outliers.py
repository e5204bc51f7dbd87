import statistics
from collections import defaultdict
from datetime import datetime

import pytest

from tallymill.functions.grubbs import grubbs_p_value
from tallymill.operators.detectors import Grubbs, Iqr, MovingAverage, ZScore
from tallymill.plans import outliers, outliers_sql, sales_sql
from tests.brute_force import series as slow
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    table_rows,
    write_table,
)
from tests.test_series import assert_quartiles

JOBS = [
    "outliers_iqr",
    "outliers_zscore",
    "outliers_moving_average",
    "detect_outliers",
    "threshold_sweep",
    "outlier_context_rows",
    "total_outlier_drivers",
    "book_demand_spikes",
    "event_value_outliers",
]

# Published one-sided critical values of Grubbs' test at alpha 0.05, by sample size.
CRITICAL_VALUES = {3: 1.1531, 10: 2.1761, 20: 2.5566, 30: 2.7451, 100: 3.2095}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(
        getattr(outliers, job)(spark, data_dir),
        data_dir,
        getattr(outliers_sql, job.upper()),
    )


@pytest.mark.parametrize("job", ["outliers_moving_average", "event_value_outliers"])
def test_splitting_long_series_preserves_results(spark, awkward_dir, tiny_tasks, job):
    result_df = getattr(outliers, job)(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, getattr(outliers_sql, job.upper()))


def test_detect_outliers_filters_by_detector_and_mine(spark, awkward_dir):
    result_df = outliers.detect_outliers(spark, awkward_dir, "zscore", mine="North")
    assert_matches_sql(
        result_df,
        awkward_dir,
        f"FROM ({outliers_sql.OUTLIERS_ZSCORE}) WHERE series = 'North'",
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Iqr(-1),
        lambda: ZScore(float("nan")),
        lambda: MovingAverage(0),
        lambda: Grubbs(side="up"),
    ],
)
def test_invalid_parameters_are_rejected(make):
    with pytest.raises(ValueError):
        make()


@pytest.mark.parametrize(("n", "critical"), CRITICAL_VALUES.items())
def test_grubbs_matches_published_critical_values(spark, n, critical):
    p_values = (
        grubbs_p_value(f"{critical + delta}D", str(n), ceiling=0.05)
        for delta in (-1e-4, 1e-4)
    )
    p_below, p_above = spark.range(1).selectExpr(*p_values).first()
    assert p_below > 0.05 > p_above
    assert slow.grubbs_critical(n, 0.05) == pytest.approx(critical, abs=1e-4)


def expected_grubbs_outliers(folder, alpha=0.05, signs=(1, -1), ddof=1):
    for key, points in slow.mine_series(folder).items():
        runs = [
            (
                slow.run_grubbs_test(slow.get_values(points), s, alpha, ddof)
                if s in signs
                else []
            )
            for s in (1, -1)
        ]
        for index in {*runs[0], *runs[1]}:
            yield *key, *points[index], *(
                run.index(index) + 1 if index in run else None for run in runs
            )


def test_grubbs_matches_iterative_reference(spark, data_dir):
    assert_rows(
        outliers.outliers_grubbs(spark, data_dir), expected_grubbs_outliers(data_dir)
    )


def test_one_sided_grubbs_on_split_series(spark, awkward_dir, tiny_tasks):
    result_df = outliers.outliers_grubbs(spark, awkward_dir, alpha=0.4, side="max")
    assert_rows(result_df, expected_grubbs_outliers(awkward_dir, 0.4, signs=[1]))


def test_grubbs_with_population_stddev(spark, awkward_dir):
    assert_rows(
        outliers.outliers_grubbs(spark, awkward_dir, ddof=0),
        expected_grubbs_outliers(awkward_dir, ddof=0),
    )


def test_grubbs_can_flag_most_of_a_split_series(spark, tmp_path, tiny_tasks):
    rows = [
        (n, 1, None, [("Up", f"1e{n}"), ("Down", f"-1e{n}")], datetime(2024, 1, 1))
        for n in range(70)
    ]
    folder = write_table(tmp_path, "mine_rows", rows)
    expected = list(expected_grubbs_outliers(folder))
    assert len(expected) > 130
    assert_rows(outliers.outliers_grubbs(spark, folder), expected)


def test_detrended_outliers(spark, data_dir):
    expected = []
    for key, points in slow.mine_series(data_dir).items():
        values = slow.get_values(points)
        if len(values) > 3 and None not in values:
            fits = slow.trend(values, 2)
            stddev = statistics.stdev(value - fit for value, fit in zip(values, fits))
            if stddev > 1e-9 * max(map(abs, values)):
                scored = [
                    (*key, *p, fit, (p.value - fit) / stddev)
                    for p, fit in zip(points, fits)
                ]
                expected += [row for row in scored if abs(row[-1]) > 2 + 1e-9]
    assert_rows(outliers.detrended_outliers(spark, data_dir), expected)


def resolve_detector(detector, threshold, window, side):
    """Return the reference detector function for a request, or None if the request is invalid."""
    threshold_ranges = {
        "iqr": (0.1, 1.5, 10),
        "zscore": (0, 2, 10),
        "moving_average": (0.01, 0.25, 1),
        "grubbs": (0.01, 0.05, 0.5),
    }
    if detector not in threshold_ranges:
        return None
    low, default, high = threshold_ranges[detector]
    args = [default if threshold is None else threshold]
    is_valid = low <= args[0] <= high
    if detector == "moving_average" and window is not None:
        args, is_valid = [*args, window], is_valid and 2 <= window <= 30
    if detector == "grubbs" and side is not None:
        args, is_valid = [*args, side], is_valid and side in ("both", "max", "min")
    return (lambda values: getattr(slow, detector)(values, *args)) if is_valid else None


def check_requests(spark, folder, target):
    expected, rejected = [], []
    for request_id, sheet, mine, *detector_config in table_rows(
        folder, "detector_requests"
    ):
        detect = resolve_detector(*detector_config)
        requested_series = {
            k: p
            for k, p in slow.mine_series(folder).items()
            if k[0] == sheet and mine in (None, k[1])
        }
        if not (detect and requested_series):
            rejected.append((request_id,))
            continue
        for key, points in requested_series.items():
            expected += [
                (request_id, *key, *points[index])
                for index in detect(slow.get_values(points))
            ]
    assert_rows(outliers.outliers_on_request(spark, folder, str(target)), expected)
    assert_rows(
        spark.read.parquet(f"{target}/rejected_requests").select("request_id"), rejected
    )


def test_requests_are_processed_independently(spark, data_dir, tmp_path):
    check_requests(spark, data_dir, tmp_path)


def test_requests_on_split_series(spark, awkward_dir, tiny_tasks, tmp_path):
    check_requests(spark, awkward_dir, tmp_path)


def test_approximate_iqr_outliers(spark, data_dir, tmp_path):
    values_by_series = {
        key: slow.drop_nulls(slow.get_values(points))
        for key, points in slow.mine_series(data_dir).items()
    }
    actual = collect_rows(outliers.approx_outliers_iqr(spark, data_dir, str(tmp_path)))
    assert sorted(row[:2] for row in actual) == sorted(
        key for key, values in values_by_series.items() if values
    )
    for sheet, name, count, q1, q3, lower, upper, low_count, high_count in actual:
        values, iqr = values_by_series[sheet, name], q3 - q1
        assert_quartiles((q1, q3), values, 0.005, levels=(0.25, 0.75))
        assert (count, lower, upper) == (len(values), q1 - 1.5 * iqr, q3 + 1.5 * iqr)
        assert low_count == sum(lower - value > 1e-9 * iqr for value in values)
        assert high_count == sum(value - upper > 1e-9 * iqr for value in values)
    assert spark.read.parquet(f"{tmp_path}/flagged_points").count() == sum(
        sum(row[-2:]) for row in actual
    )


def test_revenue_anomalies(spark, data_dir):
    revenue_by_shop, expected = defaultdict(dict), []
    for shop, day, _, revenue in sorted(run_sql(data_dir, sales_sql.DAILY_REVENUE)[1]):
        revenue_by_shop[shop][day] = float(revenue)
    for shop, by_day in revenue_by_shop.items():
        values = list(by_day.values())
        flags = [
            slow.iqr(values),
            slow.zscore(values),
            slow.moving_average(values, 0.15, 7),
            slow.grubbs(values),
        ]
        for index, (day, fit) in enumerate(zip(by_day, slow.trend(values, 2))):
            expected.append(
                (shop, day, by_day[day], fit, *(index in flagged for flagged in flags))
            )
    assert_rows(outliers.revenue_anomalies(spark, data_dir), expected)
