"""Tests for the physical plan properties that job scalability depends on."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tallymill.functions.dates import DATE_TOKEN
from tallymill.plans import catalog, outliers, reports, sales
from tests.conftest import settings


def get_query_plan(df):
    buffer = StringIO()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        with redirect_stdout(buffer):
            df.explain()
    return buffer.getvalue()


def test_orders_are_parsed_once_in_jvm_and_ranked_before_shuffle(spark, awkward_dir):
    plan = get_query_plan(sales.top_revenue_days(spark, awkward_dir))
    assert plan.count(DATE_TOKEN) == 1
    assert "Python" not in plan and "received_at" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_free_form_dates_are_parsed_in_jvm(spark, awkward_dir):
    assert "Python" not in get_query_plan(
        sales.order_dates_any_format(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [outliers.outliers_grubbs, reports.anomaly_detail_pages, reports.annotated_series],
)
def test_analysis_uses_one_scan_and_one_shuffle(spark, awkward_dir, job):
    plan = get_query_plan(job(spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_constraints_are_checked_without_a_shuffle(spark, awkward_dir):
    plan = get_query_plan(catalog.catalog_constraint_check(spark, awkward_dir))
    assert (plan.count("from_json"), plan.count("Exchange")) == (1, 0)


def test_long_sheet_filter_is_pushed_down_to_scan(spark, awkward_dir, tiny_tasks):
    plan = get_query_plan(outliers.outliers_zscore(spark, awkward_dir))
    assert re.search(r"DataFilters: \[NOT \(?xxhash64\(sheet_id", plan)
