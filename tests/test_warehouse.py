import re
from datetime import datetime

import pytest

from tallymill.plans import sales_sql, warehouse
from tests.conftest import settings
from tests.support import assert_matches_sql, assert_rows, write_table
from tests.test_plans import get_query_plan


def test_bucketed_tables_match_raw_results_without_join_shuffle(
    spark, data_dir, tmp_path
):
    namespace = re.sub(r"\W", "_", tmp_path.name)
    row_counts_df = warehouse.sales_warehouse(
        spark, data_dir, str(tmp_path), namespace, buckets=4
    )
    assert_matches_sql(row_counts_df, data_dir, sales_sql.WAREHOUSE_ROWS)
    assert len(list(tmp_path.glob("**/*.parquet"))) <= 4 * len(warehouse.TABLES)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for job, sql, expected_shuffles in [
            (warehouse.stored_popular_author, sales_sql.MOST_POPULAR_AUTHOR, 1),
            (warehouse.stored_top_customer, sales_sql.TOP_CUSTOMER, 2),
        ]:
            plan = get_query_plan(result_df := job(spark, namespace=namespace))
            # Only the top-ranked rows per bucket are shuffled, followed by the top row per shop.
            shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
            assert len(shuffle_keys) == expected_shuffles and not re.search(
                "book_id|user_id", str(shuffle_keys)
            )
            assert re.search(
                r"Exchange [^\n]*\n[^\n]*WindowGroupLimit [^\n]*Partial", plan
            )
            assert "Bucketed: false" not in plan and "SortMergeJoin" in plan
            assert_matches_sql(result_df, data_dir, sql)


def test_atomic_publish_and_date_range_filters(spark, tmp_path, monkeypatch):
    arrived_at = datetime(2024, 5, 1)
    sales = [
        (1, 9, "2024-01-31"),
        (2, 2, "2024-02-01"),
        (2, 2, "2024-02-29"),
        (1, 3, "2024-02-10"),
    ]
    sales += [(3, 50, "undated"), (1, 7, "2024-03-01")]
    orders = [
        (n, "S", entity_id, entity_id, units, "$1", day, arrived_at)
        for n, (entity_id, units, day) in enumerate(sales)
    ]
    input_dir = write_table(tmp_path, "shop_orders", orders)
    write_table(
        input_dir,
        "shop_users",
        [(n, "S", n, f"U{n}", None, None, None, arrived_at) for n in (1, 2)],
    )
    write_table(
        input_dir,
        "shop_books",
        [(n, "S", n, "T", f"A{n}", *[None] * 3, arrived_at) for n in (1, 2)],
    )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="absent"):
        patch.setitem(warehouse.TABLES, "customers", ["absent"])
        warehouse.sales_warehouse(spark, input_dir, namespace="small_shop")
    assert spark.catalog.listTables("small_shop") == []
    warehouse.sales_warehouse(spark, input_dir, namespace="small_shop")
    with pytest.raises(FileExistsError):
        warehouse.sales_warehouse(spark, input_dir, namespace="small_shop")

    february_kwargs = {
        "namespace": "small_shop",
        "first_day": "2024-02-01",
        "last_day": "2024-02-29",
    }
    assert_rows(
        warehouse.stored_popular_author(spark, **february_kwargs), [("S", 2, 4, ["A2"])]
    )
    assert_rows(
        warehouse.stored_top_customer(spark, **february_kwargs),
        [("S", 2, 4, "U2", [2])],
    )
    assert_rows(warehouse.stored_popular_author(spark, namespace="small_shop"), [])
