"""Jobs that upsert an incremental batch into a stored table.

If the table does not exist in ``target`` yet, it is seeded with the rows received before
``cutoff``. The rows received since are then merged in as the table's next version, and the result
reports the changes. The jobs are idempotent: a rerun finds nothing to change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import catalog, customers, orders, upserts
from tallymill.operators.sheets import TOTAL
from tallymill.plans.sheet_dates import dated_rows
from tallymill.scratch import cached, materialize
from tallymill.sources import exports
from tallymill.sources.dumps import parse_dumps
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.outputs import Output
from tallymill.sources.tables import read_table, spread

DEFAULT_CUTOFF = "2025-01-01"


def _seed_and_merge(
    table: KeyedTable,
    rows: DataFrame,
    cutoff: str,
    merge_fn: Callable[[KeyedTable, DataFrame, int], object],
) -> int:
    """Seed the table with pre-cutoff rows if it is new, merge the rest and return their version."""
    before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    for batch_filter in (
        (~before_cutoff,) if table.versions() else (before_cutoff, ~before_cutoff)
    ):
        version = table.next_version()
        with cached(rows.filter(batch_filter)) as batch_df:
            merge_fn(table, batch_df, version)
    return version


def _seed_and_merge_orders(table: KeyedTable, data_dir: str, cutoff: str) -> int:
    raw_df = spread(read_table(table.spark, data_dir, "shop_orders"))
    return _seed_and_merge(
        table, orders.parse_orders(raw_df, "received_at"), cutoff, upserts.merge_orders
    )


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert late-arriving and duplicate raw orders into the ``orders`` table."""
    table = upserts.order_table(
        spark, Output(spark, target, "orders_upsert").path("orders")
    )
    version = _seed_and_merge_orders(table, data_dir, cutoff)
    return table.read().selectExpr(
        *orders.CLEAN_COLUMNS,
        f"""CASE WHEN version < {version} THEN 'unchanged' WHEN displaced IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action""",
        f"if(version = {version}, displaced.order_id, NULL) AS replaced_order_id",
    )


def revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update the published ``daily_revenue`` table for late orders and return the restated days."""
    output = Output(spark, target, "revenue_restatement")
    order_table = upserts.order_table(spark, output.path("orders"))
    revenue_table = upserts.revenue_table(spark, output.path("daily_revenue"))
    first_unpublished_version = max(1, revenue_table.next_version())
    _seed_and_merge_orders(order_table, data_dir, cutoff)
    upserts.update_revenue(revenue_table, order_table)
    old_df, new_df = (
        df.selectExpr(
            *revenue_table.keys,
            f"order_count AS {prefix}_orders",
            f"revenue AS {prefix}_revenue",
        )
        for prefix, df in (
            ("old", revenue_table.read(before=first_unpublished_version)),
            ("new", revenue_table.read()),
        )
    )
    restated_filter = "old_orders != new_orders OR old_revenue != new_revenue"
    restated_df = old_df.join(new_df, revenue_table.keys).filter(restated_filter)
    return restated_df.select(
        *revenue_table.keys, "old_orders", "new_orders", "old_revenue", "new_revenue"
    )


def customers_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert newly received accounts into the ``customers`` table."""
    table = upserts.customer_table(
        spark, Output(spark, target, "customers_upsert").path("customers")
    )
    accounts_df = customers.normalize_accounts(
        read_table(spark, data_dir, "shop_users")
    )
    version = _seed_and_merge(table, accounts_df, cutoff, upserts.merge_customers)
    action_expr = f"""CASE WHEN max(version) < {version} THEN 'unchanged'
        WHEN every(version = {version} AND earlier_accounts = 0) THEN 'inserted'
        ELSE 'updated' END"""
    return customers.combine_runs(table.read(), action=action_expr)


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert new catalogue dumps into the ``book`` table, keeping the latest record per book.

    Invalid records and unreadable dumps are written to ``quarantine``, partitioned by version.
    """
    output = Output(spark, target, "catalog_upsert")

    def merge_batch(table: KeyedTable, dumps_df: DataFrame, version: int) -> None:
        output.write(
            f"quarantine/version={version}", catalog.get_invalid_records(dumps_df)
        )
        upserts.upsert_books(table, catalog.get_valid_records(dumps_df), version)

    book_table = upserts.book_table(spark, output.path("book"))
    parsed_df = parse_dumps(spread(read_table(spark, data_dir, "catalog_dumps")))
    version = _seed_and_merge(book_table, parsed_df, cutoff, merge_batch)
    fields_expr = f"struct({', '.join(catalog.BOOK_FIELDS)})"
    action_expr = f"""CASE WHEN version < {version} OR {fields_expr} <=> displaced THEN 'unchanged'
        WHEN displaced IS NULL THEN 'inserted' ELSE 'updated' END AS action"""
    return book_table.read().selectExpr("book_id", *catalog.BOOK_FIELDS, action_expr)


def sheet_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    date_layouts: str | None = None,
) -> DataFrame:
    """Sync the ``points`` table with each tab's latest readable export.

    A new table is seeded from the second-latest export. Returns the points that were added,
    changed or removed. Unreadable exports are skipped and written to ``unreadable_exports``.
    ``date_layouts`` is a ``|``-separated list of date formats, or ``infer``. Formats are inferred
    per export, so a change in a tab's date format alone produces no changed points.
    """
    output = Output(spark, target, "sheet_refresh")
    table = upserts.point_table(spark, output.path("points"))
    validated_df = exports.validate_exports(
        read_table(spark, data_dir, "sheet_exports")
    )
    output.write("unreadable_exports", exports.unreadable_exports(validated_df))
    recent_df = materialize(exports.get_latest_exports(validated_df, count=2))
    for rank in (1,) if table.versions() else (2, 1):
        batch_df = recent_df.filter(f"place = {rank}")
        rows_df = dated_rows(
            output, exports.parse_export_rows(batch_df), "tab_id", date_layouts
        )
        tabs_df = batch_df.select("tab_id")
        points_df = exports.extract_tab_points(rows_df)
        readings_df = points_df.filter(f"series != '{TOTAL}'")
        changes_df = upserts.replace_points(
            table, tabs_df, readings_df, table.next_version()
        )
    return changes_df.selectExpr(
        *upserts.POINT_KEY,
        "CASE WHEN deleted THEN 'removed' WHEN displaced IS NULL THEN 'added' ELSE 'changed' END"
        " AS change",
        "displaced.value AS old_value",
        "value AS new_value",
        "displaced.measured_at AS old_measured_at",
        "measured_at AS new_measured_at",
    )
