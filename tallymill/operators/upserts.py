"""Upserts into keyed tables, shared by the batch and streaming jobs.

Each merge compares an incoming batch with the existing rows for the same keys, commits the changes
as one version and returns them. The returned rows include the values they replaced, so totals can
be updated incrementally without rereading the table. Cache or materialise the incoming batch
first, because a merge reads it more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.functions.money import MONEY
from tallymill.operators import catalog
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.customers import (
    CONTACT_COLUMNS,
    RUN_KEY,
    tag_account_values,
    fold,
)
from tallymill.operators.joins import null_safe_join, union_all
from tallymill.operators.orders import ORDER_KEY, deduplicate_orders
from tallymill.operators.ranking import keep_last
from tallymill.operators.sales import DAILY_REVENUE_SCHEMA
from tallymill.sources.keyed_table import KeyedTable, hash_partitioning

POINT_KEY = ("tab_id", "series", "point_no")

# Partition expressions that co-locate the rows of one batch: by month, and by order id range.
MONTH_PARTITION = "year(order_date) * 12 + month(order_date)"
ORDER_ID_PARTITION = "shiftright(order_id, 20)"


def insert_new(table: KeyedTable, rows: DataFrame, version: int) -> DataFrame:
    """Insert one row for each key that is not already in the table."""
    existing_df = table.read(matching=rows.select(*table.keys), before=version)
    return table.commit(
        null_safe_join(
            rows.dropDuplicates(table.keys), existing_df, table.keys, "left_anti"
        ),
        version,
    )


def add_to_totals(table: KeyedTable, deltas_df: DataFrame, version: int) -> DataFrame:
    """Apply signed deltas to a table whose non-key columns are sums per key."""
    metric_cols = [name for name in table.schema.names if name not in table.keys]
    existing_df = table.read(matching=deltas_df.select(*table.keys), before=version)
    sum_exprs = alias_exprs(
        **{name: f"coalesce(sum({name}), 0)" for name in metric_cols}
    )
    return table.commit(
        union_all(existing_df, deltas_df).groupBy(*table.keys).agg(*sum_exprs), version
    )


def order_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = f"""order_id bigint, dataset string, user_id bigint, book_id bigint, order_date date,
        quantity int, paid_price {MONEY},
        displaced struct<order_id: bigint, quantity: int, paid_price: {MONEY}>"""
    return KeyedTable(spark, path, schema, ORDER_KEY, partition_by=MONTH_PARTITION)


def merge_orders(table: KeyedTable, parsed: DataFrame, version: int) -> DataFrame:
    """Upsert orders. A late-arriving order replaces an existing duplicate that has a higher id."""
    existing_df = table.read(matching=parsed.select(*ORDER_KEY), before=version)
    previous_df = existing_df.selectExpr(
        *ORDER_KEY, "struct(order_id, quantity, paid_price) AS displaced"
    )
    joined_df = null_safe_join(
        deduplicate_orders(parsed), previous_df, ORDER_KEY, "left"
    )
    return table.commit(
        joined_df.filter("displaced IS NULL OR order_id < displaced.order_id"), version
    )


def compute_order_deltas(changes_df: DataFrame) -> DataFrame:
    """Return the ``order_count``, ``units`` and ``revenue`` deltas for each merged order."""
    return changes_df.selectExpr(
        *ORDER_KEY,
        "if(displaced IS NULL, 1L, 0L) AS order_count",
        "coalesce(quantity, 0L) - coalesce(displaced.quantity, 0L) AS units",
        "coalesce(paid_price, 0) - coalesce(displaced.paid_price, 0) AS revenue",
    )


def revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        DAILY_REVENUE_SCHEMA,
        ["dataset", "order_date"],
        partition_by=MONTH_PARTITION,
    )


def update_revenue(revenue: KeyedTable, orders: KeyedTable) -> None:
    """Update daily revenue with every order table version that has not been applied yet."""
    for version in range(revenue.next_version(), orders.next_version()):
        deltas_df = compute_order_deltas(orders.changes(version)).filter(
            "order_date IS NOT NULL"
        )
        add_to_totals(revenue, deltas_df, version)


def customer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the customer table, keyed by run so that a merge never rewrites a long id list in full."""
    contact_fields = ", ".join(
        f"{name} struct<row_id: bigint, text: string>" for name in CONTACT_COLUMNS
    )
    schema = f"""dataset string, phone string, lone_row bigint, run bigint, customer_key bigint,
        {contact_fields}, accounts array<struct<row_id: bigint, user_id: bigint>>, earlier_accounts int"""
    return KeyedTable(
        spark, path, schema, RUN_KEY, partition_by=hash_partitioning(*RUN_KEY)
    )


def merge_customers(table: KeyedTable, accounts: DataFrame, version: int) -> DataFrame:
    """Merge accounts into their customer records. Merging an existing account is a no-op."""
    existing_df = table.read(matching=accounts.select(*RUN_KEY), before=version)
    known_df = existing_df.selectExpr(
        *RUN_KEY, *CONTACT_COLUMNS, "explode(accounts) AS account", "true AS known"
    )
    merged_df = fold(
        union_all(tag_account_values(accounts), known_df),
        RUN_KEY,
        earlier_accounts="count(known)",
    )
    return table.commit(merged_df.filter("size(accounts) > earlier_accounts"), version)


def book_table(spark: SparkSession, path: str) -> KeyedTable:
    fields = """title string, author string, genre string, publisher string, pub_year int,
        price string"""
    schema = f"""book_id decimal(38,0), {fields}, dump_id bigint, record_no bigint,
        displaced struct<{fields}>"""
    return KeyedTable(
        spark, path, schema, ["book_id"], partition_by=hash_partitioning("book_id")
    )


def upsert_books(table: KeyedTable, records_df: DataFrame, version: int) -> DataFrame:
    """Upsert valid catalogue records that are newer than the stored version of their book."""
    existing_df = table.read(
        matching=records_df.select("book_id"), before=version
    ).selectExpr(
        "book_id",
        f"struct({', '.join(catalog.BOOK_FIELDS)}) AS displaced",
        "struct(dump_id, record_no) AS stored_from",
    )
    joined_df = keep_last(records_df, ["book_id"], catalog.RECORD).join(
        existing_df, "book_id", "left"
    )
    changes_df = joined_df.filter(
        "stored_from IS NULL OR struct(dump_id, record_no) > stored_from"
    )
    return table.commit(changes_df, version)


def compute_year_deltas(changes_df: DataFrame) -> DataFrame:
    """Return deltas that add each merged book to its year and subtract it from its previous year."""
    signed_df = changes_df.selectExpr(
        "stack(2, pub_year, price, 1L, displaced.pub_year, displaced.price, -1L)"
        " AS (pub_year, price, sign)"
    )
    return catalog.compute_year_contributions(
        signed_df.filter("pub_year IS NOT NULL"), weight="sign"
    )


def fingerprint_table(
    spark: SparkSession, path: str, schema: str | StructType
) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        schema,
        ["folder", "file_path"],
        partition_by=hash_partitioning("folder"),
    )


def point_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = """tab_id bigint, series string, point_no bigint, measured_at timestamp_ntz,
        value double, displaced struct<measured_at: timestamp_ntz, value: double>"""
    return KeyedTable(
        spark, path, schema, POINT_KEY, partition_by=hash_partitioning("tab_id")
    )


def replace_points(
    table: KeyedTable, tabs_df: DataFrame, points_df: DataFrame, version: int
) -> DataFrame:
    """Replace all points of the given tabs with ``points_df`` using inserts, updates and deletes."""
    existing_df = table.read(matching=tabs_df, before=version)
    old_df = existing_df.selectExpr(
        *POINT_KEY, "struct(measured_at, value) AS displaced"
    )
    new_df = points_df.selectExpr(*POINT_KEY, "struct(measured_at, value) AS fresh")
    diff_df = new_df.join(old_df, list(POINT_KEY), "full").filter(
        "NOT fresh <=> displaced"
    )
    changes_df = with_sql_columns(
        diff_df,
        measured_at="fresh.measured_at",
        value="fresh.value",
        deleted="fresh IS NULL",
    )
    return table.commit(changes_df, version)
