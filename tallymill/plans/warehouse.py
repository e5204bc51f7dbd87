"""Publish cleaned sales as bucketed catalog tables, and run queries using only those tables.

Cleaning and its shuffles run only once. Sales and their lookup tables are bucketed and sorted by
the same key, so later aggregations and joins on that key, here or in plain SQL, need no shuffle.
Sales are pre-aggregated by day, which keeps a best-seller from skewing its bucket.
"""

from __future__ import annotations

import math
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import books, customers, sales
from tallymill.operators.books import BOOK_KEY
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.customers import ACCOUNT_KEY
from tallymill.operators.joins import HotGroups, union_all
from tallymill.operators.ranking import top_n_per_group
from tallymill.plans.inputs import read_clean_orders
from tallymill.scratch import materialize
from tallymill.sources import filesystem, named_tables
from tallymill.sources.named_tables import table_name
from tallymill.sources.outputs import Output
from tallymill.sources.tables import read_table, get_scan_size_bytes

_CUSTOMER = ("dataset", "customer")
# Maps each table to its bucketing and sort key.
TABLES = {
    "book_days": BOOK_KEY,
    "books": BOOK_KEY,
    "account_days": ACCOUNT_KEY,
    "accounts": ACCOUNT_KEY,
    "customers": _CUSTOMER,
}

_BUCKET_BYTES = 256 << 20


def _build_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    orders = materialize(read_clean_orders(spark, data_dir).drop("order_id"))
    accounts = customers.normalize_accounts(read_table(spark, data_dir, "shop_users"))
    merged_customers = customers.merge_accounts(
        accounts, HotGroups.find(accounts, customers.CUSTOMER_KEY)
    )
    agg_exprs = alias_exprs(
        order_count="count(*)", units=sales.UNITS, revenue=sales.REVENUE
    )
    owners = with_sql_columns(
        customers.resolve_account_owners(accounts),
        customer="nvl(phone, '#' || lone_row)",
    )
    return {
        "book_days": orders.dropna(subset="book_id")
        .groupBy(*BOOK_KEY, "order_date")
        .agg(*agg_exprs),
        "books": books.deduplicate_books_by_id(
            books.clean_books(read_table(spark, data_dir, "shop_books"))
        ),
        "account_days": orders.dropna(subset="user_id")
        .groupBy(*ACCOUNT_KEY, "order_date")
        .agg(*agg_exprs),
        "accounts": owners.select(*ACCOUNT_KEY, "customer"),
        "customers": with_sql_columns(
            merged_customers, customer="nvl(phone, '#' || customer_key)"
        ),
    }


def _publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
    buckets: int | None = None,
) -> str:
    run_id = f"sales_{uuid.uuid4().hex}"
    named_tables.require_tables_absent(spark, namespace := namespace or run_id, TABLES)
    if buckets is None:
        required_buckets = math.ceil(
            get_scan_size_bytes(read_table(spark, data_dir, "shop_orders"))
            / _BUCKET_BYTES
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = min(
            max_buckets, max(required_buckets, spark.sparkContext.defaultParallelism)
        )
    location = filesystem.qualify_path(
        spark, Output(spark, target, "sales_warehouse").path(run_id)
    )
    tables = {
        name: (df, TABLES[name]) for name, df in _build_tables(spark, data_dir).items()
    }
    named_tables.publish_bucketed(spark, namespace, location, tables, buckets)
    return namespace


def sales_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish cleaned sales as bucketed tables and return each table's row count per shop.

    The tables are ``book_days``, ``books``, ``account_days``, ``accounts`` and ``customers``, in
    ``namespace`` or a generated one. Existing tables are never replaced, and a failed run leaves no
    tables behind. The default is one bucket per 256 MB of raw orders, and at least one per core.
    """
    namespace = _publish(spark, data_dir, target, namespace, buckets)
    tagged_tables = (
        spark.table(table_name(namespace, name)).select(
            F.lit(name).alias("table_name"), "dataset"
        )
        for name in TABLES
    )
    return (
        union_all(*tagged_tables)
        .groupBy("table_name", "dataset")
        .agg(*alias_exprs(stored_rows="count(*)"))
    )


def _ensure_namespace(
    spark: SparkSession, data_dir: str | None, namespace: str | None
) -> str:
    if bool(data_dir) == bool(namespace):
        raise ValueError(
            "give either namespace (a sales warehouse) or data_dir (to build one)"
        )
    return namespace or _publish(spark, data_dir)


def _filter_date_range(
    days: DataFrame, first_day: str | None, last_day: str | None
) -> DataFrame:
    if first_day:
        days = days.filter(F.col("order_date") >= date.fromisoformat(first_day))
    return (
        days.filter(F.col("order_date") <= date.fromisoformat(last_day))
        if last_day
        else days
    )


def stored_popular_author(
    spark: SparkSession,
    data_dir: str | None = None,
    namespace: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Compute ``most_popular_author`` from a sales warehouse, optionally within a date range.

    Any date filter excludes undated orders. If ``data_dir`` is set, the warehouse is built first.
    """
    namespace = _ensure_namespace(spark, data_dir, namespace)
    daily_sales, book_lookup = (
        spark.table(table_name(namespace, name)) for name in ("book_days", "books")
    )
    units_by_book = (
        _filter_date_range(daily_sales, first_day, last_day)
        .groupBy(*BOOK_KEY)
        .agg(*alias_exprs(units="sum(units)"))
    )
    joined = units_by_book.join(book_lookup, list(BOOK_KEY), "left")
    top_books = top_n_per_group(joined, ["dataset"], [F.desc("units"), "book_id"], 1)
    return top_books.filter("row_id IS NOT NULL").select(*BOOK_KEY, "units", "authors")


def stored_top_customer(
    spark: SparkSession,
    data_dir: str | None = None,
    namespace: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Compute ``top_customer`` from a sales warehouse, optionally within a date range.

    Any date filter excludes undated orders. If ``data_dir`` is set, the warehouse is built first.
    """
    namespace = _ensure_namespace(spark, data_dir, namespace)
    names = ("account_days", "accounts", "customers")
    daily_sales, accounts, merged_customers = (
        spark.table(table_name(namespace, name)) for name in names
    )
    spend_by_account = (
        _filter_date_range(daily_sales, first_day, last_day)
        .groupBy(*ACCOUNT_KEY)
        .agg(*alias_exprs(spend="sum(revenue)"))
    )
    joined = spend_by_account.join(accounts, list(ACCOUNT_KEY), "left")
    top_accounts = top_n_per_group(joined, ["dataset"], [F.desc("spend"), "user_id"], 1)
    return top_accounts.join(merged_customers, list(_CUSTOMER)).select(
        *ACCOUNT_KEY, "spend", "full_name", "original_ids"
    )
