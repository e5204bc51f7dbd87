"""Jobs that clean and aggregate the shops' orders, users and books."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import extract_date_token
from tallymill.operators import books, customers, estimates, orders, sales
from tallymill.operators.dates import with_any_date
from tallymill.operators.identity import find_identity_clusters
from tallymill.operators.joins import HotGroups, Lookup
from tallymill.plans.inputs import read_clean_orders
from tallymill.scratch import cached, materialize
from tallymill.sources.outputs import Output, run_concurrently, fail_if_strict
from tallymill.sources.tables import read_table, spread


def _table(
    spark: SparkSession, data_dir: str, name: str, dataset: str | None = None
) -> DataFrame:
    df = read_table(spark, data_dir, name)
    return df if dataset is None else df.filter(F.col("dataset") == dataset)


def _read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "shop_orders"))


def _read_accounts(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    return customers.normalize_accounts(_table(spark, data_dir, "shop_users", dataset))


def _read_books(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    return books.clean_books(_table(spark, data_dir, "shop_books", dataset))


def order_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's free-form price into an amount, a currency and the price paid in USD."""
    priced_orders = orders.with_order_prices(_read_raw_orders(spark, data_dir))
    return priced_orders.select(
        "order_id", "amount", "currency", "unit_price_usd", "paid_price"
    ).distinct()


def order_dates_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date token and parsed date for orders with a dash- or slash-separated date."""
    orders_with_token = _read_raw_orders(spark, data_dir).withColumn(
        "token", extract_date_token(F.col("order_time"))
    )
    dated_orders = orders.with_order_date(orders_with_token.filter("token != ''"))
    return dated_orders.select("order_id", "token", "order_date").distinct()


def order_dates_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dotted, month-name, ctime and compact dates for orders without a date token."""
    orders_with_token = _read_raw_orders(spark, data_dir).withColumn(
        "token", extract_date_token(F.col("order_time"))
    )
    dated_orders = orders.with_order_date(
        orders_with_token.filter("coalesce(token, '') = ''")
    )
    return dated_orders.select("order_id", "order_date").distinct()


def _parse_any_format_dates(raw_orders: DataFrame) -> DataFrame:
    dated_orders = with_any_date(spread(raw_orders), "order_time", "order_date")
    return dated_orders.select(
        "order_id", "order_time", "order_date", "read_by"
    ).distinct()


def order_dates_any_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order dates, including ordinals and other free text, and record the parser used."""
    return _parse_any_format_dates(read_table(spark, data_dir, "shop_orders"))


def manual_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates of manually entered orders in the ``manual_orders`` table."""
    return _parse_any_format_dates(read_table(spark, data_dir, "manual_orders"))


def clean_orders(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse prices and dates, then deduplicate to the first order per shop, account, book and day.

    Writes ``clean_orders``, partitioned by shop, and ``unreadable_orders``. If ``strict`` is set,
    an order without a parseable price or date raises an error and nothing is written.
    """
    output = Output(spark, target, "clean_orders")
    with cached(
        orders.parse_orders(_read_raw_orders(spark, data_dir))
    ) as parsed_orders:
        output.write(
            "unreadable_orders",
            fail_if_strict(strict, orders.unreadable_orders(parsed_orders)).distinct(),
        )
        return output.write_partitioned(
            "clean_orders", orders.deduplicate_orders(parsed_orders), "dataset"
        )


def merge_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each shop's accounts by phone number, keeping all user ids. Writes ``customers``."""
    accounts = _read_accounts(spark, data_dir)
    merged = customers.merge_accounts(
        accounts, HotGroups.find(accounts, customers.CUSTOMER_KEY)
    )
    return Output(spark, target, "merge_users").write("customers", merged)


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to its customer and its index among that customer's accounts."""
    return customers.get_customer_memberships(_read_accounts(spark, data_dir))


def clean_books(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate listings and sort each book's authors. Writes ``clean_books``."""
    return Output(spark, target, "clean_books").write(
        "clean_books", _read_books(spark, data_dir)
    )


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account count and exact distinct customer count per shop."""
    return customers.count_customers(_read_accounts(spark, data_dir))


def unique_author_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct author sets per shop."""
    return books.count_author_sets(read_table(spark, data_dir, "shop_books"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue by shop and day."""
    return sales.daily_revenue(read_clean_orders(spark, data_dir))


def top_revenue_days(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each shop's top ``count`` days by revenue."""
    return sales.top_days(daily_revenue(spark, data_dir), count)


def bestseller_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's top book id by units sold, even if it has no matching listing."""
    return sales.get_best_sellers(
        sales.aggregate_book_sales(read_clean_orders(spark, data_dir))
    ).drop("place")


def top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's top user id by spend, even if it has no matching account."""
    return sales.get_top_spenders(
        sales.aggregate_account_spending(read_clean_orders(spark, data_dir))
    )


def most_popular_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors of each shop's single best-selling book."""
    best_sellers = Lookup.of(bestseller_book(spark, data_dir))
    return sales.authors_of(best_sellers, read_table(spark, data_dir, "shop_books"))


def top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and all user ids of the customer with each shop's top-spending account."""
    return sales.customers_of(
        Lookup.of(top_spender(spark, data_dir)), _read_accounts(spark, data_dir)
    )


def order_facts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Build the order fact table by joining cleaned orders to customers and books.

    Writes ``order_facts``, partitioned by shop. If ``dataset`` is set, only that shop's
    partition is overwritten.
    """
    raw_orders = _table(spark, data_dir, "shop_orders", dataset)
    if dataset is not None and raw_orders.isEmpty():
        raise ValueError(f"there are no orders of {dataset}")
    facts = sales.order_facts(
        orders.clean_orders(spread(raw_orders)),
        _read_accounts(spark, data_dir, dataset),
        _read_books(spark, data_dir, dataset),
        raw_orders,
    )
    output = Output(spark, target, "order_facts")
    return output.write_partitioned(
        "order_facts", facts, "dataset", keep_others=dataset is not None
    )


def customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's customers by total spend across all their accounts."""
    return sales.aggregate_customer_spending(
        read_clean_orders(spark, data_dir), _read_accounts(spark, data_dir)
    )


def author_set_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate book count, units sold and revenue by shop and author set."""
    return sales.aggregate_author_set_sales(
        read_clean_orders(spark, data_dir), _read_books(spark, data_dir)
    )


def author_ranking(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each shop's top ``count`` authors by units sold, including co-authored books."""
    return sales.rank_authors(
        read_clean_orders(spark, data_dir), _read_books(spark, data_dir), count
    )


def pooled_book_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each book's sales across all its listings, so deduplication loses no sales."""
    listings = read_table(spark, data_dir, "shop_books")
    return sales.aggregate_sales_across_book_ids(
        read_clean_orders(spark, data_dir), listings
    )


def shop_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after cleaning, and unparsed or unmatched orders, per shop."""
    raw_orders = read_table(spark, data_dir, "shop_orders")
    cleaned_orders = materialize(
        orders.clean_orders(spread(raw_orders)).drop("order_id", "quantity")
    )
    listings = read_table(spark, data_dir, "shop_books")
    return sales.summarize_data_quality(
        cleaned_orders, _read_accounts(spark, data_dir), listings, raw_orders
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared phone numbers or emails."""
    return find_identity_clusters(_read_accounts(spark, data_dir))


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and author set counts per shop without shuffling input rows."""
    listings = read_table(spark, data_dir, "shop_books")
    return estimates.estimate_unique_counts(_read_accounts(spark, data_dir), listings)


def approx_bestsellers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find books that account for at least ``share`` of a shop's order rows before cleaning."""
    return estimates.find_frequent_books(
        read_table(spark, data_dir, "shop_orders"), share
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's number of purchasing customers per month, per year and overall."""
    dated_orders = orders.with_order_date(_read_raw_orders(spark, data_dir))
    return estimates.estimate_active_customers(
        dated_orders, _read_accounts(spark, data_dir)
    )


def _repartition_by_shop(rows: DataFrame) -> DataFrame:
    """Repartition a table with few rows per shop so the shops' files are written in parallel.

    Partitions on a hash of the key. With the plain key, Spark would combine this with an
    aggregation's shuffle and coalesce its partitions.
    """
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_partitions, F.xxhash64("dataset"))


def publish_sales_report(
    output: Output,
    raw_orders: DataFrame,
    users: DataFrame,
    listings: DataFrame,
    dataset: str | None,
    *shops: DataFrame,
) -> DataFrame:
    """Clean orders, users and listings, write the report tables and return ``key_figures``.

    If ``dataset`` is set, the inputs must belong to that shop, and other shops' published rows
    are preserved. ``shops`` lists shops to include even if they have no rows.
    """
    with cached(orders.parse_orders(raw_orders)) as parsed_orders:
        accounts = customers.normalize_accounts(users)
        totals = sales.aggregate_order_totals(orders.deduplicate_orders(parsed_orders))
        materialize_tasks = [partial(materialize, df) for df in (accounts, totals)]
        accounts, totals = run_concurrently(output.spark, materialize_tasks)
        top_totals = materialize(sales.get_top_totals(totals))
        daily_totals, top_days = (
            df.filter("order_date IS NOT NULL") for df in (totals, top_totals)
        )
        tables = {
            "top_days": _repartition_by_shop(
                top_days.select("dataset", "place", "order_date", "revenue")
            ),
            "daily_revenue": _repartition_by_shop(
                daily_totals["dataset", "order_date", "order_count", "revenue"]
            ),
            "unreadable_orders": orders.unreadable_orders(parsed_orders)
            .distinct()
            .hint("rebalance", "dataset"),
        }

        def publish_key_figures() -> DataFrame:
            key_figures = sales.key_figures(
                totals, top_totals, accounts, listings, *shops
            )
            return output.replace(
                "key_figures", _repartition_by_shop(key_figures), "dataset", dataset
            )

        write_tasks = (
            partial(output.overwrite, *table, "dataset", dataset)
            for table in tables.items()
        )
        return run_concurrently(output.spark, [publish_key_figures, *write_tasks])[0]


def sales_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Report customer and author set counts, top days, top authors and top customer per shop.

    Writes ``key_figures``, ``top_days``, ``daily_revenue`` and ``unreadable_orders``, each
    partitioned by shop. A rerun overwrites them, or only that shop's partitions if ``dataset``
    is set.
    """
    raw_orders, users, listings = (
        _table(spark, data_dir, name, dataset)
        for name in ("shop_orders", "shop_users", "shop_books")
    )
    output = Output(spark, target, "sales_report")
    return publish_sales_report(output, spread(raw_orders), users, listings, dataset)
