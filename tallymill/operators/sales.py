"""Sales metrics per shop.

``orders`` are cleaned orders, ``accounts`` normalized user accounts, ``books`` cleaned books and
``listings`` raw book rows. Orders are pre-aggregated per account or per book before joining, so a
best-seller or a high-volume buyer contributes one row and cannot skew the join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import MONEY
from tallymill.operators.books import (
    BOOK_KEY,
    EDITION_KEY,
    get_distinct_author_sets,
    deduplicate_books_by_id,
    clean_books,
)
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.customers import (
    ACCOUNT_KEY,
    CUSTOMER_KEY,
    resolve_account_owners,
    count_customers,
    get_customer_names,
    merge_by_runs,
)
from tallymill.operators.joins import (
    HotGroups,
    Lookup,
    fits_broadcast,
    skew_join,
    union_all,
)
from tallymill.operators.ranking import number_rows, top_n_per_group
from tallymill.sources.outputs import run_concurrently

DAILY_REVENUE_SCHEMA = (
    f"dataset string, order_date date, order_count bigint, revenue {MONEY}"
)
UNITS = "coalesce(sum(quantity), 0)"
REVENUE = "coalesce(sum(paid_price), 0)"
_SUMMED_SALES = {
    "units": "coalesce(sum(units), 0)",
    "revenue": "coalesce(sum(revenue), 0)",
}


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per shop and day. Days without orders are omitted."""
    by_day = orders.filter("order_date IS NOT NULL").groupBy("dataset", "order_date")
    return by_day.agg(*alias_exprs(order_count="count(*)", revenue=REVENUE))


def top_days(daily_totals: DataFrame, n: int = 5) -> DataFrame:
    """Return each shop's top ``n`` days by revenue, breaking ties by earliest date."""
    top_df = top_n_per_group(
        daily_totals, ["dataset"], [F.desc("revenue"), "order_date"], n
    )
    return top_df.select("dataset", "place", "order_date", "revenue")


def aggregate_book_sales(orders: DataFrame) -> DataFrame:
    by_book = orders.filter("book_id IS NOT NULL").groupBy(*BOOK_KEY)
    return by_book.agg(*alias_exprs(units=UNITS, revenue=REVENUE))


def aggregate_account_spending(orders: DataFrame) -> DataFrame:
    agg_exprs = alias_exprs(
        order_count="count(*)",
        spend=REVENUE,
        first_order="min(order_date)",
        last_order="max(order_date)",
    )
    return orders.filter("user_id IS NOT NULL").groupBy(*ACCOUNT_KEY).agg(*agg_exprs)


def get_best_sellers(book_sales: DataFrame, n: int = 1) -> DataFrame:
    """Return each shop's top ``n`` book ids by units sold, breaking ties by lowest id."""
    top_df = top_n_per_group(book_sales, ["dataset"], [F.desc("units"), "book_id"], n)
    return top_df.select("dataset", "place", "book_id", "units")


def get_top_spenders(spending: DataFrame) -> DataFrame:
    """Return each shop's highest-spending account, breaking ties by lowest id."""
    top_df = top_n_per_group(spending, ["dataset"], [F.desc("spend"), "user_id"], 1)
    return top_df.select(*ACCOUNT_KEY, "spend")


def authors_of(winners: Lookup, listings: DataFrame) -> DataFrame:
    """Add ``authors`` to each book id in ``winners``, dropping ids that match no cleaned book.

    Only listings of the matching editions are deduplicated.
    """
    listings = listings.withColumn("edition", F.xxhash64(*EDITION_KEY))
    edition_lookup = Lookup.of(
        winners.join(listings, BOOK_KEY).select("edition").distinct()
    )
    books = deduplicate_books_by_id(
        clean_books(edition_lookup.join(listings, ["edition"]))
    )
    return winners.join(books, BOOK_KEY).select(*winners.rows.columns, "authors")


def customers_of(winners: Lookup, accounts: DataFrame) -> DataFrame:
    """Add the customer's name and all account ids to each shop's top account, if it is known.

    Only the matching customers' accounts are grouped and collected into id lists.
    """
    owners = resolve_account_owners(winners.join(accounts, ACCOUNT_KEY), "spend")
    customer_key_expr = f"struct({', '.join(CUSTOMER_KEY)})"
    owners = Lookup.of(
        owners.selectExpr(
            f"{customer_key_expr} AS customer", "user_id AS winner", "spend"
        )
    )
    matched_accounts = owners.join(
        with_sql_columns(accounts, customer=customer_key_expr), ["customer"]
    )
    merged_df = merge_by_runs(matched_accounts, "winner", "spend")
    return merged_df.selectExpr(
        "dataset", "winner AS user_id", "spend", "full_name", "original_ids"
    )


def _combine_by_shop(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames with one row per shop, like a full outer join but in a single shuffle."""
    union_df = union_all(*dfs)
    agg_exprs = {
        name: f"first({name}, true)" for name in union_df.columns if name != "dataset"
    }
    return union_df.groupBy("dataset").agg(*alias_exprs(**agg_exprs))


def aggregate_order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate each shop's orders by day, by book and by account in one pass for the report.

    ``per`` identifies the grouping set. Orders without a date, book or account are grouped under a
    null key.
    """
    dimensions = ("order_date", "book_id", "user_id")
    grain_expr = """CASE WHEN grouping(order_date) = 0 THEN 'day' WHEN grouping(book_id) = 0 THEN 'book'
        ELSE 'account' END"""
    grouped = orders.groupingSets(
        [("dataset", column) for column in dimensions], "dataset", *dimensions
    )
    return grouped.agg(
        *alias_exprs(
            per=grain_expr, order_count="count(*)", units=UNITS, revenue=REVENUE
        )
    )


def get_top_totals(totals: DataFrame) -> DataFrame:
    """Return the top five rows of :func:`aggregate_order_totals` per shop and grouping set.

    ``place`` ranks books by units sold, and days and accounts by revenue.
    """
    non_null_df = totals.filter(
        "order_date IS NOT NULL OR book_id IS NOT NULL OR user_id IS NOT NULL"
    )
    metric_desc = F.expr("if(per = 'book', units, revenue)").desc()
    return top_n_per_group(
        non_null_df,
        ["dataset", "per"],
        [metric_desc, "order_date", "book_id", "user_id"],
        5,
    )


def key_figures(
    totals: DataFrame,
    top_totals: DataFrame,
    accounts: DataFrame,
    listings: DataFrame,
    *shop_dfs: DataFrame,
) -> DataFrame:
    """Build the key metrics report, with one row per shop found in any input.

    ``totals`` comes from :func:`aggregate_order_totals`, ``top_totals`` from :func:`get_top_totals`.
    """
    top_books = top_totals.filter("per = 'book' AND place = 1").select(*BOOK_KEY)
    top_accounts = top_totals.filter("per = 'account' AND place = 1").selectExpr(
        *ACCOUNT_KEY, "revenue AS spend"
    )
    can_broadcast = fits_broadcast(top_totals)
    lookup_jobs = (
        partial(authors_of, Lookup(top_books, can_broadcast), listings),
        partial(customers_of, Lookup(top_accounts, can_broadcast), accounts),
    )
    union_df = union_all(
        totals.selectExpr(
            "dataset", "if(order_date IS NULL, NULL, revenue) AS revenue"
        ),
        top_totals.filter("per = 'day'").selectExpr(
            "dataset", "struct(place, order_date, revenue) AS day"
        ),
        accounts.select(*CUSTOMER_KEY)
        .distinct()
        .selectExpr("dataset", "true AS customer"),
        get_distinct_author_sets(listings).selectExpr(
            "dataset", "authors IS NOT NULL AS author_set"
        ),
        *run_concurrently(top_totals.sparkSession, lookup_jobs),
        *shop_dfs,
    )
    agg_exprs = alias_exprs(
        unique_users="count_if(customer)",
        unique_author_sets="count_if(author_set)",
        top_days="sort_array(collect_list(day)).order_date",
        top_revenues="sort_array(collect_list(day)).revenue",
        popular_authors="first(authors, true)",
        top_customer_name="first(full_name, true)",
        top_customer_ids="first(original_ids, true)",
        total_revenue="coalesce(sum(revenue), 0)",
    )
    return union_df.groupBy("dataset").agg(*agg_exprs)


def order_facts(
    orders: DataFrame, accounts: DataFrame, books: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Enrich each order with its customer and book, leaving nulls where there is no match.

    Hot account and book keys are detected on ``raw_orders``, which needs no parsing.
    """
    hot_customers = HotGroups.find(accounts, CUSTOMER_KEY)
    customer_names = get_customer_names(accounts)
    customer_dim = skew_join(
        resolve_account_owners(accounts),
        customer_names,
        CUSTOMER_KEY,
        hot=hot_customers,
        nulls_match=True,
    )
    book_dim = deduplicate_books_by_id(books).withColumnRenamed("row_id", "book_row_id")
    facts = skew_join(
        orders, customer_dim, ACCOUNT_KEY, hot=HotGroups.find(raw_orders, ACCOUNT_KEY)
    )
    facts = skew_join(
        facts, book_dim, BOOK_KEY, hot=HotGroups.find(raw_orders, BOOK_KEY)
    )
    order_cols = ("order_id", "dataset", "order_date", "quantity", "paid_price")
    return facts.select(
        *order_cols, "customer_key", "full_name", "book_row_id", "title", "authors"
    )


def aggregate_customer_spending(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate orders across each customer's accounts and rank customers by spend per shop."""
    account_spending = aggregate_account_spending(orders).join(
        resolve_account_owners(accounts), list(ACCOUNT_KEY)
    )
    agg_exprs = alias_exprs(
        customer_key="max(customer_key)",
        full_name="max(full_name)",
        order_count="coalesce(sum(order_count), 0)",
        spend="coalesce(sum(spend), 0)",
        first_order="min(first_order)",
        last_order="max(last_order)",
    )
    customers = (
        union_all(get_customer_names(accounts), account_spending)
        .groupBy(*CUSTOMER_KEY)
        .agg(*agg_exprs)
    )
    customers = customers.select(
        "customer_key",
        "dataset",
        "full_name",
        "order_count",
        "spend",
        "first_order",
        "last_order",
    )
    return number_rows(customers, ["dataset"], ["spend DESC", "customer_key"])


def aggregate_author_set_sales(orders: DataFrame, books: DataFrame) -> DataFrame:
    """Aggregate book count, units and revenue per author set, including sets without sales."""
    book_sales = aggregate_book_sales(orders).join(
        deduplicate_books_by_id(books).select(*BOOK_KEY, "authors"), list(BOOK_KEY)
    )
    listed_books = books.selectExpr("dataset", "authors", "true AS listed")
    union_df = union_all(listed_books, book_sales).filter("authors IS NOT NULL")
    by_author_set = with_sql_columns(
        union_df, author_set="array_join(authors, ', ')"
    ).groupBy("dataset", "author_set")
    return by_author_set.agg(*alias_exprs(books="count(listed)", **_SUMMED_SALES))


def rank_authors(orders: DataFrame, books: DataFrame, n: int = 10) -> DataFrame:
    """Return each shop's top ``n`` authors by units sold. Co-authors each get full credit."""
    book_sales = aggregate_book_sales(orders).join(
        deduplicate_books_by_id(books), list(BOOK_KEY)
    )
    exploded_df = with_sql_columns(
        book_sales, author="explode(array_remove(array_distinct(authors), ''))"
    )
    totals = exploded_df.groupBy("dataset", "author").agg(*alias_exprs(**_SUMMED_SALES))
    top_df = top_n_per_group(totals, ["dataset"], [F.desc("units"), "author"], n)
    return top_df.select("dataset", "place", "author", "units", "revenue")


def aggregate_sales_across_book_ids(
    orders: DataFrame, listings: DataFrame
) -> DataFrame:
    """Aggregate each book's sales across all the ids it was listed under."""
    listed_books = listings.select("row_id", "book_id", *EDITION_KEY)
    book_sales = aggregate_book_sales(orders).join(
        deduplicate_books_by_id(listed_books), list(BOOK_KEY)
    )
    agg_exprs = alias_exprs(
        row_id="min(row_id)",
        book_id="min_by(book_id, row_id)",
        listed_ids="sort_array(collect_set(book_id))",
        **_SUMMED_SALES,
    )
    edition_sales = (
        union_all(listed_books, book_sales).groupBy(*EDITION_KEY).agg(*agg_exprs)
    )
    return edition_sales.select(
        "row_id", "dataset", "book_id", "title", "listed_ids", "units", "revenue"
    )


def _count_unmatched(
    orders: DataFrame, reference_df: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    join_keys = ["dataset", key_col]
    unmatched_df = (
        orders.groupBy(*join_keys)
        .count()
        .join(reference_df.select(*join_keys).distinct(), join_keys, "left_anti")
    )
    return unmatched_df.groupBy("dataset").agg(F.sum("count").alias(output_col))


def summarize_data_quality(
    orders: DataFrame, accounts: DataFrame, listings: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Count each shop's rows before and after cleaning, and its incomplete or unmatched orders."""
    books = clean_books(listings)
    raw_order_metrics = alias_exprs(
        order_rows="count(*)", copied_orders="count(*) - count(DISTINCT order_id)"
    )
    clean_order_metrics = alias_exprs(
        kept_orders="count(*)",
        no_date="count_if(order_date IS NULL)",
        no_price="count_if(paid_price IS NULL)",
    )
    return _combine_by_shop(
        count_customers(accounts).withColumnRenamed("unique_users", "kept_users"),
        listings.groupBy("dataset").agg(*alias_exprs(book_rows="count(*)")),
        books.groupBy("dataset").agg(*alias_exprs(kept_books="count(*)")),
        raw_orders.groupBy("dataset").agg(*raw_order_metrics),
        orders.groupBy("dataset").agg(*clean_order_metrics),
        _count_unmatched(orders, accounts, "user_id", "unknown_user"),
        _count_unmatched(orders, books, "book_id", "unknown_book"),
    ).fillna(0)
