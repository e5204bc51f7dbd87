"""Approximate sales metrics using sketches: one pass, with fixed-size state per shop and task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tallymill.operators.books import with_authors
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.customers import ACCOUNT_KEY, resolve_account_owners

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14


def _distinct_sketch(*columns: str) -> str:
    # Hash first to count empty strings and arrays, which the sketch would otherwise skip or reject.
    return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {_HLL_BITS})"


_CUSTOMER_SKETCH = _distinct_sketch("phone IS NULL", "phone", "lone_row")


def estimate_unique_counts(accounts_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct customers and author lists per shop."""
    authors_sketch = f"{_distinct_sketch('authors')} FILTER (WHERE authors IS NOT NULL)"
    user_counts_df = accounts_df.groupBy("dataset").agg(
        *alias_exprs(
            user_rows="count(*)",
            unique_users=f"hll_sketch_estimate({_CUSTOMER_SKETCH})",
        )
    )
    book_counts_df = (
        with_authors(listings_df)
        .groupBy("dataset")
        .agg(
            *alias_exprs(
                book_rows="count(*)",
                unique_author_sets=f"hll_sketch_estimate({authors_sketch})",
            )
        )
    )
    shop_counts_df = user_counts_df.join(book_counts_df, "dataset", "full").fillna(0)
    return shop_counts_df.select(
        "dataset", "user_rows", "book_rows", "unique_users", "unique_author_sets"
    )


def find_frequent_books(raw_orders_df: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all books with at least ``share`` of their shop's order rows, none below half that.

    The sketch error is below ``3.5 / max_items_tracked`` of the rows, here a tenth of ``share``,
    so a threshold of ``0.75 * share`` separates the two cases.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must be from 0.0001 to 1")
    max_items_tracked = math.ceil(35 / share)
    top_k = math.ceil(2 / share)
    agg_exprs = alias_exprs(
        order_rows="count(*)",
        top=f"approx_top_k(book_id, {top_k}, {max_items_tracked})",
    )
    top_k_df = (
        raw_orders_df.filter("book_id IS NOT NULL").groupBy("dataset").agg(*agg_exprs)
    )
    book_counts_df = top_k_df.selectExpr(
        "dataset", "order_rows", "inline(top) AS (book_id, estimated_rows)"
    )
    frequent_df = book_counts_df.filter(
        f"estimated_rows >= {0.75 * share}D * order_rows"
    )
    return frequent_df.select("dataset", "book_id", "order_rows", "estimated_rows")


def estimate_active_customers(
    orders_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Estimate each shop's distinct customers with an order by month, year and overall (``all``).

    Duplicate orders do not affect a distinct count, so no deduplication is needed. Yearly and
    overall estimates come from unions of the monthly sketches.
    """
    dated_df = orders_df.filter("order_date IS NOT NULL")
    account_months_df = dated_df.groupBy(*ACCOUNT_KEY).agg(
        *alias_exprs(months="collect_set(trunc(order_date, 'month'))")
    )
    customer_months_df = with_sql_columns(
        account_months_df.join(resolve_account_owners(accounts_df), list(ACCOUNT_KEY)),
        month="explode(months)",
    )
    monthly_df = customer_months_df.groupBy("dataset", "month").agg(
        *alias_exprs(sketch=_CUSTOMER_SKETCH)
    )
    period_expr = (
        "explode(array(left(string(month), 7), left(string(month), 4), 'all'))"
    )
    agg_exprs = alias_exprs(
        active_customers="hll_sketch_estimate(hll_union_agg(sketch))"
    )
    return (
        with_sql_columns(monthly_df, period=period_expr)
        .groupBy("dataset", "period")
        .agg(*agg_exprs)
    )
