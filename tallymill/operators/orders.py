"""Price parsing, date parsing and deduplication of raw orders. All functions support streaming."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import money
from tallymill.operators.dates import with_date
from tallymill.operators.ranking import keep_first

# Orders from the same account for the same book on the same day are duplicates.
ORDER_KEY = ("dataset", "user_id", "book_id", "order_date")
CLEAN_COLUMNS = ("order_id", *ORDER_KEY, "quantity", "paid_price")


def with_order_prices(
    orders: DataFrame, exchange_rate: Decimal = money.USD_PER_EUR
) -> DataFrame:
    """Add ``amount``, ``currency``, ``unit_price_usd`` and the unrounded ``paid_price``."""
    raw_price = F.col("unit_price")
    price_usd = money.to_usd(F.col("amount"), F.col("currency"), exchange_rate)
    return (
        orders.withColumns(
            {
                "amount": money.parse_price_amount(raw_price),
                "currency": money.parse_price_currency(raw_price),
            }
        )
        .withColumn("unit_price_usd", price_usd.cast("decimal(20,5)"))
        .withColumn(
            "paid_price", F.expr(f"CAST(quantity * unit_price_usd AS {money.MONEY})")
        )
    )


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add ``order_date``, parsed from ``order_time``."""
    return with_date(orders, "order_time", "order_date")


def parse_orders(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse each order's price and date, passing through ``extra_cols``.

    Raw strings are retained only where parsing failed, which makes the result cheap to cache.
    """
    return with_order_prices(with_order_date(orders)).selectExpr(
        *CLEAN_COLUMNS,
        "if(paid_price IS NULL, unit_price, NULL) AS unit_price",
        "if(order_date IS NULL, order_time, NULL) AS order_time",
        *extra_cols,
    )


def deduplicate_orders(parsed_orders: DataFrame) -> DataFrame:
    """Keep the order with the lowest id per shop, account, book and day, even if others differ."""
    return keep_first(parsed_orders.selectExpr(*CLEAN_COLUMNS), ORDER_KEY, ["order_id"])


def clean_orders(orders: DataFrame) -> DataFrame:
    return deduplicate_orders(parse_orders(orders))


def unreadable_orders(parsed_orders: DataFrame) -> DataFrame:
    """Return orders with a null paid price or date, along with the offending raw values."""
    return parsed_orders.filter("paid_price IS NULL OR order_date IS NULL").selectExpr(
        "dataset",
        "order_id",
        "paid_price IS NULL AS no_price",
        "order_date IS NULL AS no_date",
        "quantity",
        "unit_price",
        "order_time",
    )
