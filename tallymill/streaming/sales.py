"""Streaming jobs for orders and user accounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import books, customers, orders, sales, upserts
from tallymill.operators.columns import with_sql_columns
from tallymill.operators.joins import union_all, filter_by_keys
from tallymill.scratch import cached, materialize
from tallymill.sources.keyed_table import KeyedTable, hash_partitioning
from tallymill.sources.outputs import run_concurrently
from tallymill.sources.tables import read_table
from tallymill.streaming.feed import DEFAULT_BATCHES, Feed


def _create_order_table(feed: Feed, name: str, like: DataFrame) -> KeyedTable:
    path = feed.output.path(name)
    keys = ["order_id"]
    partitioning = upserts.ORDER_ID_PARTITION
    return KeyedTable(
        feed.spark, path, like.schema, keys, insert_only=True, partition_by=partitioning
    )


def stream_clean_orders(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Parse and deduplicate incoming orders into ``clean_orders``.

    A late-arriving order replaces a stored duplicate with a higher ID. Orders without a parseable
    price or date are also recorded once in ``unreadable_orders``.
    """
    feed = Feed(spark, "shop_orders", data_dir, target, folder, batches)
    parsed_orders = orders.parse_orders(feed.rows)
    clean_table = upserts.order_table(spark, feed.output.path("clean_orders"))
    invalid_table = _create_order_table(
        feed, "unreadable_orders", orders.unreadable_orders(parsed_orders)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merges = (
            partial(upserts.merge_orders, clean_table, batch_df, batch_id),
            partial(
                upserts.insert_new,
                invalid_table,
                orders.unreadable_orders(batch_df),
                batch_id,
            ),
        )
        run_concurrently(spark, merges)

    feed.for_each_batch(parsed_orders, process_batch)
    feed.run()
    return clean_table.read().select(*orders.CLEAN_COLUMNS)


def stream_merge_users(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally merge user accounts into ``customers``.

    A late-arriving account is inserted in order among its customer's IDs. The streaming state and
    the table store each customer's accounts in bounded chunks (runs), which are combined on read.
    """
    feed = Feed(spark, "shop_users", data_dir, target, folder, batches)
    tagged_accounts = customers.tag_account_values(
        customers.normalize_accounts(feed.rows)
    )
    account_runs = customers.fold(tagged_accounts, customers.RUN_KEY)
    table = KeyedTable(
        spark, feed.output.path("customers"), account_runs.schema, customers.RUN_KEY
    )
    feed.upsert_into(table, account_runs)
    feed.run()
    return customers.combine_runs(table.read())


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    open_days: int = 7,
) -> DataFrame:
    """Incrementally update ``daily_revenue``, with an allowed lateness of ``open_days`` days.

    Late and undated orders are written to ``set_aside``. Lateness is computed from each row's order
    date and arrival time rather than a watermark, so results do not depend on batch boundaries.
    """
    feed = Feed(spark, "shop_orders", data_dir, target, folder, batches)
    rejection_reason = f"""CASE WHEN order_date IS NULL THEN 'undated'
        WHEN date_diff(date(received_at), order_date) > {int(open_days)} THEN 'late' END"""
    flagged_orders = with_sql_columns(
        orders.parse_orders(feed.rows, "received_at"), reason=rejection_reason
    )
    on_time_table = upserts.order_table(spark, feed.output.path("orders"))
    rejected_table = _create_order_table(feed, "set_aside", flagged_orders)
    revenue_table = KeyedTable(
        spark,
        feed.output.path("daily_revenue"),
        f"{sales.DAILY_REVENUE_SCHEMA}, late_orders bigint",
        ["dataset", "order_date"],
        partition_by=upserts.MONTH_PARTITION,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merges = (
            partial(
                upserts.merge_orders,
                on_time_table,
                batch_df.filter("reason IS NULL"),
                batch_id,
            ),
            partial(
                upserts.insert_new,
                rejected_table,
                batch_df.filter("reason IS NOT NULL"),
                batch_id,
            ),
        )
        order_changes, rejected_orders = run_concurrently(spark, merges)
        late_deltas = rejected_orders.filter("reason = 'late'").selectExpr(
            *revenue_table.keys, "1L AS late_orders"
        )
        upserts.add_to_totals(
            revenue_table,
            union_all(upserts.compute_order_deltas(order_changes), late_deltas),
            batch_id,
        )

    feed.for_each_batch(flagged_orders, process_batch)
    feed.run()
    return revenue_table.read().drop("version")


def stream_bestsellers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    count: int = 10,
) -> DataFrame:
    """Incrementally update each shop's ``bestsellers``, subtracting the units of replaced orders.

    Books are always read from ``data_dir``.
    """
    feed = Feed(
        spark, "shop_orders", None if folder else data_dir, target, folder, batches
    )
    unique_books = books.deduplicate_books_by_id(
        books.clean_books(read_table(spark, data_dir, "shop_books"))
    )
    titles = materialize(unique_books.select(*books.BOOK_KEY, "title", "authors"))
    orders_table = upserts.order_table(spark, feed.output.path("orders"))
    units_table = KeyedTable(
        spark,
        feed.output.path("units"),
        "dataset string, book_id bigint, units bigint",
        books.BOOK_KEY,
        partition_by=hash_partitioning(*books.BOOK_KEY),
    )
    ranking_table = KeyedTable(
        spark,
        feed.output.path("bestsellers"),
        """dataset string, place int, book_id bigint, units bigint, title string,
            authors array<string>""",
        ["dataset", "place"],
        partition_by=hash_partitioning("dataset"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_changes = upserts.merge_orders(orders_table, batch_df, batch_id)
        updated_units = upserts.add_to_totals(
            units_table, upserts.compute_order_deltas(order_changes), batch_id
        )
        previous_top = ranking_table.read(
            matching=updated_units.select("dataset"), before=batch_id
        )
        previous_top = previous_top.selectExpr(*books.BOOK_KEY, "units AS former")
        with cached(
            previous_top.join(updated_units, list(books.BOOK_KEY), "full")
        ) as joined_df:
            candidates = joined_df.selectExpr(
                *books.BOOK_KEY, "coalesce(units, former) AS units"
            )
            # An unchanged book can only enter the top N if a ranked book's unit count decreased.
            datasets_to_rerank = joined_df.filter("units < former").select("dataset")
            if not datasets_to_rerank.isEmpty():
                dataset_units = filter_by_keys(
                    units_table.read(), datasets_to_rerank
                ).drop("version")
                candidates = candidates.union(dataset_units).distinct()
            bestsellers = sales.get_best_sellers(candidates, count)
            ranking_table.commit(
                bestsellers.join(titles, list(books.BOOK_KEY), "left"), batch_id
            )

    feed.for_each_batch(
        orders.parse_orders(feed.rows.filter("book_id IS NOT NULL")), process_batch
    )
    feed.run()
    return ranking_table.read().drop("version")
