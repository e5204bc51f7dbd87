"""Streaming job for catalog dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import catalog, upserts
from tallymill.operators.columns import with_sql_columns
from tallymill.sources.dumps import parse_dumps
from tallymill.sources.keyed_table import KeyedTable
from tallymill.streaming.feed import DEFAULT_BATCHES, Feed

_SUMMARY = "publication_year int, book_count bigint, average_price_usd decimal(18,2)"
_YEAR_TOTALS = """publication_year int, book_count bigint, priced_count bigint,
    price_total decimal(28,3)"""


def stream_catalog_summary(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the ``book`` table and its yearly price ``summary``.

    The latest record for each book is kept regardless of arrival order, and the values it replaces
    are subtracted from ``year_totals``. Invalid records and unparseable dumps are written to
    ``quarantine``, partitioned by batch.
    """
    feed = Feed(spark, "catalog_dumps", data_dir, target, folder, batches)
    books = upserts.book_table(spark, feed.output.path("book"))
    totals = KeyedTable(
        spark, feed.output.path("year_totals"), _YEAR_TOTALS, ["publication_year"]
    )
    summary = KeyedTable(
        spark, feed.output.path("summary"), _SUMMARY, ["publication_year"]
    )

    def process_batch(dumps: DataFrame, batch_id: int) -> None:
        feed.output.write(
            f"quarantine/version={batch_id}", catalog.get_invalid_records(dumps)
        )
        changes = upserts.upsert_books(
            books, catalog.get_valid_records(dumps), batch_id
        )
        updated_totals = upserts.add_to_totals(
            totals, upserts.compute_year_deltas(changes), batch_id
        )
        summary.commit(
            with_sql_columns(
                catalog.summarize_year_totals(updated_totals), deleted="book_count = 0"
            ),
            batch_id,
        )

    feed.for_each_batch(parse_dumps(feed.rows), process_batch)
    feed.run()
    return summary.read().drop("version")
