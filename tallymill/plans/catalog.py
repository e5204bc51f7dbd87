"""Batch jobs for book catalogue dumps.

The jobs read either the ``catalog_dumps`` table in ``data_dir`` or raw dump files in ``folder``,
which are numbered in path order. Large files are split into chunks and parsed in parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import catalog
from tallymill.operators.joins import union_all
from tallymill.scratch import cached, materialize
from tallymill.sources import filesystem, named_tables
from tallymill.sources.csv_pieces import PIECE_BYTES
from tallymill.sources.dumps import parse_dumps, read_dump_files
from tallymill.sources.outputs import Output
from tallymill.sources.tables import read_table, require_one_source, spread


def _read_parsed_dumps(
    spark: SparkSession,
    data_dir: str | None,
    folder: str | None,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    require_one_source(data_dir, folder)
    if folder:
        return read_dump_files(spark, folder, piece_bytes)
    return parse_dumps(
        spread(read_table(spark, data_dir, "catalog_dumps")).drop("received_at")
    )


def catalog_parse_dumps(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Parse all dumps into typed records. Writes ``records`` and ``unreadable_dumps``.

    Raw files are read in chunks of about ``piece_bytes``; chunk size does not affect the result.
    """
    with cached(_read_parsed_dumps(spark, data_dir, folder, piece_bytes)) as dumps_df:
        return Output(spark, target, "catalog_parse_dumps").write_all(
            records=catalog.records(dumps_df).drop("fault"),
            unreadable_dumps=dumps_df.filter("records IS NULL").drop(
                "records", "first_no"
            ),
        )["records"]


def catalog_constraint_check(
    spark: SparkSession, data_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Report each dump's violations of the book table constraints, without loading any data."""
    return catalog.violations(
        catalog.with_violations(_read_parsed_dumps(spark, data_dir, folder))
    )


def catalog_load(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the dumps that satisfy all constraints and summarise book prices by year.

    Creates ``catalog/book``, ``catalog/summary`` and ``catalog/rejected_dumps`` atomically, so an
    interrupted run is safe to retry. An existing catalogue is never overwritten.
    """
    output = Output(spark, target, "catalog_load")
    with (
        output.create_together("catalog") as staging,
        cached(
            catalog.with_violations(_read_parsed_dumps(spark, data_dir, folder))
        ) as checked_df,
    ):
        written = staging.write_all(
            book=catalog.get_accepted_books(checked_df),
            rejected_dumps=catalog.violations(checked_df),
        )
        summary_df = staging.write("summary", catalog.yearly_summary(written["book"]))
    return output.read("catalog/summary", like=summary_df)


def catalog_named_tables(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the loaded catalogue as the SQL tables ``book`` and ``summary``.

    Returns each book joined to its yearly summary. Creates a new ``namespace`` if none is given.
    Existing tables are never replaced. Each run writes to a new directory under ``target`` and
    registers the tables last, so a failed run publishes neither table and is safe to retry.
    """
    run_id = f"catalog_{uuid.uuid4().hex}"
    namespace = namespace or run_id
    named_tables.require_tables_absent(spark, namespace, ("book", "summary"))
    base_dir = Output(spark, target, "catalog_named_tables").folder
    output = Output(spark, filesystem.qualify_path(spark, f"{base_dir}/{run_id}"))
    books_df = catalog.get_accepted_books(
        catalog.with_violations(_read_parsed_dumps(spark, data_dir, folder))
    )
    written_df = output.write(
        "book", books_df.withColumnsRenamed({"book_id": "id", "pub_year": "year"})
    )
    output.write(
        "summary",
        catalog.yearly_summary(written_df.withColumnRenamed("year", "pub_year")),
    )
    paths = {name: output.path(name) for name in ("book", "summary")}
    named_tables.publish(spark, namespace, output.folder, paths)

    book_table, summary_table = (
        named_tables.table_name(namespace, name) for name in paths
    )
    # Years have at most four digits, so the summary is small enough to broadcast.
    return spark.sql(
        f"""SELECT /*+ BROADCAST(s) */ id AS book_id, title, author, genre, publisher,
            year AS pub_year, price, book_count, average_price_usd
        FROM {book_table} JOIN {summary_table} s ON year = publication_year"""
    )


def catalog_load_with_quarantine(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load valid records and quarantine the rest, instead of rejecting entire dumps.

    Writes ``book`` and ``quarantine``, and returns the load status of each record.
    """
    with cached(_read_parsed_dumps(spark, data_dir, folder)) as dumps_df:
        records_df = materialize(catalog.with_load_status(catalog.records(dumps_df)))
        unreadable_df = catalog.unreadable_dumps(dumps_df).withColumnRenamed(
            "fault", "status"
        )
        written = Output(spark, target, "catalog_load_with_quarantine").write_all(
            book=records_df.filter("status = 'loaded'").drop("status", "complete"),
            quarantine=union_all(
                records_df.filter("status != 'loaded'").drop("price_usd"), unreadable_df
            ),
        )
    status_df = union_all(
        written["book"].selectExpr("*", "'loaded' AS status"),
        written["quarantine"].filter("status != 'unreadable'"),
    )
    return status_df.select(
        *catalog.RECORD, "book_id", "pub_year", "status", "price_usd"
    )
