"""Validate catalogue records against the book table's constraints and summarise prices.

``dumps`` has one row per parsed dump, with a ``records`` array that is null if it was unreadable.
Chunked dumps have one row per chunk, with the chunk's starting record number in ``first_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import catalog_price_usd
from tallymill.operators.columns import (
    with_column_no_pushdown,
    with_sql_columns,
    alias_exprs,
)
from tallymill.operators.joins import Lookup, union_all
from tallymill.operators.ranking import keep_first

RECORD = ("dump_id", "record_no")
BOOK_FIELDS = ("title", "author", "genre", "publisher", "pub_year", "price")

# Predicates that are true when record ``r`` violates a constraint, in reporting priority order.
RULES = {
    "missing_key": "NOT r.complete",
    "null_id": "r.book_id IS NULL",
    "null_year": "r.pub_year IS NULL",
    "year_too_long": "r.pub_year NOT BETWEEN -9999 AND 9999",
    "null_price": "r.price IS NULL",
}


def _is_chunked(dumps: DataFrame) -> bool:
    return "first_no" in dumps.columns


def records(dumps: DataFrame) -> DataFrame:
    """Explode dumps to one row per record, with its ``record_no`` and first ``fault``, if any."""
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{rule}'" for rule, predicate in RULES.items()
    )
    offset_expr = "first_no" if _is_chunked(dumps) else "0L AS first_no"
    exploded = dumps.selectExpr(
        "dump_id", offset_expr, "posexplode(records) AS (place, r)"
    )
    return exploded.selectExpr(
        "dump_id",
        "first_no + place AS record_no",
        "r.*",
        f"CASE {when_clauses} END AS fault",
    )


def get_valid_records(dumps: DataFrame) -> DataFrame:
    return records(dumps).filter("fault IS NULL").drop("fault", "complete")


def unreadable_dumps(dumps: DataFrame) -> DataFrame:
    return dumps.filter("records IS NULL").selectExpr(
        "dump_id", "'unreadable' AS fault"
    )


def get_invalid_records(dumps: DataFrame) -> DataFrame:
    """Return invalid records, plus a row with null record fields for each unreadable dump."""
    return union_all(
        records(dumps).filter("fault IS NOT NULL"), unreadable_dumps(dumps)
    )


def _with_cross_chunk_violations(
    chunks: DataFrame, counts: dict[str, str]
) -> DataFrame:
    """Sum violation counts across chunks, and detect duplicate IDs using only the ID columns."""
    counts_expr = ", ".join(f"'{rule}', {count}" for rule, count in counts.items())
    counts_expr = f"map('unreadable', int(records IS NULL), {counts_expr})"
    chunk_counts = chunks.selectExpr("dump_id", f"explode({counts_expr})")
    book_ids = chunks.selectExpr(
        "dump_id", "explode(array_compact(records.book_id)) AS book_id"
    )
    duplicate_counts = with_sql_columns(
        book_ids.groupBy(*book_ids.columns).count(),
        key="'repeated_id'",
        value="count - 1",
    )
    by_rule = (
        union_all(chunk_counts, duplicate_counts)
        .filter("value > 0")
        .groupBy("dump_id", "key")
    )
    dump_violations = by_rule.agg(*alias_exprs(value="sum(value)")).groupBy("dump_id")
    dump_violations = dump_violations.agg(
        *alias_exprs(broken="map_from_entries(collect_list(struct(key, value)))")
    )
    return with_sql_columns(
        Lookup.of(dump_violations).join(chunks, ["dump_id"], "left"),
        broken="nvl(broken, map())",
    )


def with_violations(dumps: DataFrame) -> DataFrame:
    """Add ``broken``, a map from each rule the dump violates to its violation count.

    Unchunked dumps need no shuffle, even for the duplicate ID check.
    """
    ids_expr = "array_compact(records.book_id)"
    counts = {
        rule: f"size(filter(records, r -> {predicate}))"
        for rule, predicate in RULES.items()
    }
    if _is_chunked(dumps):
        return _with_cross_chunk_violations(dumps, counts)
    counts["repeated_id"] = f"size({ids_expr}) - size(array_distinct({ids_expr}))"
    map_entries = ", ".join(f"'{rule}', {count}" for rule, count in counts.items())
    nonzero_counts_expr = f"map_filter(map({map_entries}), (rule, n) -> n > 0)"
    violations_expr = (
        f"if(records IS NULL, map('unreadable', 1), {nonzero_counts_expr})"
    )
    return with_column_no_pushdown(dumps, "broken", violations_expr)


def violations(checked_dumps: DataFrame) -> DataFrame:
    """Return one row per dump and violated rule."""
    checked_dumps = (
        checked_dumps.filter("first_no = 0").drop("first_no")
        if _is_chunked(checked_dumps)
        else checked_dumps
    )
    exploded = checked_dumps.selectExpr("*", "explode(broken) AS (rule, violations)")
    return with_sql_columns(exploded, violations="bigint(violations)").drop(
        "records", "broken"
    )


def get_accepted_books(checked_dumps: DataFrame) -> DataFrame:
    """Return books from dumps with no violations, keeping the earliest record per book ID."""
    accepted_records = get_valid_records(checked_dumps.filter("size(broken) = 0"))
    return keep_first(accepted_records, ["book_id"], RECORD).select(
        "book_id", *BOOK_FIELDS
    )


def with_load_status(all_records: DataFrame) -> DataFrame:
    """Add ``status`` to every record and ``price_usd`` to loaded records.

    The first record per book ID is found by aggregation and joined back on the unique ``RECORD``
    key, so heavily duplicated IDs do not cause skew.
    """
    valid_records = all_records.filter("fault IS NULL").select("book_id", *RECORD)
    first_records = keep_first(valid_records, ["book_id"], RECORD).selectExpr(
        *RECORD, "'loaded' AS status"
    )
    with_status = all_records.join(first_records, list(RECORD), "left")
    price_usd = F.when(F.col("status").isNotNull(), catalog_price_usd(F.col("price")))
    with_price = with_status.withColumn("price_usd", price_usd)
    return with_sql_columns(
        with_price, status="coalesce(fault, status, 'repeated_id')"
    ).drop("fault")


def compute_year_contributions(books: DataFrame, weight: str = "1L") -> DataFrame:
    """Compute each book's contribution to its year's counts and price total, times ``weight``."""
    return books.withColumn("usd", catalog_price_usd(F.col("price"))).selectExpr(
        "pub_year AS publication_year",
        f"{weight} AS book_count",
        f"if(usd IS NULL, 0L, {weight}) AS priced_count",
        f"CAST(coalesce(usd, 0) * int({weight}) AS decimal(18,3)) AS price_total",
    )


def summarize_year_totals(totals: DataFrame) -> DataFrame:
    """Build the published summary from yearly sums of :func:`compute_year_contributions`."""
    avg_price_expr = "CAST(try_divide(price_total, priced_count) AS decimal(18,2)) AS average_price_usd"
    return totals.selectExpr("publication_year", "book_count", avg_price_expr)


def yearly_summary(books: DataFrame) -> DataFrame:
    """Return the book count and average non-null USD price per publication year."""
    agg_exprs = {
        name: f"sum({name})" for name in ("book_count", "priced_count", "price_total")
    }
    return summarize_year_totals(
        compute_year_contributions(books)
        .groupBy("publication_year")
        .agg(*alias_exprs(**agg_exprs))
    )
