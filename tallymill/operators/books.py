"""Clean and deduplicate each shop's book listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import split_and_sort_names
from tallymill.operators.columns import alias_exprs
from tallymill.operators.ranking import keep_first

# Deduplication key: listings that match on these raw values are the same book, regardless of ID.
EDITION_KEY = ("dataset", "title", "author", "pub_year", "publisher")
BOOK_KEY = ("dataset", "book_id")


def with_authors(listings: DataFrame) -> DataFrame:
    return listings.withColumn("authors", split_and_sort_names(F.col("author")))


def clean_books(listings: DataFrame) -> DataFrame:
    """Keep the first listing per ``EDITION_KEY`` and add its sorted list of authors."""
    deduplicated = keep_first(
        listings.selectExpr("row_id", "book_id", "genre", *EDITION_KEY),
        EDITION_KEY,
        ["row_id"],
    )
    return with_authors(deduplicated).selectExpr(
        "row_id",
        "dataset",
        "book_id",
        "title",
        "authors",
        "genre",
        "publisher",
        "pub_year",
    )


def deduplicate_books_by_id(books: DataFrame) -> DataFrame:
    """Keep the first row per dataset and non-null book ID, so an order joins to at most one book."""
    return keep_first(books.filter("book_id IS NOT NULL"), BOOK_KEY, ["row_id"])


def get_distinct_author_sets(listings: DataFrame) -> DataFrame:
    """Return each shop's distinct author lists.

    Duplicate listings have identical authors, so the input does not need to be deduplicated.
    """
    return with_authors(listings).select("dataset", "authors").distinct()


def count_author_sets(listings: DataFrame) -> DataFrame:
    return (
        get_distinct_author_sets(listings)
        .groupBy("dataset")
        .agg(*alias_exprs(unique_author_sets="count(authors)"))
    )
