"""Expressions for cleaning and parsing text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that pandas treats as missing values when reading CSV files.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_SPACE = r"\p{IsWhite_Space}"
_SPACE_AROUND_NAMES = rf"(?<![^,]){_SPACE}++|(?<!{_SPACE}){_SPACE}++(?![^,])"
_DECIMAL_NUMBER = (
    r"^ *+[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def null_if_token(text: Column) -> Column:
    """Replace values that exactly match one of ``NULL_TOKENS`` with null."""
    tokens = F.split(F.lit(",".join(NULL_TOKENS)), ",")
    return F.when(~F.array_contains(tokens, text), text)


def digits_only(text: Column) -> Column:
    """Keep only ASCII digits, e.g. to strip the punctuation from a phone number."""
    return F.regexp_replace(text, "[^0-9]+", "")


def split_and_sort_names(text: Column) -> Column:
    """Split comma-separated names into a sorted array, trimming whitespace but keeping duplicates and blanks."""
    return F.sort_array(F.split(F.regexp_replace(text, _SPACE_AROUND_NAMES, ""), ","))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer; return null if the text is not an integer or overflows ``data_type``."""
    return F.when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast(data_type))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above every number."""
    return F.when(F.abs(number) < float("inf"), number)


def decimal_comma(text: Column) -> Column:
    """Parse a number with a decimal comma or point; return null if invalid. ``1e999`` parses as infinity."""
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER), number)


def uri_path(uri: Column) -> Column:
    """Extract the percent-decoded path from a file's URI, preserving literal plus signs."""
    path = F.regexp_replace(uri, "^[^/]*(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path before its last slash, or an empty string if it has no slash."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)
