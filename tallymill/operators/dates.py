"""Parse dates from a column of free-form timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import dates
from tallymill.operators.columns import with_column_no_pushdown, with_sql_columns


def _with_regex_matches(df: DataFrame, input_col: str) -> DataFrame:
    """Extract date tokens, using a separate column per step so each regex runs once per row."""
    text, token = F.col(input_col), F.col("_token")
    matched_token = F.when(token != "", token).otherwise(
        dates.extract_free_text_token(text)
    )
    return df.withColumn("_token", dates.extract_date_token(text)).withColumn(
        "_found", matched_token
    )


def _with_matched_date(
    df: DataFrame, output_col: str, pivot_year: int, year_first: Column | bool = False
) -> DataFrame:
    df = df.withColumn("_fields", dates.split_date_token(F.col("_found")))
    df = df.withColumn("_parts", dates.resolve_date_parts(F.col("_fields"), year_first))
    parsed = with_column_no_pushdown(
        df, output_col, dates.date_from_parts(F.col("_parts"), pivot_year)
    )
    return parsed.drop("_found", "_fields", "_parts")


def with_date(
    df: DataFrame, input_col: str, output_col: str, pivot_year: int = dates.PIVOT_YEAR
) -> DataFrame:
    """Parse the date in ``input_col`` into ``output_col``; missing or invalid dates become null.

    Dash- or slash-separated dates take precedence, with the supported free-text formats as a
    fallback. Time of day and time zone are ignored.
    """
    return _with_matched_date(
        _with_regex_matches(df, input_col), output_col, pivot_year
    ).drop("_token")


def with_any_date(
    df: DataFrame, input_col: str, output_col: str, pivot_year: int = dates.PIVOT_YEAR
) -> DataFrame:
    """Like :func:`with_date`, but also accept informal formats for the first date in the text.

    ``read_by`` records how each date was matched: ``token``, ``free_text`` or, for informal formats,
    ``guess``. Year, month and day are all required, and invalid dates remain null.
    """
    matches = _with_regex_matches(df, input_col).withColumn(
        "_further", dates.extract_extended_token(F.col(input_col))
    )
    matches = with_sql_columns(matches, _found="if(_further = '--', _found, _further)")
    read_by = f"""CASE WHEN `{output_col}` IS NULL THEN NULL WHEN _further != '--' THEN 'guess'
        WHEN _token = '' THEN 'free_text' ELSE 'token' END"""
    parsed = _with_matched_date(
        matches, output_col, pivot_year, year_first=F.col("_further") != "--"
    )
    return with_sql_columns(parsed, read_by=read_by).drop("_token", "_further")
