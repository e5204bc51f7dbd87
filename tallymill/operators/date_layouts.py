"""Infer each sheet's date layout (field order) and use it to parse the sheet's Date column.

``3/4/2024`` could be in March or April, but a ``25/4/2024`` in the same sheet disambiguates it.
Every cell is tested against each layout, and the layout with the most matches is chosen. This finds
a layout that matches all cells if there is one; otherwise, a few mismatched cells do not invalidate
the whole sheet.

Dates are numeric by default, with a four-digit year and optional ``hh:mm:ss``. ``free_form`` also
accepts spreadsheet display formats: ``Mon, 4th of March 2024``, ``04-Mar-24``, ``3/4/24 2:15 PM``,
``20240304`` or ``2024-03-04T10:15:00.5``. A two-digit year cannot come first. Time zones, as in
``10:15Z`` or ``10:15 +02:00``, are accepted but ignored, so no row shifts to a different day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import FIRST_YEAR, LAST_YEAR, date_from_parts
from tallymill.operators.columns import with_column_no_pushdown, alias_exprs
from tallymill.operators.joins import Lookup

# Supported orderings of year, month and day. Ties in match count go to the first one listed.
LAYOUTS = ("YMD", "MDY", "DMY")
# Per-sheet counts. They are additive, so partial counts can be summed to get a sheet's totals.
COUNT_COLUMNS = (*LAYOUTS, "dated_rows")

_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_NUMERIC_DATE = rf"^[0-9]{{1,4}}([-/.])[0-9]{{1,2}}\1[0-9]{{1,4}}(?: {_TIME})?\z"

_WEEKDAY = r"(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*+[.,\h]++)?"
_DATE_PART = r"([0-9]{1,4}+|[a-z]{3,9}+)(?:(?<=[0-9])(?:st|nd|rd|th)(?:\h++of)?)?"
_SEPARATOR = r"(?:[-/.,\h]++|(?<=[0-9])(?=[a-z])|(?<=[a-z])(?=[0-9]))"
_FREE_FORM_TIME = r"([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9](?:\.[0-9]{1,6})?))?(?:\h*+([ap])\.?m\.?)?"
_OFFSET = "[+-](?:[01]?[0-9]|2[0-3])(?::?[0-5][0-9])?"
_ZONE = rf"(?:\h*+(?:Z|(?:UTC|GMT)(?:{_OFFSET})?|{_OFFSET}))?"
_FREE_FORM_DATE = rf"(?i)^\h*+{_WEEKDAY}{_SEPARATOR.join([_DATE_PART] * 3)}(?:(?:T|,?\h++){_FREE_FORM_TIME}{_ZONE})?\h*+\z"
_COMPACT_DATE = r"^\h*+([0-9]{4})([0-9]{2})([0-9]{2})(?![0-9])"


def _with_fields(df: DataFrame, free_form: bool) -> DataFrame:
    """Add ``_fields``: the three date parts in input order, then hour, minute, second and AM/PM."""
    text = F.col("date_text")
    if free_form:
        text = F.regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")
        delimited = F.regexp_replace(text, _FREE_FORM_DATE, "$1,$2,$3,0$4,0$5,0$6,$7")
        fields = F.when(text.rlike(_FREE_FORM_DATE), F.split(delimited, ","))
    else:
        fields = F.when(text.rlike(_NUMERIC_DATE), F.split(text, "[-/. :]"))
    return with_column_no_pushdown(df, "_fields", fields)


def _time_of_day() -> Column:
    hour, minute, second, am_pm = (F.get("_fields", i) for i in range(3, 7))
    hour = hour.cast("int")
    is_pm = am_pm.isin("p", "P").cast("int")
    converted_hour = F.when(hour.between(1, 12), hour % 12 + 12 * is_pm)
    hour_24 = F.when(am_pm != "", converted_hour).when(hour < 24, hour)
    return F.make_dt_interval(
        F.lit(0), hour_24, minute.cast("int"), second.cast("decimal(8, 6)")
    )


def _parse_free_form(layout: str) -> Column:
    """Like :func:`_parse_with_layout`, but also accept month names and two-digit years."""
    patterns = {
        "year": "[0-9]{4}" if layout.startswith("Y") else "(?:[0-9]{2}){1,2}",
        "month": "[0-9]{1,2}|[A-Za-z]+",
        "day": "[0-9]{1,2}",
    }
    raw_parts = {
        part: F.get("_fields", layout.index(part[0].upper())) for part in patterns
    }
    parts = (
        F.when(raw_parts[p].rlike(rf"^(?:{patterns[p]})\z"), raw_parts[p]).alias(p)
        for p in patterns
    )
    return date_from_parts(F.struct(*parts)).cast("timestamp_ntz") + _time_of_day()


def _parse_with_layout(layout: str) -> Column:
    """Parse ``_fields`` into a timestamp using ``layout``, returning null if invalid."""
    year, month, day = (F.get("_fields", layout.index(part)) for part in "YMD")
    in_range = year.cast("int").between(FIRST_YEAR, LAST_YEAR)
    time_parts = (F.nvl(F.get("_fields", i).cast("int"), F.lit(0)) for i in (3, 4, 5))
    timestamp = F.try_make_timestamp_ntz(
        *(part.cast("int") for part in (year, month, day)), *time_parts
    )
    return F.when(in_range & (F.length(month) <= 2) & (F.length(day) <= 2), timestamp)


def count_layout_matches(
    df: DataFrame, sheet_keys: Sequence[str], free_form: bool = False
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per sheet: matches per layout and non-empty ``date_text`` cells.

    With partial aggregation, each task shuffles only four counts per sheet, regardless of its size.
    """
    parse = _parse_free_form if free_form else _parse_with_layout
    match_counts = (F.count(parse(layout)).alias(layout) for layout in LAYOUTS)
    grouped = _with_fields(df.select(*sheet_keys, "date_text"), free_form).groupBy(
        *sheet_keys
    )
    return grouped.agg(
        *match_counts, *alias_exprs(dated_rows="count_if(date_text != '')")
    )


def choose_layouts(counts: DataFrame, sheet_keys: Sequence[str]) -> DataFrame:
    """Choose each sheet's ``layout`` from its ``COUNT_COLUMNS`` and report how many rows match it.

    A sheet is ``ambiguous`` if layouts tie for the most matches. With no matches, its layout is null.
    """
    counts_with_array = counts.withColumn("fits", F.array(*LAYOUTS))
    max_matches = F.array_max("fits")
    layout = F.element_at(
        F.lit(list(LAYOUTS)), F.array_position("fits", max_matches).cast("int")
    )
    is_tied = F.size(F.array_remove("fits", max_matches)) < len(LAYOUTS) - 1
    return counts_with_array.select(
        *sheet_keys,
        F.when(max_matches > 0, layout).alias("layout"),
        ((max_matches > 0) & is_tied).alias("ambiguous"),
        "dated_rows",
        max_matches.alias("fitting_rows"),
    )


def infer_layouts(
    df: DataFrame, sheet_keys: Sequence[str], free_form: bool = False
) -> DataFrame:
    """Infer layouts from the rows of complete sheets; see :func:`choose_layouts`."""
    return choose_layouts(count_layout_matches(df, sheet_keys, free_form), sheet_keys)


def with_layouts(
    df: DataFrame, layouts: DataFrame, sheet_keys: Sequence[str]
) -> DataFrame:
    """Add ``layout`` and ``ambiguous`` to each row using a null-safe join on ``sheet_keys``."""
    join_key = F.struct(*sheet_keys).alias("_sheet")
    layout_lookup = Lookup.measured(layouts.select(join_key, "layout", "ambiguous"))
    return layout_lookup.join(df.select("*", join_key), ["_sheet"], "left").drop(
        "_sheet"
    )


def parse_dates(
    df: DataFrame,
    layouts: DataFrame,
    sheet_keys: Sequence[str],
    free_form: bool = False,
) -> DataFrame:
    """Add ``layout``, ``ambiguous`` and ``measured_at`` using stored :func:`infer_layouts` output.

    Each cell is parsed only with its sheet's layout; cells that do not match it yield null.
    """
    joined = _with_fields(with_layouts(df, layouts, sheet_keys), free_form)
    parse = _parse_free_form if free_form else _parse_with_layout
    candidates = (
        F.when(F.col("layout") == layout, parse(layout)) for layout in LAYOUTS
    )
    return joined.withColumn("measured_at", F.coalesce(*candidates)).drop("_fields")


def find_layout_mismatches(parsed: DataFrame) -> DataFrame:
    """Return rows whose Date cell is non-empty but does not match the sheet's layout."""
    return parsed.filter("date_text != '' AND measured_at IS NULL").drop(
        "measured_at", "ambiguous"
    )
