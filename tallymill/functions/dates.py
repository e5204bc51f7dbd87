"""Date parsing for free-form timestamps and spreadsheet cells, independent of system time and time zone."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years map to the 100-year window starting at this year.
PIVOT_YEAR = 1977
# Years outside this range are treated as typos.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
MONTHS = {
    spelling: number
    for number, name in enumerate(_MONTH_NAMES, start=1)
    for spelling in (name, name[:3])
} | {"sept": 9}

# Three fields separated by dashes or slashes; the middle one may be a month name.
DATE_TOKEN = "[0-9]{1,4}[-/][A-Za-z0-9]{1,9}[-/][0-9]{1,4}"

_MONTH = "|".join(MONTHS)

# Other date patterns, in priority order. Capture groups are named y, m or d plus a number.
FREE_TEXT_FORMS = (
    r"(?:(?<d0>1[3-9]|[2-9]\d)\.(?<m0>\d\d?)|(?<m1>\d\d?)\.(?<d1>\d\d?))\.(?<y1>\d{4})",
    rf"(?<d2>\d\d?) +(?<m2>{_MONTH}) +(?<y2>\d{{4}})",
    rf"(?<m3>{_MONTH}) +(?<d3>\d\d?), +(?<y3>\d{{4}})",
    rf"(?<m4>{_MONTH}) +(?<d4>\d\d?) +\d\d:\d\d:\d\d +(?<y4>\d{{4}})",
    r"(?<y5>\d{4})(?<m5>\d\d)(?<d5>\d\d)",
)

_WHITESPACE = r"[\s\h]+"
_SEPARATOR = r"[.,\s\h]+"
_ORDINAL = "(?:st|nd|rd|th)?"
_YEAR = r"(?:(?<y{0}0>\d{{4}})|['’](?<y{0}1>\d\d))"

# Patterns for manually entered dates, using the same capture group naming as above.
EXTENDED_FORMS = (
    # 4th of March 2024, 4. March 2024, 4 Mar '24
    rf"(?<d6>\d\d?){_ORDINAL}{_SEPARATOR}(?:of{_WHITESPACE})?(?<m6>{_MONTH}){_SEPARATOR}{_YEAR.format(6)}",
    # March 4th, 2024, Mar. 4 '24, Mar 4 10:15:00 UTC 2024
    rf"(?<m7>{_MONTH}){_SEPARATOR}(?<d7>\d\d?){_ORDINAL}[,\s\h]+"
    rf"(?:\d\d:\d\d:\d\d{_WHITESPACE}(?:[a-z]{{3,4}}{_WHITESPACE})?)?{_YEAR.format(7)}",
    # 2024, Mar 4th
    rf"(?<y8>\d{{4}}){_SEPARATOR}(?<m8>{_MONTH}){_SEPARATOR}(?<d8>\d\d?){_ORDINAL}(?!:)",
    # 2024.03.04
    r"(?<y9>\d{4})\.(?<m9>\d\d?)\.(?<d9>\d\d?)(?!\.\d)",
    # 20240304T101500Z, 20240304101500
    r"(?<y10>\d{4})(?<m10>\d\d)(?<d10>\d\d)(?:T\d{4}|T?[0-2]\d[0-5]\d[0-5]\d)Z?",
    # 04Mar2024
    rf"(?<d11>\d\d?)(?<m11>{_MONTH})(?<y11>\d{{4}}|\d\d)",
)

SHEET_DATE_FORMATS = ("YYYY-MM-DD", "M/D/YYYY", "YYYY-MM-DD hh:mm:ss")

# Date format specifiers. Any other character in a format is matched literally.
_FORMAT_FIELDS = {
    "YYYY": r"(?!0000)(?<Y>\d{4})",
    "MM": r"(?<M>\d\d)",
    "M": r"(?<M>\d\d?)",
    "DD": r"(?<D>\d\d)",
    "D": r"(?<D>\d\d?)",
    "hh": r"(?<h>\d\d)",
    "mm": r"(?<m>\d\d)",
    "ss": r"(?<s>\d\d)",
}


def extract_date_token(text: Column) -> Column:
    """Extract the leftmost dash- or slash-separated date, or an empty string if there is none."""
    return F.regexp_extract(text, DATE_TOKEN, 0)


def _build_date_replacement(patterns: Sequence[str]) -> str:
    """Build the ``year-month-day`` replacement string for a regex alternation of ``patterns``.

    Groups in unmatched alternatives are empty, so each field is the concatenation of its groups.
    """
    groups = (re.findall(rf"<({field}\d+)>", "".join(patterns)) for field in "ymd")
    return "-".join("".join(f"${{{name}}}" for name in names) for names in groups)


def extract_free_text_token(text: Column) -> Column:
    """Extract the highest-priority ``FREE_TEXT_FORMS`` match as ``year-month-day``, or ``--`` if none."""
    alternatives = "|".join(
        f".*?(?<![a-z0-9]){pattern}(?![a-z0-9])" for pattern in FREE_TEXT_FORMS
    )
    return F.regexp_replace(
        text, f"(?is)^(?:{alternatives})?.*", _build_date_replacement(FREE_TEXT_FORMS)
    )


def extract_extended_token(text: Column) -> Column:
    """Extract the leftmost date as ``year-month-day`` if only ``EXTENDED_FORMS`` matches it, else ``--``."""
    alternatives = (
        rf"{'|'.join(FREE_TEXT_FORMS)}|(?<!\d[:.])(?:{'|'.join(EXTENDED_FORMS)})"
    )
    pattern = f".*?(?:{DATE_TOKEN}|(?<![a-z0-9])(?:{alternatives})(?![a-z0-9]))"
    return F.regexp_replace(
        text, f"(?is)^(?:{pattern})?.*", _build_date_replacement(EXTENDED_FORMS)
    )


def split_date_token(token: Column) -> Column:
    """Split a date token into its three fields; return null for the no-match token ``--``."""
    return F.when(token != "--", F.split(F.replace(token, F.lit("/"), F.lit("-")), "-"))


def _is_month_name(field: Column) -> Column:
    # Letters sort after digits. A mixed value such as "1st" is never a valid month or day anyway.
    return field >= "A"


def resolve_date_parts(fields: Column, year_first: Column | bool = False) -> Column:
    """Map fields to year, month and day, assuming month first unless the values or ``year_first`` rule it out."""
    first = fields[0]
    second = fields[1]
    third = fields[2]
    first_number = first.cast("int")

    def build_parts(year: Column, month: Column, day: Column) -> Column:
        return F.struct(year.alias("year"), month.alias("month"), day.alias("day"))

    return (
        F.when(
            (F.length(first) > 2) | (first_number > 31) | year_first,
            build_parts(first, second, third),
        )
        .when(
            (first_number > 12) | _is_month_name(second),
            build_parts(third, second, first),
        )
        .otherwise(build_parts(third, first, second))
    )


def date_from_parts(parts: Column, pivot_year: int = PIVOT_YEAR) -> Column:
    """Build a date from the output of ``resolve_date_parts``; return null if it is invalid."""
    year_text = parts["year"]
    month_text = parts["month"]
    raw_year = year_text.cast("int")
    expanded_year = F.pmod(raw_year - pivot_year, 100) + pivot_year
    year = F.when(F.length(year_text) <= 2, expanded_year).when(
        raw_year.between(FIRST_YEAR, LAST_YEAR), raw_year
    )
    month_map = F.expr(
        "map(" + ", ".join(f"'{name}', {n}" for name, n in MONTHS.items()) + ")"
    )
    name = F.translate(month_text, string.ascii_uppercase, string.ascii_lowercase)
    month = F.when(_is_month_name(month_text), month_map[name]).otherwise(
        month_text.try_cast("int")
    )
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(
        year, month, parts["day"].try_cast("int"), zero, zero, zero
    )
    return midnight.cast("date")


def _to_iso_format(text: Column, date_format: str) -> Column:
    tokens = re.findall(f"(?s){'|'.join(_FORMAT_FIELDS)}|.", date_format)
    specifiers = [token[0] for token in tokens if token in _FORMAT_FIELDS]
    if len(specifiers) > len(set(specifiers)) or not set(specifiers) >= set("YMD"):
        raise ValueError(
            f"the layout {date_format!r} needs year, month and day, and no field twice"
        )
    pattern = "".join(_FORMAT_FIELDS.get(token) or re.escape(token) for token in tokens)
    fields = (f"${{{field}}}" if field in specifiers else "00" for field in "YMDhms")
    iso = F.regexp_replace(text, rf"^{pattern}\z", "{}-{}-{} {}:{}:{}".format(*fields))
    return F.when(text.rlike(rf"^{pattern}\z"), iso)


def parse_sheet_timestamp(
    text: Column, date_formats: Sequence[str] = SHEET_DATE_FORMATS
) -> Column:
    """Parse a Date cell with the first matching format; return null if none matches or the value is invalid."""
    return F.coalesce(*(_to_iso_format(text, fmt) for fmt in date_formats)).try_cast(
        "timestamp_ntz"
    )
