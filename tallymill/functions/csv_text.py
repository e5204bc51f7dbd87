"""Expressions for parsing CSV documents stored in a column.

Spark's CSV reader needs files with one shared header. These expressions handle a header per
document, preserve record order and detect malformed quoting.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

# Atomic groups and possessive quantifiers keep matching linear and avoid stack overflows on long input.
_QUOTED = r'"(?:[^"]+|"")*+"'
_FIELD = rf'(?>{_QUOTED}|(?!")(?:[^,\r\n]+|\r(?!\n))*+)'
_FIELDS = f"{_FIELD}(?:,{_FIELD})*+"

# A quote is only special at the start of a field, so the record and document patterns skip from quote to quote.
_LITERAL_QUOTE = r'(?<=[^,\n])"'
_RECORD = rf'(?:[^"\r\n]+|\r(?!\n)|{_LITERAL_QUOTE}|{_QUOTED})*+'
WELL_FORMED = rf'(?:[^"]+|{_LITERAL_QUOTE}|{_QUOTED}(?![^,\r\n]|\r(?!\n)))*+'


def with_delimiter(pattern: str, delimiter: str) -> str:
    """Adapt one of this module's patterns to ``delimiter`` by replacing every comma in it."""
    if len(delimiter) != 1 or not delimiter.isascii() or delimiter in '"\r\n':
        raise ValueError(
            "the delimiter must be one ASCII character, and no quote or line end"
        )
    return (
        pattern
        if delimiter == ","
        else pattern.replace(",", rf"\x{ord(delimiter):02x}")
    )


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip the byte-order mark; return null for invalid UTF-8."""
    text = content.cast("string")
    without_bom = F.substr(content, F.lit(len(codecs.BOM_UTF8) + 1)).cast("string")
    return F.try_validate_utf8(
        F.when(text.startswith("﻿"), without_bom).otherwise(text)
    )


def is_well_formed(document: Column, delimiter: str = ",") -> Column:
    """Check that every quoted field is closed and followed by a delimiter or the end of a line."""
    return document.rlike(with_delimiter(rf"^{WELL_FORMED}\z", delimiter))


def records(document: Column, delimiter: str = ",") -> Column:
    """Split a well-formed document into records, skipping the header and empty lines."""
    pattern = rf"\G(?:^(?:\r?\n)*+{_RECORD})?+(?:\r?\n)++(?!\z)({_RECORD})"
    return F.regexp_extract_all(document, F.lit(with_delimiter(pattern, delimiter)), 1)


def split_raw_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a record into fields without unquoting them."""
    field_regex, delimiter_regex = (
        with_delimiter(pattern, delimiter) for pattern in (rf"\G({_FIELD}),", ",")
    )
    matched_fields = F.regexp_extract_all(
        F.concat(record, F.lit(delimiter)), F.lit(field_regex), 1
    )
    return F.when(record.contains('"'), matched_fields).otherwise(
        F.split(record, delimiter_regex)
    )


def unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def header(document: Column, delimiter: str = ",") -> Column:
    """Extract the column names from the first record."""
    first_record = F.regexp_extract(
        document, with_delimiter(rf"^(?:\r?\n)*+({_FIELDS})", delimiter), 1
    )
    return F.transform(split_raw_fields(first_record, delimiter), unquote)
