"""Plain-Python reference implementation of catalogue dump parsing and validation."""

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from tests.support import table_rows

_KEYS = ("id", "title", "author", "genre", "publisher", "year", "price")


class Record(NamedTuple):
    dump_id: int
    record_no: int
    book_id: Decimal | None
    title: str | None
    author: str | None
    genre: str | None
    publisher: str | None
    pub_year: int | None
    price: str | None
    complete: bool

    @property
    def book(self):
        return self[2:9]

    @property
    def faults(self):
        checks = {
            "missing_key": not self.complete,
            "null_id": self.book_id is None,
            "null_year": self.pub_year is None,
            "year_too_long": abs(self.pub_year or 0) > 9999,
            "null_price": self.price is None,
        }
        return [rule for rule, is_violated in checks.items() if is_violated]

    @property
    def dollars(self):
        if not re.fullmatch(r"[0-9]{1,6}(\.[0-9]{1,2})?", self.price[1:]):
            return None
        return Decimal(self.price[1:]) * Decimal(
            "1.000" if self.price[0] == "$" else "1.200"
        )


def _reject_constant(constant):
    raise ValueError(constant)


def _to_json_token(match):
    return (
        f'"{match[1]}":'
        if match[1]
        else {"nil": "null", ":": "?"}.get(match[0], match[0])
    )


def parse(dump_id, body):
    """Parse a dump into records, or return None if it is malformed."""
    try:
        json_text = re.sub(r'"(?:[^"\\]|\\.)*"|:(\w+)\s*=>|nil|:', _to_json_token, body)
        entries = json.loads(json_text, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        return None
    records = []
    for record_no, entry in enumerate(entries):
        fields = {
            key: entry[key] if type(entry.get(key)) is str else None for key in _KEYS
        }
        book_id, year = entry.get("id"), entry.get("year")
        fields["id"] = (
            Decimal(book_id) if type(book_id) is int and abs(book_id) < 10**38 else None
        )
        fields["year"] = (
            year if type(year) is int and -(2**31) <= year < 2**31 else None
        )
        records.append(
            Record(dump_id, record_no, *fields.values(), set(_KEYS) <= set(entry))
        )
    return records


def load_dumps(folder, received_before=None):
    rows = sorted(table_rows(folder, "catalog_dumps"))
    return {
        n: parse(n, body)
        for n, body, ts in rows
        if not received_before or ts < received_before
    }


def records(dumps):
    return [record for dump in dumps.values() for record in dump or []]


def violations(dump):
    if dump is None:
        return ["unreadable"]
    ids = [record.book_id for record in dump if record.book_id is not None]
    return [rule for record in dump for rule in record.faults] + ["repeated_id"] * (
        len(ids) - len(set(ids))
    )


def get_latest_books(dumps):
    return {record.book_id: record for record in records(dumps) if not record.faults}


def get_earliest_books(dumps):
    return {
        record.book_id: record
        for record in reversed(records(dumps))
        if not record.faults
    }


def summary(books):
    prices_by_year = defaultdict(list)
    for book in books.values():
        prices_by_year[book.pub_year].append(book.dollars)
    for year, prices in prices_by_year.items():
        valid = [price for price in prices if price is not None]
        mean = (
            (sum(valid) / len(valid)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if valid
            else None
        )
        yield year, len(prices), mean
