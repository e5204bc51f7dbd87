"""Shop folders: ``data/DATA<number>/`` with ``users.csv``, ``orders.parquet`` and ``books.yaml``.

Every file is parsed by itself, in one or more pieces, so headers may differ from shop to shop. A
file with a broken piece gives no rows and is reported with its ``problem``; the job goes on.

A parser turns each piece into its typed records, numbered from 0 as ``record_no``, and one closing
row without a number that has the piece's ``problem`` and ``record_count``.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.functions import csv_text, yaml_entries
from tallymill.functions.text import null_if_token, parse_integer
from tallymill.operators.columns import (
    with_column_no_pushdown,
    with_sql_columns,
    alias_exprs,
)
from tallymill.operators.joins import Lookup, union_all
from tallymill.scratch import materialize
from tallymill.sources.outputs import run_concurrently
from tallymill.sources.yaml_pieces import parse_yaml_files

Reader = Callable[[dict], Iterator[pa.RecordBatch]]

USERS = "users.csv"
ORDERS = "orders.parquet"
BOOKS = "books.yaml"

# Exceptions that the parsing libraries raise on malformed files.
PARSE_ERRORS = (
    ValueError,
    KeyError,
    OSError,
    RecursionError,
    pa.ArrowException,
    yaml.YAMLError,
)

_SHOP_PATH_PATTERN = r"(?s)^data/(DATA[0-9]+)/(.*)"

# Mappings from each file's source fields to output columns.
USER_FIELDS = {
    "id": "user_id",
    "name": "full_name",
    "address": "address",
    "phone": "phone",
    "email": "email",
}
BOOK_FIELDS = {
    "id": "book_id",
    "title": "title",
    "author": "author",
    "genre": "genre",
    "publisher": "publisher",
    "year": "pub_year",
}
ORDER_FIELDS = {
    "user_id": pa.field("user_id", pa.int64()),
    "book_id": pa.field("book_id", pa.int64()),
    "quantity": pa.field("quantity", pa.int32()),
    "unit_price": pa.field("unit_price", pa.string()),
    "timestamp": pa.field("order_time", pa.string()),
}
_ORDER_SCHEMA = pa.schema(ORDER_FIELDS.values())
_BOOK_SCHEMA = pa.schema({column: pa.string() for column in BOOK_FIELDS.values()})
_PIECE_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "piece": pa.int64(),
        "record_no": pa.int64(),
        "problem": pa.string(),
        "record_count": pa.int64(),
    }
)


class ShopInputs(NamedTuple):
    # One row per file: dataset, file_name, problem and, if it is a readable input, record_count.
    files: DataFrame
    # Records of the readable files, keyed by file name. Each has its dataset and record_no.
    rows: dict[str, DataFrame]


def _check_order_schema(schema: pa.Schema) -> None:
    actual_types = {field.name: field.type for field in schema}
    for name, field in ORDER_FIELDS.items():
        dtype = actual_types.get(name, pa.null())
        dtype = dtype.value_type if pa.types.is_dictionary(dtype) else dtype
        if pa.types.is_integer(field.type) and not pa.types.is_integer(dtype):
            raise ValueError(f"no integer column {name}")
        if field.type == pa.string() and dtype not in (
            pa.string(),
            pa.large_string(),
            pa.string_view(),
        ):
            raise ValueError(f"no text column {name}")


def read_order_batches(
    source: pa.NativeFile | io.RawIOBase, row_groups: Sequence[int] | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield order batches from a Parquet file or selected row groups. Raise if a cast fails."""
    file = pq.ParquetFile(source)
    _check_order_schema(file.schema_arrow)
    for group in range(file.num_row_groups) if row_groups is None else row_groups:
        for batch in file.iter_batches(
            row_groups=[group], columns=ORDER_FIELDS, use_threads=False
        ):
            columns = [
                batch[name].cast(field.type) for name, field in ORDER_FIELDS.items()
            ]
            yield pa.record_batch(columns, schema=_ORDER_SCHEMA)


def _read_orders_file(file: dict) -> Iterator[pa.RecordBatch]:
    return read_order_batches(pa.BufferReader(file["content"]))


def _read_books_file(file: dict) -> Iterator[pa.RecordBatch]:
    books = map(tuple, yaml_entries.records(file["content"].decode(), BOOK_FIELDS))
    yield pa.RecordBatch.from_struct_array(
        pa.array(list(books), pa.struct(_BOOK_SCHEMA))
    )


def _parse_in_python(
    pieces: DataFrame, read: Reader, record_schema: pa.Schema
) -> DataFrame:
    schema = pa.schema([*_PIECE_SCHEMA, *record_schema])

    def parse_piece(piece: dict) -> Iterator[pa.RecordBatch]:
        summary = {
            "dataset": piece["dataset"],
            "piece": piece["piece"],
            "record_count": 0,
        }
        try:
            for batch in read(piece):
                count = len(batch)
                keys = [pa.repeat(piece[name], count) for name in ("dataset", "piece")]
                record_numbers = summary["record_count"] + np.arange(count)
                columns = [
                    *keys,
                    record_numbers,
                    pa.nulls(count),
                    pa.nulls(count),
                    *batch.columns,
                ]
                summary["record_count"] += count
                yield pa.record_batch(columns, schema=schema)
        except MemoryError:
            raise
        except PARSE_ERRORS as error:
            summary["problem"] = " ".join(str(error).split())
        yield pa.RecordBatch.from_pylist([summary], schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.to_struct_array():
                yield from parse_piece(piece.as_py())

    return pieces.mapInArrow(parse_partition, from_arrow_schema(schema))


def parse_orders(pieces: DataFrame, read: Reader = _read_orders_file) -> DataFrame:
    """Parse orders, leaving their values unchanged."""
    return _parse_in_python(pieces, read, _ORDER_SCHEMA)


def parse_books(pieces: DataFrame) -> DataFrame:
    """Parse book listings, keeping every value except the id as its raw string."""
    books = _parse_in_python(pieces, _read_books_file, _BOOK_SCHEMA)
    return books.withColumn("book_id", parse_integer(F.col("book_id")))


def parse_large_book_files(
    listing: DataFrame, folder: str, piece_bytes: int
) -> DataFrame:
    """Parse book files from storage in parallel, with the same output as :func:`parse_books`."""
    books = parse_yaml_files(listing, folder, list(BOOK_FIELDS), piece_bytes)
    book_columns = (
        F.col("texts")[index].alias(column)
        for index, column in enumerate(_BOOK_SCHEMA.names)
    )
    return books.select(*_PIECE_SCHEMA.names, *book_columns).withColumn(
        "book_id", parse_integer(F.col("book_id"))
    )


def _split_csv(text: Column, header: Column) -> Column:
    missing = F.array_except(F.lit(list(USER_FIELDS)), header)
    problem = (
        F.when(text.isNull(), "not UTF-8")
        .when(~csv_text.is_well_formed(text), "malformed quoting")
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("header lacks "), F.array_join(missing, ", ")),
        )
    )
    indices = (
        (F.array_position(header, key) - 1).cast("int").alias(key)
        for key in USER_FIELDS
    )
    records = F.coalesce(csv_text.records(text), F.array())
    return F.struct(problem.alias("problem"), records.alias("records"), *indices)


def parse_users(pieces: DataFrame) -> DataFrame:
    """Parse user accounts, converting null tokens to null."""
    decoded = with_column_no_pushdown(
        pieces, "text", csv_text.decode_utf8(F.col("content"))
    )
    decoded = decoded.withColumn("header", csv_text.header(F.col("text")))
    split_expr = F.inline(F.array(_split_csv(F.col("text"), F.col("header"))))
    users = decoded.select("dataset", "piece", split_expr).selectExpr(
        "*", "posexplode(array_append(records, string(NULL))) AS (place, record)"
    )
    users = with_sql_columns(
        users.withColumn("fields", csv_text.split_raw_fields(F.col("record"))),
        record_no="if(record IS NULL, NULL, bigint(place))",
        record_count="if(record IS NULL, bigint(place), NULL)",
    )
    decoded = {
        column: csv_text.unquote(F.get("fields", key))
        for key, column in USER_FIELDS.items()
    }
    typed = {column: null_if_token(F.col(column)) for column in decoded}
    typed["user_id"] = parse_integer(F.col("user_id"))
    return (
        users.withColumns(decoded)
        .withColumns(typed)
        .select(*_PIECE_SCHEMA.names, *typed)
    )


PARSERS = {USERS: parse_users, ORDERS: parse_orders, BOOKS: parse_books}


def locate_inputs(files: DataFrame, path: Column) -> DataFrame:
    """Filter to files in shop folders, extracting ``dataset`` and ``file_name`` from the path."""
    dataset, file_name = (
        F.regexp_extract(path, _SHOP_PATH_PATTERN, group) for group in (1, 2)
    )
    path_columns = {"dataset": dataset, "file_name": file_name}
    return files.where(path.rlike(_SHOP_PATH_PATTERN)).withColumns(path_columns)


def read_inputs(
    files: DataFrame, parse: Callable[[str], DataFrame], only: str | None
) -> ShopInputs:
    """Materialize the output of ``parse`` for each file name and merge each file's pieces."""

    def materialize_input(name: str) -> DataFrame:
        return materialize(parse(name))

    names = [only] if only else list(PARSERS)
    tables = run_concurrently(
        files.sparkSession, [partial(materialize_input, name) for name in names]
    )
    tables = [
        table.withColumn("file_name", F.lit(name)) for name, table in zip(names, tables)
    ]
    join_keys = ["dataset", "file_name", "piece"]
    file_window = "PARTITION BY dataset, file_name"
    summaries = (
        union_all(*tables)
        .where("record_no IS NULL")
        .selectExpr(
            *join_keys,
            f"max(problem) OVER ({file_window}) AS problem",
            f"sum(record_count) OVER ({file_window}) AS record_count",
            f"sum(record_count) OVER ({file_window} ORDER BY piece) - record_count AS earlier",
        )
    )
    summaries = Lookup.of(summaries)

    def get_valid_records(table: DataFrame) -> DataFrame:
        records = table.where("record_no IS NOT NULL").drop("problem", "record_count")
        valid_records = summaries.join(records, join_keys).where("problem IS NULL")
        valid_records = with_sql_columns(valid_records, record_no="earlier + record_no")
        return valid_records.select(records.drop("piece", "file_name").columns)

    count_sql = "if(problem IS NULL, record_count, NULL) AS record_count"
    input_files = summaries.rows.where("piece = 0").selectExpr(
        "dataset", "file_name", "problem", count_sql
    )
    other_files = files.where(~F.col("file_name").isin(names)).select(
        "dataset", "file_name"
    )
    listing = input_files if only else union_all(input_files, other_files)
    return ShopInputs(listing, dict(zip(names, map(get_valid_records, tables))))


def parse_shop_files(files: DataFrame, only: str | None = None) -> ShopInputs:
    """Parse rows of ``file_path`` and ``content``. If set, ``only`` selects a single file name."""
    whole_files = with_sql_columns(locate_inputs(files, F.col("file_path")), piece="0L")

    def parse(name: str) -> DataFrame:
        return PARSERS[name](whole_files.where(F.col("file_name") == name))

    return read_inputs(whole_files, parse, only)


def get_folder_status(files: DataFrame) -> DataFrame:
    """Report each folder's inputs as ``ok``, ``unreadable`` or ``missing``, with any errors."""
    statuses, counts = {}, {}
    for name, entity in ((USERS, "user"), (ORDERS, "order"), (BOOKS, "book")):
        file_filter = f"FILTER (WHERE file_name = '{name}')"
        status_sql = f"max(if(problem IS NULL, 'ok', 'unreadable')) {file_filter}"
        statuses[f"{entity}s_status"] = f"coalesce({status_sql}, 'missing')"
        counts[f"{entity}_rows"] = f"max(record_count) {file_filter}"
    problems_sql = "sort_array(collect_list(concat(file_name, ': ', problem)))"
    aggs = alias_exprs(
        **statuses, **counts, usable="count(record_count) = 3", problems=problems_sql
    )
    return files.groupBy("dataset").agg(*aggs)
