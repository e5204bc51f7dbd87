"""Parse catalogue dumps: arrays of Ruby hashes such as ``[{:id=>1, :title=>"A", :author=>nil}]``.

A dump is converted to JSON with regular expressions and parsed by ``from_json``, all in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.csv_text import decode_utf8
from tallymill.operators.columns import with_column_no_pushdown, with_sql_columns
from tallymill.operators.joins import Lookup
from tallymill.operators.ranking import number_rows
from tallymill.scratch import materialize
from tallymill.sources.array_pieces import read_array_pieces
from tallymill.sources.csv_pieces import PIECE_BYTES
from tallymill.sources.files import list_files, filter_hidden_files

# Maps each record key to its output column name and data type.
RECORD_SCHEMA = {
    "id": ("book_id", "decimal(38,0)"),
    "title": ("title", "string"),
    "author": ("author", "string"),
    "genre": ("genre", "string"),
    "publisher": ("publisher", "string"),
    "year": ("pub_year", "int"),
    "price": ("price", "string"),
}

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_WHITESPACE = r"[ \t\r\n]*+"

# Each pattern resumes at its previous match and skips whole strings, so quoted text is preserved.
_ONLY_RUBY_KEYS = rf'^(?:[^":]++|"{_STRING_REST}|:\w++{_WHITESPACE}=>)*+\z'
_NEXT_NIL = rf'\G((?:[^":n]++|"{_STRING_REST}|:\w++)*+)(?:nil|null)'
_NEXT_KEY = rf'\G((?:[^":]++|"{_STRING_REST})*+):(\w++){_WHITESPACE}=>{_WHITESPACE}(?:(")({_STRING_REST}))?'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "end of dump"


def _ruby_to_json(body: Column) -> Column:
    """Convert a dump to JSON whose value types remain distinguishable when parsed as strings.

    Strings get a leading space, and nil becomes ``false`` so that null means a missing key.
    An end marker is appended because the JSON reader ignores trailing text after a complete value.
    """
    json = F.regexp_replace(
        F.regexp_replace(body, _NEXT_NIL, "$1false"), _NEXT_KEY, '$1"$2":$3 $4'
    )
    wrapped_json = F.concat(F.lit("["), json, F.lit(f',[{{"{_END_MARKER}":""}}]]'))
    return F.when(body.rlike(_ONLY_RUBY_KEYS), wrapped_json)


def _build_typed_record_sql(record: str) -> str:
    fields = []
    for key, (column, data_type) in RECORD_SCHEMA.items():
        raw = f"{record}.`{key}`"
        if data_type == "string":
            fields.append(
                f"if(startswith({raw}, ' '), substr({raw}, 2), NULL) AS {column}"
            )
        else:
            fields.append(
                f"if({raw} RLIKE '^-?[0-9]+$', try_cast({raw} AS {data_type}), NULL) AS {column}"
            )
    has_all_keys = " AND ".join(
        f"{record}.`{key}` IS NOT NULL" for key in RECORD_SCHEMA
    )
    return f"struct({', '.join(fields)}, {has_all_keys} AS complete)"


def parse_dumps(dumps: DataFrame) -> DataFrame:
    """Replace each dump's ``body`` with typed ``records``, or null if it cannot be parsed."""
    fields_ddl = ", ".join(f"`{key}`: string" for key in (*RECORD_SCHEMA, _END_MARKER))
    parsed = F.from_json(
        _ruby_to_json(F.col("body")),
        f"array<array<struct<{fields_ddl}>>>",
        _STRICT_JSON,
    )
    records_sql = f"""CASE WHEN size(_parsed) = 2 AND get(get(_parsed, 1), 0).`{_END_MARKER}` IS NOT NULL
        THEN transform(_parsed[0], r -> {_build_typed_record_sql("r")}) END"""
    typed = with_column_no_pushdown(
        with_column_no_pushdown(dumps, "_parsed", parsed), "records", records_sql
    )
    return typed.drop("body", "_parsed")


def read_dump_files(
    spark: SparkSession, folder: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read and parse the dump files under ``folder``, numbering them in path order.

    Each dump has one row per roughly ``piece_bytes``, parsed by a separate task. ``first_no`` is
    the index of that row's first record. An unreadable dump produces one row with null records.
    """
    listing = number_rows(
        filter_hidden_files(list_files(spark, folder)), [], ["file_path"]
    )
    listing = listing.selectExpr("place AS dump_id", "file_path", "size_bytes")
    pieces = read_array_pieces(listing, folder, piece_bytes)
    parsed = parse_dumps(
        pieces.withColumn("body", decode_utf8(F.col("content"))).drop("content")
    )
    parsed = materialize(with_sql_columns(parsed, record_count="array_size(records)"))
    partition_by_dump = "PARTITION BY dump_id"
    piece_offsets = parsed.selectExpr(
        "dump_id",
        "piece",
        f"every(record_count IS NOT NULL) OVER ({partition_by_dump}) AS readable",
        f"nvl(sum(record_count) OVER ({partition_by_dump} ORDER BY piece) - record_count, 0) AS first_no",
    )
    joined = Lookup.of(piece_offsets.filter("readable OR piece = 0")).join(
        parsed, ["dump_id", "piece"]
    )
    records_sql = "if(readable, records, NULL) AS records"
    return joined.selectExpr("dump_id", "file_path", "first_no", records_sql)
