"""Read CSV files with unknown schemas, inferring column types from all their values.

Spark's built-in inference requires one header for all files, and one task per file for multiline
fields. Here each source has its own schema and is read in pieces by any number of tasks. Only a
small bitmask per piece and column is shuffled; the records of uncompressed files are never
shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import csv_text, csv_types
from tallymill.functions.text import null_if_token
from tallymill.operators.columns import (
    with_column_no_pushdown,
    with_sql_columns,
    alias_exprs,
)
from tallymill.operators.joins import Lookup, union_all
from tallymill.scratch import materialize
from tallymill.sources.csv_pieces import (
    PIECE_BYTES,
    DECOMPRESSORS,
    read_csv_pieces,
    read_compressed_csv_pieces,
)
from tallymill.sources.files import list_files, filter_hidden_files

# The raw fields, padded or truncated to the header's width.
_PADDED = "if(size(raw) = width, raw, slice(raw, 1, width) || array_repeat('', width - size(raw)))"
# The header's names, each prefixed with its zero-based occurrence index to distinguish duplicates.
_LABELS = """transform(header, (name, i) ->
    (i - size(array_remove(slice(header, 1, i), name))) || ':' || name)"""
_COMPRESSED = rf"\.csv\.(?:{'|'.join(DECOMPRESSORS)})\z"

# Maximum number of columns in a table's merged schema.
MAX_COLUMNS = 10_000


class TypedCsv(NamedTuple):
    # One row per source and column: source, column_no, column_name and column_type.
    schemas: DataFrame
    # One row per record: source, record_no, and ``cells`` with a typed value for each column.
    records: DataFrame
    # One row per source that failed to parse, with its ``problem``.
    unreadable: DataFrame


def sources_from_table(
    rows: DataFrame, source: str, content: str, decimal_mark: str
) -> DataFrame:
    """Return one piece per CSV document in a table. ``source`` and ``content`` may be SQL."""
    pieces = rows.selectExpr(
        f"{source} AS source", "0L AS piece", f"binary({content}) AS content"
    )
    return _with_decimal_mark(pieces, decimal_mark)


def sources_from_files(
    spark: SparkSession,
    folder: str,
    decimal_mark: str = ".",
    piece_bytes: int = PIECE_BYTES,
    delimiter: str = ",",
) -> DataFrame:
    """Read all CSV files under ``folder`` in pieces, using each relative path as the source.

    Matches files ending in ``.csv``, ``.csv.gz``, ``.csv.bz2`` or ``.csv.xz``.
    """
    listing = filter_hidden_files(list_files(spark, folder)).drop("modified_at")
    uncompressed = listing.filter("endswith(file_path, '.csv')")
    pieces = read_csv_pieces(uncompressed, folder, piece_bytes, delimiter)
    if not (
        compressed := listing.filter(F.col("file_path").rlike(_COMPRESSED))
    ).isEmpty():
        pieces = union_all(
            pieces,
            read_compressed_csv_pieces(compressed, folder, piece_bytes, delimiter),
        )
    return _with_decimal_mark(
        pieces.selectExpr("file_path AS source", "piece", "content"), decimal_mark
    )


def _with_decimal_mark(pieces: DataFrame, decimal_mark: str) -> DataFrame:
    if decimal_mark not in csv_types.DECIMAL_MARKS:
        raise ValueError("the decimal mark must be a point or a comma")
    return pieces.withColumn("mark", F.lit(decimal_mark))


def _split_records(pieces: DataFrame, delimiter: str) -> DataFrame:
    text = F.col("text")
    problem = (
        F.when(F.isnull("content"), "cannot be unpacked")
        .when(text.isNull(), "not UTF-8")
        .when(text.rlike(r"^(?:\r?\n)*+\z"), "no header")
        .when(~csv_text.is_well_formed(text, delimiter), "malformed quoting")
    )
    decoded = with_column_no_pushdown(
        pieces, "text", csv_text.decode_utf8(F.col("content"))
    )
    decoded = decoded.withColumns(
        {"problem": problem, "header": csv_text.header(text, delimiter)}
    )
    parsed = decoded.withColumn("records", csv_text.records(text, delimiter)).drop(
        "content", "text"
    )
    return materialize(with_sql_columns(parsed, record_count="bigint(size(records))"))


def _fields(parsed: DataFrame, delimiter: str, *keep: str) -> DataFrame:
    """Explode to one row per record, with its index in the piece (``place``) and ``raw`` fields."""
    records = parsed.selectExpr(
        "source",
        "mark",
        *keep,
        "size(header) AS width",
        "posexplode(records) AS (place, record)",
    )
    return records.withColumn(
        "raw", csv_text.split_raw_fields(F.col("record"), delimiter)
    ).drop("record")


def _value(raw: Column) -> Column:
    return null_if_token(csv_text.unquote(raw))


def _infer_allowed_types(
    parsed: DataFrame, text_columns: Sequence[str], delimiter: str
) -> DataFrame:
    """Infer the ``allowed`` types per source and column, and whether the source ``has_records``."""
    fields = _fields(parsed, delimiter)
    fields = fields.selectExpr(
        "source", "mark", f"posexplode({_PADDED}) AS (column_no, raw)"
    )
    fields = fields.withColumn("field", _value(F.col("raw")))
    inferred = fields.withColumn(
        "allowed", csv_types.allowed_types(F.col("field"), F.col("mark"))
    )
    headers = parsed.filter("piece = 0")
    headers = headers.selectExpr("source", "posexplode(header) AS (column_no, name)")
    override_mask = F.when(
        F.col("name").isin(list(text_columns)), csv_types.STRING_ONLY_MASK
    )
    headers = headers.withColumn(
        "allowed", override_mask.otherwise(csv_types.ALL_TYPES_MASK)
    )
    inferred = inferred.groupBy("source", "column_no").agg(
        *alias_exprs(allowed="bit_and(allowed)")
    )
    grouped = union_all(headers, inferred).groupBy("source", "column_no")
    return grouped.agg(
        *alias_exprs(
            column_name="max(name)",
            allowed="bit_and(allowed)",
            has_records="any(name IS NULL)",
        )
    )


def _narrowest_column_type() -> Column:
    return csv_types.narrowest_type(F.col("allowed")).alias("column_type")


def _compute_record_offsets(parsed: DataFrame) -> DataFrame:
    """Compute the offset of each piece's first record within its source."""
    running_total = "sum(record_count) OVER (PARTITION BY source ORDER BY piece)"
    return parsed.selectExpr(
        "source", "piece", f"{running_total} - record_count AS first_no"
    )


def _number_records(pieces: DataFrame, delimiter: str, *keep: str) -> DataFrame:
    """Explode pieces into records, numbering them from each piece's ``first_no`` offset."""
    return with_sql_columns(
        _fields(pieces, delimiter, "first_no", *keep), record_no="first_no + place"
    )


def _aggregate_columns(schemas: DataFrame) -> DataFrame:
    columns_sql = (
        "sort_array(collect_list(struct(column_no, column_name, column_type)))"
    )
    return schemas.groupBy("source").agg(*alias_exprs(columns=columns_sql))


def import_csv(
    pieces: DataFrame, text_columns: Sequence[str] = (), delimiter: str = ","
) -> TypedCsv:
    """Infer each source's schema from all its values and cast its records.

    A source's first record is its header. Blank lines and extra fields are ignored, and missing
    fields and null tokens become null. ``text_columns`` are always read as strings. If any piece
    is not well-formed UTF-8, the whole source is unreadable.
    """
    parsed = _split_records(pieces, delimiter)
    errors_by_source = parsed.filter("problem IS NOT NULL").groupBy("source")
    unreadable = Lookup.of(errors_by_source.agg(*alias_exprs(problem="max(problem)")))
    readable = unreadable.join(parsed, ["source"], "left_anti")
    allowed = _infer_allowed_types(readable, text_columns, delimiter)
    schemas = materialize(
        allowed.select("source", "column_no", "column_name", _narrowest_column_type())
    )
    types = _aggregate_columns(schemas).selectExpr(
        "source", "columns.column_type AS types"
    )
    offsets = Lookup.of(_compute_record_offsets(parsed).join(types, "source"))
    records = _number_records(
        offsets.join(parsed, ["source", "piece"]), delimiter, "types"
    )
    values = F.transform(F.expr(_PADDED), _value)
    cells = F.zip_with(values, "types", csv_types.typed_value).alias("cells")
    return TypedCsv(
        schemas, records.select("source", "record_no", cells), unreadable.rows
    )


def to_long_table(records: DataFrame, schemas: DataFrame) -> DataFrame:
    """Unpivot all sources to one row per record and column, with a value column for each type."""
    joined = Lookup.of(_aggregate_columns(schemas)).join(records, ["source"])
    cells = joined.selectExpr(
        "source", "record_no", "inline(arrays_zip(columns, cells))"
    )
    return cells.select("source", "record_no", "columns.*", "cells.*")


def _expand_columns(
    records: DataFrame,
    schema: Sequence[Row],
    value: Callable[[int, str], Column],
    *keep: str,
) -> DataFrame:
    """Select one column per schema row, suffixing duplicate names with ``.1``, ``.2``, etc."""
    used_names = {name.lower() for name in keep}
    columns = []
    for column in sorted(schema, key=lambda column: column.column_no):
        base_name = column.column_name
        candidates = itertools.chain(
            [base_name], (f"{base_name}.{n}" for n in itertools.count(1))
        )
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        columns.append(value(column.column_no, column.column_type).alias(name))
    return records.select(*keep, *columns)


def to_wide_table(records: DataFrame, schemas: DataFrame, source: str) -> DataFrame:
    """Return one source's ``record_no`` and typed columns. The source filter is pushed down."""
    source_filter = F.col("source") == source
    if not (schema := schemas.filter(source_filter).collect()):
        raise ValueError(f"no readable source is named {source}")

    def get_cell_value(column_no: int, dtype: str) -> Column:
        return F.col("cells")[column_no][f"{dtype}_value"]

    return _expand_columns(
        records.filter(source_filter), schema, get_cell_value, "record_no"
    )


def _merge_schemas(parsed: DataFrame, allowed: DataFrame) -> list[Row]:
    """Merge the columns of all sources by ``label``, in order of first appearance."""
    num_sources = parsed.filter("record_count > 0").select("source").distinct().count()
    occurrence = (
        "row_number() OVER (PARTITION BY source, column_name ORDER BY column_no) - 1"
    )
    labelled = with_sql_columns(allowed, label=f"({occurrence}) || ':' || column_name")
    nullability_mask = f"if(count_if(has_records) = {num_sources}, {csv_types.ALL_TYPES_MASK}, {csv_types.NULLABLE_TYPES_MASK})"
    merged = labelled.groupBy("label", "column_name").agg(
        *alias_exprs(
            first="min(struct(source, column_no))",
            allowed=f"bit_and(allowed) & {nullability_mask}",
        )
    )
    ordered = merged.orderBy("first").select(
        "label", "column_name", _narrowest_column_type()
    )
    if len(columns := ordered.take(MAX_COLUMNS + 1)) > MAX_COLUMNS:
        raise ValueError(
            f"the files have over {MAX_COLUMNS} different columns: import them apart"
        )
    return [
        Row(column_no=index, **column.asDict()) for index, column in enumerate(columns)
    ]


def read_csv_table(
    spark: SparkSession,
    folder: str,
    decimal_mark: str = ".",
    text_columns: Sequence[str] = (),
    piece_bytes: int = PIECE_BYTES,
    delimiter: str = ",",
    merge_headers: bool = False,
) -> DataFrame:
    """Read the CSV files under ``folder`` as one typed table, with ``file_path`` and ``record_no``.

    Follows the rules of :func:`import_csv`, but infers types across all files, which must all be
    readable and have the same header. Only the columns that a query uses are cast.

    With ``merge_headers``, files may add, drop and reorder columns. Columns are matched by name,
    and duplicate names by occurrence. A column missing from a file is null, like any missing value.
    """
    parsed = _split_records(
        sources_from_files(spark, folder, decimal_mark, piece_bytes, delimiter),
        delimiter,
    )
    if (
        error_row := parsed.filter("problem IS NOT NULL")
        .select("source", "problem")
        .first()
    ):
        raise ValueError(": ".join(error_row))
    if (
        not merge_headers
        and len(headers := parsed.select("header").distinct().take(2)) > 1
    ):
        raise ValueError(
            f"the files have different headers: {[row.header for row in headers]}"
        )
    schema = _merge_schemas(
        parsed, _infer_allowed_types(parsed, text_columns, delimiter)
    )

    # Resolve each column's field index (-1 if missing) once per piece rather than once per record.
    labels = F.lit([column.label for column in schema]).cast("array<string>")
    indices = F.transform(
        labels, lambda label: (F.array_position("labels", label) - 1).cast("int")
    )
    pieces = Lookup.of(_compute_record_offsets(parsed)).join(
        parsed, ["source", "piece"]
    )
    pieces = with_column_no_pushdown(
        with_column_no_pushdown(pieces, "labels", _LABELS), "places", indices
    )

    def cast_column(column_no: int, dtype: str) -> Column:
        return csv_types.cast_field(
            _value(F.get("raw", F.col("places")[column_no])), dtype
        )

    records = _number_records(pieces, delimiter, "places").withColumnRenamed(
        "source", "file_path"
    )
    return _expand_columns(records, schema, cast_column, "file_path", "record_no")
