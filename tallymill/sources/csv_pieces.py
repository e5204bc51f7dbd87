"""Read CSV files of any size in pieces, each a standalone CSV document with the file's header.

A line may start inside a quoted field, so record boundaries depend on all preceding text. Tasks
therefore first compute each block's final quote state for both possible initial states. Chaining
those results across a file gives its exact record boundaries without any task reading all of it.

Compressed files are not splittable, so a single task decompresses each one, a piece at a time.
"""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
import itertools
import lzma
import re
import zlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from tallymill.functions.csv_text import WELL_FORMED, with_delimiter
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.joins import union_all
from tallymill.scratch import materialize
from tallymill.sources.files import split_into_blocks, map_files

PIECE_BYTES = 16 << 20

# Maps each file extension to its decompressor.
DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open, "xz": lzma.open}

# Fold over a file's blocks in order, collecting the offsets of those that start outside quotes. A
# file that ends inside quotes is malformed anyway, so split it at every block to keep pieces small.
_SPLIT_OFFSETS_SQL = """aggregate(
    blocks,
    struct(false AS quoted, slice(blocks.first, 1, 0) AS cuts),
    (walk, block) -> struct(
        if(walk.quoted, block.stays_quoted, block.gets_quoted) AS quoted,
        if(walk.quoted, walk.cuts, array_append(walk.cuts, block.first)) AS cuts),
    walk -> array_distinct(if(walk.quoted, blocks.first, walk.cuts)))"""


def _ends_inside_quotes(lines: bytes, starts_quoted: bool, delimiter: str) -> bool:
    well_formed_pattern = with_delimiter(WELL_FORMED, delimiter).encode()
    return not re.fullmatch(
        well_formed_pattern, b'"' + lines if starts_quoted else lines
    )


def _find_line_start(file: io.BufferedReader, offset: int) -> int:
    if offset == 0:
        return 0
    file.seek(offset - 1)
    return offset - 1 + len(file.readline())


def _find_header_end(file: io.BufferedIOBase, delimiter: str) -> int:
    file.seek(0)
    in_quotes = False
    for line_no, line in enumerate(file):
        line = line if line_no else line.removeprefix(codecs.BOM_UTF8)
        in_quotes = _ends_inside_quotes(line, in_quotes, delimiter)
        if not in_quotes and line not in (b"\n", b"\r\n"):
            return file.tell()
    return 0


def _scan_quote_states(
    raw: io.RawIOBase, block: dict, delimiter: str
) -> Iterator[dict]:
    file = io.BufferedReader(raw)
    start = block["start"]
    aligned_start = _find_line_start(file, start)
    aligned_end = _find_line_start(file, start + block["size_bytes"])
    file.seek(aligned_start)
    lines = file.read(aligned_end - aligned_start)
    lines = lines if start else lines.removeprefix(codecs.BOM_UTF8)
    yield {
        "first": aligned_start,
        "gets_quoted": _ends_inside_quotes(lines, False, delimiter),
        "stays_quoted": _ends_inside_quotes(lines, True, delimiter),
        "header_end": 0 if start else _find_header_end(file, delimiter),
    }


def _compute_ranges(
    listing: DataFrame, folder: str, piece_bytes: int, delimiter: str
) -> DataFrame:
    """Compute record-aligned byte ranges as a start offset (``piece``) and ``size_bytes``."""
    files = listing.withColumnRenamed("size_bytes", "file_bytes")
    blocks = split_into_blocks(listing, piece_bytes)
    scan_schema = (
        "first bigint, gets_quoted boolean, stays_quoted boolean, header_end bigint"
    )
    sorted_blocks_sql = (
        "sort_array(collect_list(struct(first, start, gets_quoted, stays_quoted)))"
    )
    scan_block = partial(_scan_quote_states, delimiter=delimiter)
    scanned = map_files(blocks, folder, scan_block, scan_schema).groupBy(*files.columns)
    scanned = scanned.agg(
        *alias_exprs(blocks=sorted_blocks_sql, header_end="max(header_end)")
    )
    is_valid_split = "cut = 0 OR cut >= header_end AND cut < file_bytes"
    range_sql = "struct(cut AS piece, coalesce(get(cuts, i + 1), file_bytes) - cut AS size_bytes)"
    return with_sql_columns(
        scanned, cuts=f"filter({_SPLIT_OFFSETS_SQL}, cut -> {is_valid_split})"
    ).selectExpr(
        *files.columns,
        "header_end",
        f"inline(transform(cuts, (cut, i) -> {range_sql}))",
    )


def _read_piece(file: io.RawIOBase, piece: dict) -> Iterator[dict]:
    header = file.read(piece["header_end"]) if piece["piece"] else b""
    file.seek(piece["piece"])
    yield {"content": header + file.read(piece["size_bytes"])}


def compute_csv_ranges(
    listing: DataFrame,
    folder: str,
    piece_bytes: int = PIECE_BYTES,
    delimiter: str = ",",
) -> DataFrame:
    """Compute the byte ranges of the listed files' pieces, so a job can choose which to read."""
    small_file_ranges = with_sql_columns(
        listing.filter(f"size_bytes <= {piece_bytes}"), piece="0L", header_end="0L"
    )
    large_files = listing.filter(f"size_bytes > {piece_bytes}")
    if large_files.isEmpty():
        return small_file_ranges
    large_file_ranges = _compute_ranges(large_files, folder, piece_bytes, delimiter)
    return union_all(
        small_file_ranges, materialize(large_file_ranges.drop("file_bytes"))
    )


def read_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read each range from :func:`compute_csv_ranges` into ``content``, prepending the header."""
    return map_files(ranges, folder, _read_piece, "content binary")


def read_csv_pieces(
    listing: DataFrame,
    folder: str,
    piece_bytes: int = PIECE_BYTES,
    delimiter: str = ",",
) -> DataFrame:
    """Read the listed files as rows of ``content``, with ``piece`` ascending from 0 in each file.

    The pieces preserve the file's records and their order. A file is well-formed UTF-8 if and only
    if every piece is.
    """
    contents = read_ranges(
        compute_csv_ranges(listing, folder, piece_bytes, delimiter), folder
    )
    return contents.drop("size_bytes", "header_end")


def _find_split_offsets(
    file: io.BufferedIOBase, piece_bytes: int, delimiter: str
) -> list[int]:
    """Return the end offset of each piece, using the same rule as ``_SPLIT_OFFSETS_SQL``."""
    in_quotes = False
    all_offsets = []
    unquoted_offsets = []
    while lines := file.read(piece_bytes) + file.readline():
        lines = lines if all_offsets else lines.removeprefix(codecs.BOM_UTF8)
        in_quotes = _ends_inside_quotes(lines, in_quotes, delimiter)
        all_offsets.append(file.tell())
        if not in_quotes:
            unquoted_offsets.append(file.tell())
    return all_offsets if in_quotes else unquoted_offsets


def _is_corruption_error(error: Exception) -> bool:
    """Return whether the data is corrupt. Storage errors must fail the task so it is retried."""
    corruption_errors = (EOFError, gzip.BadGzipFile, zlib.error, lzma.LZMAError)
    return isinstance(error, corruption_errors) or error.args == (
        "Invalid data stream",
    )


def _decompress_file(
    raw: io.RawIOBase, listed: dict, piece_bytes: int, delimiter: str
) -> Iterator[dict]:
    # Find the split offsets first to avoid buffering text while a quote remains unclosed.
    with DECOMPRESSORS[listed["file_path"].rpartition(".")[2]](
        io.BufferedReader(raw, 1 << 20)
    ) as file:
        try:
            split_offsets = _find_split_offsets(file, piece_bytes, delimiter)
        except Exception as error:
            if not _is_corruption_error(error):
                raise
            yield {"piece": 0, "content": None}
            return
        header_end = _find_header_end(file, delimiter)
        end_offsets, header = [
            offset for offset in split_offsets if offset >= header_end
        ] or [0], b""
        file.seek(0)
        for start, end in itertools.pairwise([0, *end_offsets]):
            content = header + file.read(end - start)
            header = content[:header_end]
            yield {"piece": start, "content": content}


def read_compressed_csv_pieces(
    listing: DataFrame,
    folder: str,
    piece_bytes: int = PIECE_BYTES,
    delimiter: str = ",",
) -> DataFrame:
    """Like :func:`read_csv_pieces`, for files with an extension in ``DECOMPRESSORS``.

    The pieces are rebalanced across partitions so that one file is parsed in parallel. A file that
    cannot be fully decompressed produces a single piece with null ``content``.
    """
    decompress = partial(_decompress_file, piece_bytes=piece_bytes, delimiter=delimiter)
    pieces = map_files(
        listing, folder, decompress, "piece bigint, content binary", batch_rows=1
    )
    return pieces.drop("size_bytes").hint("rebalance", "file_path", "piece")
