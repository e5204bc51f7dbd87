"""Split files containing one large bracketed array into pieces, each a standalone array.

Whether a comma separates two records depends on all preceding text: it may be inside a string, and
a quote may be escaped. Each task therefore summarises its block for every possible initial state.
Prefix scans over those summaries then give each block's actual state and nesting depth, and hence
its first record separator, without any task reading more than its own block.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tallymill.operators.columns import with_sql_columns
from tallymill.operators.joins import union_all
from tallymill.scratch import materialize
from tallymill.sources.files import split_into_blocks, map_files

# ``ways`` has one scan result per initial state, indexed by ``2 * escaped + quoted``.
_BLOCK_SUMMARY_SCHEMA = """last_plain bigint,
    ways array<struct<quotes: bigint, rise: bigint, comma: bigint, comma_depth: bigint>>"""

_PARTITION_BY_FILE = "PARTITION BY file_path"
_PRECEDING_BLOCKS_WINDOW = f"OVER ({_PARTITION_BY_FILE} ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _scan_block(block: bytes, start: int, escaped: bool, quoted: bool) -> dict:
    """Return the unescaped quote count, net depth change, and first least-nested comma."""
    masked = (
        (b" " + block[1:] if escaped else block)
        .replace(b"\\\\", b"  ")
        .replace(b'\\"', b"  ")
    )
    byte_values = np.frombuffer(masked, np.uint8)
    token_offsets = np.flatnonzero(
        np.isin(np.arange(256), list(b'"[]{},'))[byte_values]
    )
    tokens = byte_values[token_offsets]
    is_quote = tokens == ord('"')
    outside_quotes = (np.cumsum(is_quote) + quoted) % 2 == 0
    depth_deltas = outside_quotes * (
        np.isin(tokens, list(b"[{")).astype(int) - np.isin(tokens, list(b"]}"))
    )
    summary = {"quotes": is_quote.sum(), "rise": depth_deltas.sum()}
    if (is_comma := outside_quotes & (tokens == ord(","))).any():
        depths = np.cumsum(depth_deltas)[is_comma]
        summary |= {
            "comma": start + token_offsets[is_comma][depths.argmin()],
            "comma_depth": depths.min(),
        }
    return summary


def _summarise_block(file: io.RawIOBase, block: dict) -> Iterator[dict]:
    file.seek(start := block["start"])
    content = file.read(block["size_bytes"])
    stripped_length = len(content.rstrip(b"\\"))
    states = itertools.product([False, True], repeat=2)
    yield {
        "last_plain": start + stripped_length - 1 if stripped_length else None,
        "ways": [_scan_block(content, start, *state) for state in states],
    }


def _compute_ranges(listing: DataFrame, folder: str, piece_bytes: int) -> DataFrame:
    """Compute record-aligned byte ranges, each from ``piece`` to the next split or end of file.

    A file with unbalanced quotes or brackets is malformed and produces one empty range.
    """
    blocks = map_files(
        split_into_blocks(listing, piece_bytes),
        folder,
        _summarise_block,
        _BLOCK_SUMMARY_SCHEMA,
    )
    blocks = with_sql_columns(
        blocks,
        escaped=f"int((start - nvl(max(last_plain) {_PRECEDING_BLOCKS_WINDOW}, -1) - 1) % 2)",
    )
    blocks = with_sql_columns(
        blocks,
        quoted=f"int(nvl(sum(ways[2 * escaped].quotes) {_PRECEDING_BLOCKS_WINDOW}, 0) % 2)",
    )
    blocks = with_sql_columns(blocks, way="ways[2 * escaped + quoted]")
    blocks = with_sql_columns(
        blocks,
        depth=f"nvl(sum(way.rise) {_PRECEDING_BLOCKS_WINDOW}, 0)",
        paired=f"sum(way.quotes) OVER ({_PARTITION_BY_FILE}) % 2 = 0 AND sum(way.rise) OVER ({_PARTITION_BY_FILE}) = 0",
    )
    split_offset_sql = "if(paired AND depth + way.comma_depth = 1, way.comma + 1, NULL)"
    splits = with_sql_columns(
        blocks, piece=f"explode(array(if(start = 0, 0L, NULL), {split_offset_sql}))"
    )
    end_offset_sql = (
        f"nvl(lead(piece) OVER ({_PARTITION_BY_FILE} ORDER BY piece), file_bytes)"
    )
    ranges = with_sql_columns(
        splits.filter("piece IS NOT NULL"),
        size_bytes=f"if(paired, {end_offset_sql} - piece, 0)",
    )
    return ranges.select(*listing.columns, "piece", "file_bytes")


def _read_piece(file: io.RawIOBase, piece: dict) -> Iterator[dict]:
    file.seek(piece["piece"])
    records = file.read(piece["size_bytes"])
    prefix = b"[" * (piece["piece"] > 0)
    suffix = b"]" * (file.tell() < piece["file_bytes"])
    content = prefix + (records.removesuffix(b",") if suffix else records) + suffix
    # Once wrapped in brackets, a missing record next to a stray comma would parse as an empty array.
    is_missing_record = (prefix or suffix) and not content.strip(
        b"[] \t\r\n\xef\xbb\xbf"
    )
    yield {"content": b"" if is_missing_record else content}


def read_array_pieces(listing: DataFrame, folder: str, piece_bytes: int) -> DataFrame:
    """Read the listed files as rows of ``content``, with ``piece`` ascending from 0 in each file.

    Strings follow JSON syntax: double quotes and backslash escapes. The pieces preserve the file's
    records and their order. A file is a well-formed array of records if and only if every piece is.
    """
    small_files = listing.filter(f"size_bytes <= {piece_bytes}")
    pieces = with_sql_columns(small_files, piece="0L", file_bytes="size_bytes")
    if not (large_files := listing.filter(f"size_bytes > {piece_bytes}")).isEmpty():
        pieces = union_all(
            pieces, materialize(_compute_ranges(large_files, folder, piece_bytes))
        )
    return map_files(pieces, folder, _read_piece, "content binary").drop(
        "size_bytes", "file_bytes"
    )
