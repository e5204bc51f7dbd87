"""Read ``DATA<number>`` folders from storage, splitting large files into pieces for parsing."""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.columns import with_sql_columns
from tallymill.scratch import materialize
from tallymill.sources import shop_files
from tallymill.sources.csv_pieces import PIECE_BYTES, read_csv_pieces
from tallymill.sources.files import (
    StoredFile,
    resolve_filesystem,
    map_files,
    repartition_by_size,
)
from tallymill.sources.filesystem import qualify_path
from tallymill.sources.shop_files import BOOKS, ORDERS, PARSERS, USERS, ShopInputs
from tallymill.sources.shop_source import scan_shop_files


def _compute_row_group_ranges(
    listing: DataFrame, root: str, piece_bytes: int
) -> DataFrame:
    """Return row group ranges ``[piece, end)``. A file without a footer gets one empty range."""

    def iter_ranges(file: io.RawIOBase, file_info: dict) -> Iterator[dict]:
        try:
            num_row_groups = pq.ParquetFile(file).num_row_groups
        except shop_files.PARSE_ERRORS:
            num_row_groups = 0
        step = max(1, num_row_groups * piece_bytes // max(file_info["size_bytes"], 1))
        for start in range(0, max(num_row_groups, 1), step):
            yield {"piece": start, "end": min(start + step, num_row_groups)}

    pieces = map_files(listing, root, iter_ranges, "piece bigint, end bigint")
    return repartition_by_size(
        materialize(
            with_sql_columns(pieces, size_bytes=f"least(size_bytes, {piece_bytes}L)")
        )
    )


def read_shop_folders(
    spark: SparkSession,
    folder: str,
    dataset: str | None = None,
    only: str | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> ShopInputs:
    """Read the shop inputs in ``folder``, optionally for one ``dataset`` or file name (``only``).

    Small files are parsed by the task that lists them. Larger files are read in pieces of about
    ``piece_bytes``, so a very large shop is parsed in parallel. Piece size does not affect results.
    """
    root = qualify_path(spark, folder)

    def read_row_groups(piece: dict) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        with StoredFile(
            filesystem, posixpath.join(base_path, piece["file_path"])
        ) as file:
            yield from shop_files.read_order_batches(
                file, range(piece["piece"], piece["end"])
            )

    large_file_parsers = {
        USERS: lambda files: shop_files.parse_users(
            read_csv_pieces(files, root, piece_bytes)
        ),
        ORDERS: lambda files: shop_files.parse_orders(
            _compute_row_group_ranges(files, root, piece_bytes), read_row_groups
        ),
        BOOKS: lambda files: shop_files.parse_large_book_files(
            files, root, piece_bytes
        ),
    }

    def scan(content_bytes: int) -> DataFrame:
        files = scan_shop_files(spark, root, content_bytes)
        return files if dataset is None else files.filter(F.col("dataset") == dataset)

    listing = materialize(scan(content_bytes=-1).drop("content"))
    if dataset is not None and listing.isEmpty():
        raise NotADirectoryError(f"{folder} has no files of {dataset}")
    is_large = F.col("size_bytes") > piece_bytes

    def parse(name: str) -> DataFrame:
        matches_name = F.col("file_name") == name
        parsed = PARSERS[name](
            with_sql_columns(
                scan(piece_bytes).filter(matches_name & ~is_large), piece="0L"
            )
        )
        large_files = listing.filter(matches_name & is_large)
        return (
            parsed
            if large_files.isEmpty()
            else parsed.unionByName(large_file_parsers[name](large_files))
        )

    return shop_files.read_inputs(listing, parse, only)
