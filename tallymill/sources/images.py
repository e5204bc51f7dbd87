"""Read image files into rows of pixel data. Each file is decoded by the task that reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.image_codecs import decode_image
from tallymill.functions.text import parent_folder
from tallymill.operators.columns import with_column_no_pushdown
from tallymill.operators.ranking import number_rows
from tallymill.sources.files import list_files, filter_hidden_files, with_content


def decode_images(files: DataFrame) -> DataFrame:
    """Decode rows of ``scan_id``, ``file_path`` and ``content`` into scans.

    The format is detected from the content, and pixels are null if decoding fails. Only files
    whose base name starts with a dot are excluded.
    """
    image = decode_image(files.sparkSession, F.col("content"))
    folder = parent_folder(F.col("file_path")).alias("folder")
    decoded_df = with_column_no_pushdown(filter_hidden_files(files), "image", image)
    return decoded_df.select("scan_id", "file_path", folder, "image.*")


def read_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files under ``folder`` as scans, numbered in path order; see :func:`decode_images`."""
    listing = number_rows(
        filter_hidden_files(list_files(spark, folder)), [], ["file_path"]
    )
    listing = listing.selectExpr("place AS scan_id", "file_path", "size_bytes")
    return decode_images(with_content(listing, folder))
