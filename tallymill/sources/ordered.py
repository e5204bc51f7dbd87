"""Read Parquet with Spark's native reader, adding each row's position within its file.

Row order matters here: it determines which row deduplication keeps and what a moving window
contains. The reader adds ``file_path``, the file's absolute path, and a zero-based ``record_no``.
For CSV files, see :func:`typed_csv.read_csv_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import uri_path


def read_parquet_in_order(
    spark: SparkSession, *paths: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet files of any size, split across tasks by row group, without a shuffle."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(*paths)
    file_path = uri_path(F.col("_metadata.file_path")).alias("file_path")
    return df.select(file_path, F.col("_metadata.row_index").alias("record_no"), "*")
