"""Read the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "shop_orders": """order_id bigint, dataset string, user_id bigint, book_id bigint, quantity int,
        unit_price string, order_time string, received_at timestamp_ntz""",
    "shop_users": """row_id bigint, dataset string, user_id bigint, full_name string,
        address string, phone string, email string, received_at timestamp_ntz""",
    "shop_books": """row_id bigint, dataset string, book_id bigint, title string, author string,
        genre string, publisher string, pub_year string, received_at timestamp_ntz""",
    "shop_files": "file_path string, content binary",
    "catalog_dumps": "dump_id bigint, body string, received_at timestamp_ntz",
    "stored_files": "file_path string, content binary, modified_at timestamp_ntz",
    "mine_rows": """row_id bigint, sheet_id bigint, date_text string,
        cells array<struct<mine: string, reading: string>>, received_at timestamp_ntz""",
    "sheet_exports": "export_id bigint, tab_id bigint, body string, exported_at timestamp_ntz",
    "detector_requests": """request_id bigint, sheet_id bigint, mine string, detector string,
        threshold double, window_rows int, side string""",
    "digit_samples": "sample_id bigint, split_name string, pixels array<int>, label int",
    "digit_scans": """scan_id bigint, folder string, height int, width int, channels int,
        pixels array<int>, received_at timestamp_ntz""",
    "digit_model": "tensor_name string, shape array<int>, weights array<float>",
    "manual_orders": "order_id bigint, dataset string, order_time string",
    "scan_files": "file_id bigint, file_path string, content binary",
    "events": "event_id bigint, user_id bigint, value double",
}

# Parquet is split by row group. Below this many bytes per core, most cores are left idle.
_BYTES_PER_CORE = 16 << 20
_MIN_TASK_BYTES = 128 << 10
# Spark streams shuffle output for up to this many partitions. Above it, map tasks buffer in memory.
_MAX_STREAMED_TASKS = 200


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Select the columns in ``schema``, or raise an error listing all missing or mistyped ones."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise ValueError(f"{name}: {'; '.join(errors)}")
    return df.selectExpr(*expected_types)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table and validate it against its declared schema."""
    return require_columns(
        spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name
    )


def get_scan_size_bytes(scan: DataFrame) -> int:
    """Return the size of a scan's input files from Spark's plan statistics."""
    return int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def get_small_scan_task_count(scan: DataFrame) -> int | None:
    """Return a task count for a scan too small to use all cores on its own, otherwise None."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = get_scan_size_bytes(scan)
    num_tasks = min(num_cores, math.ceil(size_bytes / _MIN_TASK_BYTES))
    return (
        num_tasks
        if num_tasks > 1 and size_bytes < num_cores * _BYTES_PER_CORE
        else None
    )


def spread(scan: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Repartition a scan with too few row groups across the cores before expensive per-row work.

    Rows are hash-partitioned by id and file row index, which is deterministic and spreads out
    duplicates. A table large enough to saturate the cluster is not shuffled, unless the work fans
    out its rows and ``min_tasks`` (capped at 200) exceeds the scan's partition count.
    """
    num_tasks = get_small_scan_task_count(scan)
    requested_tasks = min(min_tasks or 0, _MAX_STREAMED_TASKS)
    if requested_tasks and requested_tasks > (num_tasks or scan.rdd.getNumPartitions()):
        num_tasks = requested_tasks
    return (
        scan.repartition(num_tasks, scan.columns[0], "_metadata.row_index")
        if num_tasks
        else scan
    )


def require_one_source(data_dir: str | None, folder: str | None) -> None:
    """Validate that exactly one of ``data_dir`` (tables) and ``folder`` (raw files) is set."""
    if not data_dir and not folder:
        raise ValueError(
            "no source is set: give data_dir (the tables) or folder (real files)"
        )
    if data_dir and folder:
        raise ValueError("give either data_dir or folder, not both")
