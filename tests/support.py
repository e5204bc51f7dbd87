"""Test helpers for reading, writing and comparing tables."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP = pa.timestamp("us")
_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()

COLUMNS = {
    "shop_orders": dict(
        order_id=_ID,
        dataset=_TEXT,
        user_id=_ID,
        book_id=_ID,
        quantity=_INT,
        unit_price=_TEXT,
        order_time=_TEXT,
        received_at=_TIMESTAMP,
    ),
    "shop_users": dict(
        row_id=_ID,
        dataset=_TEXT,
        user_id=_ID,
        full_name=_TEXT,
        address=_TEXT,
        phone=_TEXT,
        email=_TEXT,
        received_at=_TIMESTAMP,
    ),
    "shop_books": dict(
        row_id=_ID,
        dataset=_TEXT,
        book_id=_ID,
        title=_TEXT,
        author=_TEXT,
        genre=_TEXT,
        publisher=_TEXT,
        pub_year=_TEXT,
        received_at=_TIMESTAMP,
    ),
    "shop_files": dict(file_path=_TEXT, content=pa.binary()),
    "catalog_dumps": dict(dump_id=_ID, body=_TEXT, received_at=_TIMESTAMP),
    "stored_files": dict(file_path=_TEXT, content=pa.binary(), modified_at=_TIMESTAMP),
    "mine_rows": dict(
        row_id=_ID,
        sheet_id=_ID,
        date_text=_TEXT,
        cells=pa.list_(pa.struct(dict(mine=_TEXT, reading=_TEXT))),
        received_at=_TIMESTAMP,
    ),
    "sheet_exports": dict(
        export_id=_ID, tab_id=_ID, body=_TEXT, exported_at=_TIMESTAMP
    ),
    "detector_requests": dict(
        request_id=_ID,
        sheet_id=_ID,
        mine=_TEXT,
        detector=_TEXT,
        threshold=pa.float64(),
        window_rows=_INT,
        side=_TEXT,
    ),
    "digit_samples": dict(
        sample_id=_ID, split_name=_TEXT, pixels=pa.list_(_INT), label=_INT
    ),
    "digit_scans": dict(
        scan_id=_ID,
        folder=_TEXT,
        height=_INT,
        width=_INT,
        channels=_INT,
        pixels=pa.list_(_INT),
        received_at=_TIMESTAMP,
    ),
    "digit_model": dict(
        tensor_name=_TEXT, shape=pa.list_(_INT), weights=pa.list_(pa.float32())
    ),
    "manual_orders": dict(order_id=_ID, dataset=_TEXT, order_time=_TEXT),
    "scan_files": dict(file_id=_ID, file_path=_TEXT, content=pa.binary()),
    "events": dict(event_id=_ID, user_id=_ID, value=pa.float64()),
}


def write_table(folder, name, rows, file_name=None):
    """Write tuples to Parquet as the input table ``name`` and return the folder path."""
    records = [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]
    Path(folder).mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(records, pa.schema(COLUMNS[name]))
    pq.write_table(table, Path(folder) / f"{file_name or name}.parquet")
    return str(folder)


@cache
def table_rows(folder, name):
    """Read an input table as a list of tuples."""
    table = pq.read_table(Path(folder) / f"{name}.parquet", columns=list(COLUMNS[name]))
    return [tuple(row.values()) for row in table.to_pylist()]


def write_tree(folder, files):
    """Write ``(path, content, ...)`` rows as files on disk and return the folder path."""
    for path, content, *_ in files:
        file = Path(folder) / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    return str(folder)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def read_partitioned_table(spark, path):
    """Read a table partitioned by ``dataset`` or its hash, with ``dataset`` as the first column."""
    df = spark.read.parquet(str(path)).drop("bucket")
    return df.select("dataset", *df.drop("dataset").columns)


def _sort_key(row):
    exact_values = [
        repr(v) for v in row if v is not None and not isinstance(v, (float, list))
    ]
    return exact_values, [round(v, 4) for v in row if isinstance(v, float)], repr(row)


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return a == b


def assert_rows(df, expected, tolerance=1e-7):
    """Assert that ``df`` matches ``expected`` in any order; floats may differ by ``tolerance``."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def run_sql(folder, sql):
    """Run a DuckDB query over the tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, folder, sql):
    columns, rows = run_sql(folder, sql)
    assert df.columns == columns
    assert_rows(df, rows)
