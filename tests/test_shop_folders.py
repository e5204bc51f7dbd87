import csv
import io
import re
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml

from tallymill.functions.text import NULL_TOKENS
from tallymill.plans import sales_sql, shop_folders
from tallymill.sources.csv_pieces import read_csv_pieces
from tallymill.sources.files import StoredFile, list_files
from tallymill.sources.shop_files import get_folder_status, read_order_batches
from tallymill.sources.shop_folders import read_shop_folders
from tests.support import (
    assert_rows,
    read_partitioned_table,
    collect_rows,
    run_sql,
    table_rows,
    write_table,
    write_tree,
)


def parse_id(text):
    is_int64 = re.fullmatch(r"-?\d+", text or "") and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def read_users(content):
    header, *records = filter(
        None,
        csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True),
    )
    indices = [
        header.index(name) for name in ("id", "name", "address", "phone", "email")
    ]
    for record in records:
        user_id, *fields = (
            None if i >= len(record) or record[i] in NULL_TOKENS else record[i]
            for i in indices
        )
        yield parse_id(user_id), *fields


def read_orders(content):
    columns = ["user_id", "book_id", "quantity", "unit_price", "timestamp"]
    table = pq.read_table(pa.BufferReader(content), columns=columns)
    if not all(pa.types.is_integer(dtype) for dtype in table.schema.types[:3]):
        raise ValueError
    table["quantity"].cast(pa.int32())
    return (tuple(row.values()) for row in table.to_pylist())


class StringScalarLoader(yaml.SafeLoader):
    """YAML loader that preserves non-null scalars as their original strings."""


for tag in ("int", "float", "bool", "timestamp"):
    StringScalarLoader.add_constructor(
        f"tag:yaml.org,2002:{tag}", StringScalarLoader.construct_scalar
    )


def read_books(content):
    entries = yaml.load(content.decode(), StringScalarLoader)
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise ValueError
    for entry in entries:
        fields = {
            key.lstrip(":"): value
            for key, value in entry.items()
            if isinstance(value, str)
        }
        yield parse_id(fields.get("id")), *map(
            fields.get, ("title", "author", "genre", "publisher", "year")
        )


READERS = {
    "users.csv": read_users,
    "orders.parquet": read_orders,
    "books.yaml": read_books,
}


def read_folders(data_dir):
    """Return ``{shop: {file_name: records}}``, with None for unreadable files."""
    shops = {}
    for path, content in table_rows(data_dir, "shop_files"):
        if match := re.fullmatch(r"data/(DATA\d+)/(.*)", path):
            files = shops.setdefault(match[1], {})
            name = match[2]
            if name in READERS:
                try:
                    files[name] = list(READERS[name](content))
                except (ValueError, OSError, csv.Error, yaml.YAMLError):
                    files[name] = None
    return shops


def has_all_readable_files(files):
    return all(files.get(name) is not None for name in READERS)


@pytest.mark.parametrize(
    ("job", "name"),
    list(
        zip(
            [
                shop_folders.read_users_csv,
                shop_folders.read_orders_parquet,
                shop_folders.read_books_yaml,
            ],
            READERS,
        )
    ),
)
def test_reader_parses_records_and_reports_unreadable_files(
    spark, data_dir, tmp_path, job, name
):
    shops = {
        shop: files[name]
        for shop, files in read_folders(data_dir).items()
        if name in files
    }
    expected = [
        (shop, n, *record)
        for shop, records in shops.items()
        for n, record in enumerate(records or [])
    ]
    assert_rows(job(spark, data_dir, str(tmp_path)), expected)
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_files").drop("problem")
    assert_rows(
        unreadable_df,
        [(shop, name) for shop, records in shops.items() if records is None],
    )


def expected_folder_checks(data_dir):
    for shop, files in read_folders(data_dir).items():
        statuses = [
            "missing" if n not in files else "unreadable" if files[n] is None else "ok"
            for n in READERS
        ]
        counts = [
            len(files[name]) if status == "ok" else None
            for name, status in zip(READERS, statuses)
        ]
        yield shop, *statuses, *counts, has_all_readable_files(files)


def test_folder_check(spark, data_dir):
    assert_rows(
        shop_folders.shop_folder_check(spark, data_dir),
        expected_folder_checks(data_dir),
    )


def expected_reports(data_dir, tmp_dir):
    shops = {
        shop: files
        for shop, files in read_folders(data_dir).items()
        if has_all_readable_files(files)
    }
    for table, name in zip(("shop_users", "shop_orders", "shop_books"), READERS):
        records = [
            (shop, *record) for shop, files in shops.items() for record in files[name]
        ]
        write_table(
            tmp_dir,
            table,
            [(n, *record, datetime(2024, 1, 1)) for n, record in enumerate(records)],
        )
    non_null_ids_expr = (
        "list_filter(top_customer_ids, lambda id: id IS NOT NULL) AS top_customer_ids"
    )
    reports = {
        row[0]: row
        for row in run_sql(
            tmp_dir,
            f"SELECT * REPLACE ({non_null_ids_expr}) FROM ({sales_sql.SALES_REPORT})",
        )[1]
    }
    return [
        reports.get(shop, (shop, 0, 0, [], [], None, None, None, 0)) for shop in shops
    ]


def test_sales_report_from_files(spark, data_dir, tmp_path):
    report_df = shop_folders.sales_report_from_files(spark, data_dir, f"{tmp_path}/out")
    assert_rows(report_df, expected_reports(data_dir, tmp_path / "tables"))
    assert len(list(tmp_path.glob("out/**/*.parquet"))) <= 5
    skipped_df = read_partitioned_table(spark, f"{tmp_path}/out/skipped_folders").drop(
        "problems"
    )
    assert_rows(
        skipped_df, [row for row in expected_folder_checks(data_dir) if not row[-1]]
    )


def test_report_from_disk_and_single_dataset_rerun(spark, awkward_dir, tmp_path):
    folder = (
        write_tree(tmp_path / "in", table_rows(awkward_dir, "shop_files")) + "/data"
    )
    expected = expected_reports(awkward_dir, tmp_path / "tables")
    target = f"{tmp_path}/out"
    assert_rows(
        shop_folders.sales_report_from_files(spark, folder=folder, target=target),
        expected,
    )

    write_tree(folder, [("DATA1/books.yaml", b"not a list")])
    rerun_df = shop_folders.sales_report_from_files(
        spark, None, target, folder, dataset="DATA1"
    )
    assert collect_rows(rerun_df) == []
    assert_rows(
        read_partitioned_table(spark, f"{target}/key_figures"),
        [row for row in expected if row[0] != "DATA1"],
    )
    skipped_df = spark.read.parquet(f"{target}/skipped_folders")
    problems_df = skipped_df.filter("dataset = 'DATA1'").select("problems")
    assert collect_rows(problems_df) == [(["books.yaml: not a sequence"],)]


def build_orders_parquet(quantities):
    columns = {
        "user_id": 1,
        "book_id": 2,
        "unit_price": "$1",
        "timestamp": "2024-03-04",
    }
    table = pa.Table.from_pylist(
        [{**columns, "quantity": quantity} for quantity in quantities]
    )
    pq.write_table(table, sink := io.BytesIO(), row_group_size=100)
    return sink.getvalue()


def build_edge_case_files():
    """Build synthetic files with corruption or edge cases located well past the start."""
    header = b"id,name,address,phone,email\n"
    lines = b"1,a,b,2,c\n" * 20
    valid = build_orders_parquet(range(500))
    offset = pq.read_metadata(io.BytesIO(valid)).row_group(3).column(4).data_page_offset
    edge_cases = (
        '2,5" nail,"x\r\n\n3,""y""\n",4\r\n\r\n\ufeff"4,é\n5,"\n","\n\n"\n'.encode()
    )
    return [
        ("data/DATA91/users.csv", header + lines + b'2,"open,b,3,c\n' + lines),
        ("data/DATA92/users.csv", header + lines + b"2,\xff,b,3,c\n" + lines),
        (
            "data/DATA93/users.csv",
            b'\xef\xbb\xbf\n\n"two\nlines",' + header + edge_cases * 9 + b"6",
        ),
        ("data/DATA94/users.csv", header + edge_cases * 9),
        (
            "data/DATA91/orders.parquet",
            valid[:offset] + b"\xff" * 30 + valid[offset + 30 :],
        ),
        ("data/DATA92/orders.parquet", build_orders_parquet([*range(450), 2**40])),
        ("data/DATA93/orders.parquet", valid),
        ("data/DATA94/orders.parquet", b"PAR1 and nothing else"),
    ]


@pytest.mark.parametrize("piece_bytes", [3, 50, 10**9])
def test_results_are_independent_of_chunk_size(
    spark, awkward_dir, tmp_path, piece_bytes
):
    files = [*table_rows(awkward_dir, "shop_files"), *build_edge_case_files()]
    tables_dir = write_table(tmp_path, "shop_files", files)
    folder = write_tree(tmp_path / "a b", files) + "/data"
    result = read_shop_folders(spark, folder, piece_bytes=piece_bytes)

    statuses = list(expected_folder_checks(tables_dir))
    assert [row[1:3] for row in statuses[-4:]] == [
        *[("unreadable", "unreadable")] * 2,
        ("ok", "ok"),
        ("ok", "unreadable"),
    ]
    assert_rows(get_folder_status(result.files).drop("problems"), statuses)
    for name in READERS:
        shops = read_folders(tables_dir).items()
        expected = [
            (s, n, *row)
            for s, data in shops
            for n, row in enumerate(data.get(name) or [])
        ]
        assert_rows(result.rows[name], expected)


def test_large_file_is_split_across_tasks(spark, tmp_path):
    folder = write_tree(tmp_path, [("long.csv", b"a,b\n" + b'1,"x\ny"\n22,z\n' * 300)])
    chunks_df = read_csv_pieces(list_files(spark, folder), folder, piece_bytes=100)
    num_tasks, max_size = (
        chunks_df.selectExpr("spark_partition_id() AS task", "content")
        .selectExpr("count(DISTINCT task)", "max(length(content))")
        .first()
    )
    assert num_tasks > 1 and max_size < 400


def test_io_error_is_not_treated_as_file_corruption():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset")

    storage = SimpleNamespace(
        open_input_file=lambda path: FailingStream(build_orders_parquet([1]))
    )
    with pytest.raises(RuntimeError, match="connection reset"):
        list(read_order_batches(StoredFile(storage, "orders.parquet")))


def test_renders_document_for_single_dataset_from_disk(spark, awkward_dir, tmp_path):
    folder = (
        write_tree(tmp_path / "in", table_rows(awkward_dir, "shop_files")) + "/data"
    )
    index_df = shop_folders.sales_report_documents(
        spark, None, f"{tmp_path}/out", folder, "DATA1"
    )
    ((shop, path),) = index_df.select("dataset", "file_path").collect()
    assert (
        shop == "DATA1"
        and "Sales of DATA1" in (tmp_path / "out/documents" / path).read_text()
    )
