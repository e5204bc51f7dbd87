import os

import pytest
from pyspark.sql import datasource

from tallymill.sources import shop_source
from tallymill.sources.shop_source import ShopFolders, scan_shop_files
from tests.support import assert_rows, write_tree

SHOP_FILES = [
    ("DATA1/users.csv", b"one"),
    ("DATA1/old/_users.csv", b""),
    ("DATA2/users.csv", b"two two"),
    ("DATA20/books.yaml", b"[]"),
]
NON_SHOP_FILES = [("DATAX/users.csv", b""), ("DATA3", b"a file, not a folder")]


def test_filters_do_not_leak_between_queries(spark, tmp_path):
    df = scan_shop_files(
        spark,
        write_tree(tmp_path / "a b", SHOP_FILES + NON_SHOP_FILES),
        content_bytes=3,
    )
    for predicate, indices in [
        ("dataset IN ('DATA2', 'DATA3', 'DATA9', '../DATA1')", [2]),
        ("dataset != 'DATA1' AND NOT endswith(file_name, '.csv')", [3]),
        ("size_bytes = 0 OR length(dataset) > 5", [1, 3]),
        ("dataset = 'none'", []),
    ]:
        assert_rows(
            df.filter(predicate).select("file_path"),
            [SHOP_FILES[n][:1] for n in indices],
        )
    all_rows = [
        (*p.split("/", 1), p, len(c), c if len(c) <= 3 else None) for p, c in SHOP_FILES
    ]
    assert_rows(df, all_rows)


def test_filter_pushdown_prunes_other_shop_folders(spark, tmp_path):
    df = scan_shop_files(spark, write_tree(tmp_path, SHOP_FILES))
    paths = list(tmp_path.rglob("*"))

    def get_accessed_paths(action):
        for path in paths:
            os.utime(path, (0, 1))
        action()
        return {
            str(path.relative_to(tmp_path)) for path in paths if path.stat().st_atime
        }

    if not get_accessed_paths((tmp_path / "DATA1/users.csv").read_bytes):
        pytest.skip("this file system does not record reads")
    assert get_accessed_paths(df.filter("dataset = 'DATA2'").collect) == {
        "DATA2",
        "DATA2/users.csv",
    }
    books_df = df.filter("dataset > 'DATA1' AND file_name = 'books.yaml'")
    assert get_accessed_paths(books_df.collect) == {
        "DATA2",
        "DATA20",
        "DATA20/books.yaml",
    }


def test_reader_opens_only_matching_files_and_packs_shops_into_partitions(
    tmp_path, monkeypatch
):
    files = [
        (f"DATA{n}/{name}", b"x" * (n % 2)) for n in range(600) for name in ("a", "b")
    ]
    options = {
        "path": f"file:{write_tree(tmp_path, files)}",
        "content_bytes": 9,
        "min_tasks": 2,
    }
    opened_paths = []
    original_stored_file = shop_source.StoredFile

    def stored_file_spy(filesystem, path):
        opened_paths.append(path)
        return original_stored_file(filesystem, path)

    monkeypatch.setattr(shop_source, "StoredFile", stored_file_spy)
    reader = ShopFolders(options).reader(None)
    reader.pushFilters(
        [
            datasource.EqualTo(("file_name",), "a"),
            datasource.GreaterThan(("size_bytes",), 0),
        ]
    )
    row_counts = [
        sum(map(len, reader.read(partition))) for partition in reader.partitions()
    ]
    assert len(row_counts) == 3 and sum(row_counts) == len(opened_paths) == 300
