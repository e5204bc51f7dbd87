from collections import Counter

import pytest

from tallymill.operators import catalog as catalog_operators
from tallymill.plans import catalog
from tests.brute_force import catalog as slow
from tests.support import assert_rows, table_rows, write_table, write_tree


def expected_violations(dumps):
    return [
        (n, *item)
        for n, dump in dumps.items()
        for item in Counter(slow.violations(dump)).items()
    ]


def expected_loaded_books(folder):
    return slow.get_earliest_books(
        {
            n: dump
            for n, dump in slow.load_dumps(folder).items()
            if not slow.violations(dump)
        }
    )


def test_parsing(spark, data_dir, tmp_path):
    dumps = slow.load_dumps(data_dir)
    assert_rows(
        catalog.catalog_parse_dumps(spark, data_dir, str(tmp_path)), slow.records(dumps)
    )
    unreadable_ids = [(dump_id,) for dump_id, dump in dumps.items() if dump is None]
    assert_rows(spark.read.parquet(f"{tmp_path}/unreadable_dumps"), unreadable_ids)


def test_constraint_check(spark, data_dir):
    assert_rows(
        catalog.catalog_constraint_check(spark, data_dir),
        expected_violations(slow.load_dumps(data_dir)),
    )


def test_load(spark, data_dir, tmp_path):
    books = expected_loaded_books(data_dir)
    assert_rows(
        catalog.catalog_load(spark, data_dir, str(tmp_path)), slow.summary(books)
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/catalog/book"),
        [record.book for record in books.values()],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/catalog/rejected_dumps"),
        expected_violations(slow.load_dumps(data_dir)),
    )
    with pytest.raises(FileExistsError):
        catalog.catalog_load(spark, data_dir, str(tmp_path))


def test_interrupted_file_load_leaves_no_output_and_can_be_retried(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files = [
        (f"_{n:04}.rb", body.encode())
        for n, body, _ in table_rows(awkward_dir, "catalog_dumps")
    ]
    folder = write_tree(tmp_path / "in", files)
    target = str(tmp_path / "out")

    def raise_interrupted(books):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog_operators, "yearly_summary", raise_interrupted)
        catalog.catalog_load(spark, folder=folder, target=target)
    assert not (tmp_path / "out" / "catalog").exists()
    assert_rows(
        catalog.catalog_load(spark, folder=folder, target=target),
        slow.summary(expected_loaded_books(awkward_dir)),
    )


def test_load_with_quarantine(spark, data_dir, tmp_path):
    dumps = slow.load_dumps(data_dir)
    books = slow.get_earliest_books(dumps)
    expected = []
    for record in slow.records(dumps):
        is_loaded = books.get(record.book_id) is record
        status = "loaded" if is_loaded else [*record.faults, "repeated_id"][0]
        expected.append(
            (
                *record[:3],
                record.pub_year,
                status,
                record.dollars if is_loaded else None,
            )
        )
    assert_rows(
        catalog.catalog_load_with_quarantine(spark, data_dir, str(tmp_path)), expected
    )
    assert spark.read.parquet(f"{tmp_path}/book").count() == len(books)
    num_quarantined = len(expected) - len(books) + list(dumps.values()).count(None)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == num_quarantined


def test_named_tables(spark, data_dir):
    books = expected_loaded_books(data_dir)
    stats_by_year = {year: stats for year, *stats in slow.summary(books)}
    expected = [
        (*record.book, *stats_by_year[record.pub_year]) for record in books.values()
    ]
    assert_rows(catalog.catalog_named_tables(spark, data_dir), expected)


def test_table_registration_rolls_back_on_failure_and_never_overwrites(
    spark, tmp_path, monkeypatch
):
    input_dir = write_table(tmp_path, "catalog_dumps", [])
    create_table = spark.catalog.createTable

    def publish():
        return catalog.catalog_named_tables(
            spark, input_dir, f"{tmp_path}/it's out", namespace="shop"
        )

    def fail_on_summary(name, *args):
        if "summary" in name:
            raise InterruptedError
        create_table(name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark.catalog, "createTable", fail_on_summary)
        publish()
    assert spark.catalog.listTables("shop") == []

    assert publish().collect() == spark.sql("FROM shop.summary").collect() == []
    assert (
        spark.table("shop.book").columns
        == "id title author genre publisher year price".split()
    )
    with pytest.raises(FileExistsError, match="shop.book"):
        publish()
