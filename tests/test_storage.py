from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallymill.operators import upserts
from tallymill.scratch import materialize, get_shared_folder
from tallymill.sources import files, filesystem, keyed_table
from tallymill.sources.keyed_table import TABLE_PARTITIONS, KeyedTable
from tallymill.sources.ordered import read_parquet_in_order
from tallymill.sources.outputs import BucketedOutput, Output
from tallymill.sources.typed_csv import read_csv_table
from tests.conftest import settings
from tests.support import assert_rows, read_partitioned_table, write_tree


def changes(spark, rows):
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(key, value, deleted)")


def test_keyed_table_keeps_the_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FULL_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    assert_rows(table.read(), [])
    table.commit(
        changes(spark, "('a', 1, false), ('b', 1, false), (NULL, 1, false)"), 0
    )
    table.commit(changes(spark, "('a', 2, false), ('b', NULL, true)"), 1)
    table.commit(changes(spark, "('a', 99, false)"), 1)
    table.commit(changes(spark, "(NULL, 3, false)"), 2)

    assert_rows(table.read(), [("a", 2, 1), (None, 3, 2)])
    assert_rows(table.read(before=1), [("a", 1, 0), ("b", 1, 0), (None, 1, 0)])
    assert_rows(
        table.read(matching=spark.sql("SELECT string(NULL) AS key")), [(None, 3, 2)]
    )

    committed_df = table.commit(
        changes(spark, "('c', 4, false), (NULL, NULL, true)"), 3
    )
    table.commit(changes(spark, "('c', 5, false)"), 4)
    assert_rows(committed_df, [("c", 4, 3, False), (None, None, 3, True)])
    assert_rows(table.read(), [("a", 2, 1), ("c", 5, 4)])
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    # Simulate a partial file left by an interrupted write.
    write_tree(table.path, [("batch=0/part=7/part-0.parquet", b"PAR1")])
    assert_rows(table.read(), [])
    table.commit(changes(spark, "('a', 1, false)"), table.next_version())
    assert_rows(table.read(), [("a", 1, 0)])


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [scans.apply(n) for n in range(scans.size())]
    scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


MANY_PARTITIONS_CONF = {TABLE_PARTITIONS: 200, "spark.sql.adaptive.enabled": False}


def filled(rows, table, **values):
    columns = (f"{values.get(name, 'NULL')} AS {name}" for name in table.schema.names)
    return rows.selectExpr(*columns).to(table.schema)


@pytest.mark.parametrize(
    ("open_table", "key"),
    [
        (upserts.customer_table, "phone"),
        (upserts.book_table, "book_id"),
        (upserts.point_table, "tab_id"),
        (
            partial(
                upserts.fingerprint_table, schema="folder string, file_path string"
            ),
            "folder",
        ),
    ],
)
def test_read_prunes_partitions_by_batch_keys(spark, tmp_path, open_table, key):
    with settings(spark, MANY_PARTITIONS_CONF):
        table = open_table(spark, str(tmp_path))
        table.commit(filled(spark.range(3000), table, **{key: "id"}), 0)
        partition_by_key = dict(
            spark.read.parquet(str(tmp_path))
            .selectExpr(f"int({key})", "part")
            .collect()
        )
        for batch_size in (3, 11, 100):
            batch_df = filled(spark.range(0, 29 * batch_size, 29), table, **{key: "id"})
            matched_df = table.read(matching=batch_df.select(*table.keys))
            batch_partitions = {partition_by_key[29 * n] for n in range(batch_size)}
            partition_row_count = sum(
                part in batch_partitions for part in partition_by_key.values()
            )
            assert (
                batch_size
                <= count_scanned_rows(matched_df)
                <= partition_row_count
                <= min(25 * batch_size, 1500)
            )
            assert len(matched_df.collect()) == batch_size


def test_late_and_undated_orders_each_scan_one_extra_partition(spark, tmp_path):
    def make_orders(condition):
        date_expr = "if(id < 200, NULL, add_months(DATE'2020-01-01', int(id DIV 200)))"
        return filled(
            spark.range(8000).filter(condition),
            table,
            user_id="id % 200",
            order_date=date_expr,
        )

    with settings(spark, MANY_PARTITIONS_CONF):
        table = upserts.order_table(spark, str(tmp_path))
        table.commit(make_orders("true"), 0)
    # A table keeps the number of partitions that it was created with.
    with settings(spark, MANY_PARTITIONS_CONF | {TABLE_PARTITIONS: 3}):
        table = upserts.order_table(spark, str(tmp_path))
        for batch_size in (11, 100):
            batch_df = make_orders(f"id IN (0, 250) OR id >= {8002 - batch_size}")
            matched_df = table.read(matching=batch_df.select(*table.keys))
            assert (
                count_scanned_rows(matched_df) == 3 * 200
                and len(matched_df.collect()) == batch_size
            )


def test_bucketed_output_limits_file_count_and_recovers_from_interrupted_overwrite(
    spark, tmp_path, monkeypatch
):
    def make_sums(shops_df, amount):
        return shops_df.selectExpr(
            "'DATA' || id AS dataset", f"int({amount}) AS amount"
        )

    def overwrite_shop(shop_id, amount, rows=1):
        output = BucketedOutput(spark, str(tmp_path), "job", buckets=1)
        replacement_df = make_sums(spark.range(shop_id, shop_id + rows), amount)
        return output.replace("sums", replacement_df, "dataset", f"DATA{shop_id}")

    def assert_stored(**overrides):
        amounts = {f"DATA{shop_id}": 1 for shop_id in range(1000)} | overrides
        assert_rows(
            read_partitioned_table(spark, tmp_path / "sums"),
            [row for row in amounts.items() if row[1]],
        )
        assert len(list(tmp_path.glob("sums/bucket=*/*.parquet"))) == 4

    initial_output = BucketedOutput(spark, str(tmp_path), "job", buckets=4)
    initial_output.replace("sums", make_sums(spark.range(1000), 1), "dataset", None)
    with pytest.raises(PySparkException, match="stopped"):
        overwrite_shop(7, "raise_error('stopped')")
    assert_stored()
    assert_rows(overwrite_shop(7, 2), [("DATA7", 2)])
    assert_stored(DATA7=2)

    def run_interrupted_overwrite(failing_patterns, rename=filesystem.rename):
        def rename_or_fail(spark, source, destination):
            if any(pattern in source for pattern in failing_patterns):
                raise InterruptedError
            rename(spark, source, destination)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "rename", rename_or_fail)
            overwrite_shop(8, 3)

    run_interrupted_overwrite([".next-"])
    assert_stored(DATA7=2)
    # A killed run cannot roll back to the old bucket, so the next run completes the swap.
    run_interrupted_overwrite([".next-", ".replaced-"])
    assert_rows(overwrite_shop(7, 0, rows=0), [])
    assert_stored(DATA7=None, DATA8=3)


def test_overwriting_one_shop_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_shops(names, amount="1"):
        dataset_expr = f"explode(split('{names}', ' '))"
        return spark.sql(f"SELECT {dataset_expr} AS dataset, int({amount}) AS amount")

    def get_other_shop_mtimes():
        return {
            file: file.stat().st_mtime_ns for file in tmp_path.glob("sums/dataset=S/*")
        }

    output = Output(spark, str(tmp_path))
    output.replace("sums", make_shops("S a/b"), "dataset", None)
    original_mtimes = get_other_shop_mtimes()
    with pytest.raises(PySparkException, match="stopped"):
        output.replace(
            "sums", make_shops("a/b", "raise_error('stopped')"), "dataset", "a/b"
        )
    output.replace("sums", make_shops("a/b", "2"), "dataset", "a/b")
    assert_rows(
        read_partitioned_table(spark, tmp_path / "sums"), [("S", 1), ("a/b", 2)]
    )
    output.replace("sums", make_shops("a/b").limit(0), "dataset", "a/b")
    assert_rows(read_partitioned_table(spark, tmp_path / "sums"), [("S", 1)])
    assert original_mtimes and get_other_shop_mtimes() == original_mtimes


def test_path_without_scheme_uses_default_filesystem(spark, tmp_path, monkeypatch):
    def raise_connection_error(uri):
        raise ConnectionError(uri)

    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster/")
    monkeypatch.setattr(
        files.fs, "FileSystem", SimpleNamespace(from_uri=raise_connection_error)
    )
    try:
        with pytest.raises(
            ConnectionError, match="^viewfs://cluster/data/my%20reports$"
        ):
            files.list_files(spark, "/data/my reports")
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///c/"}, sparkContext=context
    )
    assert get_shared_folder(mock_spark) == "hdfs:///c"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    numbers = list(range(3000))
    (tmp_path / "n.csv").write_text(
        "No. 1,note\n" + "".join(f"{n},NULL\n" for n in numbers)
    )
    pq.write_table(pa.table({"n": numbers}), tmp_path / "n.parquet", row_group_size=100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        csv_df = read_csv_table(spark, str(tmp_path), piece_bytes=4096)
        assert_rows(csv_df, [("n.csv", n, n, None) for n in numbers])
        parquet_df = read_parquet_in_order(spark, f"{tmp_path}/n.parquet")
        assert_rows(parquet_df, [(f"{tmp_path}/n.parquet", n, n) for n in numbers])
