from tallymill.plans import files
from tallymill.sources.files import list_files, with_content, write_files
from tests.brute_force import files as slow
from tests.support import assert_rows, collect_rows, table_rows, write_table, write_tree


def test_fingerprints(spark, data_dir):
    expected = [
        (
            path,
            len(content),
            slow.sha3(content),
            str(slow.key(slow.sha3(content))).zfill(80),
        )
        for path, content in slow.load_visible_files(data_dir).items()
    ]
    assert_rows(files.file_fingerprints(spark, data_dir), expected)


def check_whole_collection(spark, folder):
    content_by_path = slow.load_visible_files(folder)
    ordered = sorted(
        (slow.key(slow.sha3(content)), slow.sha3(content), path)
        for path, content in content_by_path.items()
    )
    ranked = [
        (path, digest, rank) for rank, (_, digest, path) in enumerate(ordered, start=1)
    ]
    assert_rows(files.digest_order(spark, folder), ranked)
    contents = list(content_by_path.values())
    totals = (
        slow.compute_manifest(contents),
        len(contents),
        len(set(contents)),
        sum(map(len, contents)),
    )
    assert collect_rows(files.collection_digest(spark, folder)) == [totals]


def test_collection_order_and_digest(spark, data_dir):
    check_whole_collection(spark, data_dir)


def test_collection_with_multiple_blocks(spark, awkward_dir, tiny_tasks):
    check_whole_collection(spark, awkward_dir)


def test_empty_collection(spark, tmp_path):
    check_whole_collection(spark, write_table(tmp_path, "stored_files", []))


def test_manifests(spark, data_dir):
    assert_rows(
        files.file_manifest(spark, data_dir), slow.compute_folder_manifests(data_dir)
    )


def test_manifests_from_filesystem_with_split_folder(
    spark, awkward_dir, tiny_tasks, tmp_path
):
    root_dir = write_tree(tmp_path, table_rows(awkward_dir, "stored_files"))
    assert_rows(
        files.file_manifest(spark, folder=root_dir, salt="sé'l"),
        slow.compute_folder_manifests(awkward_dir, "sé'l"),
    )


def test_manifest_matches_known_digest(spark, tmp_path):
    root_dir = write_tree(
        tmp_path,
        [("a", b"abc"), ("a_copy", b"abc"), ("_raw", b"\x00\xff"), ("empty", b"")],
    )
    digest = "b8955f38546c94249b8e41fdcc56eee37377d2923283dd5ddc1b463025948464"
    assert collect_rows(files.file_manifest(spark, folder=root_dir)) == [
        ("", 4, digest)
    ]


def test_mirror_verification(spark, data_dir):
    digests = {
        path: slow.sha3(content)
        for path, content in slow.load_visible_files(data_dir).items()
    }
    expected = []
    for path in {
        path.partition("/")[2]
        for path in digests
        if path.startswith(("vault/", "mirror/"))
    }:
        original = digests.get(f"vault/{path}")
        copy = digests.get(f"mirror/{path}")
        match_status = "same" if original == copy else "changed"
        status = "missing" if not copy else "extra" if not original else match_status
        expected.append((path, original, copy, status))
    assert_rows(files.mirror_verify(spark, data_dir), expected)


def test_write_read_round_trip(spark, awkward_dir, tmp_path):
    stored_df = spark.read.parquet(f"{awkward_dir}/stored_files.parquet").drop(
        "modified_at"
    )
    assert write_files(stored_df, str(tmp_path)).count() == stored_df.count()
    reloaded_df = with_content(list_files(spark, tmp_path.as_uri()), tmp_path.as_uri())
    assert_rows(reloaded_df.select("file_path", "content"), collect_rows(stored_df))
