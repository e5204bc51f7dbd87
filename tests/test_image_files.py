import os
from collections import Counter
from pathlib import Path

import pytest

from tallymill.plans import digits
from tallymill.scratch import get_shared_folder
from tallymill.sources.images import decode_images
from tests.brute_force import digits as slow
from tests.brute_force.images import decode
from tests.support import assert_rows, collect_rows, table_rows, write_table, write_tree
from tests.test_plans import get_query_plan

pytestmark = pytest.mark.tables("sf0.1", needs="scan_files")
JPEG_MAGIC = b"\xff\xd8"


def load_visible_files(data_dir):
    files = table_rows(data_dir, "scan_files")
    return [row for row in files if not row[1].rpartition("/")[2].startswith(".")]


def test_decodes_exact_pixels_without_per_image_temp_files(spark, data_dir):
    def count_scratch_files():
        return sum(
            len(files)
            for *_, files in os.walk(get_shared_folder(spark).removeprefix("file:"))
        )

    initial_count = count_scratch_files()
    scans = digits.decode_scan_files(spark, data_dir).toArrow().to_pylist()
    assert count_scratch_files() - initial_count < 60
    decoded = {scan["scan_id"]: tuple(scan.values())[3:] for scan in scans}
    for file_id, _, data in load_visible_files(data_dir):
        if data.startswith(JPEG_MAGIC):
            assert (file_id in decoded) == data.endswith(b"\xff\xd9")
        else:
            assert decoded.get(file_id) == decode(data)


def test_truncated_or_corrupt_files_are_rejected(spark, data_dir):
    contents = sorted((data for *_, data in load_visible_files(data_dir)), key=len)
    png, bmp = (
        next(d for d in contents if d[:2] == m and decode(d)) for m in (b"\x89P", b"BM")
    )
    jpeg = next(
        data for data in contents if data[:2] == JPEG_MAGIC and data[-2:] == b"\xff\xd9"
    )
    # Simulate corruption with truncation and bit flips.
    corrupt = [data[:end] for data in (png, bmp, jpeg) for end in range(len(data))]
    corrupt += [png[:i] + bytes([png[i] ^ 1]) + png[i + 1 :] for i in range(len(png))]
    corrupt += [None, b"GIF89a\1\0\1\0\0\0\0,\0\0\0\0\1\0\1\0\0\2\2D\1\0;"]
    rows = [
        (n, "file", data)
        for n, data in enumerate([png, bmp, jpeg, jpeg + b"\0", *corrupt])
    ]
    files_df = spark.createDataFrame(
        rows, "scan_id bigint, file_path string, content binary"
    )
    scans_df = decode_images(files_df).filter("pixels IS NOT NULL")
    assert_rows(scans_df.select("scan_id"), zip(range(4)))
    assert get_query_plan(scans_df).count(
        "tallymill_decode_image"
    ) == 1 and "Exchange" not in get_query_plan(scans_df)


def test_files_are_classified_and_counted(spark, data_dir, tmp_path):
    rows = digits.classify_image_files(spark, data_dir, str(tmp_path)).collect()
    files = {file_id: rest for file_id, *rest in load_visible_files(data_dir)}
    assert sorted(row.file_id for row in rows) == sorted(files)
    tensors = slow.rows_to_tensors(table_rows(data_dir, "digit_model"))
    counts = Counter((row.folder, row.digit) for row in rows)
    totals = Counter(row.folder for row in rows if row.digit is not None)
    for row in rows:
        path, data = files[row.file_id]
        digit_count = None if row.digit is None else counts[row.folder, row.digit]
        assert (row.folder, *row[4:]) == (
            path.rpartition("/")[0],
            digit_count,
            totals[row.folder],
        )
        if image := decode(data):
            scores = slow.probabilities(tensors, slow.prepare(*image))
            assert row[2:4] == (scores.argmax(), pytest.approx(scores.max(), abs=1e-6))
        elif not data.startswith(JPEG_MAGIC):
            assert row[2:4] == (None, None)
    folders = {row.folder for row in rows}
    assert_rows(
        spark.read.parquet(f"{tmp_path}/folder_counts"),
        [
            (f, d, counts[f, d], totals[f], counts[f, None])
            for f in folders
            for d in range(10)
        ],
    )
    undecodable_df = spark.read.parquet(f"{tmp_path}/undecodable_files")
    assert_rows(
        undecodable_df,
        [(row[0], files[row[0]][0]) for row in rows if row.digit is None],
    )


@pytest.mark.tables("sf0.01", needs="scan_files")
def test_folder_and_table_inputs_give_same_predictions(spark, data_dir, tmp_path):
    folder = write_tree(
        tmp_path / "in", [row[1:] for row in table_rows(data_dir, "scan_files")]
    )
    model_path = str(Path(data_dir) / "digit_model.parquet")
    from_files = digits.classify_image_files(spark, folder=folder, model=model_path)
    from_table = digits.classify_image_files(spark, data_dir)
    assert_rows(from_files.drop("file_id"), collect_rows(from_table.drop("file_id")))
    empty_data_dir = write_table(tmp_path / "empty", "scan_files", [])
    assert (
        digits.classify_image_files(spark, empty_data_dir, model=model_path).collect()
        == []
    )


@pytest.mark.tables("sf0.01", needs="scan_files")
def test_decoder_works_with_session_artifact_isolation(spark, data_dir):
    isolated = spark.newSession()
    isolated.conf.set("spark.sql.artifact.isolation.enabled", "true")
    counts = [
        digits.decode_scan_files(session, data_dir).count()
        for session in (isolated, spark)
    ]
    assert counts[0] == counts[1] > 0
