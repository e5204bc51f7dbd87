import struct
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tallymill.functions import network
from tallymill.operators import training
from tallymill.operators.classifier import Classifier
from tallymill.operators.digits import get_valid_samples
from tallymill.plans import digits
from tallymill.sources.models import load_network
from tests import awkward
from tests.brute_force import digits as slow
from tests.support import assert_rows, collect_rows, table_rows, write_table, write_tree
from tests.test_plans import get_query_plan


def test_scan_prepare(spark, data_dir, tmp_path):
    prepared = slow.prepared_scans(data_dir)
    expected = [(*scan, image.ravel().tolist()) for scan, image in prepared.items()]
    assert_rows(digits.scan_prepare(spark, data_dir, str(tmp_path)), expected)
    unusable = [
        scan[:2]
        for scan in table_rows(data_dir, "digit_scans")
        if scan[:2] not in prepared
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/unusable_scans").drop("problem"), unusable
    )


def test_scan_scores(spark, data_dir):
    expected = [
        (scan_id, scores.tolist(), int(scores.argmax()))
        for (scan_id, _), scores in slow.scan_scores(data_dir).items()
    ]
    assert_rows(digits.scan_scores(spark, data_dir), expected)


def test_folder_counts(spark, data_dir):
    assert_rows(
        digits.digit_folder_count(spark, data_dir), slow.folder_counts(data_dir)
    )


def test_uncertain_scans(spark, data_dir):
    scans_by_folder = defaultdict(list)
    for (scan_id, folder), scores in slow.scan_scores(data_dir).items():
        best, second = np.argsort(-scores, kind="stable")[:2].tolist()
        scans_by_folder[folder].append(
            (float(scores[best] - scores[second]), scan_id, best, second)
        )
    expected = [
        (folder, rank, *rest, margin)
        for folder, scans in scans_by_folder.items()
        for rank, (margin, *rest) in enumerate(sorted(scans)[:10], start=1)
    ]
    assert_rows(digits.uncertain_scans(spark, data_dir), expected)


def test_confusion_matrix(spark, data_dir):
    tensors = slow.rows_to_tensors(table_rows(data_dir, "digit_model"))
    samples = slow.load_usable_samples(data_dir, "test").values()
    confusion = Counter(
        (label, slow.probabilities(tensors, image).argmax()) for image, label in samples
    )
    totals = Counter(label for _, label in samples)
    expected = [
        (i, j, confusion[i, j], confusion[i, j] / totals[i] if totals[i] else None)
        for i, j in np.ndindex(10, 10)
    ]
    assert_rows(digits.saved_model_confusion(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda rows: rows[1:], "missing: conv1_kernel"),
        (lambda rows: [("conv1_kernel", [9, 32], rows[0][2]), *rows[1:]], "shape"),
        (lambda rows: [(*rows[0][:2], rows[0][2][1:]), *rows[1:]], "shape"),
        (lambda rows: [(*rows[0][:2], [None] * 288), *rows[1:]], "not finite"),
    ],
)
def test_corrupt_model_fails_the_job(spark, awkward_dir, tmp_path, damage, message):
    write_table(tmp_path, "digit_model", damage(awkward.digit_model(Random(0))))
    with pytest.raises(ValueError, match=message):
        digits.scan_scores(spark, awkward_dir, model=f"{tmp_path}/digit_model.parquet")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tensors = slow.rows_to_tensors(awkward.digit_model(Random(0)))
    images = rng.random((3, 784)) * (np.arange(784) > 200)
    labels = np.array([1, 7, 7])

    def compute_loss(overrides):
        scores = [
            slow.probabilities(tensors | overrides, image)[label]
            for image, label in zip(images, labels)
        ]
        return -np.log(scores).mean()

    _, gradients = network.compute_gradients(tensors, images, labels)
    for name, tensor in tensors.items():
        step = rng.normal(size=tensor.shape) * 1e-8
        expected = (
            compute_loss({name: tensor + step}) - compute_loss({name: tensor - step})
        ) / 2
        assert (gradients[name] * step).sum() == pytest.approx(
            expected, rel=1e-4, abs=0
        )


def held_out_accuracy(folder, tensors):
    samples = slow.load_usable_samples(folder, "test").values()
    return np.mean(
        [
            slow.probabilities(tensors, image).argmax() == label
            for image, label in samples
        ]
    )


def test_trained_network_classifies_held_out_digits(spark, data_dir, tmp_path):
    rows = collect_rows(digits.digit_network_train(spark, data_dir, str(tmp_path)))
    assert {row[3] for row in rows} == {
        len(slow.load_usable_samples(data_dir, "train"))
    }
    assert held_out_accuracy(data_dir, slow.rows_to_tensors(rows)) >= 0.85

    saved = load_network(spark, f"{tmp_path}/model")
    assert all(
        (saved[name] == tensor).all()
        for name, tensor in slow.rows_to_tensors(rows).items()
    )
    history = sorted(collect_rows(spark.read.parquet(f"{tmp_path}/history")))
    assert (
        len(history) == 5
        and history[-1][1] < history[0][1]
        and history[-1][2] > history[0][2]
    )


def test_training_with_multiple_workers_and_rounds(spark, awkward_dir, monkeypatch):
    original_fn, shard_dfs = training._take_turn, []

    def capture_shards(shards, *args):
        shard_dfs.append(shards)
        return original_fn(shards, *args)

    monkeypatch.setattr(training, "_take_turn", capture_shards)
    samples = get_valid_samples(
        spark.read.parquet(f"{awkward_dir}/digit_samples.parquet"), "train"
    )
    doubled_df = samples.selectExpr(
        "explode(array(sample_id, sample_id + 1)) AS sample_id", "pixels", "label"
    )
    trained = training.train_network(doubled_df, max_shard=400)
    assert trained.rows == doubled_df.count()
    assert held_out_accuracy(awkward_dir, trained.tensors) >= 0.85
    assert "Exchange" not in get_query_plan(shard_dfs[-1])
    partition_ids = shard_dfs[-1].selectExpr("spark_partition_id()").collect()
    assert len(partition_ids) == len(set(partition_ids))


def test_classifier_is_trained_saved_and_applied(spark, data_dir, tmp_path):
    rows = collect_rows(digits.digit_train_and_score(spark, data_dir, str(tmp_path)))
    test_rows = [
        ("test", n, label)
        for n, (_, label) in slow.load_usable_samples(data_dir, "test").items()
    ]
    assert Counter(row[:3] for row in rows) == Counter(
        test_rows + [("scan", n, None) for n, _ in slow.prepared_scans(data_dir)]
    )
    for *_, digit, scores in rows:
        assert (
            len(scores) == 10
            and sum(scores) == pytest.approx(1)
            and digit == np.argmax(scores)
        )

    num_correct = sum(label == digit for _, _, label, digit, _ in rows)
    assert num_correct >= 0.85 * len(test_rows)
    pre_save_metrics = (
        spark.read.parquet(f"{tmp_path}/accuracy").filter("split_name = 'test'").first()
    )
    assert pre_save_metrics["correct"] == num_correct
    counts_df = spark.read.parquet(f"{tmp_path}/folder_counts")
    assert counts_df.selectExpr("sum(images)").first()[0] == len(rows) - len(test_rows)


@pytest.mark.tables("awkward")
def test_hyperparameter_tuning(spark, data_dir, tmp_path):
    samples = slow.load_usable_samples(data_dir, "train")
    rows = collect_rows(digits.digit_classifier_tuning(spark, data_dir, str(tmp_path)))
    assert sorted(row[:2] for row in rows) == [
        (size, sample_id) for size in (32, 64, 128) for sample_id in sorted(samples)
    ]

    image_folds = {
        (samples[sample_id][0].tobytes(), fold) for _, sample_id, fold, *_ in rows
    }
    assert len(image_folds) == len({image.tobytes() for image, _ in samples.values()})
    assert all(
        sum(row[2] == fold for row in rows) >= len(rows) / 4 for fold in range(3)
    )

    correct = Counter(
        size for size, _, _, label, predicted, _ in rows if label == predicted
    )
    best = min(correct, key=lambda size: (-correct[size], size))
    assert all(row[-1] == (row[0] == best) for row in rows) and correct[
        best
    ] >= 0.85 * len(samples)
    assert Classifier.load(f"{tmp_path}/classifier").getLayers() == [784, best, 10]
    assert spark.read.parquet(f"{tmp_path}/accuracy").count() == 9


def encode_bmp(rows):
    """Encode rows of (red, green, blue) pixels as a 24-bit BMP file."""
    scanlines = [
        bytes(value for pixel in row for value in pixel[::-1]) for row in reversed(rows)
    ]
    data = b"".join(line + bytes(-len(line) % 4) for line in scanlines)
    header = struct.pack(
        "<2sI4xIIiiHH24x", b"BM", 54 + len(data), 54, 40, len(rows[0]), len(rows), 1, 24
    )
    return header + data


def test_image_files_are_decoded_or_rejected(spark, awkward_dir, tmp_path):
    image = encode_bmp(
        [[(255, 0, 0), (0, 128, 0)], [(1, 2, 3), (9, 9, 9)], [(0, 0, 0), (7, 8, 9)]]
    )
    files = [
        ("a b/é+%41.bmp", image),
        ("cut.bmp", image[:30]),
        ("empty.png", b""),
        ("notes.txt", b"text"),
    ]
    folder = write_tree(tmp_path / "in", files)

    decoded_df = digits.decode_scan_files(
        spark, folder=folder, target=f"{tmp_path}/out"
    )
    pixels = [255, 0, 0, 0, 128, 0, 1, 2, 3, 9, 9, 9, 0, 0, 0, 7, 8, 9]
    assert collect_rows(decoded_df) == [(1, "a b/é+%41.bmp", "a b", 3, 2, 3, pixels)]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/undecodable_files"),
        [(2, "cut.bmp"), (3, "empty.png"), (4, "notes.txt")],
    )

    counts_df = digits.digit_folder_count(
        spark, folder=folder, model=f"{awkward_dir}/digit_model.parquet"
    )
    assert_rows(
        counts_df.select("folder", "folder_total", "skipped").distinct(),
        [("a b", 1, 0), ("", 0, 3)],
    )


def test_image_listing_excludes_only_dotfiles(spark, awkward_dir, tmp_path):
    image = encode_bmp([[(255, 0, 0), (0, 128, 0)]])
    paths = ["x/a.bmp", "x/_b.bmp", "_y/c.bmp", ".z/d", "x/.hidden.bmp"]
    folder = write_tree(
        tmp_path, [*((path, image) for path in paths), ("x/_cut.bmp", image[:30])]
    )
    model_path = f"{awkward_dir}/digit_model.parquet"
    counts_df = digits.digit_folder_count(spark, folder=folder, model=model_path)
    totals_df = counts_df.select("folder", "folder_total", "skipped").distinct()
    assert_rows(totals_df, [("x", 2, 1), ("_y", 1, 0), (".z", 1, 0)])


@pytest.mark.tables("sf0.01", needs="scan_files")
def test_all_valid_stored_pngs_are_decoded(spark, data_dir, tmp_path):
    stored = {
        n: data
        for n, path, data in table_rows(data_dir, "scan_files")
        if "/." not in path
    }
    scans_df = digits.decode_scan_files(spark, data_dir, str(tmp_path))
    decoded = {scan.scan_id: scan for scan in scans_df.collect()}
    rejected = [
        n for n, _ in collect_rows(spark.read.parquet(f"{tmp_path}/undecodable_files"))
    ]
    assert (
        sorted([*decoded, *rejected]) == sorted(stored)
        and len(rejected) < len(stored) / 8
    )
    assert all(
        len(s.pixels) == s.height * s.width * s.channels for s in decoded.values()
    )
    for scan_id, data in stored.items():
        if data.startswith(b"\x89PNG") and is_valid_png(data):
            scan = decoded[scan_id]
            assert struct.unpack(">II", data[16:24]) == (scan.width, scan.height)


def is_valid_png(data, offset=8):
    end = offset + 8 + int.from_bytes(data[offset : offset + 4])
    crc_matches = data[end : end + 4] == zlib.crc32(data[offset + 4 : end]).to_bytes(4)
    return crc_matches and (
        data[offset + 4 : end] == b"IEND" or is_valid_png(data, end + 4)
    )


@pytest.mark.tables("sf0.1")
def test_all_trainers_reach_90_percent_accuracy_with_enough_samples(spark, data_dir):
    tensors = slow.rows_to_tensors(
        collect_rows(digits.digit_network_train(spark, data_dir))
    )
    assert held_out_accuracy(data_dir, tensors) >= 0.9
    test_df = digits.digit_train_and_score(spark, data_dir).filter("source = 'test'")
    assert test_df.selectExpr("avg(int(digit = label))").first()[0] >= 0.9
    best_model_df = digits.digit_classifier_tuning(spark, data_dir).filter("chosen")
    assert best_model_df.selectExpr("avg(int(predicted = label))").first()[0] >= 0.9
