import io
import os
import shutil
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel

from tallymill.operators import classifier
from tallymill.operators.model_kinds import load_network, resolve_loader
from tallymill.operators.scan_input import ScanInput, samples_as_scans
from tallymill.operators.scoring import ModelFiles, save_model, score_with_model
from tallymill.plans import digits, saved_models
from tallymill.sources.tables import read_table
from tallymill.streaming.digits import stream_digit_counts
from tests.brute_force import digits as slow
from tests.support import assert_rows, collect_rows, table_rows, write_table, write_tree

WEIGHTS = np.random.default_rng(0).normal(size=(25, 10)).astype(np.float32)
# ONNX TensorProto.DataType enum values.
FLOAT, UINT8, FLOAT16, DOUBLE = 1, 2, 10, 11


def softmax(logits):
    exps = np.exp(logits - logits.max())
    return exps / exps.sum()


def scored(folder, image_size, predict):
    for scan_id, _, *image, _ in table_rows(folder, "digit_scans"):
        if slow.is_usable(*image):
            scores = predict(slow.prepare(*image, image_size).ravel())
            yield scan_id, scores.tolist(), int(scores.argmax())


def expected_scores(folder):
    tensors = slow.rows_to_tensors(table_rows(folder, "digit_model"))
    images = defaultdict(list)
    for _, split, pixels, label in table_rows(folder, "digit_samples"):
        if (
            split == "train"
            and label in range(10)
            and slow.is_usable(28, 28, 1, pixels)
        ):
            images[label].append(slow.prepare(28, 28, 1, pixels, 14).ravel())
    means = np.array(
        [np.mean(images.get(d, [[np.inf] * 196]), axis=0) for d in range(10)]
    )
    for row in scored(folder, 28, lambda image: slow.probabilities(tensors, image)):
        yield "network", *row
    if images:
        for row in scored(
            folder, 14, lambda image: softmax(-((image - means) ** 2).sum(axis=1))
        ):
            yield "centroid", *row


def save_model_file(spark, folder, name, content, input_spec=None):
    def write(path):
        write_tree(path.removeprefix("file:"), [(name, content)])

    return save_model(
        spark, str(folder / "saved model"), input_spec or ScanInput(5), write
    )


def test_models_with_different_input_shapes_match_numpy(spark, data_dir, tmp_path):
    scores_df = saved_models.score_with_any_model(spark, data_dir, str(tmp_path))
    assert_rows(scores_df, expected_scores(data_dir), tolerance=1e-6)
    unusable_count = len(table_rows(data_dir, "digit_scans")) - len(
        slow.prepared_scans(data_dir)
    )
    assert spark.read.parquet(f"{tmp_path}/unusable_scans").count() == unusable_count


@pytest.mark.parametrize("labels", [[], [3, 7]])
@pytest.mark.tables("sf0.01")
def test_digit_without_samples_has_zero_probability(
    spark, data_dir, awkward_dir, tmp_path, labels
):
    samples = [row for row in table_rows(data_dir, "digit_samples") if row[3] in labels]
    folder = shutil.copytree(awkward_dir, tmp_path / "tables")
    folder = write_table(
        folder, "digit_samples", [*samples, (-1, "train", [256] * 784, 5)]
    )
    scores_df = saved_models.score_with_any_model(spark, folder)
    assert_rows(scores_df, expected_scores(folder), tolerance=1e-6)
    assert scores_df.filter("model = 'centroid'").isEmpty() == (not labels)


def test_custom_model_is_loaded_once_per_worker(spark, awkward_dir, tmp_path):
    np.save(buffer := io.BytesIO(), WEIGHTS)
    model_path = save_model_file(
        spark, tmp_path, "w.npy", buffer.getvalue(), ScanInput(5, 1, -1)
    )

    def load(files):
        (tmp_path / f"load-{os.getpid()}-{uuid.uuid4()}").touch()
        weights = np.load(io.BytesIO(files.read("w.npy")))
        return lambda images: (exps := np.exp(images @ weights)) / exps.sum(
            axis=1, keepdims=True
        )

    scans_df = read_table(spark, awkward_dir, "digit_scans").repartition(30)
    scores_df = score_with_model(scans_df, model_path, load, batch_size=1)
    expected = scored(awkward_dir, 5, lambda image: softmax((1 - 2 * image) @ WEIGHTS))
    assert_rows(
        scores_df.select("scan_id", "probabilities", "digit"), expected, tolerance=1e-5
    )
    worker_pids = [file.name.split("-")[1] for file in tmp_path.glob("load-*")]
    assert (
        len(worker_pids) == len(set(worker_pids))
        and str(os.getpid()) not in worker_pids
    )


def message(*fields):
    """Encode ``(field number, int or bytes)`` pairs as a protobuf message."""

    def encode_varint(number):
        high, low = divmod(number, 128)
        return bytes([low + 128]) + encode_varint(high) if high else bytes([low])

    return b"".join(
        (
            encode_varint(tag << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(tag << 3 | 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


def build_onnx_model(batch=b"batch", element_type=FLOAT, last=b"Softmax"):
    """Serialize ``last(flatten(x) @ WEIGHTS)`` for a dynamic or fixed batch of 5x5x1 images."""

    def encode_value_info(name, dtype, *dims):
        batch_dim = message((1 if isinstance(batch, int) else 2, batch))
        shape = message((1, batch_dim), *((1, message((1, dim))) for dim in dims))
        return message((1, name), (2, message((1, message((1, dtype), (2, shape))))))

    cast_attribute = message((1, b"to"), (3, FLOAT), (20, 2))
    graph = message(
        (1, message((1, b"x"), (2, b"floats"), (4, b"Cast"), (5, cast_attribute))),
        (1, message((1, b"floats"), (2, b"flat"), (4, b"Flatten"))),
        (1, message((1, b"flat"), (1, b"w"), (2, b"sums"), (4, b"MatMul"))),
        (1, message((1, b"sums"), (2, b"y"), (4, last))),
        (2, b"digits"),
        (5, message((1, 25), (1, 10), (2, FLOAT), (8, b"w"), (9, WEIGHTS.tobytes()))),
        (11, encode_value_info(b"x", element_type, 5, 5, 1)),
        (12, encode_value_info(b"y", FLOAT, 10)),
    )
    return message((1, 8), (7, graph), (8, message((2, 13))))


@pytest.mark.parametrize("batch", [b"batch", 1, 3, 16])
@pytest.mark.parametrize("element", [FLOAT, UINT8, FLOAT16, DOUBLE])
@pytest.mark.parametrize("last", [b"Softmax", b"LogSoftmax", b"Identity"])
def test_onnx_loaders_support_batch_sizes_dtypes_and_output_ops(
    tmp_path, batch, element, last
):
    pytest.importorskip("onnxruntime")
    folder = write_tree(
        tmp_path, [("model.onnx", build_onnx_model(batch, element, last))]
    )
    loader = resolve_loader("onnx" if last == b"Softmax" else "onnx_logits")
    images = np.random.default_rng(1).integers(0, 3, (7, 25)).astype(np.float32)
    # Resizing adds floating-point error to pixels, so integer inputs must round, not truncate.
    actual = loader(ModelFiles(LocalFileSystem(), folder))(
        images * np.float32(1 - 1e-7)
    )
    assert actual == pytest.approx(
        np.array([softmax(row) for row in images @ WEIGHTS]), abs=1e-5
    )


def test_batch_and_streaming_jobs_accept_custom_model(spark, awkward_dir, tmp_path):
    pytest.importorskip("onnxruntime")
    model_path = save_model_file(
        spark, tmp_path, "model.onnx", build_onnx_model(4, last=b"Identity")
    )
    model_kwargs = {"model": model_path, "loader": "onnx_logits"}
    expected = list(scored(awkward_dir, 5, lambda image: softmax(image @ WEIGHTS)))
    assert_rows(
        digits.scan_scores(spark, awkward_dir, **model_kwargs), expected, tolerance=1e-5
    )

    predictions = {scan_id: digit for scan_id, _, digit in expected}
    scans = table_rows(awkward_dir, "digit_scans")
    counts = Counter(
        (folder, predictions.get(scan_id)) for scan_id, folder, *_ in scans
    )
    expected_counts = {
        (f, d, counts[f, d], counts[f, None]) for f, _ in counts for d in range(10)
    }
    for job in (digits.digit_folder_count, stream_digit_counts):
        assert_rows(
            job(spark, awkward_dir, **model_kwargs).drop("folder_total"),
            expected_counts,
        )
    uncertain_df = digits.uncertain_scans(
        spark, awkward_dir, count=len(scans), **model_kwargs
    )
    assert_rows(uncertain_df.select("scan_id", "digit"), predictions.items())
    with pytest.raises(ValueError, match="give model"):
        digits.scan_scores(spark, awkward_dir, loader="onnx")


@pytest.mark.tables("sf0.001")
def test_network_loader_matches_default_model(spark, data_dir, tmp_path):
    weights_df = read_table(spark, data_dir, "digit_model")
    model_path = save_model(
        spark, f"{tmp_path}/model", ScanInput(), weights_df.write.parquet
    )
    for job in (digits.classify_image_files, digits.saved_model_confusion):
        actual_df = job(spark, data_dir, model=model_path, loader="network")
        assert_rows(actual_df, collect_rows(job(spark, data_dir)), tolerance=1e-5)


def test_apply_saved_model_supports_onnx(spark, awkward_dir, tmp_path):
    pytest.importorskip("onnxruntime")
    model_path = save_model_file(spark, tmp_path, "model.onnx", build_onnx_model())
    scores_df = saved_models.apply_saved_model(spark, model_path, "onnx", awkward_dir)
    expected = scored(awkward_dir, 5, lambda image: softmax(image @ WEIGHTS))
    assert_rows(scores_df.drop("folder"), expected, tolerance=1e-5)


def test_invalid_model_fails_job(spark, awkward_dir, tmp_path):
    model_path = save_model_file(
        spark, tmp_path, "weights", b"made-up bytes that are no model"
    )
    scans_df = read_table(spark, awkward_dir, "digit_scans")
    for location, loader, error_pattern in [
        (str(tmp_path), load_network, "not a saved model"),
        (model_path, load_network, "cannot be used"),
        (
            model_path,
            lambda _: lambda images: np.full((len(images), 4), 0.25),
            r"shape \(1, 4\)",
        ),
        (
            model_path,
            lambda _: lambda images: np.ones((len(images), 10)),
            "not probabilities",
        ),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            score_with_model(scans_df, location, loader)

    def load_nan_model(_):
        return lambda images: np.where(images[:, :10] > 0, np.nan, 0.1)

    with pytest.raises(PythonException, match="not probabilities"):
        score_with_model(scans_df, model_path, load_nan_model).collect()


def test_resolves_loaders_by_name():
    assert resolve_loader(
        "tallymill.operators.model_kinds:load_network"
    ) is resolve_loader("network")
    with pytest.raises(ValueError, match="neither one of"):
        resolve_loader("forest")


@pytest.mark.tables("sf0.01")
def test_reloaded_pipeline_matches_original_on_raw_scans(spark, data_dir, tmp_path):
    train_df = samples_as_scans(read_table(spark, data_dir, "digit_samples"), "train")
    model = classifier.fit_pipeline(train_df, ScanInput(12, -1, 1), hidden_units=16)
    model.save(f"{tmp_path}/pipeline")
    scans_df = read_table(spark, data_dir, "digit_scans").drop("received_at")
    scores_df = saved_models.apply_scan_pipeline(
        spark, f"{tmp_path}/pipeline", data_dir
    )
    assert_rows(
        scores_df, collect_rows(classifier.predict_scans(model, scans_df)), tolerance=0
    )

    w1, b1, w2, b2 = np.split(model.stages[1].weights.toArray(), [2304, 2320, 2480])

    def predict(image):
        hidden = 1 / (1 + np.exp(-((2 * image - 1) @ w1.reshape(144, 16) + b1)))
        return softmax(hidden @ w2.reshape(16, 10) + b2)

    assert_rows(scores_df.drop("folder"), scored(data_dir, 12, predict), tolerance=1e-5)


@pytest.mark.tables("sf0.01")
def test_model_roundtrip_classifies_unseen_digits(spark, data_dir, tmp_path):
    scores_df = saved_models.model_roundtrip(spark, data_dir, str(tmp_path))
    assert_rows(scores_df.select("scan_id", "folder"), slow.prepared_scans(data_dir))
    assert spark.read.parquet(f"{tmp_path}/accuracy").first().accuracy >= 0.85
    assert PipelineModel.load(f"{tmp_path}/pipeline").stages[0].size == 784
