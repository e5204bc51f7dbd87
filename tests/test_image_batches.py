"""Tests for the Arrow batch size of images passed to Python UDFs. All images are synthetic."""

import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tallymill.operators import digits, scan_input, scoring
from tallymill.operators.scan_input import ScanInput

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
IMAGE_COUNT = 3000
# Approximate number of 28x28 images that fit in 3 MB.
SMALL_IMAGE_COUNT = 1000


@pytest.fixture
def images(spark):
    """Return one partition of grayscale images in a new session with no batch size configured."""
    return (
        spark.newSession()
        .range(IMAGE_COUNT, numPartitions=1)
        .selectExpr(
            "id AS scan_id",
            "28 AS height",
            "28 AS width",
            "1 AS channels",
            "array_repeat(int(id % 256), 784) AS pixels",
        )
    )


def batch_length(pixels):
    """Return a single-element array column holding the size of each image's Arrow batch."""

    @F.arrow_udf("array<double>")
    def batch_length_udf(batch: pa.Array) -> pa.Array:
        return pa.array([[float(len(batch))]] * len(batch))

    return batch_length_udf(pixels)


def test_scans_are_resized_in_small_batches(images, monkeypatch):
    monkeypatch.setattr(
        scan_input, "grey_thumbnail", lambda *args: batch_length(args[2])
    )
    batch_sizes = (
        ScanInput().transform(images).select(vector_to_array("features")[0]).collect()
    )
    assert len(batch_sizes) == IMAGE_COUNT and max(batch_sizes)[0] <= SMALL_IMAGE_COUNT


def test_session_batch_size_is_not_overridden(images):
    images.sparkSession.conf.set(BATCH_BYTES_KEY, "32m")
    ScanInput().transform(images)
    assert images.sparkSession.conf.get(BATCH_BYTES_KEY) == "32m"


def test_saved_model_scores_scans_in_small_batches(images, tmp_path, monkeypatch):
    monkeypatch.setattr(scoring, "predict_batch_udf", lambda *_, **__: batch_length)
    model = scoring.save_model(
        images.sparkSession, f"{tmp_path}/new", ScanInput(), lambda _: None
    )
    scored_df = scoring.score_with_model(images, model, lambda files: None)
    batch_sizes = scored_df.selectExpr("probabilities[0]").collect()
    assert len(batch_sizes) == IMAGE_COUNT and max(batch_sizes)[0] <= SMALL_IMAGE_COUNT


def test_network_scores_samples_in_small_batches(images):
    samples_df = images.selectExpr("scan_id AS sample_id", "0 AS label", "pixels")
    assert (
        digits.score_samples(samples_df, {}).sparkSession.conf.get(BATCH_BYTES_KEY)
        == "2m"
    )
