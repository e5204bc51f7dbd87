"""Framework-agnostic scoring of scans with a saved model.

A saved model is a folder: ``model`` holds the model artifacts and ``input`` the expected input size
and scaling. The caller supplies a loader, which builds a prediction function from the artifacts.
The loader runs once per Python worker and reads the weights directly from storage.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallymill.functions.images import NUM_CLASSES, argmax
from tallymill.operators import digits
from tallymill.operators.scan_input import ScanInput
from tallymill.sources import filesystem
from tallymill.sources.files import resolve_filesystem
from tallymill.sources.outputs import Output

BATCH_SIZE = 256
# Maximum deviation from 1 for the sum of an image's probabilities. Allows for half precision.
_SUM_TOLERANCE = 1e-2


class ModelFiles(NamedTuple):
    """Worker-side access to a model's artifacts."""

    filesystem: fs.FileSystem
    path: str

    def read(self, name: str) -> bytes:
        with self.filesystem.open_input_file(posixpath.join(self.path, name)) as file:
            return file.read()

    def table(self) -> pa.Table:
        """Read a model that was saved as a Parquet table."""
        return pq.read_table(self.path, filesystem=self.filesystem)


# Maps a float32 matrix with one image per row to a matrix with ten class probabilities per row.
Predict = Callable[[np.ndarray], np.ndarray]
Loader = Callable[[ModelFiles], Predict]


def save_model(
    spark: SparkSession,
    location: str,
    expects: ScanInput,
    write: Callable[[str], object],
) -> str:
    """Atomically save a model to the new folder ``location`` and return that path.

    ``write`` is called with the path of a folder to create for the model artifacts.
    """
    parent, name = posixpath.split(filesystem.qualify_path(spark, location))
    with Output(spark, parent).create_together(name) as staging:
        expects.save(staging.path("input"))
        write(staging.path("model"))
    return location


def _load_validated_predictor(load: Loader, folder: str) -> Predict:
    predict = load(ModelFiles(*resolve_filesystem(folder)))

    def predict_and_validate(images: np.ndarray) -> np.ndarray:
        scores = np.asarray(predict(images), np.float64)
        if scores.shape != (len(images), NUM_CLASSES):
            raise ValueError(
                f"{len(images)} images gave scores of the shape {scores.shape}"
            )
        if not (
            (scores >= 0).all()
            and (abs(scores.sum(axis=1) - 1) <= _SUM_TOLERANCE).all()
        ):
            raise ValueError(
                "the scores of an image are not probabilities that add up to 1"
            )
        return scores

    return predict_and_validate


def model_scores(
    spark: SparkSession, location: str, load: Loader, batch_size: int = BATCH_SIZE
) -> Column:
    """Return a column of ten class probabilities per validated scan, or null if ``problem`` is set.

    The model is smoke-tested on a blank image, so one that fails to load or does not return ten
    probabilities raises ``ValueError`` before any scan is read. Every later batch is validated too,
    and invalid output fails the job. Supports streaming.
    """
    root = filesystem.qualify_path(spark, location)
    if not filesystem.exists(spark, f"{root}/input"):
        raise ValueError(f"{location} is not a saved model")
    preprocessor = ScanInput.load(f"{root}/input")
    predict_udf = predict_batch_udf(
        lambda: _load_validated_predictor(load, f"{root}/model"),
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[preprocessor.size]],
    )
    blank_image = F.array_repeat(F.lit(0).cast("float"), preprocessor.size)
    try:
        spark.range(1, numPartitions=1).select(predict_udf(blank_image)).collect()
    except PythonException as error:
        reason = str(error).strip().splitlines()[-1]
        raise ValueError(f"the model in {location} cannot be used: {reason}") from error
    # Batches cannot contain nulls, so use the blank image as a placeholder for invalid scans.
    return F.when(
        F.isnull("problem"), predict_udf(F.coalesce(preprocessor.values(), blank_image))
    )


def score_with_model(
    scans: DataFrame, location: str, load: Loader, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return valid scans with their ``probabilities`` and predicted ``digit``, dropping image data.

    Requires no shuffle. The model is validated as in :func:`model_scores`.
    """
    scores = model_scores(scans.sparkSession, location, load, batch_size)
    scored_df = digits.get_valid_scans(
        digits.validate_scans(scans).withColumn("probabilities", scores)
    )
    scored_df = scored_df.withColumn("digit", argmax(F.col("probabilities")))
    return scored_df.drop("height", "width", "channels", "pixels")
