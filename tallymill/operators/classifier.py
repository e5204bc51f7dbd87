"""A digit classifier with one hidden layer, trained and tuned with MLlib."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.images import NUM_CLASSES, IMAGE_SIZE, argmax, normalise_pixels
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.groups import SplitGroups
from tallymill.operators.joins import skew_join, union_all
from tallymill.operators.scan_input import ScanInput
from tallymill.scratch import cached, materialize
from tallymill.sources.outputs import run_concurrently

Classifier = MultilayerPerceptronClassificationModel

FOLDS = 3
ITERATIONS = 25

# Each task returns a full gradient, so it needs at least this many samples to justify the overhead.
_SAMPLES_PER_TASK = 1500
# MLlib caches 6 KB per training sample, and each task reads its whole partition every iteration.
_MAX_SAMPLES_PER_TASK = 20_000
# Limit concurrent fits so that together they cache at most this many samples per core.
_KEPT_SAMPLES_PER_CORE = 64_000


def with_features(samples: DataFrame) -> DataFrame:
    """Add ``features``: the pixels, normalized in the same way as a preprocessed scan."""
    return samples.withColumn("features", normalise_pixels(F.col("pixels")))


def _num_training_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count: up to one per core, with extra task waves only to cap size."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(rows / (cores * _MAX_SAMPLES_PER_TASK))
    return min(math.ceil(rows / _SAMPLES_PER_TASK), waves * cores)


def repartition_samples(samples: DataFrame) -> DataFrame:
    """Repartition by ``sample_id`` to distribute samples evenly across training tasks.

    Stored pixels are much smaller than their features, so input partitions hold far too many rows.
    Call this before adding and caching features, so that every fit reuses one small shuffle.
    """
    row_count = samples.count()
    if row_count <= _MAX_SAMPLES_PER_TASK:
        return samples
    return samples.repartition(
        _num_training_partitions(samples.sparkSession, row_count), "sample_id"
    )


def _fit(
    train_df: DataFrame, num_features: int, hidden_units: int, seed: int
) -> Classifier:
    row_count = train_df.count()
    if not row_count:
        raise ValueError("there are no usable training samples")
    estimator = MultilayerPerceptronClassifier(
        layers=[num_features, hidden_units, NUM_CLASSES], maxIter=ITERATIONS, seed=seed
    )
    return estimator.fit(
        train_df.coalesce(_num_training_partitions(train_df.sparkSession, row_count))
    )


def fit(samples: DataFrame, hidden_units: int, seed: int = 0) -> Classifier:
    """Train on stored or cached ``features`` and ``label``; see :func:`repartition_samples`."""
    train_df = samples.select("label", array_to_vector("features").alias("features"))
    return _fit(train_df, IMAGE_SIZE * IMAGE_SIZE, hidden_units, seed)


def fit_pipeline(
    labelled_scans: DataFrame, preprocessor: ScanInput, hidden_units: int, seed: int = 0
) -> PipelineModel:
    """Train on raw scans with a ``label``. The model uses the same preprocessing at inference."""
    with cached(
        preprocessor.transform(labelled_scans).select("label", "features")
    ) as train_df:
        return PipelineModel(
            [preprocessor, _fit(train_df, preprocessor.size, hidden_units, seed)]
        )


def _with_predicted_digit(scored: DataFrame, passthrough_df: DataFrame) -> DataFrame:
    scored = scored.select(
        *passthrough_df.columns, vector_to_array("probability").alias("probabilities")
    )
    return scored.withColumn("digit", argmax(F.col("probabilities")))


def predict(model: Classifier, images: DataFrame) -> DataFrame:
    """Replace ``features`` with the ten class ``probabilities`` and the predicted ``digit``."""
    scored = model.transform(images.withColumn("features", array_to_vector("features")))
    return _with_predicted_digit(scored, images.drop("features"))


def predict_scans(pipeline: PipelineModel, scans: DataFrame) -> DataFrame:
    """Replace the image columns of each valid scan with its ``probabilities`` and ``digit``."""
    passthrough_df = scans.drop("height", "width", "channels", "pixels")
    return _with_predicted_digit(pipeline.transform(scans), passthrough_df)


def accuracy(
    predictions: DataFrame, keys: Sequence[str], prediction_col: str = "digit"
) -> DataFrame:
    agg_exprs = alias_exprs(
        samples="count(*)", correct=f"count_if({prediction_col} = label)"
    )
    return with_sql_columns(
        predictions.groupBy(*keys).agg(*agg_exprs), accuracy="correct / samples"
    )


def with_folds(samples: DataFrame) -> DataFrame:
    """Add ``fold``, assigning duplicate images to the same fold to prevent data leakage.

    Distinct images are sorted by frequency and hash, then split by cumulative sample count.
    If one image's count exceeds the target fold size, the other folds split the rest evenly.
    """
    hashed = with_sql_columns(samples, picture="xxhash64(pixels)")
    image_counts = hashed.groupBy("picture").agg(
        *alias_exprs(copies="count(*)", line="0")
    )
    window = SplitGroups(["line"], ["copies DESC", "picture"])
    cumulative_counts = window.running(image_counts, "through", "sum", "copies")
    total, max_copies = (
        cumulative_counts.selectExpr("sum(copies)", "max(copies)").fillna(0).first()
    )
    first_fold_size = max(max_copies, total // FOLDS)
    fold_expr = f"1 + (through - {first_fold_size} - 1) * {FOLDS - 1} DIV {max(1, total - first_fold_size)}"
    folds = cumulative_counts.selectExpr(
        "picture", f"int(if(through <= {first_fold_size}, 0, {fold_expr})) AS fold"
    )
    return skew_join(hashed, folds, ["picture"]).drop("picture")


def cross_validate(
    samples: DataFrame, hidden_sizes: Sequence[int], seed: int = 0
) -> DataFrame:
    """Return out-of-fold predictions for every sample and candidate hidden layer size."""

    def predict_out_of_fold(hidden_units: int, fold: int) -> DataFrame:
        model = fit(samples.filter(f"fold != {fold}"), hidden_units, seed)
        predictions = predict(model, samples.filter(f"fold = {fold}")).selectExpr(
            f"{int(hidden_units)} AS hidden_units",
            "sample_id",
            "fold",
            "label",
            "digit AS predicted",
        )
        # Materialize each trial; otherwise a union task could reread its samples for every trial.
        return materialize(predictions)

    trials = (
        partial(predict_out_of_fold, *trial)
        for trial in itertools.product(hidden_sizes, range(FOLDS))
    )
    spark = samples.sparkSession
    samples_per_fit = max(1, samples.count() * (FOLDS - 1) // FOLDS)
    parallelism = max(
        1,
        spark.sparkContext.defaultParallelism
        * _KEPT_SAMPLES_PER_CORE
        // samples_per_fit,
    )
    return union_all(*run_concurrently(spark, trials, parallelism))
