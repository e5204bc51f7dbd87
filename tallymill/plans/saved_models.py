"""Jobs that save digit models with their image preprocessing and use them to score raw scans.

Scans are read from the ``digit_scans`` table in ``data_dir`` or from image files in ``folder``.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.images import IMAGE_SIZE
from tallymill.operators import classifier, digits
from tallymill.operators.joins import union_all
from tallymill.operators.model_kinds import LOADERS, fit_centroids, resolve_loader
from tallymill.operators.scan_input import ScanInput, samples_as_scans
from tallymill.operators.scoring import save_model, score_with_model
from tallymill.plans.inputs import read_scans, load_saved_network
from tallymill.scratch import materialize
from tallymill.sources.models import tensors_to_dataframe
from tallymill.sources.outputs import Output, run_concurrently
from tallymill.sources.tables import read_table, spread

CENTROID_SIDE = 14


def _publish_scores(output: Output, scores: DataFrame, scans: DataFrame) -> DataFrame:
    invalid_scans = digits.get_invalid_scans(digits.validate_scans(scans))
    return output.write_all(scores=scores, unusable_scans=invalid_scans)["scores"]


def _load_scans(
    spark: SparkSession, data_dir: str | None, folder: str | None
) -> DataFrame:
    """Load scans, materializing those read from image files to avoid decoding them again."""
    scans = read_scans(spark, data_dir, folder)
    return materialize(scans) if folder else scans.drop("received_at")


def apply_saved_model(
    spark: SparkSession,
    saved: str,
    loader: str,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Score all scans with the model at ``saved``. Writes ``scores`` and ``unusable_scans``.

    ``loader`` is network, centroid, onnx, onnx_logits, or a custom ``package.module:function``.
    """
    load_model = resolve_loader(loader)
    scans = _load_scans(spark, data_dir, folder)
    output = Output(spark, target, "apply_saved_model")
    return _publish_scores(output, score_with_model(scans, saved, load_model), scans)


def score_with_any_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score all scans with the neural network and a nearest-centroid baseline.

    Both models are saved to ``models``, which must not already exist, and loaded from there like
    any user-supplied model. The baseline is skipped if there are no training samples.
    Writes ``scores`` and ``unusable_scans``.
    """
    output = Output(spark, target, "score_with_any_model")
    scans = _load_scans(spark, data_dir, None)
    models = {
        "network": (
            ScanInput(),
            tensors_to_dataframe(spark, load_saved_network(spark, data_dir, None)),
        )
    }
    centroid_input_spec = ScanInput(CENTROID_SIDE)
    train = samples_as_scans(
        spread(read_table(spark, data_dir, "digit_samples")), "train"
    )
    if not (
        centroids := materialize(fit_centroids(train, centroid_input_spec))
    ).isEmpty():
        models["centroid"] = centroid_input_spec, centroids

    def save_and_score(
        name: str, input_spec: ScanInput, weights: DataFrame
    ) -> DataFrame:
        model_path = save_model(
            spark, output.path(f"models/{name}"), input_spec, weights.write.parquet
        )
        scores = score_with_model(scans, model_path, LOADERS[name])
        return scores.select(
            F.lit(name).alias("model"), "scan_id", "probabilities", "digit"
        )

    model_scores = run_concurrently(
        spark, [partial(save_and_score, name, *model) for name, model in models.items()]
    )
    return _publish_scores(output, union_all(*model_scores), scans)


def train_scan_pipeline(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    side: int = IMAGE_SIZE,
    hidden_units: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Train a classifier for raw scans of any size and return its accuracy on the test split.

    Writes ``accuracy`` and ``pipeline``, an MLlib ``PipelineModel`` whose first stage resizes and
    scales images, so training and scoring always use the same preprocessing.
    """
    output = Output(spark, target, "train_scan_pipeline")
    samples = spread(read_table(spark, data_dir, "digit_samples"))
    train, test = (samples_as_scans(samples, split) for split in ("train", "test"))
    pipeline = classifier.fit_pipeline(
        classifier.repartition_samples(train), ScanInput(side), hidden_units, seed
    )
    pipeline.write().overwrite().save(output.path("pipeline"))
    predictions = classifier.predict_scans(pipeline, test)
    return output.write("accuracy", classifier.accuracy(predictions, ["split_name"]))


def apply_scan_pipeline(
    spark: SparkSession,
    saved: str,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Score raw scans with the pipeline at ``saved``. Writes ``scores`` and ``unusable_scans``."""
    pipeline = PipelineModel.load(saved)
    scans = _load_scans(spark, data_dir, folder)
    output = Output(spark, target, "apply_scan_pipeline")
    return _publish_scores(output, classifier.predict_scans(pipeline, scans), scans)


def model_roundtrip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run ``train_scan_pipeline``, then ``apply_scan_pipeline`` using only the saved pipeline."""
    output = Output(spark, target, "model_roundtrip")
    train_scan_pipeline(spark, data_dir, output.folder)
    return apply_scan_pipeline(spark, output.path("pipeline"), data_dir, output.folder)
