"""Jobs that train digit classifiers and apply them to scanned images.

``model`` is the path of a saved network, such as the ``model`` table of ``digit_network_train``;
it defaults to the ``digit_model`` table in ``data_dir``. If ``loader`` is set, as in
``apply_saved_model``, ``model`` is the directory of any saved model. If ``folder`` is set, scans
are read from the image files under it instead of the ``digit_scans`` table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.images import argmax
from tallymill.operators import classifier, digits
from tallymill.operators.columns import with_sql_columns
from tallymill.operators.joins import union_all
from tallymill.operators.scan_input import samples_as_scans
from tallymill.operators.training import train_network
from tallymill.plans.inputs import read_scans, load_saved_network, saved_model_scores
from tallymill.scratch import cached
from tallymill.sources.images import decode_images, read_image_files
from tallymill.sources.models import tensors_to_dataframe
from tallymill.sources.outputs import Output
from tallymill.sources.tables import read_table, require_one_source, spread

HIDDEN_SIZES = (32, 64, 128)


def _read_image_files(
    spark: SparkSession, data_dir: str | None, folder: str | None
) -> DataFrame:
    require_one_source(data_dir, folder)
    if folder:
        return read_image_files(spark, folder)
    files_df = spread(read_table(spark, data_dir, "scan_files"))
    return decode_images(files_df.withColumnRenamed("file_id", "scan_id"))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "digit_samples"))


def _publish(output: Output, name: str, scans_df: DataFrame) -> dict[str, DataFrame]:
    with cached(scans_df):
        return output.write_all(
            **{name: digits.get_valid_scans(scans_df)},
            unusable_scans=digits.get_invalid_scans(scans_df),
        )


def decode_scan_files(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Decode the ``scan_files`` table, or the image files under ``folder``, into pixel rows.

    Writes ``digit_scans`` and ``undecodable_files``.
    """
    with cached(_read_image_files(spark, data_dir, folder)) as files_df:
        return Output(spark, target, "decode_scan_files").write_all(
            digit_scans=files_df.filter("pixels IS NOT NULL"),
            undecodable_files=files_df.filter("pixels IS NULL").select(
                "scan_id", "file_path"
            ),
        )["digit_scans"]


def classify_image_files(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    model: str | None = None,
    loader: str | None = None,
) -> DataFrame:
    """Predict each image file's digit and add its folder's counts of that digit and of all digits.

    Reads the ``scan_files`` table or the files under ``folder``. Each file is decoded, resized and
    scored in a single task, so its pixels are neither stored nor shuffled. Undecodable files get a
    null digit. Writes ``labels``, ``folder_counts`` and ``undecodable_files``.
    """
    scores_col = saved_model_scores(spark, data_dir, model, loader)
    output = Output(spark, target, "classify_image_files")
    scored_df = digits.score_scans(
        _read_image_files(spark, data_dir, folder), scores_col, "file_path"
    )
    scored_df = with_sql_columns(
        scored_df, file_id="scan_id", confidence="array_max(probabilities)"
    )
    labels_df = output.write(
        "labels", scored_df["file_id", "file_path", "folder", "digit", "confidence"]
    )
    counts_df = output.write_all(
        folder_counts=digits.folder_counts(labels_df),
        undecodable_files=labels_df.filter("digit IS NULL").select(
            "file_id", "file_path"
        ),
    )["folder_counts"]
    return digits.with_folder_counts(labels_df.drop("file_path"), counts_df)


def scan_prepare(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Convert images to 28x28 greyscale model input. Writes ``features`` and ``unusable_scans``."""
    prepared_df = digits.prepare_scans(read_scans(spark, data_dir, folder))
    return _publish(Output(spark, target, "scan_prepare"), "features", prepared_df)[
        "features"
    ]


def scan_scores(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    model: str | None = None,
    loader: str | None = None,
) -> DataFrame:
    """Predict each image's probabilities and digit. Writes ``scores`` and ``unusable_scans``."""
    scores_col = saved_model_scores(spark, data_dir, model, loader)
    scored_df = digits.score_scans(read_scans(spark, data_dir, folder), scores_col)
    return _publish(Output(spark, target, "scan_scores"), "scores", scored_df)[
        "scores"
    ].drop("folder")


def digit_folder_count(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    model: str | None = None,
    loader: str | None = None,
) -> DataFrame:
    """Count images by folder and predicted digit. Writes ``scores`` and ``unusable_scans``."""
    scores_col = saved_model_scores(spark, data_dir, model, loader)
    scored_df = digits.score_scans(read_scans(spark, data_dir, folder), scores_col)
    written_tables = _publish(
        Output(spark, target, "digit_folder_count"), "scores", scored_df
    )
    return digits.folder_counts(union_all(*written_tables.values()))


def uncertain_scans(
    spark: SparkSession,
    data_dir: str | None = None,
    folder: str | None = None,
    model: str | None = None,
    count: int = 10,
    loader: str | None = None,
) -> DataFrame:
    """Return the lowest-confidence images in each folder for manual review."""
    scores_col = saved_model_scores(spark, data_dir, model, loader)
    scored_df = digits.score_scans(read_scans(spark, data_dir, folder), scores_col)
    return digits.get_least_confident_scans(scored_df, count)


def saved_model_confusion(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    loader: str | None = None,
) -> DataFrame:
    """Compute the saved model's 10x10 confusion matrix on the test split."""
    samples_df = _read_samples(spark, data_dir)
    if loader:
        predicted_col = argmax(
            saved_model_scores(spark, data_dir, model, loader)
        ).alias("predicted")
        validated_df = digits.validate_scans(samples_as_scans(samples_df, "test"))
        return digits.compute_confusion_matrix(
            validated_df.select("label", predicted_col)
        )
    test_df = digits.get_valid_samples(samples_df, "test")
    return digits.compute_confusion_matrix(
        digits.score_samples(test_df, load_saved_network(spark, data_dir, model))
    )


def digit_network_train(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    passes: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Train the convolutional network on the training split and return its tensors.

    Writes ``model`` (loaded by the scoring jobs), ``history`` and ``unusable_samples``.
    """
    if passes < 1:
        raise ValueError("training needs at least one pass")
    samples_df = read_table(spark, data_dir, "digit_samples")
    result = train_network(digits.get_valid_samples(samples_df, "train"), passes, seed)
    losses, accuracies = zip(*result.history)
    history = pa.table(
        {"pass_no": range(1, passes + 1), "loss": losses, "accuracy": accuracies}
    )
    return Output(spark, target, "digit_network_train").write_all(
        model=with_sql_columns(
            tensors_to_dataframe(spark, result.tensors), train_rows=f"{result.rows}L"
        ),
        history=spark.createDataFrame(history).coalesce(1),
        unusable_samples=digits.get_invalid_samples(samples_df),
    )["model"]


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    hidden_units: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Train the single-hidden-layer classifier and return its training and test accuracy.

    Writes ``classifier`` (loaded by ``apply_classifier``), ``accuracy`` and ``unusable_samples``.
    """
    output = Output(spark, target, "train_classifier")
    samples_df = _read_samples(spark, data_dir)
    test_df = classifier.with_features(digits.get_valid_samples(samples_df, "test"))
    valid_df = classifier.repartition_samples(
        digits.get_valid_samples(samples_df, "train")
    )
    with cached(classifier.with_features(valid_df).drop("pixels")) as train_df:
        model = classifier.fit(train_df, hidden_units, seed)
        model.write().overwrite().save(output.path("classifier"))
        predictions_df = classifier.predict(model, union_all(train_df, test_df))
        return output.write_all(
            accuracy=classifier.accuracy(predictions_df, ["split_name"]),
            unusable_samples=digits.get_invalid_samples(samples_df),
        )["accuracy"]


def apply_classifier(
    spark: SparkSession, data_dir: str, saved: str, target: str | None = None
) -> DataFrame:
    """Label the test split and all scans using the trained classifier at the path ``saved``.

    Writes ``labels``, ``folder_counts`` and ``unusable_scans``.
    """
    output = Output(spark, target, "apply_classifier")
    model = classifier.Classifier.load(saved)
    test_df = classifier.with_features(
        digits.get_valid_samples(_read_samples(spark, data_dir), "test")
    )
    with cached(digits.prepare_scans(read_scans(spark, data_dir, None))) as scans_df:
        images_df = union_all(
            test_df.selectExpr(
                "'test' AS source", "sample_id AS image_id", "label", "features"
            ),
            digits.get_valid_scans(scans_df).selectExpr(
                "'scan' AS source", "scan_id AS image_id", "folder", "features"
            ),
        )
        written_tables = output.write_all(
            labels=classifier.predict(model, images_df),
            unusable_scans=digits.get_invalid_scans(scans_df),
        )
    labelled_scans_df = written_tables["labels"].filter("source = 'scan'")
    counts_df = digits.folder_counts(
        union_all(labelled_scans_df, written_tables["unusable_scans"])
    )
    output.write("folder_counts", counts_df)
    return written_tables["labels"].select(
        "source", "image_id", "label", "digit", "probabilities"
    )


def digit_train_and_score(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run ``train_classifier`` and then ``apply_classifier`` with the model it saved."""
    output = Output(spark, target, "digit_train_and_score")
    train_classifier(spark, data_dir, output.folder)
    return apply_classifier(spark, data_dir, output.path("classifier"), output.folder)


def _build_cv_features(train_df: DataFrame) -> DataFrame:
    # Repartition because the join that assigns folds can produce any number of partitions.
    return classifier.with_features(
        classifier.repartition_samples(classifier.with_folds(train_df))
    ).drop("pixels")


def digit_classifier_tuning(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Tune the hidden layer size by cross-validation and return all out-of-fold predictions.

    Writes ``predictions``, ``accuracy`` per size and fold, and ``classifier``, refit on the full
    training split with the size that made the most correct predictions (the smallest on ties).
    """
    output = Output(spark, target, "digit_classifier_tuning")
    valid_df = classifier.repartition_samples(
        digits.get_valid_samples(_read_samples(spark, data_dir), "train")
    )
    with cached(valid_df) as train_df, cached(_build_cv_features(train_df)) as cv_df:
        predictions_df = output.write(
            "predictions", classifier.cross_validate(cv_df, HIDDEN_SIZES, seed)
        )
        accuracy_df = classifier.accuracy(
            predictions_df, ["hidden_units", "fold"], "predicted"
        )
        totals_df = (
            output.write("accuracy", accuracy_df).groupBy("hidden_units").sum("correct")
        )
        best_size = totals_df.orderBy(totals_df[1].desc(), "hidden_units").first()[
            "hidden_units"
        ]
        classifier.fit(cv_df, best_size, seed).write().overwrite().save(
            output.path("classifier")
        )
    return with_sql_columns(predictions_df, chosen=f"hidden_units = {best_size}")
