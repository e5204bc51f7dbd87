"""Validate, preprocess, score and count digit images in batch or streaming queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.images import NUM_CLASSES, IMAGE_SIZE, argmax, grey_thumbnail
from tallymill.functions.network import Tensors, class_probabilities
from tallymill.operators.columns import (
    with_column_no_pushdown,
    with_sql_columns,
    alias_exprs,
)
from tallymill.operators.joins import Lookup, union_all
from tallymill.operators.ranking import top_n_per_group
from tallymill.session import limit_arrow_batch_size

# array_contains returns null if the array has a null and no match, which avoids a lambda.
_HAS_NULL_PIXEL = "array_contains(array_remove(pixels, 0), 0) IS NULL"

_SCAN_PROBLEM = f"""CASE
    WHEN pixels IS NULL OR height IS NULL OR width IS NULL OR channels IS NULL THEN 'not decoded'
    WHEN height <= 0 OR width <= 0 THEN 'no area'
    WHEN channels NOT IN (1, 3) THEN 'neither grey nor RGB'
    WHEN size(pixels) != double(height) * width * channels THEN 'wrong number of pixels'
    WHEN {_HAS_NULL_PIXEL} THEN 'null pixel'
    WHEN array_min(pixels) < 0 OR array_max(pixels) > 255 THEN 'pixel out of range' END"""

_SAMPLE_PROBLEM = f"""CASE
    WHEN NOT size(pixels) <=> {IMAGE_SIZE * IMAGE_SIZE} THEN 'wrong number of pixels'
    WHEN {_HAS_NULL_PIXEL} THEN 'null pixel'
    WHEN label IS NULL OR label NOT BETWEEN 0 AND {NUM_CLASSES - 1} THEN 'label is not a digit' END"""


def validate_scans(scans_df: DataFrame) -> DataFrame:
    """Add each scan's validation error as ``problem`` and null out the pixels of invalid scans.

    Also limits Arrow batches to a few megabytes, because validated scans are resized in Python.
    """
    limit_arrow_batch_size(scans_df.sparkSession)
    return with_sql_columns(
        with_column_no_pushdown(scans_df, "problem", _SCAN_PROBLEM),
        pixels="if(problem IS NULL, pixels, NULL)",
    )


def get_valid_scans(scans_df: DataFrame) -> DataFrame:
    """Filter validated, prepared or scored scans to those without a validation error."""
    return scans_df.filter("problem IS NULL").drop("problem")


def get_invalid_scans(scans_df: DataFrame) -> DataFrame:
    return scans_df.filter("problem IS NOT NULL").select("scan_id", "folder", "problem")


def get_valid_samples(samples_df: DataFrame, split: str) -> DataFrame:
    return samples_df.filter(F.col("split_name") == split).filter(
        f"{_SAMPLE_PROBLEM} IS NULL"
    )


def get_invalid_samples(samples_df: DataFrame) -> DataFrame:
    validated_df = samples_df.selectExpr(
        "sample_id", "split_name", f"{_SAMPLE_PROBLEM} AS problem"
    )
    return validated_df.filter("problem IS NOT NULL")


def _features() -> Column:
    return grey_thumbnail(F.col("height"), F.col("width"), F.col("pixels"))


def prepare_scans(scans_df: DataFrame) -> DataFrame:
    """Return each scan with its ``problem`` or its ``features`` (28x28 greyscale, 0 to 1)."""
    return validate_scans(scans_df).select(
        "scan_id", "folder", "problem", _features().alias("features")
    )


def network_scores(network: Tensors) -> Column:
    """Return the network's ten class probabilities for a validated scan, or null if invalid."""
    # Nesting both steps in one expression runs them in a single round trip to Python.
    return class_probabilities(_features(), network)


def score_scans(
    scans_df: DataFrame, scores: Column, *passthrough_cols: str
) -> DataFrame:
    """Return each scan with its ``problem``, or its ten ``probabilities`` and predicted ``digit``.

    ``scores`` comes from :func:`network_scores` or :func:`scoring.model_scores`.
    """
    probabilities = scores.alias("probabilities")
    scored_df = validate_scans(scans_df).select(
        "scan_id", "folder", *passthrough_cols, "problem", probabilities
    )
    return scored_df.withColumn("digit", argmax(F.col("probabilities")))


def score_samples(samples_df: DataFrame, network: Tensors) -> DataFrame:
    """Score valid samples, returning the ``label`` and ``predicted`` digit of each."""
    limit_arrow_batch_size(samples_df.sparkSession)
    scored_df = samples_df.withColumn(
        "scores", class_probabilities(F.col("pixels"), network, white=255)
    )
    return scored_df.select(
        "sample_id", "label", argmax(F.col("scores")).alias("predicted")
    )


def _histogram(column: str) -> str:
    return (
        "array("
        + ", ".join(f"count_if({column} = {digit})" for digit in range(NUM_CLASSES))
        + ")"
    )


def folder_counts(scored_df: DataFrame) -> DataFrame:
    """Count scans per folder and digit, including zeros, with folder totals and skipped counts."""
    agg_exprs = alias_exprs(
        counts=_histogram("digit"),
        folder_total="count(digit)",
        skipped="count_if(digit IS NULL)",
    )
    return (
        scored_df.groupBy("folder")
        .agg(*agg_exprs)
        .selectExpr(
            "folder", "posexplode(counts) AS (digit, images)", "folder_total", "skipped"
        )
    )


def with_folder_counts(scored_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add ``digit_images`` and ``folder_total`` from the materialized :func:`folder_counts`."""
    counts_lookup = Lookup.measured(
        counts_df.selectExpr("folder", "digit AS _of", "images", "folder_total")
    )
    joined_df = counts_lookup.join(
        with_sql_columns(scored_df, _of="nvl(digit, 0)"), ["folder", "_of"]
    )
    digit_images_expr = "if(digit IS NULL, NULL, images) AS digit_images"
    return joined_df.selectExpr(*scored_df.columns, digit_images_expr, "folder_total")


def compute_confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return all 100 (``label``, ``predicted``) pairs with their count and share of the label."""
    labels_df = predictions_df.sparkSession.sql(
        f"SELECT int(id) AS label FROM range({NUM_CLASSES})"
    )
    agg_exprs = alias_exprs(counts=_histogram("predicted"), total="count(predicted)")
    matrix_df = union_all(predictions_df, labels_df).groupBy("label").agg(*agg_exprs)
    matrix_df = matrix_df.selectExpr(
        "label", "total", "posexplode(counts) AS (predicted, samples)"
    )
    return with_sql_columns(
        matrix_df, share_of_label="try_divide(samples, total)"
    ).drop("total")


def get_least_confident_scans(scored_df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` scans per folder with the smallest ``margin`` between the top two digits."""
    masked_probabilities = F.expr(
        "transform(probabilities, (p, i) -> if(i = digit, -1D, p))"
    )
    candidates_df = get_valid_scans(scored_df).withColumn(
        "second_digit", argmax(masked_probabilities)
    )
    candidates_df = with_sql_columns(
        candidates_df, margin="probabilities[digit] - probabilities[second_digit]"
    )
    least_confident_df = top_n_per_group(
        candidates_df, ["folder"], ["margin", "scan_id"], n
    )
    return least_confident_df.select(
        "folder", "place", "scan_id", "digit", "second_digit", "margin"
    )
