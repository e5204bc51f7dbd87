"""Streaming job that classifies scanned digit images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import digits
from tallymill.plans.inputs import saved_model_scores
from tallymill.sources.keyed_table import KeyedTable
from tallymill.streaming.feed import DEFAULT_BATCHES, Feed


def stream_digit_counts(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    model: str | None = None,
    loader: str | None = None,
) -> DataFrame:
    """Classify incoming images and incrementally update ``folder_counts`` and ``unusable_scans``.

    ``model`` is a saved network or, with a ``loader``, any saved model.
    """
    scores = saved_model_scores(spark, data_dir, model, loader)
    feed = Feed(spark, "digit_scans", data_dir, target, folder, batches)
    counts = digits.folder_counts(digits.score_scans(feed.rows, scores))
    table = KeyedTable(
        spark, feed.output.path("folder_counts"), counts.schema, ["folder", "digit"]
    )
    feed.upsert_into(table, counts)
    feed.append_to(
        "unusable_scans", digits.get_invalid_scans(digits.validate_scans(feed.rows))
    )
    feed.run()
    return table.read().drop("version")
