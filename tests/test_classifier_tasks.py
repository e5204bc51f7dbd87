"""Tests for partitioning classifier training data across tasks. All samples are synthetic."""

import time

import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from tallymill.operators import classifier
from tallymill.plans import digits, saved_models
from tests.support import write_table


class TrainerReached(Exception):
    pass


@pytest.fixture
def task_samples(monkeypatch):
    """Provide a helper that stops a job at its first fit and returns that fit's partition sizes."""

    def intercept_fit(estimator, train_df):
        counts = train_df.groupBy(F.spark_partition_id()).count().collect()
        raise TrainerReached([row["count"] for row in counts])

    def run_until_fit(job, *args):
        with pytest.raises(TrainerReached) as exc_info:
            job(*args)
        return exc_info.value.args[0]

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", intercept_fit)
    return run_until_fit


def samples(spark, num_rows, num_partitions=1):
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "id AS sample_id",
        "int(id % 10) AS label",
        "int(id % 3) AS fold",
        "array(0D) AS features",
    )


def test_fit_uses_one_partition_per_core(spark, task_samples):
    num_cores = spark.sparkContext.defaultParallelism
    overpartitioned_df = samples(spark, 6000 * num_cores, 4 * num_cores)
    assert task_samples(classifier.fit, overpartitioned_df, 32) == [6000] * num_cores


def test_large_fits_run_sequentially(spark, monkeypatch):
    active_fits, concurrency_levels = [], []

    def fake_fit(*args):
        active_fits.append(args)
        concurrency_levels.append(len(active_fits))
        time.sleep(0.2)
        active_fits.pop()

    monkeypatch.setattr(classifier, "_KEPT_SAMPLES_PER_CORE", 10)
    monkeypatch.setattr(classifier, "fit", fake_fit)
    monkeypatch.setattr(
        classifier, "predict", lambda _, df: df.withColumn("digit", F.lit(0))
    )
    num_rows = 30 * spark.sparkContext.defaultParallelism
    assert (
        classifier.cross_validate(samples(spark, num_rows), [32, 64]).count()
        == 2 * num_rows
    )
    assert concurrency_levels == [1] * 6


@pytest.fixture
def crowded(spark, tmp_path, monkeypatch):
    """Write 120 training samples per core and return the folder and total sample count.

    Also lower the per-task limit to 40 samples.
    """
    monkeypatch.setattr(classifier, "_SAMPLES_PER_TASK", 10)
    monkeypatch.setattr(classifier, "_MAX_SAMPLES_PER_TASK", 40)
    num_samples = 120 * spark.sparkContext.defaultParallelism
    rows = [
        (n, "train", [*divmod(n, 256)] + [0] * 782, n % 10) for n in range(num_samples)
    ]
    return write_table(tmp_path, "digit_samples", rows), num_samples


def test_more_samples_increase_partition_count_not_size(spark, crowded, task_samples):
    folder, num_samples = crowded
    sizes = task_samples(digits.digit_train_and_score, spark, folder)
    assert (sum(sizes), len(sizes)) == (num_samples, num_samples // 40) and max(
        sizes
    ) < 80


@pytest.mark.parametrize(
    "job", [digits.train_classifier, saved_models.train_scan_pipeline]
)
def test_training_job_limits_partition_size(spark, crowded, task_samples, job):
    folder, num_samples = crowded
    sizes = task_samples(job, spark, folder)
    assert (sum(sizes), len(sizes)) == (num_samples, num_samples // 40) and max(
        sizes
    ) < 80


def test_cross_validation_derives_partition_count_from_training_folds(
    spark, crowded, task_samples
):
    folder, num_samples = crowded
    sizes = task_samples(digits.digit_classifier_tuning, spark, folder)
    assert (sum(sizes), len(sizes)) == (
        num_samples * 2 // 3,
        num_samples * 2 // 3 // 40,
    )
