"""Weakly supervised quality classifier: a linear model trained on heuristic labellers' votes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.llm.documents import (
    limit_arrow_batch_size,
    to_list_array,
    repartition_per_core,
    text_or_empty,
    iter_text_slices,
)
from tallymill.llm.word_shapes import FEATURES, SIGNALS, WordBatch
from tallymill.scratch import cached

# Labeller name -> ("poor", "good") SQL predicates over the signals. It abstains if neither holds.
LABELLERS = {
    "regular_words": ("words >= 3 AND regular < 0.7", "regular > 0.9"),
    "function_words": ("words >= 30 AND short < 0.05", "short > 0.2"),
    "shouting": ("words >= 3 AND shouted > 0.4", "shouted < 0.1"),
    "stray_symbols": ("symbols_only > 0.2", "symbols_only < 0.05"),
    "symbol_runs": ("decorated > 0.2", "decorated < 0.05"),
    "stuttering": ("words >= 5 AND stuttered > 0.3", "stuttered < 0.1"),
    "vocabulary": (
        "words >= 5 AND distinct_words * pow(words, 0.25) < 1",
        "distinct_words > 0.4",
    ),
    "repeated_phrases": (
        "words >= 5 AND distinct_pairs < 0.45",
        "distinct_pairs > 0.7",
    ),
    "dominant_word": ("words >= 20 AND top_word > 0.3", "top_word < 0.15"),
}
# Vote pattern counts are collected to the driver; there are at most 3 ** MAX_LABELLERS patterns.
MAX_LABELLERS = 12

_POOR, _ABSTAIN, _GOOD = range(3)
# Prior pseudo-counts (poor, abstain, good) for poor and good texts. They prevent label switching.
_PRIOR_VOTES = np.array([[2.0, 1.0, 2.0], [0.1, 1.0, 9.0]])
_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class LabelModel:
    """Each labeller's vote probabilities for poor and good texts (Dawid and Skene, 1979)."""

    good_share: float
    vote_rates: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on distinct vote patterns and their counts."""
        one_hot_votes = np.eye(3)[patterns]
        p_good = 0.4 ** (patterns == _POOR).sum(axis=1)
        for _ in range(max_iter):
            class_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("cp,plv->clv", class_counts, one_hot_votes)
                + _PRIOR_VOTES[:, None]
            )
            good_prior = (class_counts[1].sum() + 1) / (counts.sum() + 2)
            model = cls(
                good_prior, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            p_good, prev_p_good = model.posterior(patterns), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, given each vote pattern."""
        log_ratios = np.log(self.vote_rates[1] / self.vote_rates[0])
        total_log_ratio = log_ratios[np.arange(len(log_ratios)), patterns].sum(axis=1)
        return _sigmoid(
            total_log_ratio + np.log(self.good_share / (1 - self.good_share))
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        poor, good = self.vote_rates * np.array(
            [[[1 - self.good_share]], [[self.good_share]]]
        )
        correct = poor[:, _POOR] + good[:, _GOOD]
        incorrect = poor[:, _GOOD] + good[:, _POOR]
        return correct / (correct + incorrect)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed features, with the estimated accuracy of each of its labellers."""

    weights: np.ndarray
    intercept: float
    accuracies: dict[str, float]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_signals(text: Column) -> Column:
    def compute_batch_signals(texts: pa.Array) -> pa.Array:
        chunk_signals = (
            WordBatch(chunk).signals()
            for chunk in iter_text_slices(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays(
            [pa.record_batch(signals).to_struct_array() for signals in chunk_signals]
        )

    return F.arrow_udf(
        compute_batch_signals, ", ".join(f"{name} double" for name in SIGNALS)
    )(text)


def _with_votes(
    texts: DataFrame, labellers: Mapping[str, tuple[str, str]]
) -> DataFrame:
    votes_sql = ", ".join(
        f"CASE WHEN {is_poor} THEN {_POOR} WHEN {is_good} THEN {_GOOD} ELSE {_ABSTAIN} END"
        for is_poor, is_good in labellers.values()
    )
    signals_df = texts.withColumn("signals", _compute_signals(F.col("text"))).select(
        "text", "signals.*"
    )
    return signals_df.selectExpr("text", f"array({votes_sql}) AS votes")


def _build_training_examples(votes_df: DataFrame, label_model: LabelModel) -> DataFrame:
    """Build a good and a poor example for each text, weighted by that label's posterior."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p_good = label_model.posterior(
                batch["votes"].flatten().to_numpy().reshape(len(batch), -1)
            )
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                row_indices, feature_indices, values = WordBatch(texts).features()
                sizes = np.bincount(row_indices, minlength=len(texts))
                type_and_size = np.zeros(len(texts), np.int8), np.full(
                    len(texts), FEATURES, np.int32
                )
                vectors = pa.StructArray.from_arrays(
                    [
                        *type_and_size,
                        to_list_array(sizes, feature_indices),
                        to_list_array(sizes, values),
                    ],
                    names=VectorUDT.sqlType().names,
                ).cast(to_arrow_type(VectorUDT.sqlType()))
                yield pa.record_batch(
                    {"features": vectors, "good": p_good[: len(texts)]}
                )
                p_good = p_good[len(texts) :]

    schema = StructType().add("features", VectorUDT()).add("good", "double")
    labels_expr = "stack(2, 1d, good, 0d, 1 - good) AS (label, weight)"
    return (
        votes_df.mapInArrow(extract_features, schema)
        .selectExpr("features", labels_expr)
        .where("weight > 1e-3")
    )


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, tuple[str, str]] = LABELLERS,
    sample_size: int = 10_000,
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on all documents and train a classifier on its probabilistic labels.

    ``labellers`` may use ``text`` and the signals of :mod:`word_shapes`. The classifier is a
    logistic regression trained on a hash sample of distinct texts, with an expected size of at most
    ``sample_size``. Null and blank texts are ignored; if no other texts remain, the model always
    predicts 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give 1 to {MAX_LABELLERS} labellers")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_or_empty(text_column).alias("text")).where(
        r"text RLIKE r'(?U)\S'"
    )
    agg_exprs = F.count("*"), F.approx_count_distinct("text", 0.02)
    vote_stats = _with_votes(texts, labellers).rollup("votes").agg(*agg_exprs).collect()
    pattern_counts = sorted((votes, count) for votes, count, _ in vote_stats if votes)
    if not pattern_counts:
        return QualityModel(np.zeros(FEATURES), 0.0, {})
    patterns, counts = map(np.array, zip(*pattern_counts))
    label_model = LabelModel.fit(patterns, counts)

    (distinct_count,) = (estimate for votes, _, estimate in vote_stats if votes is None)
    sample_df = texts.where(
        F.pmod(F.xxhash64("text"), F.lit(distinct_count)) < sample_size
    ).distinct()
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-5, standardization=False, maxIter=30, tol=1e-4
    )
    # Shuffle between the two Python UDFs; in a single task they would need two long-lived workers.
    with cached(
        _build_training_examples(
            repartition_per_core(_with_votes(sample_df, labellers)), label_model
        )
    ) as examples:
        classifier = estimator.fit(examples)
    accuracies = dict(zip(labellers, label_model.accuracies().tolist()))
    return QualityModel(
        classifier.coefficients.toArray(), classifier.intercept, accuracies
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``keep`` (score >= ``threshold``) without a shuffle.

    Null and blank texts score 0. Identical texts get the same score, long texts are not truncated,
    and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    weights = model.weights
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = []
        for words in map(WordBatch, iter_text_slices(texts, _SLICE_BYTES)):
            row_indices, feature_indices, values = words.features()
            logits = (
                np.bincount(row_indices, weights[feature_indices] * values, words.texts)
                + intercept
            )
            scores.append(np.where(words.counts > 0, _sigmoid(logits), 0.0))
        return pa.array(np.concatenate(scores).round(6))

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it again.
    score_udf = F.arrow_udf(score_batch, "double").asNondeterministic()
    scored_df = docs.withColumn("quality_score", score_udf(text_or_empty(text_column)))
    return scored_df.withColumn("keep", F.col("quality_score") >= threshold)
