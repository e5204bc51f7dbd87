"""Language identification by kernel ridge regression on character n-grams.

Uses the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number of n-grams
up to a maximum length that two texts share, divided by the geometric mean of their distinct n-gram
counts. The Nyström method restricts the solution to a fixed number of landmark texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import (
    limit_arrow_batch_size,
    repartition_per_core,
    text_or_empty,
)
from tallymill.operators.columns import column_named
from tallymill.operators.ranking import top_n_per_group
from tallymill.scratch import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MATMUL_BATCH_SIZE = 128


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` to ``bits``-bit indices."""

    longest: int = 4
    bits: int = 16

    def presence(self, text: str) -> np.ndarray:
        """Return a boolean vector marking the hashed n-grams that occur in the text."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        present = np.zeros(1 << self.bits, bool)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(self.longest):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
            ) * np.uint32(0x9E3779B1)
            present[(hashes >> (32 - self.bits)).astype(np.intp)] = True
        return present

    def products(
        self, texts: pa.Array, ngram_ids: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Multiply L2-normalised presence vectors by ``matrix``, whose rows match ``ngram_ids``."""
        result = np.empty((len(texts), matrix.shape[1]))
        for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            batch = texts[start : start + _MATMUL_BATCH_SIZE]
            features = np.empty((len(batch), len(ngram_ids)), np.float32)
            ngram_counts = np.empty((len(batch), 1))
            for row, text in enumerate(batch):
                present = self.presence(text.as_py())
                features[row], ngram_counts[row] = present.take(
                    ngram_ids
                ), np.count_nonzero(present)
            result[start : start + len(batch)] = (
                features @ matrix / np.sqrt(ngram_counts)
            )
        return result


@dataclass(frozen=True)
class LanguageModel:
    """One regressor per language, stored as weights on the landmarks' n-grams (``grams``).

    The kernel is an inner product of presence vectors, so the product of landmarks and coefficients
    is precomputed, and scoring a batch of texts takes one matrix multiplication.
    """

    spectrum: NgramHasher
    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def _build_landmark_bitsets(
    sample: DataFrame, hasher: NgramHasher, landmarks_per_language: int
) -> np.ndarray:
    """Select landmarks and return their presence bitsets, sized independently of text length."""

    def to_bitsets(texts: pa.Array) -> pa.Array:
        vectors = [
            np.packbits(hasher.presence(text.as_py())).tobytes() for text in texts
        ]
        return pa.array(vectors, pa.binary())

    landmark_docs = top_n_per_group(
        sample, ["language"], ["lot"], landmarks_per_language
    )
    bitsets = sorted(
        row[0]
        for row in landmark_docs.select(
            F.arrow_udf(to_bitsets, "binary")("text")
        ).collect()
    )
    return np.array([np.frombuffer(bitset, np.uint8) for bitset in bitsets])


def _normalise_landmarks(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the active n-gram ids and a matrix with one L2-normalised column per landmark."""
    ngram_ids = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bitsets)))
    landmark_matrix = np.unpackbits(bitsets, axis=1)[:, ngram_ids].T.astype(np.float32)
    landmark_matrix /= np.sqrt(landmark_matrix.sum(axis=0))
    return ngram_ids, landmark_matrix


def _compute_normal_equations(
    sample: DataFrame, hasher: NgramHasher, bitsets: np.ndarray, languages: list[str]
) -> np.ndarray:
    """Sum ``K'[K Y]`` over tasks; K is the text-by-landmark kernel, Y is 1 or -1 per language."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ngram_ids, landmark_matrix = _normalise_landmarks(bitsets)
        sums = np.zeros((len(bitsets), len(bitsets) + len(languages)))
        for batch in batches:
            kernel = hasher.products(batch["text"], ngram_ids, landmark_matrix)
            one_hot = np.array(batch["language"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernel.T @ np.hstack([kernel, np.where(one_hot, 1.0, -1.0)])
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = sample.mapInArrow(compute_partial_sums, "cell bigint, part double")
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["total"].to_numpy().reshape(len(bitsets), -1)


def fit_language_model(
    docs: DataFrame,
    landmarks: int = 256,
    texts_per_language: int = 4_000,
    ridge: float = 0.01,
    hasher: NgramHasher = NgramHasher(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a one-vs-rest regressor per language, using only the texts and their language labels.

    Trains on a hash sample of distinct texts, with expected size per language bounded by
    ``texts_per_language``. Landmarks are split evenly across languages, so ``landmarks`` must be at
    least the number of languages. Rows with no label or no letters are dropped, and duplicates
    count once. If no rows remain, the model predicts ``und`` for every text.
    """
    labelled = docs.select(
        column_named(language_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    ).filter(F.col("language").isNotNull() & F.col("text").rlike(_LETTER))
    labelled = labelled.withColumn("lot", F.xxhash64("text"))
    distinct_counts = labelled.groupBy("language").agg(F.approx_count_distinct("lot"))
    language_counts = dict(distinct_counts.orderBy("language").take(landmarks + 1))
    if len(language_counts) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    if not language_counts:
        return LanguageModel(hasher, [UNDETERMINED], np.zeros(0, int), np.zeros((0, 1)))

    languages = list(language_counts)
    text_count = F.map_from_arrays(
        F.lit(languages), F.lit(list(language_counts.values()))
    )[F.col("language")]
    sampled_docs = labelled.filter(
        F.pmod("lot", text_count) < texts_per_language
    ).distinct()
    sample = materialize(repartition_per_core(sampled_docs))
    bitsets = _build_landmark_bitsets(sample, hasher, landmarks // len(languages))
    ngram_ids, landmark_matrix = _normalise_landmarks(bitsets)
    gram_matrix, moments = np.hsplit(
        _compute_normal_equations(sample, hasher, bitsets, languages), [len(bitsets)]
    )
    penalty = ridge * (landmark_matrix.T @ landmark_matrix) + 1e-6 * np.eye(
        len(bitsets)
    )
    weights = landmark_matrix @ np.linalg.solve(gram_matrix + penalty, moments).astype(
        np.float32
    )
    return LanguageModel(hasher, languages, ngram_ids, weights)


def predict_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the top regressor output scaled to [0, 1], with no shuffle.

    Null texts and texts with no letters get ``und`` with score 0. Long texts are not truncated.
    Ties are broken alphabetically by language. Empty input produces empty output.
    """

    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        raw_scores = model.spectrum.products(texts, model.grams, model.weights)
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & (len(model.grams) > 0)
        labels = np.where(
            is_scorable,
            np.array(model.languages)[raw_scores.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = is_scorable * np.clip((raw_scores.max(axis=1) + 1) / 2, 0, 1).round(4)
        return pa.record_batch({"lang_pred": labels, "score": scores}).to_struct_array()

    limit_arrow_batch_size(docs.sparkSession)
    text = text_or_empty(text_column)
    prediction = F.arrow_udf(predict, "lang_pred string, score double")(
        text, text.rlike(_LETTER)
    )
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})
