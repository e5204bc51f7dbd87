import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import jobs
from tallymill.llm.quality import (
    LABELLERS,
    LabelModel,
    fit_quality_model,
    score_quality,
)
from tallymill.llm.word_shapes import WordBatch
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
)


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    coverage = np.array([0.5, 0.9, 0.7, 1.0, 0.8])
    y_true = rng.random(50_000) < 0.75
    is_positive_vote = y_true[:, None] == (rng.random((len(y_true), 5)) < accuracy)
    votes = np.where(rng.random((len(y_true), 5)) < coverage, 2 * is_positive_vote, 1)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracy, abs=0.015)
    assert model.good_share == pytest.approx(0.75, abs=0.015)
    majority_vote_accuracy = np.mean((votes.mean(axis=1) >= 1) == y_true)
    assert (
        np.mean((model.posterior(votes) >= 0.5) == y_true)
        > majority_vote_accuracy + 0.01
    )


def reference_posteriors(votes):
    """Run expectation-maximisation row by row, with pseudo-counts that identify the classes."""
    posteriors = [0.4 ** row.count(0) for row in votes]
    for _ in range(300):
        likelihoods = []
        for weights, prior in [
            ([1 - p for p in posteriors], [2, 1, 2]),
            (posteriors, [0.1, 1, 9]),
        ]:
            counts, total = Counter(), sum(weights)
            for row, weight in zip(votes, weights):
                counts.update(dict.fromkeys(enumerate(row), weight))
            rates = {
                key: (n + prior[key[1]]) / (total + sum(prior))
                for key, n in counts.items()
            }
            likelihoods.append(
                [
                    (total + 1) * math.prod(map(rates.get, enumerate(row)))
                    for row in votes
                ]
            )
        posteriors = [b / (a + b) for a, b in zip(*likelihoods)]
    return posteriors


def test_label_model_matches_reference_implementation():
    rng = np.random.default_rng(1)
    vote_probs = [[0.6, 0.2, 0.2]] * 60 + [[0.05, 0.15, 0.8]] * 140
    votes = np.array([rng.choice(3, 4, p=p) for p in vote_probs])
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(votes) == pytest.approx(
        reference_posteriors(votes.tolist()), abs=1e-5
    )


def test_scores_match_logistic_model_and_label_posteriors(spark):
    texts = [generate_text(n, 40) for n in range(90)] + [
        generate_text(n, 40).upper() + "!!" for n in range(30)
    ]
    labellers = {
        "shouting": ("shouted > 0.4", "shouted < 0.1"),
        "bangs": ("endswith(text, '!')", "true"),
        "capitals": ("text = upper(text)", "true"),
    }
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(docs, labellers)
    scores = [
        row.quality_score
        for row in score_quality(docs, model).orderBy("doc_id").collect()
    ]
    for text, score in zip(texts, scores):
        _, indices, values = WordBatch(pa.array([text])).features()
        logit = model.intercept + sum(
            model.weights[i] * v for i, v in zip(indices, values)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-6)
    assert scores == pytest.approx(
        reference_posteriors([[2] * 3] * 90 + [[0] * 3] * 30), abs=0.02
    )


def test_signals_match_hand_computed_values():
    signals = WordBatch(pa.array([" no no no BUY!! | fine.", "", "fine."])).signals()
    assert signals.pop("words").tolist() == [6, 0, 1]
    assert {name: round(6 * ratios[0]) for name, ratios in signals.items()} == {
        "regular": 4,
        "short": 3,
        "shouted": 1,
        "symbols_only": 1,
        "decorated": 1,
        "stuttered": 2,
        "distinct_words": 4,
        "distinct_pairs": 5,
        "top_word": 3,
    }
    assert signals["stuttered"][2] == 0


def test_predictions_agree_with_held_out_labels(spark):
    predictions = {
        row.doc_id: row.keep
        for row in jobs.quality_scores(spark, sample_dir()).collect()
    }
    assert len(predictions) == len(read_sample_rows())
    labels = read_sample_rows("labels")
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"]])
        >= 0.99
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.05
    )


def test_handles_edge_case_rows(spark):
    spam = [
        " ".join(f"{word}!!" for word in generate_text(n, 40).upper().split())
        for n in range(12)
    ]
    rows = [*enumerate([*(generate_text(n, 60) for n in range(60)), *spam], 100)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_text(4, 100_000)),
        (None, generate_text(5, 30)),
    ]
    docs = documents(spark, [*rows, rows[0]]).selectExpr("*", "'old' AS keep")
    model = fit_quality_model(docs)
    scored_df = score_quality(docs, model)
    results = scored_df.select("doc_id", "quality_score", "keep").collect()
    assert len(results) == len(rows) + 1 and len(set(results)) == len(rows)
    assert {row.doc_id for row in results if not row.keep} == {
        1,
        2,
        3,
        *range(160, 172),
    }
    assert {row.quality_score for row in results if row.doc_id in (1, 2, 3)} == {0}
    assert set(model.accuracies) == set(LABELLERS)
    assert_extra_columns_preserved(scored_df)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [(n, generate_text(n, 1 + n)) for n in range(80)])
    assert score_quality(docs, fit_quality_model(docs)).filter("NOT keep").count() == 0


def test_empty_input_returns_no_rows_and_fits_neutral_model(spark):
    model = fit_quality_model(documents(spark, []))
    assert score_quality(documents(spark, []), model).collect() == []
    assert (
        score_quality(documents(spark, [(1, "words")]), model).first().quality_score
        == 0.5
    )
