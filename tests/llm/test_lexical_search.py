import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import jobs, jobs_sql
from tallymill.llm.lexical_search import Bm25Params, rank_documents
from tallymill.llm.norm_buckets import TopKSearcher, SparseVectors
from tests.llm.corpus import documents, generate_text, sample_dir
from tests.support import assert_matches_sql, assert_rows


def terms(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in tokens]


def brute_force_scores(docs, items, top_k=10, k1=8, b=90):
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    for item_id, text in set(items):
        scored = []
        for doc_id, counts in term_freqs:
            length_norm = 100 - b + b * counts.total() * len(term_freqs) // total_terms
            score = sum(
                math.floor(
                    1000
                    * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
                for term in set(terms(text)) & set(counts)
            )
            scored += [(-score, doc_id is not None, doc_id)] * (score > 0)
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top_k], 1):
            yield item_id, rank, doc_id, -score


def queries(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def to_sparse_vectors(matrix):
    rows, columns = np.nonzero(matrix)
    order = np.lexsort((matrix[rows, columns], rows))
    sizes = np.count_nonzero(matrix, axis=1)
    return SparseVectors.of(sizes, columns[order], matrix[rows, columns][order])


@pytest.mark.parametrize("seed", range(30))
def test_pruning_preserves_exact_top_k(seed):
    rng = np.random.default_rng(seed)
    row_scales = rng.choice([1, 3, 50], (200, 1))
    docs = rng.integers(1, 4, (200, 12)) * (rng.random((200, 12)) < 0.3) * row_scales
    query_matrix = rng.choice([1, 2, 30], (15, 12)) * (rng.random((15, 12)) < 0.3)
    top_k = int(rng.integers(1, 12))
    searcher = TopKSearcher(
        to_sparse_vectors(query_matrix), top_k, bucket_rows=int(rng.integers(1, 40))
    )
    expected = [
        [query, row, scores[row]]
        for query, scores in enumerate(query_matrix @ docs.T)
        for row in np.argsort(-scores, kind="stable")[:top_k]
        if scores[row] > 0
    ]
    assert searcher.search(to_sparse_vectors(docs)).tolist() == expected
    assert (
        searcher.work["pruned"]
        > searcher.work["filtered"]
        > searcher.work["scored"] / 2
    )


def test_score_thresholds_prune_most_hits_in_later_tasks():
    rng = np.random.default_rng(1)
    docs = rng.integers(1, 1000, (8000, 12)) * (rng.random((8000, 12)) < 0.3)
    query_matrix = rng.integers(1, 30, (15, 12))
    thresholds = np.sort(query_matrix @ docs[:1000].T)[:, -10]
    num_hits = 0
    for partition in np.split(docs[1000:], 70):
        hits = TopKSearcher(to_sparse_vectors(query_matrix), 10, 8, thresholds).search(
            to_sparse_vectors(partition)
        )
        baseline = TopKSearcher(to_sparse_vectors(query_matrix), 10, 8).search(
            to_sparse_vectors(partition)
        )
        assert (
            hits.tolist()
            == baseline[baseline[:, 2] >= thresholds[baseline[:, 0]]].tolist()
        )
        num_hits += len(hits)
    assert num_hits < 70 * 15 * 10 / 5


def test_pruning_keeps_tie_when_score_equals_bound():
    docs = np.array([[3, 3, 3, 0], [9, 0, 0, 5], [0, 9, 0, 7]])
    hits = TopKSearcher(
        to_sparse_vectors(np.array([[1, 1, 1, 0]])), 1, bucket_rows=1
    ).search(to_sparse_vectors(docs))
    assert hits.tolist() == [[0, 0, 9]]


def test_impacts_do_not_overflow_on_large_corpus():
    counts = SparseVectors.of(np.array([1]), np.array([0]), np.array([1000], np.int32))
    impacts = Bm25Params().impacts(
        counts, np.array([10**8]), documents=10**11, terms=10**14
    )
    assert impacts.values.tolist() == [10**12 // (10**6 + 8 * (10 + 9 * 10**6))]


def make_edge_case_tables():
    rng = random.Random(5)
    docs = [
        (doc_id, generate_text(doc_id, rng.randint(1, 80))) for doc_id in range(150)
    ]
    docs += [(doc_id, "Tied COPY, tied") for doc_id in range(230, 200, -1)]
    docs += [
        (None, "tied copy tied"),
        (300, None),
        (301, ""),
        (302, "?! _"),
        (303, "É é 北京 a\0b"),
    ]
    docs += [(304, "twice"), (304, "twice"), (305, "filler " * 400_000 + "needle")]
    items = [(item_id, generate_text(1000 + item_id, 12)) for item_id in range(12)]
    items += [
        (20, "copy TIED copy"),
        (21, None),
        (22, ""),
        (23, "absent"),
        (None, "É 北京 b"),
    ]
    items += [
        (24, "twice"),
        (24, "twice"),
        (24, "needle"),
        (25, generate_text(7, 3000)),
    ]
    return docs, items


def test_edge_cases_match_brute_force(spark):
    docs, items = make_edge_case_tables()
    ranked_df = rank_documents(documents(spark, docs), queries(spark, items))
    assert [dtype for _, dtype in ranked_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows(ranked_df, brute_force_scores(docs, items))


def test_ranking_is_independent_of_blocks_buckets_and_partitions(spark):
    docs, items = make_edge_case_tables()
    docs_df = documents(spark, docs).repartition(5)
    bm25 = Bm25Params(12, 75)
    ranked_df = rank_documents(
        docs_df, queries(spark, items), 3, bm25, bucket_rows=4, block_bytes=1200
    )
    assert_rows(ranked_df, brute_force_scores(docs, items, 3, 12, 75))


def test_tie_breaking_is_consistent_across_task_waves(spark):
    docs, items = make_edge_case_tables()
    docs_df = documents(spark, docs).repartition(12)
    ranked_df = rank_documents(docs_df, queries(spark, items), count=2, first_wave=1)
    assert_rows(ranked_df, brute_force_scores(docs, items, 2))


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_documents_or_queries_return_no_rows(spark, docs, items):
    assert rank_documents(documents(spark, docs), queries(spark, items)).collect() == []


def test_job_matches_reference_sql(spark):
    ranked_df = jobs.benchmark_neighbours(spark, sample_dir())
    assert_matches_sql(ranked_df, sample_dir(), jobs_sql.BENCHMARK_NEIGHBOURS_SQL)
