"""Exact top-k inner product search over one task's documents, based on LEMP.

Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015.
All coordinates are non-negative integers. Bounds are computed in floating point with a rounding
margin and are used only for pruning, never as scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ROUNDING_MARGIN = 1 + 1e-9
# Approximate maximum number of elements in any intermediate array.
_WORK_PER_BATCH = 1 << 20


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``sizes``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def _batch_by_work(
    items: np.ndarray, work: np.ndarray, target_work: int
) -> list[np.ndarray]:
    """Split ``items`` into consecutive batches whose ``work`` sums to about ``target_work``."""
    split_indices = np.flatnonzero(np.diff((np.cumsum(work) - work) // target_work)) + 1
    return np.split(items, split_indices) if len(items) else []


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format: row ``i`` spans entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray
    ) -> SparseVectors:
        return cls(np.r_[0, np.cumsum(sizes, dtype=np.int64)], terms, values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def take(self, rows: np.ndarray) -> SparseVectors:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = _concat_ranges(self.offsets[rows], sizes)
        return SparseVectors.of(sizes, self.terms[entries], self.values[entries])

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.offsets) - 1)

    def norms(self, mask: np.ndarray | bool = True) -> np.ndarray:
        return np.sqrt(self.sums(np.square(self.values, dtype=float) * mask))


class _NormBucket:
    """An inverted index over documents of similar norm, with entries sorted by term."""

    def __init__(self, documents: SparseVectors, norms: np.ndarray):
        self.norms, self.size = norms, len(norms)
        flat_indices = documents.terms.astype(np.int64) * self.size + documents.owners
        order = np.argsort(flat_indices)
        self.cells = flat_indices[order]
        self.values = documents.values[order]
        self.terms, self.starts, self.counts = np.unique(
            documents.terms[order], return_index=True, return_counts=True
        )
        self.maxima = np.maximum.reduceat(self.values, self.starts)

    def bounds(
        self, queries: SparseVectors, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the score of each query-document pair.

        A query's lowest-weight terms have the longest posting lists, so they are skipped while
        their maximum contributions in this bucket sum to less than a third of its threshold. The
        remaining (focus) terms are scored directly. The contribution of the skipped terms is
        bounded by those maxima and by Cauchy-Schwarz.
        """
        query_ids = queries.owners
        num_queries = len(thresholds)
        term_indices = np.searchsorted(self.terms, queries.terms).clip(
            max=len(self.terms) - 1
        )
        present = self.terms[term_indices] == queries.terms
        max_scores = queries.values * self.maxima[term_indices] * present
        prefix_sums = np.r_[0, np.cumsum(max_scores)]
        skipped = present & (
            3 * (prefix_sums[1:] - prefix_sums[queries.offsets[query_ids]])
            < thresholds[query_ids]
        )
        focus = np.flatnonzero(present & ~skipped)
        lengths = self.counts[term_indices[focus]]
        postings = _concat_ranges(self.starts[term_indices[focus]], lengths)
        pairs = (
            np.repeat(query_ids[focus] * self.size, lengths)
            + self.cells[postings] % self.size
        )
        products = np.repeat(queries.values[focus], lengths) * self.values[postings]
        lower = np.bincount(pairs, products, num_queries * self.size).reshape(
            num_queries, self.size
        )
        norm_bounds = np.outer(queries.norms(skipped), self.norms)
        upper = lower + np.minimum(
            norm_bounds, queries.sums(max_scores * skipped)[:, None]
        )
        return lower / _ROUNDING_MARGIN, upper * _ROUNDING_MARGIN

    def scores(self, queries: SparseVectors, local_doc_ids: np.ndarray) -> np.ndarray:
        """Return the exact score of each query ``i`` against document ``local_doc_ids[i]``."""
        flat_indices = queries.terms.astype(np.int64) * self.size + np.repeat(
            local_doc_ids, queries.sizes
        )
        positions = np.searchsorted(self.cells, flat_indices).clip(
            max=len(self.cells) - 1
        )
        products = (
            queries.values
            * self.values[positions]
            * (self.cells[positions] == flat_indices)
        )
        return np.add.reduceat(products, queries.offsets[:-1])


class TopKSearcher:
    """Searches successive document batches, keeping each query's score threshold between them.

    Each query's terms should be sorted by ascending weight. ``work`` counts the query-document
    pairs that were ``pruned`` at bucket level, ``filtered`` within a bucket, or ``scored``.
    ``thresholds`` are scores that ``count`` other documents are known to reach, so lower-scoring
    hits can be discarded.
    """

    def __init__(
        self,
        queries: SparseVectors,
        count: int,
        bucket_rows: int,
        thresholds: np.ndarray | int = 1,
    ):
        self.queries = queries
        self.count = count
        self.bucket_rows = bucket_rows
        self.norms = queries.norms()
        self.sizes = queries.sizes
        self.floors = np.full(len(self.norms), thresholds, np.int64)
        self.work = Counter()

    def search(self, documents: SparseVectors) -> np.ndarray:
        """Return top-k candidates as (query, document, score) rows. Earlier documents win ties."""
        norms = documents.norms()
        top_hits = np.empty((0, 3), np.int64)
        docs_by_norm = np.argsort(-norms, kind="stable")[: np.count_nonzero(norms)]
        for start in range(0, len(docs_by_norm), self.bucket_rows):
            doc_ids = docs_by_norm[start : start + self.bucket_rows]
            active_queries = np.flatnonzero(
                self.norms * norms[doc_ids[0]] * _ROUNDING_MARGIN >= self.floors
            )
            self.work["pruned"] += (len(self.norms) - len(active_queries)) * len(
                doc_ids
            )
            if len(active_queries):
                bucket = _NormBucket(documents.take(doc_ids), norms[doc_ids])
                batches = _batch_by_work(
                    active_queries,
                    self.sizes[active_queries] * bucket.size,
                    2 * _WORK_PER_BATCH,
                )
                bucket_hits = [
                    hits
                    for batch in batches
                    for hits in self._hits(bucket, doc_ids, batch)
                ]
                top_hits = self._leaders(np.concatenate([top_hits, *bucket_hits]))
        return top_hits

    def _hits(
        self, bucket: _NormBucket, doc_ids: np.ndarray, active_queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        lower, upper = bucket.bounds(
            self.queries.take(active_queries), self.floors[active_queries]
        )
        if bucket.size >= self.count:
            kth_lower_bounds = np.partition(lower, -self.count)[:, -self.count].astype(
                np.int64
            )
            self.floors[active_queries] = np.maximum(
                self.floors[active_queries], kth_lower_bounds
            )
        candidates = np.argwhere(upper >= self.floors[active_queries, None])
        candidates[:, 0] = active_queries[candidates[:, 0]]
        self.work.update(scored=len(candidates), filtered=upper.size - len(candidates))
        for batch in _batch_by_work(
            candidates, self.sizes[candidates[:, 0]], _WORK_PER_BATCH
        ):
            query_ids, local_doc_ids = batch.T
            scores = bucket.scores(self.queries.take(query_ids), local_doc_ids)
            yield self._leaders(
                np.column_stack([query_ids, doc_ids[local_doc_ids], scores])
            )

    def _leaders(self, hits: np.ndarray) -> np.ndarray:
        """Return each query's top-k hits and raise its threshold to the k-th score, if any."""
        hits = hits[hits[:, 2] >= self.floors[hits[:, 0]]]
        hits = hits[np.lexsort((hits[:, 1], -hits[:, 2], hits[:, 0]))]
        ranks = np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0]) + 1
        kth_hits = hits[ranks == self.count]
        self.floors[kth_hits[:, 0]] = kth_hits[:, 2]
        return hits[ranks <= self.count]
