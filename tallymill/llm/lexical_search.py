"""BM25 document ranking for a set of queries, using integer arithmetic for deterministic ranks.

A score is the inner product of a query's term weights and a document's impacts. Neither texts nor
postings are shuffled: queries are sent to every task, and each task returns only its top hits.
Documents are searched in progressively larger waves, each pruned using the top scores so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import (
    limit_arrow_batch_size,
    to_list_array,
    text_or_empty,
    iter_text_slices,
)
from tallymill.llm.norm_buckets import TopKSearcher, SparseVectors
from tallymill.operators.columns import column_named, with_sql_columns
from tallymill.operators.groups import SplitGroups
from tallymill.operators.joins import union_all
from tallymill.operators.ranking import top_n_per_group
from tallymill.scratch import materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_CASE_FOLD_TABLE = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    ).lower(),
    np.uint8,
)
_SLICE_BYTES = 2 << 20
# Number of sparse vector entries a task indexes at a time.
_CHUNK_ENTRIES = 2 << 20
# Each wave multiplies the cumulative number of documents searched by this factor.
_SCAN_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class Bm25Params:
    """Fixed-point BM25 parameters: k1 in tenths and b in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, doc_freq: int, documents: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def impacts(
        self, counts: SparseVectors, lengths: np.ndarray, documents: int, terms: int
    ) -> SparseVectors:
        """Return saturated term frequencies normalised by document length, in millionths."""
        # The product can exceed 64 bits on a large corpus, though the quotient does not.
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // terms
        ).astype(np.int64)
        length_norms = np.repeat(
            self.k1_tenths * (100 - self.b_percent + relative_lengths), counts.sizes
        )
        term_freqs = counts.values.astype(np.int64)
        return counts._replace(
            values=1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)
        )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenise the texts and return parallel arrays of text indices and tokens."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    normalised = _CASE_FOLD_TABLE[
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    ]
    buffers = pa.py_buffer(offsets - offsets[0]), pa.py_buffer(normalised)
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    is_nonempty = pc.not_equal(pc.binary_length(tokens.values), 0)
    return pc.list_parent_indices(tokens).filter(
        is_nonempty
    ).to_numpy(), tokens.values.filter(is_nonempty)


def _build_count_vectors(
    text_idx: np.ndarray, terms: np.ndarray, num_texts: int
) -> SparseVectors:
    keys, counts = np.unique(text_idx << 32 | terms, return_counts=True)
    sizes = np.bincount(keys >> 32, minlength=num_texts)
    return SparseVectors.of(sizes, keys.astype(np.int32), counts.astype(np.int32))


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length`` in tokens, in-vocabulary ``terms`` and their ``counts``."""

    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                text_idx, tokens = _tokenise(text_slice)
                terms = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
                vectors = _build_count_vectors(
                    text_idx[terms >= 0], terms[terms >= 0], len(text_slice)
                )
                columns = {
                    "id": batch["id"].slice(offset, len(text_slice)),
                    "length": np.bincount(text_idx, minlength=len(text_slice)),
                    "terms": to_list_array(vectors.sizes, vectors.terms),
                    "counts": to_list_array(vectors.sizes, vectors.values),
                }
                offset += len(text_slice)
                yield pa.record_batch(columns)

    output_template = texts.selectExpr(
        "id", "0L AS length", "array(0) AS terms", "array(0) AS counts"
    )
    return texts.mapInArrow(
        vectorise_batches, output_template.schema.toNullable()
    ).filter("length > 0")


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        num_entries += len(batch) + len(batch["terms"].flatten())
        if num_entries >= _CHUNK_ENTRIES:
            yield pa.Table.from_batches(buffer)
            buffer, num_entries = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _weight_query_terms(
    query_vectors: SparseVectors,
    term_counts: DataFrame,
    documents: int,
    bm25: Bm25Params,
) -> SparseVectors:
    """Weight query terms by corpus IDF and sort each query's terms by ascending weight."""
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(query_vectors.terms.max(initial=0) + 1, np.int64)
    for term, doc_freq in zip(
        doc_freqs["term"].to_pylist(), doc_freqs["count"].to_pylist()
    ):
        weights[term] = bm25.weight(doc_freq, documents)
    terms = query_vectors.terms[
        np.lexsort((weights[query_vectors.terms], query_vectors.owners))
    ]
    return SparseVectors(query_vectors.offsets, terms, weights[terms])


def _iter_file_batches(df: DataFrame, initial_files: int) -> Iterator[DataFrame]:
    """Split a materialized table by file name hash into growing batches that read only their files."""
    num_files = max(1, len(df.inputFiles()))
    file_bucket = F.pmod(F.xxhash64("_metadata.file_name"), num_files)
    start = 0
    end = initial_files
    while start < num_files:
        yield df.filter((file_bucket >= start) & (file_bucket < end))
        start, end = end, end * _SCAN_GROWTH_FACTOR


def _top_k_thresholds(top_hits: DataFrame, num_queries: int, count: int) -> np.ndarray:
    """Return each query's pruning threshold: its score at rank ``count``, or 1 with fewer hits."""
    thresholds = np.ones(num_queries, np.int64)
    kth_hits = top_hits.filter(F.col("place") == count)
    kth_scores = kth_hits.select("query", "score").toArrow()
    thresholds[kth_scores["query"].to_numpy()] = kth_scores["score"].to_numpy()
    return thresholds


def _search_block(
    texts: DataFrame,
    block: DataFrame,
    count: int,
    bm25: Bm25Params,
    bucket_rows: int,
    first_wave: int,
) -> DataFrame:
    queries = block.select("item", "text").toArrow()
    item_ids = queries["item"].combine_chunks()
    text_idx, tokens = _tokenise(queries["text"].combine_chunks())
    tokens = tokens.dictionary_encode()
    term_counts = materialize(_count_terms(texts, tokens.dictionary))
    num_docs, total_terms = term_counts.selectExpr("count(*)", "sum(length)").first()
    query_vectors = _build_count_vectors(
        text_idx, tokens.indices.to_numpy(), len(queries)
    )
    weighted_queries = _weight_query_terms(query_vectors, term_counts, num_docs, bm25)

    def search_partition(
        thresholds: np.ndarray | int, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        searcher = TopKSearcher(weighted_queries, count, bucket_rows, thresholds)
        for chunk in _iter_chunks(batches):
            chunk = chunk.take(
                pc.array_sort_indices(chunk["id"], null_placement="at_start")
            )
            flat_arrays = (
                pc.list_flatten(chunk[name]).to_numpy() for name in ("terms", "counts")
            )
            counts = SparseVectors.of(
                pc.list_value_length(chunk["terms"]).to_numpy(), *flat_arrays
            )
            impacts = bm25.impacts(
                counts, chunk["length"].to_numpy(), num_docs, total_terms
            )
            query_idx, row_idx, scores = map(pa.array, searcher.search(impacts).T)
            ids = chunk["id"].combine_chunks().take(row_idx)
            yield pa.record_batch(
                dict(
                    item=item_ids.take(query_idx), id=ids, query=query_idx, score=scores
                )
            )

    schema = block.select("item").schema.add(texts.schema["id"])
    schema = schema.add("query", "long").add("score", "long").toNullable()

    def update_top_hits(
        wave: DataFrame, thresholds: np.ndarray | int, *previous_hits: DataFrame
    ) -> DataFrame:
        hits = wave.filter("size(terms) > 0").mapInArrow(
            partial(search_partition, thresholds), schema
        )
        candidates = union_all(hits, *previous_hits).drop("place")
        return materialize(
            top_n_per_group(candidates, ["query"], [F.desc("score"), "id"], count)
        )

    initial_wave, *remaining_waves = _iter_file_batches(term_counts, first_wave)
    top_hits = update_top_hits(initial_wave, 1)
    for wave in remaining_waves:
        top_hits = update_top_hits(
            wave, _top_k_thresholds(top_hits, len(queries), count), top_hits
        )
    return top_hits


def _blocks(queries: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the queries into blocks that exceed ``block_bytes`` by at most one query."""
    queries = materialize(with_sql_columns(queries, size="octet_length(text) + 64L"))
    if (queries.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        return [queries]
    global_window = SplitGroups(["line"], ["item", "digest"])
    queries = global_window.running(
        with_sql_columns(queries, line="0", digest="xxhash64(text)"),
        "through",
        "sum",
        "size",
    )
    queries = materialize(
        with_sql_columns(queries, block=f"(through - size) DIV {block_bytes}"),
        ["block"],
    )
    block_ids = queries.select("block").distinct().collect()
    return [queries.filter(F.col("block") == block_id) for (block_id,) in block_ids]


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    count: int = 10,
    bm25: Bm25Params = Bm25Params(),
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_rows: int = 1024,
    block_bytes: int = 4 << 20,
    first_wave: int | None = None,
) -> DataFrame:
    """Return the top ``count`` documents per query as ``item_id, rank, <id_column>, score``.

    ``queries`` has columns ``item_id`` and ``text``. Terms are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased; repeated query terms count once. Each task sorts its
    documents' impact vectors by norm into buckets of ``bucket_rows``, prunes buckets and then
    documents that provably cannot reach a query's top k, and scores the rest with integer
    arithmetic. The result is identical to exhaustive scoring.

    Queries are sent to tasks in blocks of about ``block_bytes``, and each block requires one pass
    over the texts. About ``first_wave`` partitions (default: one per core) are searched first, and
    the rest in progressively larger waves. Tasks in later waves return only hits that meet a
    query's current top-k threshold, so apart from ties, the hit count scales with the number of
    waves rather than tasks. These size settings do not affect the result.

    Only positive scores are returned, so null, empty or unmatched queries produce no rows.
    Documents with no terms are also excluded from corpus statistics. Ties are broken by ascending
    id, nulls first. Duplicate documents are counted and ranked separately. Queries are
    deduplicated, but different queries sharing an id are ranked separately. Texts are never
    truncated, other columns are ignored, and either input may be empty.
    """
    first_wave = first_wave or docs.sparkSession.sparkContext.defaultParallelism
    if min(count, bucket_rows, block_bytes, first_wave) < 1:
        raise ValueError(
            "count, bucket_rows, block_bytes and first_wave must be positive"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        column_named(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    distinct_queries = queries.select(
        F.col("item_id").alias("item"), text_or_empty("text").alias("text")
    ).distinct()
    # Each block's small result is materialized, freeing its queries before the next is collected.
    block_results = (
        _search_block(texts, block, count, bm25, bucket_rows, first_wave)
        for block in _blocks(distinct_queries, block_bytes)
    )
    hits = union_all(*block_results).select("item", "place", "id", "score")
    return hits.toDF("item_id", "rank", id_column, "score")
