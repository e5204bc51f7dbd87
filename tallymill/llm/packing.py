"""Packing documents into training sequences of near-equal attention cost."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import select_keyed_texts
from tallymill.llm.tokens import Encoder
from tallymill.operators.columns import alias_exprs

_PIECE_SCHEMA = """start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    cost double, tokens binary"""
_MAX_POOLS_PER_TASK = 16


@dataclass(frozen=True)
class Packer:
    """Packs documents into sequences of ``capacity`` tokens, balancing their compute cost.

    A piece of n tokens costs ``n + n * n / attention_parity``: the feed-forward layers are linear
    in n, and attention, which is masked between pieces, is quadratic. ``attention_parity`` is the
    length at which both cost the same. Pieces are not split to fill gaps under ``min_cut`` tokens.
    """

    capacity: int = 4096
    attention_parity: float = 12288.0
    min_cut: int = 16

    def __post_init__(self):
        if min(self.capacity, self.attention_parity, self.min_cut) <= 0:
            raise ValueError("capacity, attention_parity and min_cut must be positive")

    def cost(self, length):
        return length + length * length / self.attention_parity

    def place(self, lengths: Sequence[int]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(document, start, length, sequence, offset)`` for documents of these lengths.

        Starts with the minimum number of sequences that could hold all tokens, then greedily
        assigns the longest remaining piece to the lowest-cost sequence with enough space. A piece
        that fits nowhere is split to fill the largest gap, or starts a new sequence if all gaps
        are smaller than ``min_cut``.
        """
        pieces = [
            (-min(self.capacity, length - start), document, start)
            for document, length in enumerate(lengths)
            for start in range(0, length, self.capacity)
        ]
        heapify(pieces)
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        # Pieces are processed longest first, so a sequence that fits one fits any later piece.
        space_heap = [
            (-self.capacity, 0.0, sequence) for sequence in range(num_sequences)
        ]
        cost_heap = []
        while pieces:
            length, document, start = heappop(pieces)
            length = -length
            while space_heap and -space_heap[0][0] >= length:
                free_space, cost, sequence = heappop(space_heap)
                heappush(cost_heap, (cost, sequence, -free_space))
            if cost_heap:
                cost, sequence, free_space = heappop(cost_heap)
            elif -space_heap[0][0] >= self.min_cut:
                free_space, cost, sequence = heappop(space_heap)
                free_space = -free_space
                heappush(pieces, (free_space - length, document, start + free_space))
                length = free_space
            else:
                cost, sequence, free_space, num_sequences = (
                    0.0,
                    num_sequences,
                    self.capacity,
                    num_sequences + 1,
                )
            yield document, start, length, sequence, self.capacity - free_space
            heappush(
                space_heap, (length - free_space, cost + self.cost(length), sequence)
            )


def _iter_pool_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a pool as one table, or in chunks if duplicate rows push it past ``max_bytes``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _tokenise_and_pack(
    docs: pa.Table,
    encoder: Encoder,
    packer: Packer,
    end_id: int,
    first_sequence_id: int,
):
    encoded = encoder.encode(docs["text"].combine_chunks())
    doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id).astype(
        "<u4"
    )
    doc_offsets += np.arange(len(doc_offsets))
    lengths = np.diff(doc_offsets)
    document, start, length, sequence, offset = np.array(
        list(packer.place(lengths.tolist()))
    ).T
    tokens = [
        token_ids[pos : pos + size].tobytes()
        for pos, size in zip(doc_offsets[document] + start, length)
    ]
    return {
        "doc_id": docs["id"].combine_chunks().take(document),
        "start": start,
        "length": length,
        "doc_tokens": lengths[document],
        "sequence_id": first_sequence_id + sequence,
        "offset": offset,
        "cost": packer.cost(length),
        "tokens": pa.array(tokens, pa.binary()),
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packer: Packer = Packer(),
    by_word: bool = False,
    pool_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise every document, append ``end_id`` and pack the tokens into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id``, its ``offset`` in the sequence, ``cost``, and ``tokens`` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    A single shuffle hash-partitions the documents into pools of about ``pool_bytes``, and each pool
    is packed by :meth:`Packer.place`. Each pool is a random sample of the corpus, so costs are
    balanced across pools, no source or duplicate group causes skew, and task retries are
    deterministic. See :class:`Encoder` for ``by_word``.

    A null or empty text produces one piece containing only ``end_id``. Texts longer than a sequence
    are split. Every row is packed, including duplicates and null ids; ties in length are broken by
    id. Empty input produces no pieces, and other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    Encoder(definition, by_word)
    # Workers cache broadcast values across tasks, so the encoder and its word cache are reused.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], by_word)
        first_sequence_id = key[0].as_py() << 32
        for chunk in _iter_pool_chunks(batches, 2 * pool_bytes):
            pieces = _tokenise_and_pack(
                chunk, worker_state["encoder"], packer, end_id, first_sequence_id
            )
            first_sequence_id = pieces["sequence_id"].max() + 1
            pa.default_memory_pool().release_unused()
            yield pa.record_batch(pieces)

    texts = select_keyed_texts(docs, id_column, text_column).select("doc.*", "text")
    total_bytes = texts.selectExpr(
        "coalesce(sum(octet_length(text) + 32L), 1)"
    ).first()[0]
    num_pools = math.ceil(total_bytes / pool_bytes)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(num_pools, shuffle_partitions), math.ceil(num_pools / _MAX_POOLS_PER_TASK)
    )
    pool_id = F.pmod(F.xxhash64("id", "digest"), F.lit(num_pools)).cast("int")
    # Assign pools to partitions round-robin. Hashing would overload some and leave others empty.
    pooled_df = texts.withColumn("pool", pool_id).repartitionById(
        num_partitions, F.col("pool")
    )
    sorted_df = pooled_df.sortWithinPartitions("pool", "id", "digest")
    schema = f"doc_id {dict(texts.dtypes)['id']}, {_PIECE_SCHEMA}"
    return sorted_df.groupBy("pool").applyInArrow(pack_pool, schema)


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``piece_lengths``, ``cost`` and ``tokens``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        *alias_exprs(
            parts="array_sort(collect_list(struct(offset, length, tokens)))",
            used="sum(length)",
            cost="sum(cost)",
        )
    )
    tokens_expr = "aggregate(parts, x'', (head, part) -> concat(head, part.tokens))"
    padded_bytes = f"int(4 * if(bit_count(used) = 1, used, {int(capacity)}))"
    return sequences.selectExpr(
        "sequence_id",
        "parts.length AS piece_lengths",
        "cost",
        f"rpad({tokens_expr}, {padded_bytes}, x'{pad_id.to_bytes(4, 'little').hex()}') AS tokens",
    )
