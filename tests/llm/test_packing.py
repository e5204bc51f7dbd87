import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import jobs
from tallymill.llm.packing import Packer, pack_documents, build_padded_sequences
from tests.llm.corpus import documents, generate_text, sample_dir, read_sample_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "ΟΔΟΣ é ́x\xa0y 😀 it's <|endoftext|>a",
    generate_text(0, 3000),
]


def vocabulary(filename=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(texts, filename=jobs.TOKENIZER_FILE):
    batch = [text or "" for text in texts]
    encodings = Tokenizer.from_file(vocabulary(filename)).encode_batch(
        batch, add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def filled(spans):
    """Sum ``(key, start, length)`` span lengths per key, asserting no gaps or overlaps."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


@given(st.lists(st.integers(1, 150), max_size=40), st.integers(1, 20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, min_cut):
    packer = Packer(64, 32.0, min_cut)
    pieces = list(packer.place(lengths))
    assert filled(piece[:3] for piece in pieces) == dict(enumerate(lengths))
    bins = defaultdict(
        list, {sequence_id: [] for sequence_id in range(-(-sum(lengths) // 64))}
    )
    for _, _, length, sequence_id, offset in pieces:
        assert sum(bins[sequence_id]) == offset <= 64 - length
        candidates = [
            candidate for candidate in bins.values() if sum(candidate) + length <= 64
        ]
        costs = [sum(map(packer.cost, candidate)) for candidate in candidates]
        assert sum(map(packer.cost, bins[sequence_id])) == pytest.approx(min(costs))
        bins[sequence_id].append(length)


@given(st.lists(st.integers(1, 150), max_size=40), st.integers(1, 20))
def test_places_longest_pending_piece_first(lengths, min_cut):
    pending = {
        (doc_index, start): min(64, length - start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, 64)
    }
    for doc_index, start, length, _, _ in Packer(64, 32.0, min_cut).place(lengths):
        assert (doc_index, start) == min(
            pending, key=lambda piece: (-pending[piece], piece)
        )
        if remaining := pending.pop((doc_index, start)) - length:
            pending[doc_index, start + length] = remaining
    assert not pending


def test_balances_costs_better_than_sequential_packing():
    rng, packer = random.Random(1), Packer()
    lengths = [min(2000, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(3000)]
    balanced = defaultdict(float)
    sequential = defaultdict(float)
    offset = 0
    for _, _, length, sequence_id, _ in packer.place(lengths):
        balanced[sequence_id] += packer.cost(length)
    for length in lengths:
        while piece_length := min(length, 4096 - offset % 4096):
            sequential[offset // 4096] += packer.cost(piece_length)
            offset = offset + piece_length
            length = length - piece_length
    full_sequences = range(offset // 4096)
    assert np.std([balanced[n] for n in full_sequences]) < np.std(
        [sequential[n] for n in full_sequences]
    )
    assert max(balanced.values()) < max(sequential.values())


def test_plan_covers_every_token_once_with_low_padding(spark):
    docs = read_sample_rows()
    token_ids = dict(
        zip((doc["doc_id"] for doc in docs), encode_texts(doc["text"] for doc in docs))
    )
    pieces = jobs.packing_plan(spark, sample_dir()).collect()
    assert filled((p.doc_id, p.start, p.length) for p in pieces) == {
        d: len(token_ids[d]) for d in token_ids
    }
    for piece in pieces:
        doc_token_ids = token_ids[piece.doc_id]
        assert piece.doc_tokens == len(doc_token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            doc_token_ids[piece.start : piece.start + piece.length]
        )
    token_counts = filled((p.sequence_id, p.offset, p.length) for p in pieces).values()
    assert max(token_counts) <= 4096 and sum(token_counts) > 0.99 * 4096 * len(
        token_counts
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_round_trip_through_padded_sequences(spark, name, by_word):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    pieces_df = pack_documents(
        docs, vocabulary(name), 2, Packer(128), by_word, pool_bytes=4000
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(pieces_df, 128, 7).collect()
    }
    restored = defaultdict(bytes)
    for piece in sorted(pieces_df.collect()):
        tokens = sequences[piece.sequence_id].tokens
        restored[piece.doc_id] += tokens[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    assert list(restored.values()) == [
        ids.tobytes() for ids in encode_texts(EDGE_CASE_TEXTS, name)
    ]
    for row in sequences.values():
        num_tokens = sum(row.piece_lengths)
        padding = np.frombuffer(row.tokens, "<u4")[num_tokens:].tolist()
        assert padding == (
            [] if num_tokens.bit_count() == 1 else [7] * (128 - num_tokens)
        )


def test_packing_duplicates_and_null_ids_is_independent_of_partitioning(spark):
    rows = [
        (None, "a b"),
        (None, "c"),
        *[(1, "same text")] * 30,
        *((n, "tie") for n in range(9)),
    ]
    docs = documents(spark, rows)
    first, second = (
        pack_documents(input_df, vocabulary(), 2, Packer(16), pool_bytes=300).collect()
        for input_df in (docs, docs.repartition(5))
    )
    assert sorted(first, key=repr) == sorted(second, key=repr)
    assert sum(piece.length for piece in first) == sum(
        map(len, encode_texts(text for _, text in rows))
    )
    assert (
        max(filled((p.sequence_id, p.offset, p.length) for p in first).values()) <= 16
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), vocabulary(), 2).collect() == []


def test_word_caching_rejects_incompatible_tokenizer(spark):
    with pytest.raises(ValueError, match="drops white space"):
        pack_documents(
            documents(spark, []), vocabulary("byte_bpe_50k.json"), 2, by_word=True
        )


def test_single_shuffle_balances_pools_across_partitions(spark):
    docs = documents(spark, [(n, generate_text(n, 40)) for n in range(600)])
    pieces_df = pack_documents(docs, vocabulary(), 2, by_word=True, pool_bytes=8000)
    assert (
        pieces_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    pools_by_partition = defaultdict(set)
    for partition_id, pool_id in pieces_df.selectExpr(
        "spark_partition_id()", "sequence_id >> 32"
    ).collect():
        pools_by_partition[partition_id].add(pool_id)
    pool_counts = [len(pool_ids) for pool_ids in pools_by_partition.values()]
    assert len(pool_counts) == 8 and max(pool_counts) - min(pool_counts) <= 1
