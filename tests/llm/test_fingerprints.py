from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.documents import splitmix64
from tallymill.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint,
    estimate_jaccard,
    compute_phrase_signatures,
)
from tests.llm.corpus import documents, generate_text

TEXTS = ["", "a", "aa", "ab", "a" * 500, "ab" * 300, "é😀\0" * 9, ""]
TEXTS += [generate_text(1, 300), "a", generate_text(2, 9)]


def mixed(value):
    return int(splitmix64(np.array([value % 2**64], np.uint64))[0])


def parse(text):
    """Return each phrase's ``(level, start, length, signature)``; a non-vectorized reference."""
    symbols, phrases, level = (
        [(ord(char), pos, 1) for pos, char in enumerate(text)],
        [],
        0,
    )
    while len(symbols) > (level > 0):
        runs = [list(run) for _, run in groupby(symbols, lambda symbol: symbol[0])]
        runs = [(r[0][0] + (len(r) << 32), r[0][1], sum(s[2] for s in r)) for r in runs]
        labels = [sig % 2**64 for sig, _, _ in runs]
        for _ in range(4):
            differences = (a ^ b for a, b in zip(labels, labels[1:]))
            bits = [0, *((d & -d).bit_length() - 1 for d in differences)]
            labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
        assert max(labels) < 6 and all(a != b for a, b in zip(labels, labels[1:]))
        peaks = (
            i
            for i in range(2, len(runs) - 1)
            if labels[i - 1] < labels[i] > labels[i + 1]
        )
        boundaries = [0, *peaks]
        symbols, level = [], level + 1
        for start, end in zip(boundaries, [*boundaries[1:], len(runs)]):
            sig = mixed(
                sum(run[0] * (mixed(n) | 1) for n, run in enumerate(runs[start:end], 1))
            )
            symbols.append(
                (sig, runs[start][1], sum(run[2] for run in runs[start:end]))
            )
        phrases += [
            (level, pos, size, sig - (sig >> 63 << 64)) for sig, pos, size in symbols
        ]
    return phrases


def extract_phrases(spark, texts, min_chars):
    phrases_by_doc = defaultdict(list)
    for row in sorted(
        compute_phrase_signatures(
            documents(spark, enumerate(texts)), min_chars
        ).collect()
    ):
        phrases_by_doc[row.doc_id].append(tuple(row[1:]))
    return [phrases_by_doc[n] for n in range(len(texts))]


def test_batch_parsing_matches_reference(spark):
    assert extract_phrases(spark, TEXTS, 1) == [parse(text) for text in TEXTS]


def test_inner_phrases_are_shift_invariant(spark):
    passage = generate_text(3, 1000)
    prefixes = [generate_text(n, 40)[: 7 * n] for n in range(12)]
    parses = extract_phrases(
        spark, [prefix + passage + prefix[::-1] for prefix in prefixes], 8
    )
    inner = [
        {
            (start - len(prefix), length, signature)
            for level, start, length, signature in phrases
            if level <= 4 and 1000 < start - len(prefix) < len(passage) - 1000
        }
        for prefix, phrases in zip(prefixes, parses)
    ]
    assert len(inner[0]) > 300 and all(phrases == inner[0] for phrases in inner)


def test_fingerprint_is_bottom_k_sketch_of_signatures(spark):
    texts = [*TEXTS, None]
    rows = (
        documents(spark, enumerate(texts))
        .select(fingerprint_to_hex(fingerprint(F.col("text"))))
        .collect()
    )
    for text, row in zip(texts, rows):
        signatures = {
            p[3] >> 32 for p in parse(text or "") if p[2] >= min(8, len(text))
        }
        assert row[0] == "".join(
            f"{sig % 2**32:08x}" for sig in sorted(signatures)[:64]
        )


def test_jaccard_estimate_tracks_overlap_of_long_texts(spark):
    text = generate_text(4, 60_000)
    other = generate_text(5, 60_000, list("xyzqwjhgf"))
    end = 3 * len(text) // 4
    pairs = [
        (text, text),
        (None, ""),
        (text, "x" + text),
        (text, text[:end]),
        (text, other),
        ("a", ""),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(fingerprint(F.col(column)).alias(column) for column in "ab")
    )
    scores = [
        row[0]
        for row in sketches_df.select(
            estimate_jaccard(F.col("a"), F.col("b"))
        ).collect()
    ]
    assert scores[:2] == [1, 1] and scores[2:] == pytest.approx(
        [1, 0.75, 0, 0], abs=0.15
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = compute_phrase_signatures(
        documents(spark, [(None, "ab"), (None, "ab"), (1, None)])
    ).collect()
    assert [row[:4] for row in rows] == [(None, 1, 0, 2)] * 2
    assert compute_phrase_signatures(documents(spark, [])).collect() == []
    assert documents(spark, []).select(fingerprint(F.col("text"))).collect() == []
