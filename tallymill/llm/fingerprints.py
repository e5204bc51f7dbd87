"""Document fingerprinting by locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

Each text is split into phrases and each phrase is hashed. The hash sequence is then split and
hashed again until one hash remains. Phrase boundaries depend only on a few neighbouring symbols,
so a passage produces the same interior phrases regardless of its position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import (
    limit_arrow_batch_size,
    let,
    to_list_array,
    splitmix64,
    text_or_empty,
    iter_text_slices,
)
from tallymill.operators.columns import column_named

_SLICE_BYTES = 128 << 10
# Successive rounds reduce 64-bit symbols to at most 128, 14, 8 and finally 6 distinct labels.
_COIN_TOSS_ROUNDS = 4
_PHRASE_SCHEMA = "level bigint, start bigint, length bigint, signature bigint"


def _reduce_alphabet(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Shrink the alphabet with one round of deterministic coin tossing (Cole and Vishkin, 1986).

    Each new label encodes the position and value of the lowest bit that differs from the preceding
    label. Adjacent labels remain distinct.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _find_phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return phrase boundaries: text starts and local label maxima, which are 2 to 10 apart."""
    labels = symbols
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _reduce_alphabet(labels, text_starts)
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[text_starts - 1] = is_boundary[text_starts + 1] = False
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)


def _parse_level(
    symbols: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the symbols and return the next level's phrase starts and hashes."""
    is_run_start = symbols != np.roll(symbols, 1)
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    symbols = symbols[run_starts] + (
        np.diff(run_starts, append=len(symbols)).view(np.uint64) << 32
    )
    starts = _find_phrase_starts(symbols, np.searchsorted(run_starts, text_starts))
    positions = np.arange(len(symbols)) - np.repeat(
        starts, np.diff(starts, append=len(symbols))
    )
    multipliers = splitmix64(np.arange(1, 17, dtype=np.uint64)) | 1
    return run_starts[starts], splitmix64(
        np.add.reduceat(symbols * multipliers[positions], starts)
    )


def _extract_phrases(texts: pa.Array, min_chars: int) -> np.ndarray:
    """Parse a batch of texts into stacked text index, level, start, length and signature arrays."""
    text_lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    text_ends = np.cumsum(text_lengths)
    symbols = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    symbols, offsets = symbols.astype(np.uint64), np.arange(len(symbols))
    nonempty_idx = np.flatnonzero(text_lengths)
    text_starts = (text_ends - text_lengths)[nonempty_idx]
    is_active = np.ones(len(nonempty_idx), bool)
    phrases_by_level = [np.empty((5, 0), np.int64)]
    while is_active.any():
        starts, symbols = _parse_level(symbols, text_starts)
        offsets = offsets[starts]
        text_starts = np.searchsorted(starts, text_starts)
        lengths = np.diff(offsets, append=text_ends[-1])
        counts = np.diff(text_starts, append=len(symbols))
        is_eligible = lengths >= min_chars
        is_eligible[text_starts[counts == 1]] = True
        selected = np.flatnonzero(is_eligible & np.repeat(is_active, counts))
        text_idx = np.repeat(nonempty_idx, counts)[selected]
        start = offsets[selected] - (text_ends - text_lengths)[text_idx]
        level = np.full(len(selected), len(phrases_by_level))
        phrases_by_level.append(
            np.stack(
                [
                    text_idx,
                    level,
                    start,
                    lengths[selected],
                    symbols[selected].view(np.int64),
                ]
            )
        )
        is_active &= counts > 1
    return np.hstack(phrases_by_level)


def compute_phrase_signatures(
    docs: DataFrame,
    min_chars: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``level``, ``start``, ``length`` and a 64-bit ``signature`` per phrase.

    Join on the signature to find shared passages. Offsets are in code points. Phrases shorter than
    ``min_chars`` are dropped unless they span the whole text. Null and empty texts produce no rows,
    duplicate input rows produce duplicate phrases, and other columns are ignored.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                text_idx, *columns = _extract_phrases(texts, min_chars)
                names = ["doc_id", "level", "start", "length", "signature"]
                yield pa.record_batch([ids.take(text_idx), *columns], names=names)
                ids = ids[len(texts) :]

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        column_named(id_column).alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    return texts.mapInArrow(
        parse_batches, f"doc_id {texts.dtypes[0][1]}, {_PHRASE_SCHEMA}"
    )


def fingerprint(text: Column, size: int = 64, min_chars: int = 8) -> Column:
    """Build a bottom-k sketch: the text's ``size`` smallest distinct 32-bit phrase signatures.

    Identical texts get identical fingerprints regardless of batching. Null or empty text gets an
    empty fingerprint. This is a column expression, so it needs no shuffle and uses no other column.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches = []
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            text_idx, *_, signature = _extract_phrases(text_slice, min_chars)
            keys = np.sort((text_idx << 32) + (signature >> 32) + (1 << 31))
            keys = keys[np.diff(keys, prepend=-1) != 0]
            counts = np.bincount(keys >> 32, minlength=len(text_slice))
            rank = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
            bottom_k = (keys[rank < size] - (1 << 31)).astype(np.int32)
            sketches.append(to_list_array(np.minimum(counts, size), bottom_k))
        return pa.concat_arrays(sketches)

    return F.arrow_udf(compute_sketches, "array<int>")(F.coalesce(text, F.lit("")))


def estimate_jaccard(left: Column, right: Column, size: int = 64) -> Column:
    """Estimate phrase-set Jaccard similarity from two fingerprints; return 1 if both are empty."""

    def overlap_ratio(union_sketch: Column) -> Column:
        shared_count = F.size(
            F.array_intersect(union_sketch, F.array_intersect(left, right))
        )
        return F.coalesce(F.try_divide(shared_count, F.size(union_sketch)), F.lit(1.0))

    return let(
        F.slice(F.sort_array(F.array_union(left, right)), 1, size), overlap_ratio
    )


def fingerprint_to_hex(signatures: Column) -> Column:
    """Encode a fingerprint as a string with eight hex digits per signature."""
    digits = F.transform(
        signatures, lambda sig: F.substring(F.hex(sig + F.lit(1 << 33)), -8, 8)
    )
    return F.lower(F.array_join(digits, ""))
