"""Feature extraction for the text quality model: word shape ratios and hashed features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tallymill.llm.documents import splitmix64

FEATURES = 1 << 16

# Regex for each word shape. A word is a sequence of non-whitespace characters.
SHAPES = {
    "regular": r"""^\pP?[\pL\pM\pN]+(\pP[\pL\pM\pN]+)*\pP?[.,;:"'\p{Pe}\p{Pf}]?$""",
    "short": r"^\pL{1,3}[.,]?$",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "symbols_only": r"^[^\pL\pN]+$",
    "decorated": r"[\pS!?#%&*@_\\]{2}",
}
SIGNALS = (
    "words",
    *SHAPES,
    "stuttered",
    "distinct_words",
    "distinct_pairs",
    "top_word",
)


class WordBatch:
    """Holds the text index, hash and shape bitmask of every word in a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = pc.utf8_split_whitespace(texts)
        is_non_empty = pc.not_equal(words.flatten(), "")
        dict_encoded = words.flatten().filter(is_non_empty).dictionary_encode()
        vocabulary = dict_encoded.dictionary
        shapes = np.zeros(len(vocabulary), np.uint64)
        for bit, pattern in enumerate(SHAPES.values()):
            matches = pc.match_substring_regex(vocabulary, pattern).to_numpy(
                zero_copy_only=False
            )
            shapes[matches] |= np.uint64(1 << bit)
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)

        self.texts = len(texts)
        self.text = (
            pc.list_parent_indices(words)
            .filter(is_non_empty)
            .to_numpy()
            .astype(np.int64)
        )
        self.counts = np.bincount(self.text, minlength=self.texts)
        vocab_indices = dict_encoded.indices.to_numpy()
        self.shape = shapes[vocab_indices]
        self.hash = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64)[
            vocab_indices
        ]

    def _previous(self, values: np.ndarray) -> np.ndarray:
        return np.where(
            np.diff(self.text, prepend=-1) == 0, np.roll(values, 1), np.uint64(0)
        )

    def _tally(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, value and count of each distinct 32-bit value in each text."""
        keys, counts = np.unique(
            self.text << 32 | values.astype(np.uint32), return_counts=True
        )
        return keys >> 32, keys.astype(np.int32), counts

    def signals(self) -> dict[str, np.ndarray]:
        """Return each text's word count, and the other ``SIGNALS`` as fractions of that count."""
        prev_hashes = self._previous(self.hash)
        text_indices, _, term_counts = self._tally(self.hash)
        matches = {
            name: self.text[self.shape >> bit & 1 == 1]
            for bit, name in enumerate(SHAPES)
        }
        matches["stuttered"] = self.text[self.hash == prev_hashes]
        matches["distinct_words"] = text_indices
        matches["distinct_pairs"] = self._tally(self.hash + 31 * prev_hashes)[0]
        totals = {
            name: np.bincount(indices, minlength=self.texts)
            for name, indices in matches.items()
        }
        totals["top_word"] = np.zeros(self.texts, np.int64)
        np.maximum.at(totals["top_word"], text_indices, term_counts)
        ratios = {
            name: total / np.maximum(self.counts, 1) for name, total in totals.items()
        }
        return {"words": self.counts.astype(float), **ratios}

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (text index, feature index, value), sorted by both indices.

        Each word contributes two hashed features: the word itself, and a context made of its shape,
        the previous word's shape and whether it repeats that word. Values are square roots of
        relative frequencies, to normalise for text length.
        """
        is_repeat = self.hash == self._previous(self.hash)
        context_hashes = splitmix64(
            (self.shape << 16 | self._previous(self.shape)) << 1 | is_repeat
        )
        num_buckets = FEATURES // 2
        feature_groups = self._tally(self.hash % num_buckets), self._tally(
            context_hashes % num_buckets + num_buckets
        )
        text_indices, feature_indices, counts = map(
            np.concatenate, zip(*feature_groups)
        )
        order = np.argsort(text_indices, kind="stable")
        return (
            text_indices[order],
            feature_indices[order],
            np.sqrt(counts / self.counts[text_indices])[order],
        )
