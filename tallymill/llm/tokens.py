"""Batch tokenization using a serialized tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_WORD_CACHE_SIZE = 500_000
_WORD_BATCH_SIZE = 500
_SPACING_PROBE = "It's  one\ttext,\n in 2 lines. "
# Latin, Greek and Cyrillic letters, and common trailing punctuation.
_LETTERS = [chr(code_point) for code_point in range(0x530) if chr(code_point).isalpha()]
_MARKS = ".,;:!?"


class _PlainWordFastPath:
    """Fast path for plain words: letters with at most one trailing punctuation mark.

    Most words are plain, and normalisation and pre-tokenization cost more than the token ID lookup.
    The tokenizer is probed once for each letter's normalised form and for the punctuation it splits
    off, so plain words can be passed directly to its model. Letters and punctuation that it handles
    in any other way are excluded from the fast path.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        letters = "".join(filter(self._is_regular, _LETTERS))
        self.spellings = {ord(letter): self._pieces(letter)[0] for letter in letters}
        self.marks = {"": []} | {
            mark: [token.id for token in self.model.tokenize(mark)]
            for mark in _MARKS
            if self._pieces(f"a{mark}") == ["a", mark]
        }
        added_token_chars = (
            set(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        may_contain_added_token = any(
            chars <= {*letters, *_MARKS} for chars in added_token_chars
        )
        probe = letters + letters[::-1]
        is_safe = probe and self._pieces(probe) == [probe.translate(self.spellings)]
        word_pattern = f"([{letters}]++)({'|'.join(map(re.escape, self.marks))})"
        self.pattern = (
            re.compile(word_pattern)
            if is_safe and not may_contain_added_token
            else None
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _is_regular(self, letter: str) -> bool:
        """Return whether a letter stays attached and normalises the same at both ends of a word."""
        pieces = self._pieces(letter)
        return len(pieces) == 1 and self._pieces(f"{letter}a{letter}") == [
            "a".join(pieces * 2)
        ]

    def ids(self, word: str) -> list[int] | None:
        """Return the token IDs of a plain word, or None if the fast path does not apply."""
        match = self.pattern and self.pattern.fullmatch(word)
        if not match:
            return None
        tokens = self.model.tokenize(match[1].translate(self.spellings))
        return [token.id for token in tokens] + self.marks[match[2]]


class Encoder:
    """Encodes texts without special tokens, padding or truncation.

    ``by_word`` requires a tokenizer that discards whitespace, so that a text's token IDs are the
    concatenated IDs of its words. Each distinct word is then encoded once, using a bounded cache.
    """

    def __init__(self, definition: str, by_word: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = by_word
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.int32()))
        per_word_ids = [
            token_id for word in _SPACING_PROBE.split() for token_id in self._ids(word)
        ]
        if by_word and per_word_ids != self._ids(_SPACING_PROBE):
            raise ValueError("by_word needs a tokenizer that drops white space")
        self.plain = _PlainWordFastPath(self.tokenizer) if by_word else None

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_strings = words.to_numpy(zero_copy_only=False)
        ids = [self.plain.ids(word) or self._ids(word) for word in word_strings]
        return pa.array(ids, self.word_ids.type)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        indices = (
            pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(self.words) + np.arange(len(cache_misses))
        encoded_batches = [
            self._encode_words(cache_misses[start : start + _WORD_BATCH_SIZE])
            for start in range(0, len(cache_misses), _WORD_BATCH_SIZE)
        ]
        all_word_ids = pa.concat_arrays([self.word_ids, *encoded_batches])
        if len(self.words) < _WORD_CACHE_SIZE:
            self.words, self.word_ids = (
                pa.concat_arrays([self.words, cache_misses]),
                all_word_ids,
            )
        return all_word_ids.take(indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. ``texts`` must not contain nulls."""
        if not self.by_word:
            ids = [np.array(self._ids(text.as_py()), np.int32) for text in texts]
            return pa.array(ids, pa.list_(pa.int32()))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
