import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tallymill.llm import jobs
from tallymill.llm.tokens import Encoder


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition, by_word=True)


def assert_matches_unchunked_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_only_plain_words_use_fast_path(encoder):
    assert all(map(encoder.plain.ids, ["word", "Été,", "слово."]))
    assert not any(
        map(encoder.plain.ids, ["", "it's", "a1", "so...", "İz", "<|endoftext|>"])
    )


def test_encoding_matches_tokenizer_for_each_character_and_word_position(encoder):
    chars = map(chr, range(0x600))
    assert_matches_unchunked_encoding(
        encoder, [f"{x} {x}{x}. {x}bé, Ab{x} ab{x}Cd!" for x in chars]
    )


@settings(deadline=None)
@given(st.lists(st.text("aAzÉßİıΣσςǅʼЖ\u0301's.,!? \n\xa01漢"), min_size=1))
def test_mixed_script_text_matches_unchunked_encoding(encoder, texts):
    assert_matches_unchunked_encoding(encoder, texts)


@pytest.mark.parametrize("pieces", [r"\S+", r"\S{1,4}"])
def test_respects_custom_pre_tokenizer(definition, pieces):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(pieces), "removed", invert=True
    )
    assert_matches_unchunked_encoding(
        Encoder(tokenizer.to_str(), True), ["Wonderful weather, today."]
    )


def test_matches_added_token_inside_word(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_tokens(["nderfu"])
    assert_matches_unchunked_encoding(
        Encoder(tokenizer.to_str(), True), ["Wonderful weather"]
    )
