"""Byte-level BPE on texts that the regex engine can't take whole."""

from __future__ import annotations

import os

import pytest

from topiclens.llm import byte_bpe


@pytest.fixture(scope="module")
def encoding():
    return byte_bpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("blank", [" ", "\n", "\t ", "\u3000", "\r\n\xa0"])
@pytest.mark.parametrize("around", ["{}", "a{}", "{}b", "it's{}'s", "a{}\x1cb{}", "1{}."])
def test_long_white_space_has_the_same_ids(encoding, blank, around):
    text = around.replace("{}", blank * 5000)
    assert byte_bpe.encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_a_million_spaces(encoding):
    for text in (" " * 1_000_000, "a" + " \n" * 500_000 + "b"):
        assert encoding.decode(byte_bpe.encode_text(encoding, text).tolist()) == text
