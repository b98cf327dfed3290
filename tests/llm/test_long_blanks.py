"""Token ids of texts with long runs of white space."""

from __future__ import annotations

import os

import pytest

from faultline.llm import bpe


@pytest.fixture(scope="module")
def ranks() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with a rank file")
    return bpe.read_ranks()


@pytest.mark.parametrize("blank", [" ", "\n", "\t ", " \n", " ", "\x1c", "\x85\n"])
@pytest.mark.parametrize("after", ["", "word", "!", "7", "\x1cx"])
def test_equal_the_whole_text(ranks, blank, after):
    text = "before" + blank * 1500 + after + blank * 3 + "x" + blank * 2000
    assert bpe.encode(text, ranks) == bpe.encoding(ranks).encode_ordinary(text)


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_two_million_blanks(ranks, blank):
    text = "a" + blank * 2_000_000 + "b"
    assert bpe.decode(bpe.encode(text, ranks), ranks) == text.encode()
