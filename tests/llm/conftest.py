"""Shared tokenizer fixtures."""

import pytest

from claimloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from claimloom.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="session")
def byte_tokenizer():
    return TokenizerFile.named(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return TokenizerFile.named(WORD_TOKENIZER)
