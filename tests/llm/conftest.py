"""Fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from barledger.llm.queries import default_tokenizer
from tests.llm.prose import LARGE_INPUT_CONF, TextGenerator


@pytest.fixture
def writer() -> TextGenerator:
    return TextGenerator()


@pytest.fixture(params=["small", "as if large"])
def any_scale(request, configure) -> None:
    if request.param != "small":
        configure(LARGE_INPUT_CONF)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes a whole text and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
