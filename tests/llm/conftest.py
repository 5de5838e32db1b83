"""Shared tokenizer and Spark configuration fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from fleetlake.llm.pieces import Vocabulary
from fleetlake.session import configured
from tests.llm.support import FULL_SCALE_CONF


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a reference encoder that converts a whole text to token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def full_scale(spark):
    with configured(spark, FULL_SCALE_CONF):
        yield
