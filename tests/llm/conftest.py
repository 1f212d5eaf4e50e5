"""Fixture for the public vocabulary used by the tokenization tests."""

import pytest

from shelfrank.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.read(spark)
