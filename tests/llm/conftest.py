"""Fixtures for the corpus tests."""

import pytest

from kerbwatt.llm.vocabulary import read_ranks


@pytest.fixture(scope="session")
def corpus(city):
    """Return a directory with 1,000 documents, their labels, a benchmark and embeddings."""
    return city


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()
