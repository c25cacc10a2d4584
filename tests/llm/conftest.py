"""Fixtures for the sample corpora, which share directories with the sample pool tables."""

import pytest


@pytest.fixture(scope="session")
def sample_corpus(medium_estate) -> str:
    """Directory of a sample corpus with 1,000 documents."""
    return medium_estate


@pytest.fixture(scope="session")
def labelled_corpus(large_estate) -> str:
    """Directory of a corpus with enough labelled documents to measure accuracy."""
    return large_estate
