"""Fixtures for the sample corpus directories."""

import pytest

from tests.support import sample_folder


@pytest.fixture(scope="session")
def corpus() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    return sample_folder("sf0.1")
