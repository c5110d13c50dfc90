"""Shared dataset and configuration fixtures for the corpus tests."""

import os

import pytest

from tickloom.llm.blocks import BLOCK_BYTES_KEY, MAX_FAN_IN_KEY
from tickloom.session import using_settings


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def small_blocks(spark):
    """Lower the block size and fan-in so that a few documents span many blocks and block groups."""
    with using_settings(spark, {BLOCK_BYTES_KEY: "20000", MAX_FAN_IN_KEY: "4"}):
        yield
