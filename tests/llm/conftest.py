"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA


@pytest.fixture(autouse=True)
def small_batches(set_option):
    """Use few shuffle partitions for speed, and tiny Arrow batches so that groups and texts span batch boundaries."""
    set_option("spark.sql.shuffle.partitions", "3")
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "257")


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table(enumerate(texts), DOCUMENTS_SCHEMA).repartition(3)
