"""Fixtures shared by all tests."""

from __future__ import annotations

from functools import partial

import pytest

from marketmood.operators.cleaning import Lexicon
from marketmood.operators.lookup import BROADCAST_BYTES_KEY
from marketmood.session import build_session
from marketmood.workspace import small_table
from tests import samples
from tests.helpers import get_data_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.memory": "3g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def data_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small, handwritten tables that cover edge cases."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with word lists and a classifier, but no bars, articles or labeled texts."""
    populated_tables = (
        "stop_words",
        "noun_lemmas",
        "irregular_nouns",
        "model_words",
        "model_units",
    )
    tables = {
        name: rows if name in populated_tables else []
        for name, rows in samples.generate_edge_case_tables().items()
    }
    return samples.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def lexicon(spark, odd_dir):
    return Lexicon.load(spark, odd_dir)


@pytest.fixture
def set_option(spark):
    """Yield a function that overrides session options for one test."""
    previous_values = []

    def override_option(name, value):
        previous_values.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, value)

    yield override_option
    for name, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def set_broadcast_budget(set_option):
    """Return a function that sets the broadcast size limit, in bytes, for one test."""
    return partial(set_option, BROADCAST_BYTES_KEY)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_lookup(request, set_broadcast_budget):
    """Run a test twice: with broadcast lookups, and with the shuffle fallback for tables too large to broadcast."""
    if request.param == "shuffle":
        set_broadcast_budget(0)
