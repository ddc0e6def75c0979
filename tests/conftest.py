"""Shared fixtures.

``TEST_DATA_DIR`` is the directory containing the generated tables at each scale factor. Tests that
use ``tables`` are parametrized over their module's ``TABLE_SETS``: subdirectories of that directory,
or the synthetic datasets "empty" and "awkward" (edge cases; "awkward7" uses seed 7). ``TEST_TABLES``
overrides this list, and ``TEST_AS_IF_HUGE=1`` forces those tests to use the large-input code paths.
"""

import os
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from placeweave.workspace import BROADCAST_BYTES, ROWS_PER_TASK, settings
from tests import made_up
from tests.brute_force import Tables


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        override = os.environ.get("TEST_TABLES")
        names = override.split(",") if override else metafunc.module.TABLE_SETS
        metafunc.parametrize("tables", names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table_set(tmp_path_factory):
    @cache
    def get_tables(name: str) -> Tables:
        if name == "empty":
            rows = {}
        elif name.startswith("awkward"):
            rows = made_up.generate_edge_case_rows(
                seed=int(name.removeprefix("awkward") or 0)
            )
        else:
            return Tables(Path(os.environ["TEST_DATA_DIR"]) / name)
        return Tables(made_up.write_tables(tmp_path_factory.mktemp("tables"), rows))

    return get_tables


@pytest.fixture
def tables(request, table_set) -> Tables:
    if os.environ.get("TEST_AS_IF_HUGE"):
        request.getfixturevalue("as_if_huge")
    return table_set(request.param)


@pytest.fixture
def awkward(table_set) -> Tables:
    return table_set("awkward")


@pytest.fixture
def empty(table_set) -> Tables:
    return table_set("empty")


@pytest.fixture
def as_if_huge(spark):
    """Force the large-input code paths on small tables: disable broadcasts and split keys."""
    limits = {
        BROADCAST_BYTES: 0,
        ROWS_PER_TASK: 25,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield
