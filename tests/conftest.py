"""Shared fixtures: the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from depotline.operators.slices import SMALL_INPUT_SETTING
from depotline.session import build_local_session
from tests.rough_data import generate_dirty_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("depotline-tests")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a realistic sample dataset with a few thousand orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory) -> str:
    """Path to small tables with nulls, dangling foreign keys, ties, duplicates, cycles and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("rough"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    """Temporary path for a new store."""
    return str(tmp_path / "store")


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths on small data: many slices and no automatic broadcast."""
    settings = {
        SMALL_INPUT_SETTING: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def check_each(subtests, tmp_path):
    """Run ``check(query, target)`` for several queries concurrently, each as a subtest.

    On small data, Spark scheduling overhead dominates, so concurrency saves most of the runtime.
    """

    def run(
        queries: Iterable[Callable], check: Callable[[Callable, str], None]
    ) -> None:
        with ThreadPoolExecutor(6) as pool:
            futures = {
                query.__name__: pool.submit(
                    check, query, str(tmp_path / query.__name__)
                )
                for query in queries
            }
            for name, future in futures.items():
                with subtests.test(name):
                    future.result()

    return run
