"""Shared fixtures.

For tests parametrized with ``dataset`` and ``name``, ``result`` is the output of the named query on that dataset.
"""

import os
from concurrent.futures import Future
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest

from orderloom.registry import all_queries
from orderloom.session import started_together, temporary_settings
from orderloom.sources.location import Location
from tests import awkward
from tests.support import CLUSTER_LIKE_SETTINGS, start_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_test_session(str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def as_on_a_cluster(spark):
    with temporary_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": awkward.write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
        ),
        "empty": awkward.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def data_dir(data_dirs, dataset) -> str:
    return data_dirs[dataset]


@pytest.fixture(scope="session")
def outcomes_on(request, spark, data_dirs):
    """Run all selected queries on a dataset concurrently, since planning dominates runtime on small inputs."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcome" in item.fixturenames
    ]

    @cache
    def run_queries(dataset: str) -> dict[str, Future]:
        query_names = list(
            dict.fromkeys(
                params["name"]
                for params in selected_params
                if params["dataset"] == dataset
            )
        )

        def run_query(name: str) -> pa.Table:
            return all_queries()[name](spark, data_dirs[dataset]).toArrow()

        with temporary_settings(
            spark, CLUSTER_LIKE_SETTINGS if dataset == "awkward" else {}
        ):
            with started_together(spark, run_query, query_names, at_once=6) as futures:
                return dict(zip(query_names, futures, strict=True))

    return run_queries


@pytest.fixture
def outcome(outcomes_on, dataset, name) -> Future:
    return outcomes_on(dataset)[name]


@pytest.fixture
def result(outcome) -> pa.Table:
    return outcome.result()
