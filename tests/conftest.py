import multiprocessing
import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.background import run_jobs
from tests.support import configured, start_session, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


def pytest_collection_modifyitems(items):
    """Move tests that wait for the background process to the end of the run."""
    items.sort(key=lambda item: "outcome" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def background_jobs(request, tmp_path_factory):
    """Submit background jobs at session start for all selected tests that use ``outcome``."""
    case_params = [
        item.callspec.params
        for item in request.session.items
        if "outcome" in item.fixturenames
    ]
    cases = [
        (request.getfixturevalue(params["tables"]), params["name"])
        for params in case_params
    ]
    if not cases:
        yield None
        return
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(run_jobs, (tmp_path_factory.mktemp("background"), cases))


@pytest.fixture
def outcome(request, background_jobs, tables, name):
    """Return the outcome of job ``name`` on the source directory from the fixture named by ``tables``."""
    return background_jobs.get(timeout=1800)[request.getfixturevalue(tables), name]


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small source tables dominated by edge cases and return their directory."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write empty source tables and return their directory."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_partitions(spark):
    """Disable shuffle partition coalescing and automatic broadcast joins to mimic production-sized tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield
