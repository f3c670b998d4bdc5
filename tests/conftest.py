from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from swaptally.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.builders import write_dataset
from tests.settings import changed_settings, spread_out


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The data spans a DST transition in this time zone, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Return a function that overrides Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_on_a_cluster(spark):
    with spread_out(spark):
        yield


@pytest.fixture(scope="session")
def tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables):
    return str(tables / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(tables):
    return str(tables / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run a test on the sample dataset, then on the edge-case dataset with many partitions."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def dataset_of(tmp_path_factory):
    """Return a function that writes rows as input tables in a temporary directory."""
    return lambda *trades, **kwargs: write_dataset(
        tmp_path_factory.mktemp("in"), trades, **kwargs
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
