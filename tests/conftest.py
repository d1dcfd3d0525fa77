"""Shared SparkSession and dataset fixtures.

``TEST_DATA_DIR`` points to the directory containing the generated datasets sf0.001, sf0.01 and
sf0.1.
"""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import LARGE_DATA_CONF, settings, write_input
from tillroll.session import build_session
from tillroll.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths used for large data."""
    with settings(spark, LARGE_DATA_CONF):
        yield


def get_generated_data_dir(name: str) -> str:
    """Return the directory of a generated dataset."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Return the path to a generated dataset of about 5,000 invoice lines."""
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a generated dataset of about 50,000 invoice lines."""
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Return the path to a generated dataset of about 500,000 invoice lines."""
    return get_generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a few hundred invoice lines with nulls, NaNs, ties, boundary values and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_input(data_dir, "invoice_lines", awkward.EDGE_LINES)
    write_input(data_dir, "invoice_lines", awkward.generate_random_lines(400), part=1)
    write_input(data_dir, "text_lines", awkward.TEXT_LINES)
    return write_input(data_dir, "country_shapes", awkward.COUNTRY_SHAPES)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table except ``country_shapes`` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_input(
            data_dir, table, awkward.COUNTRY_SHAPES if table == "country_shapes" else []
        )
    return str(data_dir)


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request: pytest.FixtureRequest) -> str:
    """Run a test on the sample dataset, then on the edge-case dataset with large-data settings."""
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
