from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from caudal.session import build_local_session
from tests.awkward_data import write_edge_case_dataset
from tests.helpers import CLUSTER_LIKE_CONF, settings, write_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_local_session(cores=4)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with automatic broadcast joins and partition coalescing disabled."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset with ties, boundary values, nulls and duplicates."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset whose tables are all empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
