"""Shared fixtures for the Spark session and test datasets."""

import pytest

from duebell import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Yield a Spark session in a time zone far from UTC to expose any dependence on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Return dataset directories by name: the smallest sample, synthetic edge cases, and org units only."""
    from tests.awkward import generate_edge_case_library
    from tests.library import Library
    from tests.support import data_dir

    return {
        "sample": data_dir("sf0.001"),
        "awkward": generate_edge_case_library(seed=1).write(
            tmp_path_factory.mktemp("awkward")
        ),
        "empty": Library().write(tmp_path_factory.mktemp("empty")),
    }
