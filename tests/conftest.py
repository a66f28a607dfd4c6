"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from footfall.session import get_session
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "footfall-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone far from UTC with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "cluster-like"])
def any_scale(request, spark):
    """Run a test twice: with the query plans for small data and for data too large to broadcast."""
    with settings(spark, CLUSTER_LIKE_CONF if request.param == "cluster-like" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
