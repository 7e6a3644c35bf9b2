"""Test fixtures: one local Spark session, and the folder of test tables from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from mergeyard.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="mergeyard-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="mergeyard-tests-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def store_path(request, data_dir):
    return f"{data_dir}/{request.param}"
