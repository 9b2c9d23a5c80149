"""Shared Spark session and test-data location.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1.
The session checkpoints and writes side outputs into pytest's own temporary
folders.
"""

from __future__ import annotations

import os

import pytest

from creditpulse.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", "creditpulse-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": str(root / "checkpoints"),
                                        "spark.creditpulse.outputDir": str(root / "out")})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    yield session
    session.stop()
