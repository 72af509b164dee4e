from __future__ import annotations

import os

import pytest

from larder.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tests own their session, so they name its shared checkpoint folder themselves.
    root = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[*]", app_name="larder-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": root})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


def rows(df):
    return [tuple(r) for r in df.collect()]
