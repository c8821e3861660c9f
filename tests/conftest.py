import os
from functools import partial
from pathlib import Path

import pytest

from tests import awkward_shop
from tests.support import write_shop_tables
from tillhouse.session import build_session
from tillhouse.workspace import run_concurrently


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a sample dataset with about 10,000 orders."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a sample dataset with enough history to train models."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small edge-case dataset."""
    return write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_shop.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_shop_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def thin_slices(monkeypatch) -> None:
    """Have running totals cut even a few rows into slices, as they do with many."""
    monkeypatch.setattr("tillhouse.operators.ordering.UNSLICED_ROWS", 0)


@pytest.fixture
def on_every_shop(spark, sample, awkward, empty):
    """Return a function that runs ``check(sf_dir)`` concurrently on the sample, edge-case and empty datasets."""
    return lambda check: run_concurrently(
        spark, [partial(check, sf_dir) for sf_dir in (sample, awkward, empty)]
    )
