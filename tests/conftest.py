import os
from pathlib import Path

import pytest

from stumpline.session import local_session
from tests.support.messy import generate_messy_tables
from tests.support.rows import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        **{"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """A realistic dataset of about 300 matches."""
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """A realistic dataset with enough matches to measure a model's accuracy."""
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """A small dataset with many nulls, duplicates, name collisions and outliers."""
    return write_dataset(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset whose tables have no rows."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """A function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
