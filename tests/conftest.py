import os
from pathlib import Path

import pytest

from tallysheet.session import build_session
from tests.odd_tables import generate_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    # DST in this zone skips midnight once a year, which exposes any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
