"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from lapledger.session import build_session
from tests import leagues

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone far from UTC, with a half-hour DST shift, to expose any use of local time."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.driver.memory": "6g",
            "spark.local.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so that small data is planned like large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_season():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def season():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def golden(tmp_path_factory):
    return leagues.write_league(
        tmp_path_factory.mktemp("golden"), **leagues.make_golden_league()
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return leagues.write_league(
        tmp_path_factory.mktemp("messy"), **leagues.make_random_league(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return leagues.write_league(tmp_path_factory.mktemp("empty"))
