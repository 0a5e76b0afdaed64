"""Fixtures shared by all tests."""

import os

import pytest

from kerbwatt.plans.gold.layer import Gold
from kerbwatt.runtime import build_session
from kerbwatt.settings import DEFAULTS
from tests.building import copy_raw_tables, inject_dirty_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                f"-Dderby.stream.error.file={tmp_dir}/derby.log"
            ),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name):
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_city():
    """Return the raw data directory for a city with 13 zones."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def city():
    """Return the raw data directory for a city with 131 zones."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_city(city, tmp_path_factory):
    """Create a copy of the larger city dataset with shuffled, duplicated and corrupted rows."""
    return copy_raw_tables(
        city, tmp_path_factory.mktemp("rough_city"), inject_dirty_data
    )


@pytest.fixture(scope="session")
def empty_city(small_city, tmp_path_factory):
    """Create a directory of empty raw tables."""
    return copy_raw_tables(
        small_city, tmp_path_factory.mktemp("empty_city"), lambda *_: []
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def gold_by_folder():
    return {}


@pytest.fixture
def shared_gold(monkeypatch, gold_by_folder):
    """Reuse one gold layer per city dataset to avoid recomputing scores for each query."""
    original_open = Gold.open

    def open_cached(spark, data_dir, settings):
        assert settings == DEFAULTS
        return gold_by_folder.setdefault(data_dir, original_open(spark, data_dir))

    monkeypatch.setattr(Gold, "open", open_cached)
