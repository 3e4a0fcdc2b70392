"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from ledgerfold.session import session_builder
from tests.awkward_ledger import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("ledgerfold-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled, to simulate cluster-scale tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory with empty tables and header-only input files."""
    headers = [
        "invoice_id,legal_entity,counter_party,rating,status,value",
        "counter_party,tier",
    ]
    files = [(file_id, None, header) for file_id, header in enumerate(headers)]
    return write_tables(tmp_path_factory.mktemp("empty"), {"input_files": files})
