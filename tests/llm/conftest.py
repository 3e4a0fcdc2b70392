"""A Spark session fixture that makes small test corpora exercise the same execution paths as large ones."""

import pytest


@pytest.fixture(scope="session")
def split_spark(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
