"""The local Spark session that all tests share."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from marquee.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="marquee-tests-")
    session = build_session(
        "local[4]",
        app_name="marquee-tests",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": f"{work}/checkpoints", "marquee.output.dir": f"{work}/out"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
